"""Streaming ingestion of daily ridership records and CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import PANEL_KEY
from ridecast.functions.aggregates import sum_or_zero
from ridecast.operators.panel import build_daily_panel, sum_passages
from ridecast.schemas import INPUT_SCHEMAS, PANEL_SCHEMA, to_ddl, empty_frame
from ridecast.session import run_concurrently, settings
from ridecast.sources.ridership_files import parse_exports
from ridecast.storage.change_log import ChangeLog
from ridecast.storage.folder import Folder
from ridecast.storage.outputs import write_table
from ridecast.streaming.runner import StreamJob, start

_RECORDS_SCHEMA = {
    "file_id": "bigint",
    "path": "string",
    "record_no": "bigint",
    **INPUT_SCHEMAS["transport"],
}

# Each task's panel keys overflow Spark's small first-level hash map, so rows would be hashed twice.
_HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def _open_panel_log(spark: SparkSession, folder: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{folder}/panel", PANEL_SCHEMA, partial(sum_passages, key=PANEL_KEY)
    )


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``maintain_panel``."""
    return _open_panel_log(spark, folder).read()


def maintain_panel(
    transport: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Update the daily panel from the ridership stream, accepting arbitrarily late data.

    The query is stateless: partial sums are written by batch ID, which makes replays idempotent,
    and are merged on read.
    """
    panel_log = _open_panel_log(transport.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, _HIGH_CARDINALITY_SETTINGS):
            panel_log.append(build_daily_panel(batch_df), batch_id)

    return StreamJob(start(transport, folder, write_batch, every), panel_log.read)


def load_exports(files: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Append incoming CSV exports to a typed table, deduplicating files by ``file_id``."""
    spark = files.sparkSession
    records_path = f"{folder}/records"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(batch_df).materialized(spark)
        run_concurrently(
            spark,
            lambda: write_table(parsed.accepted, f"{records_path}/batch={batch_id}"),
            lambda: write_table(
                parsed.rejected, f"{folder}/quarantine/transport/batch={batch_id}"
            ),
        )

    def read_records() -> DataFrame:
        if not Folder(spark, records_path).exists():
            return empty_frame(spark, _RECORDS_SCHEMA)
        return (
            spark.read.schema(to_ddl(_RECORDS_SCHEMA))
            .parquet(records_path)
            .drop("batch")
        )

    return StreamJob(
        start(files.dropDuplicates(["file_id"]), folder, write_batch, every),
        read_records,
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Return the file count, record count and total passages for each date."""
    return (
        records.dropna(subset=["transition_date"])
        .groupBy("transition_date")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("records"),
            sum_or_zero().alias("passages"),
        )
    )
