"""Writers for job outputs that overwrite the results of earlier runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridecast.storage.folder import COMPLETION_MARKER, Folder

_log = logging.getLogger(__name__)

# RFC 4180 with whitespace trimming disabled, so that strings round-trip unchanged.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**options).parquet(path)
    _log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing and writing it first if it has no completion marker."""
    folder = Folder(spark, path)
    if folder.has(COMPLETION_MARKER):
        return spark.read.parquet(path)
    written_df = write_table(compute(), path)
    folder.write_text(COMPLETION_MARKER)
    return written_df


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with a header row, ISO dates and nulls as empty fields."""
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path, compression=compression)
    _log.info("Wrote %s", path)


def replace_runs(
    df: DataFrame, path: str, run_ids: set[int], as_csv: bool, *order: str
) -> None:
    """Overwrite each run's ``run_id=N`` partition with one file, or clear it if it has no rows."""
    existing = set(Folder(df.sparkSession, path).names())
    if stale_partitions := existing & {f"run_id={run}" for run in run_ids}:
        stale_partitions -= {
            f"run_id={run}" for (run,) in df.select("run_id").distinct().collect()
        }
    writer = (
        df.repartition("run_id")
        .sortWithinPartitions("run_id", *order)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy("run_id")
    )
    if as_csv:
        writer.options(**CSV_DIALECT).csv(path)
    else:
        writer.parquet(path)
    for name in stale_partitions:
        empty_writer = df.limit(0).write.partitionBy("run_id").mode("overwrite")
        empty_writer.option("partitionOverwriteMode", "static").csv(f"{path}/{name}")
    _log.info("Wrote %s", path)
