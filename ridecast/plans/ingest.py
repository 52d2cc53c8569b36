"""Jobs that ingest raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import ENTRANCE, PASSAGES
from ridecast.functions.aggregates import sum_or_zero
from ridecast.functions.dates import format_year_month
from ridecast.functions.parsing import ISO_FORMATS
from ridecast.operators.panel import HAS_COMPLETE_KEY
from ridecast.schemas import INPUT_SCHEMAS
from ridecast.session import run_concurrently, spread
from ridecast.sources.parsed import ParsedRecords
from ridecast.sources.ridership_files import (
    audit_exports,
    find_duplicate_exports,
    detect_date_formats,
    parse_exports,
)
from ridecast.sources.ridership_folder import read_export_folder
from ridecast.sources.support_files import (
    is_csv,
    parse_calendar_files,
    parse_weather_files,
    split_calendars,
)
from ridecast.sources.tables import Inputs, read_table
from ridecast.sources.workbooks import explode_sheet_cells, parse_sheet_rows
from ridecast.storage.outputs import write_table
from ridecast.storage.partitioned import PartitionedTable, partition_by_month
from ridecast.storage.workspace import materialize, resolve_output_folder


def _files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spread(read_table(spark, data_dir, table_name), "file_id")


def scan_transport(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ridership CSV exports into typed rows, quarantining invalid files and records."""
    parsed = parse_exports(_files(spark, data_dir, "transport_files"))
    folder = resolve_output_folder(spark, output_dir)
    return parsed.quarantine(f"{folder}/quarantine/transport").drop("path")


def transport_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ridership export's load status and rejected record counts by reason."""
    return audit_exports(_files(spark, data_dir, "transport_files"))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exports and report how much each one inflates ridership."""
    return find_duplicate_exports(_files(spark, data_dir, "transport_files"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ridership export's date format and date range so that it can be reloaded."""
    return detect_date_formats(_files(spark, data_dir, "transport_files"))


def scan_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse weather CSV files into typed daily rows, quarantining invalid files and records."""
    parsed = parse_weather_files(_files(spark, data_dir, "support_files"))
    folder = resolve_output_folder(spark, output_dir)
    return parsed.quarantine(f"{folder}/quarantine/weather").drop("path", "kind")


def scan_calendars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the four calendars from CSV files and workbooks into one typed table."""
    parsed = parse_calendar_files(_files(spark, data_dir, "support_files"))
    folder = resolve_output_folder(spark, output_dir)
    return parsed.quarantine(f"{folder}/quarantine/calendars").drop("path", "record_no")


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse workbooks into cells with their column headers, quarantining unreadable files."""
    rows = materialize(
        parse_sheet_rows(_files(spark, data_dir, "support_files").where(~is_csv()))
    )
    unreadable = rows.where("reason IS NOT NULL").select("file_id", "path", "reason")
    write_table(
        unreadable, f"{resolve_output_folder(spark, output_dir)}/quarantine/workbooks"
    )
    return explode_sheet_cells(rows)


def ingest_parsed_files(
    ridership: ParsedRecords, support_files: DataFrame, folder: str
) -> Inputs:
    """Build ``Inputs`` from parsed ridership and raw support files, quarantining all rejects."""
    transport, weather, calendars = run_concurrently(
        support_files.sparkSession,
        lambda: ridership.quarantine(f"{folder}/quarantine/transport"),
        lambda: parse_weather_files(support_files).quarantine(
            f"{folder}/quarantine/weather"
        ),
        lambda: parse_calendar_files(support_files).quarantine(
            f"{folder}/quarantine/calendars"
        ),
    )
    return Inputs(transport, weather, split_calendars(calendars))


def load_file_inputs(spark: SparkSession, data_dir: str, folder: str) -> Inputs:
    """Load ``Inputs`` from the ``transport_files`` and ``support_files`` tables."""
    exports = parse_exports(_files(spark, data_dir, "transport_files"))
    return ingest_parsed_files(
        exports, _files(spark, data_dir, "support_files"), folder
    )


def load_export_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = ISO_FORMATS,
) -> DataFrame:
    """Load a folder of ridership CSV files into a month-partitioned table and summarize the table.

    Only partitions for months present in the files are overwritten, so the load is idempotent.
    """
    parsed = read_export_folder(spark, csv_dir, date_formats)
    folder = resolve_output_folder(spark, output_dir)
    table = PartitionedTable(
        spark,
        f"{folder}/transport.parquet",
        INPUT_SCHEMAS["transport"],
        partition_by_month("transition_date"),
    )
    table.overwrite_partitions(parsed.quarantine(f"{folder}/quarantine/transport"))
    return (
        table.read()
        .groupBy(F.trunc("transition_date", "month").alias("first_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"count_if({HAS_COMPLETE_KEY} AND {PASSAGES} IS NOT NULL) AS complete_rows"
            ),
            F.count_distinct(ENTRANCE).alias("labels"),
            sum_or_zero().alias("passages"),
        )
        .select(format_year_month("first_day").alias("month"), "*")
        .drop("first_day")
    )
