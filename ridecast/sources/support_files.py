"""Parse weather and calendar files (``file_id``, ``path``, ``kind`` and binary ``content``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import MEASURES
from ridecast.functions.names import team_name
from ridecast.functions.parsing import (
    null_if_marker,
    parse_date,
    parse_decimal,
    spreadsheet_date,
)
from ridecast.schemas import InputError
from ridecast.sources.csv_text import parse_csv_records, find_header_positions, value_at
from ridecast.sources.parsed import ParsedRecords, convert_columns
from ridecast.sources.tables import Calendars
from ridecast.sources.workbooks import parse_sheet_rows

WEATHER_COLUMNS = ("datetime", *MEASURES)

# Combined calendar table column -> source header name; null if the file kind has no such column.
CALENDAR_HEADINGS = {
    "date": "IF(kind = 'school', 'start_date', 'date')",
    "end_date": "IF(kind = 'school', 'end_date', NULL)",
    "home": "IF(kind = 'football', 'home', NULL)",
    "away": "IF(kind = 'football', 'away', NULL)",
}
_CALENDAR_DATE_COLUMNS = ("date", "end_date")
_SOURCE_COLUMNS = ("file_id", "path", "kind")


def read_binary_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read input ``name`` from a file, folder or glob using the ``binaryFile`` source."""
    try:
        return spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise InputError(f"Input {name} cannot be loaded from {path}") from error


def as_support_files(files: DataFrame, kind: str) -> DataFrame:
    """Convert a ``binaryFile`` scan to the ``support_files`` schema with the given ``kind``."""
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.lit(kind).alias("kind"),
        "content",
    )


def is_csv() -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive); other files count as workbooks."""
    return F.col("path").endswith(".csv")


def _decode_utf8(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "content", F.try_validate_utf8(F.col("content").cast("string"))
    )


def parse_weather_files(files: DataFrame) -> ParsedRecords:
    """Parse weather files into daily records, reading them as CSV regardless of extension."""
    records = parse_csv_records(
        _decode_utf8(files.where("kind = 'weather'")),
        {name: F.lit(name) for name in WEATHER_COLUMNS},
    )
    conversions = {
        "datetime": (parse_date(F.col("datetime")), "bad_date"),
        **{name: (parse_decimal(F.col(name)), "bad_number") for name in MEASURES},
    }
    return ParsedRecords(
        convert_columns(records, conversions), WEATHER_COLUMNS, _SOURCE_COLUMNS
    )


def parse_calendar_files(files: DataFrame) -> ParsedRecords:
    """Parse all four calendars from CSV files and workbooks into one table.

    A school term's start date is stored in ``date``. Team names are normalized. Records whose
    values are all null are rejected as ``blank``.
    """
    files = files.where(F.col("kind").isin(*Calendars._fields))
    header_names = {name: F.expr(expr) for name, expr in CALENDAR_HEADINGS.items()}
    records = parse_csv_records(
        _decode_utf8(files.where(is_csv())), header_names
    ).unionByName(_parse_workbook_records(files.where(~is_csv()), header_names))
    conversions = {
        name: (parse_date(F.col(name)), "bad_date") for name in _CALENDAR_DATE_COLUMNS
    }
    is_blank = " AND ".join(f"{name} IS NULL" for name in header_names)
    typed_df = convert_columns(records, conversions).withColumns(
        {
            "home": team_name("home"),
            "away": team_name("away"),
            "reason": F.expr(
                f"coalesce(reason, IF(record_no > 0 AND {is_blank}, 'blank', NULL))"
            ),
        }
    )
    return ParsedRecords(typed_df, tuple(header_names), _SOURCE_COLUMNS)


def _parse_workbook_records(
    files: DataFrame, header_names: dict[str, Column]
) -> DataFrame:
    """Parse sheet rows into the ``parse_csv_records`` format, with serial dates as ISO strings."""

    def get_cell_text(index: int, name: str) -> Column:
        text = null_if_marker(value_at("texts", index))
        if name not in _CALENDAR_DATE_COLUMNS:
            return text
        # An out-of-range serial date stays a numeric string and is later rejected as a bad date.
        serial_date = value_at("numbers", index)
        return F.coalesce(
            text,
            spreadsheet_date(serial_date).cast("string"),
            serial_date.cast("string"),
        )

    rows = parse_sheet_rows(files).withColumn(
        "positions", find_header_positions("header", header_names)
    )
    return rows.select(
        *_SOURCE_COLUMNS,
        F.expr("row_no - 1L AS record_no"),
        F.expr("to_json(struct(texts, numbers)) AS raw"),
        F.coalesce(
            "reason", F.when(F.array_contains("positions", 0), "missing_column")
        ).alias("reason"),
        *(
            get_cell_text(index, name).alias(name)
            for index, name in enumerate(header_names)
        ),
    )


def split_calendars(records: DataFrame) -> Calendars:
    """Split the accepted records of ``parse_calendar_files`` into the four calendars."""
    return Calendars(
        holidays=records.where("kind = 'holidays'").select("date"),
        football=records.where("kind = 'football'").select("date", "home", "away"),
        school=records.where("kind = 'school'").selectExpr(
            "date AS start_date", "end_date"
        ),
        ramadan=records.where("kind = 'ramadan'").select("date"),
    )
