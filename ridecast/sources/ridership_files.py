"""Parse and audit ridership CSV exports stored in a table with one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES
from ridecast.functions.aggregates import sum_or_zero
from ridecast.functions.parsing import (
    ISO_FORMATS,
    KNOWN_FORMATS,
    parse_count,
    parse_date,
)
from ridecast.schemas import INPUT_SCHEMAS
from ridecast.sources.csv_text import parse_csv_records
from ridecast.sources.parsed import ParsedRecords, convert_columns
from ridecast.storage.workspace import materialize

COLUMNS = tuple(INPUT_SCHEMAS["transport"])


def cast_records(records: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse the date and count columns, rejecting records where either is invalid."""
    date = parse_date(F.col("transition_date"), date_formats)
    count = parse_count(F.col(PASSAGES))
    return convert_columns(
        records, {"transition_date": (date, "bad_date"), PASSAGES: (count, "bad_count")}
    )


def parse_exports(
    files: DataFrame, date_formats: Sequence[str] = ISO_FORMATS
) -> ParsedRecords:
    """Parse exports with ``file_id``, ``path`` and string ``content`` into typed records."""
    records = parse_csv_records(files, {name: F.lit(name) for name in COLUMNS})
    return ParsedRecords(cast_records(records, date_formats), COLUMNS)


def audit_exports(files: DataFrame) -> DataFrame:
    """Report each export's load status, accepted totals and rejected record counts by reason."""
    is_accepted = F.expr("reason IS NULL AND record_no IS NOT NULL")
    file_error = "max(IF(reason IN ('empty', 'missing_column'), reason, NULL))"
    by_reason = (
        parse_exports(files)
        .rows.groupBy("file_id", "reason")
        .agg(
            F.count("record_no").alias("records"),
            F.sum(F.when(is_accepted, F.col(PASSAGES))).alias("passages"),
        )
    )
    return by_reason.groupBy("file_id").agg(
        F.expr(f"coalesce({file_error}, 'ok') AS status"),
        F.expr("sum(records) AS records"),
        F.expr("sum(IF(reason = 'extra_fields', records, 0)) AS extra_fields"),
        F.expr("sum(IF(reason = 'bad_date', records, 0)) AS bad_dates"),
        F.expr("sum(IF(reason = 'bad_count', records, 0)) AS bad_counts"),
        F.expr("sum(IF(reason IS NULL, records, 0)) AS accepted"),
        sum_or_zero("passages").alias("passages"),
    )


def detect_date_formats(
    files: DataFrame, formats: Sequence[str] = KNOWN_FORMATS
) -> DataFrame:
    """Infer each export's date format from its first date, and report parse counts and date range.

    Exports without dates are omitted. The ``formats`` must be mutually exclusive, so that each
    distinct date string in a file only needs to be checked once.
    """
    date_string = F.col("text")
    distinct_strings = (
        parse_csv_records(
            files.select("file_id", "content"), {"text": F.lit("transition_date")}
        )
        .groupBy("file_id", "text")
        .agg(F.min("record_no").alias("first_record"), F.count("text").alias("records"))
        .where("records > 0")
    )
    parsed_dates = {fmt: parse_date(date_string, [fmt]) for fmt in formats}
    matching_formats = (
        F.when(date.isNotNull(), fmt) for fmt, date in parsed_dates.items()
    )
    by_format = (
        distinct_strings.withColumn("date", F.coalesce(*parsed_dates.values()))
        .groupBy("file_id", F.coalesce(*matching_formats).alias("date_format"))
        .agg(
            F.min("first_record").alias("first_record"),
            F.sum("records").alias("records"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("parsed", F.expr("IF(date_format IS NULL, 0, records)"))
    )
    format_stats = F.struct("date_format", "parsed", "first_date", "last_date")
    return (
        by_format.groupBy("file_id")
        .agg(
            F.min_by(format_stats, "first_record").alias("chosen"),
            F.sum("records").alias("records"),
        )
        .selectExpr(
            "file_id",
            "chosen.date_format",
            "chosen.parsed",
            "records - chosen.parsed AS failed",
            "chosen.first_date",
            "chosen.last_date",
        )
    )


def find_duplicate_exports(files: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier exports, with the records and passages each double-counts.

    Content is compared by hash, so only the duplicates are parsed.
    """
    hashed_files = files.withColumn("digest", F.sha2("content", 256))
    originals = materialize(
        hashed_files.groupBy("digest")
        .agg(F.min("file_id").alias("original_file_id"), F.count("*").alias("files"))
        .where("files > 1")
    )
    duplicates = hashed_files.join(originals, "digest").where(
        "file_id > original_file_id"
    )
    return (
        parse_exports(duplicates.select("file_id", "original_file_id", "content"))
        .rows.groupBy("file_id", "original_file_id")
        .agg(
            F.expr("count(record_no) FILTER (WHERE reason IS NULL) AS records"),
            sum_or_zero(F.expr(f"IF(reason IS NULL, {PASSAGES}, NULL)")).alias(
                "passages"
            ),
        )
    )
