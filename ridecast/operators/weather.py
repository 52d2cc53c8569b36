"""Plan weather API requests and deduplicate their responses to the latest entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import MEASURES
from ridecast.functions.dates import days_in_range
from ridecast.sources.parsed import ParsedRecords
from ridecast.storage.workspace import materialize

# A request's inclusive end date can be at most seven 30-day months after its start date.
WINDOW_DAYS = 7 * 30 + 1

# Ordering columns, by priority, that determine the latest entry for a station and day.
RECENCY_COLUMNS = ("fetched_at", "response_id", "entry_no")


def split_into_windows(ranges: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Split each ``start_date`` to ``end_date`` range into contiguous, non-overlapping windows.

    Adds ``window_no``, ``window_start`` and ``window_end``. Drops reversed or open-ended ranges.
    """
    window_count_sql = (
        f"CAST(datediff(end_date, start_date) DIV {window_days} AS INT) + 1"
    )
    return (
        ranges.where("start_date <= end_date")
        .selectExpr("*", f"explode(sequence(1, {window_count_sql})) AS window_no")
        .selectExpr(
            "*",
            f"date_add(start_date, (window_no - 1) * {window_days}) AS window_start",
            f"least(date_add(start_date, window_no * {window_days} - 1), end_date) AS window_end",
        )
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per station and day, without filling nulls from older entries."""
    return (
        entries.where("station IS NOT NULL")
        .groupBy("station", "datetime")
        .agg(F.max(F.struct(*RECENCY_COLUMNS, *MEASURES)).alias("newest"))
        .select("station", "datetime", "newest.*")
    )


def merge_consecutive_dates(station_dates: DataFrame) -> DataFrame:
    """Merge each station's distinct dates into maximal consecutive ranges (gaps and islands)."""
    date_rank = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return (
        station_dates.withColumn("run", F.date_sub("date", date_rank))
        .groupBy("station", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        .drop("run")
    )


def compute_fetch_coverage(ranges: DataFrame, responses: ParsedRecords) -> DataFrame:
    """Compute response counts and day coverage per requested range, matching on ``range_id``."""
    failed_sql = "entry_no IS NULL AND reason IS NOT NULL AS failed"
    entries = materialize(
        responses.rows.selectExpr("range_id", "response_id", "datetime", failed_sql)
    )
    response_counts = (
        entries.drop("datetime")
        .distinct()
        .groupBy("range_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("failed").alias("failed_responses"),
        )
    )
    days_received = (
        entries.select("range_id", "datetime")
        .distinct()
        .join(ranges, "range_id")
        .groupBy("range_id")
        .agg(
            F.expr(
                "count_if(datetime BETWEEN start_date AND end_date) AS days_received"
            )
        )
    )
    days_requested = days_in_range("start_date", "end_date").cast("bigint")
    return (
        ranges.select("range_id", days_requested.alias("days_requested"))
        .join(response_counts, "range_id", "left")
        .join(days_received, "range_id", "left")
        .fillna(0, ["responses", "failed_responses", "days_received"])
        .withColumn("days_missing", F.expr("days_requested - days_received"))
    )
