"""Jobs that plan weather API requests and ingest the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.columns import MEASURES
from ridecast.functions.dates import days_in_range
from ridecast.operators.batches import split_into_batches
from ridecast.operators.panel import filter_passenger_rows, with_stations
from ridecast.operators.weather import (
    merge_consecutive_dates,
    split_into_windows,
    compute_fetch_coverage,
)
from ridecast.session import spread
from ridecast.sources.parsed import ParsedRecords
from ridecast.sources.tables import read_table
from ridecast.sources.weather_responses import parse_responses
from ridecast.storage.weather_store import WeatherStore
from ridecast.storage.workspace import resolve_output_folder


def load_responses(spark: SparkSession, data_dir: str) -> ParsedRecords:
    return parse_responses(spread(read_table(spark, data_dir, "weather_responses")))


def ingest_weather_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved responses into daily weather rows, quarantining bad responses and entries."""
    responses = load_responses(spark, data_dir).distinct()
    entries = responses.quarantine(
        f"{resolve_output_folder(spark, output_dir)}/quarantine/responses"
    )
    return entries.select("response_id", "entry_no", "station", "datetime", *MEASURES)


def date_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requested date ranges into windows that each fit in one API request."""
    windows = split_into_windows(read_table(spark, data_dir, "weather_ranges"))
    return windows.select("range_id", "window_no", "window_start", "window_end")


def weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert saved responses into the weather table, keeping one current row per station and day.

    The backlog is merged in ``batches`` of similar size, so an interruption loses only one batch.
    """
    responses = read_table(spark, data_dir, "weather_responses")
    store = WeatherStore(spark, resolve_output_folder(spark, output_dir))
    for batch_id, batch in enumerate(
        split_into_batches(responses, "response_id", batches)
    ):
        store.merge(spread(batch), batch_id)
    return store.read()


def weather_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each requested range was fetched, to help detect failed requests."""
    ranges = read_table(spark, data_dir, "weather_ranges")
    return compute_fetch_coverage(ranges, load_responses(spark, data_dir))


def weather_refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests needed to backfill missing weather for each station's ridership dates."""
    transport = with_stations(read_table(spark, data_dir, "transport"))
    ridership_dates = (
        filter_passenger_rows(transport)
        .selectExpr("station", "transition_date AS date")
        .distinct()
    )
    weather_dates = (
        load_responses(spark, data_dir)
        .accepted.select("station", "datetime")
        .distinct()
    )
    return split_into_windows(
        merge_consecutive_dates(ridership_dates.subtract(weather_dates))
    ).select(
        "station",
        "window_start",
        "window_end",
        days_in_range("window_start", "window_end").alias("days"),
    )
