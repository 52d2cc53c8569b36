"""Jobs that analyze station demand without fitting a model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.demand import compute_sensitivity, compute_uplift
from ridecast.operators.enrich import flag_events, join_weather
from ridecast.operators.outliers import aggregate_network_totals, find_normal_dates
from ridecast.operators.panel import build_daily_panel, sum_passages
from ridecast.sources.tables import read_calendars, read_table, read_tables
from ridecast.storage.workspace import materialize


def _aggregate_station_days(
    transport: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sum passages per station and non-outlier date, and join the columns added by ``enrich``."""
    product_totals = materialize(build_daily_panel(transport, fare=["product_kind"]))
    date_features = materialize(
        enrich(find_normal_dates(aggregate_network_totals(product_totals)))
    )
    return sum_passages(product_totals, ("station", "date")).join(date_features, "date")


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's uplift on holiday, match, school and Ramadan days vs. other days."""
    transport = read_table(spark, data_dir, "transport")
    calendars = read_calendars(spark, data_dir)
    return compute_uplift(
        _aggregate_station_days(transport, lambda dates: flag_events(dates, calendars))
    )


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each station's daily passages to each weather measure."""
    transport, weather = read_tables(spark, data_dir, "transport", "weather")
    return compute_sensitivity(
        _aggregate_station_days(transport, lambda dates: join_weather(dates, weather))
    )
