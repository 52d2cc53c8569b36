"""Metrics and totals computed from scored rows with ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import TEAMS, WEATHER
from ridecast.functions.aggregates import error_metrics, forecast_total

# Day type -> SQL condition on the date-level features. Days that match none are "ordinary".
DAY_TYPE_CONDITIONS = {
    "holiday": "is_bank_holiday = 1",
    "match": f"1 IN ({', '.join(TEAMS)})",
    "school_break": "schools_open = 0",
    "ramadan": "is_ramadan = 1",
    "weekend": "day_of_week >= 5",
    "wet": "precip > 0 OR snow > 0",
    "no_weather": f"coalesce({', '.join(WEATHER)}) IS NULL",
}


def compute_error_metrics(
    scored: DataFrame, key: Sequence[str] = ("station",)
) -> DataFrame:
    """Compute ``holdout_rows``, ``mae``, ``mse`` and ``r2`` from the raw row-level predictions."""
    return scored.groupBy(*key).agg(
        F.count("*").alias("holdout_rows"), *error_metrics()
    )


def aggregate_daily_totals(
    scored: DataFrame, key: Sequence[str] = ("station",)
) -> DataFrame:
    """Aggregate the integer ``forecast`` and the ``actual`` passages by ``key`` and date."""
    return scored.groupBy(*key, "date").agg(
        forecast_total().alias("forecast"), F.sum("actual").alias("actual")
    )


def aggregate_network_daily(daily_totals: DataFrame) -> DataFrame:
    """Sum station totals by date. Errors can cancel in ``net_error`` but not ``absolute_error``."""
    return daily_totals.groupBy("date").agg(
        F.expr("count(*) AS stations"),
        F.expr("sum(forecast) AS forecast"),
        F.expr("sum(actual) AS actual"),
        F.expr("sum(forecast - actual) AS net_error"),
        F.expr("sum(abs(forecast - actual)) AS absolute_error"),
    )


def errors_by_day_type(scored: DataFrame) -> DataFrame:
    """Compute daily error by station and day type. ``scored`` must include the feature columns."""
    day_type_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in DAY_TYPE_CONDITIONS.items()
    )
    day_types = F.expr(
        f"coalesce(nullif(concat_ws(',', {day_type_sql}), ''), 'ordinary')"
    )
    return (
        aggregate_daily_totals(
            scored.withColumn("kinds", day_types), ("station", "kinds")
        )
        .withColumn("day_type", F.explode(F.split("kinds", ",")))
        .groupBy("station", "day_type")
        .agg(
            F.expr("count(*) AS dates"),
            F.expr("sum(forecast) AS forecast"),
            F.expr("sum(actual) AS actual"),
            F.expr("avg(abs(forecast - actual)) AS daily_mae"),
        )
    )


def with_prediction_intervals(
    daily_totals: DataFrame, calibration: DataFrame, coverage: float
) -> DataFrame:
    """Add prediction intervals sized to achieve ``coverage`` on the earlier ``calibration`` days.

    Both inputs come from ``aggregate_daily_totals``. Each interval is symmetric, with a half-width
    taken from the station's absolute calibration errors and a lower bound clipped at 0.
    """
    half_width_sql = f"percentile_disc({coverage}) WITHIN GROUP (ORDER BY abs(forecast - actual)) AS miss"
    return daily_totals.join(
        calibration.groupBy("station").agg(F.expr(half_width_sql)), "station"
    ).selectExpr(
        "station",
        "date",
        "forecast",
        "greatest(forecast - CAST(miss AS BIGINT), 0) AS lower",
        "forecast + CAST(miss AS BIGINT) AS upper",
        "actual",
    )
