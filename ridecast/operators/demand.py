"""Event uplift and weather sensitivity of each station's daily passages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import FLAGS, PASSAGES, WEATHER


def compute_uplift(station_days: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Compute each station's mean daily passages with and without each flag, and their ratio."""
    return (
        station_days.unpivot(["station", PASSAGES], list(flags), "flag", "flagged")
        .groupBy("station", "flag")
        .agg(
            F.expr("count_if(flagged = 1) AS flagged_dates"),
            F.expr("count_if(flagged = 0) AS other_dates"),
            F.expr(f"avg({PASSAGES}) FILTER (WHERE flagged = 1) AS flagged_mean"),
            F.expr(f"avg({PASSAGES}) FILTER (WHERE flagged = 0) AS other_mean"),
        )
        .withColumn("ratio", F.try_divide("flagged_mean", "other_mean"))
    )


def compute_sensitivity(
    station_days: DataFrame, measures: Sequence[str] = WEATHER
) -> DataFrame:
    """Compute the slope and correlation of daily passages against each measure, ignoring nulls."""
    return (
        station_days.withColumnRenamed(PASSAGES, "y")
        .unpivot(["station", "y"], list(measures), "measure", "x")
        .withColumn("y", F.expr("IF(x IS NULL, NULL, y)"))
        .groupBy("station", "measure")
        .agg(
            F.expr("count(x) AS dates"),
            F.expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
            F.expr("""IF(min(x) < max(x) AND min(y) < max(y),
                      try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
                      NULL) AS correlation"""),
        )
    )
