"""Baseline forecasts built from simple aggregates, used to benchmark the other models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import FARE, PASSAGES


def predict_weekday_average(df: DataFrame) -> DataFrame:
    """Predict holdout rows using the training mean for their station, weekday and fare.

    Groups with no training mean fall back to the station's overall mean and set ``is_fallback``.
    """
    df = df.withColumnRenamed(PASSAGES, "actual").withColumn(
        "weekday", F.weekday("date")
    )
    train_df = df.where("NOT is_holdout")
    keys = ["station", "weekday", *FARE]
    return (
        df.where("is_holdout")
        .join(
            train_df.groupBy(*keys).agg(F.avg("actual").alias("own_mean")), keys, "left"
        )
        .join(
            train_df.groupBy("station").agg(F.avg("actual").alias("station_mean")),
            "station",
        )
        .withColumn("predicted", F.coalesce("own_mean", "station_mean"))
        .withColumn("is_fallback", F.isnull("own_mean"))
    )


def predict_temperature_regression(df: DataFrame) -> DataFrame:
    """Predict holdout rows using a per-station least-squares regression on temperature.

    Missing temperatures are imputed with the training mean. Imputed rows do not affect the slope,
    so it is fitted on rows with a temperature, and the line passes through the two means.
    """
    df = df.withColumnRenamed(PASSAGES, "actual")
    slope_sql = (
        "IF(min(temperature) < max(temperature), regr_slope(actual, temperature), 0D)"
    )
    coefficients = (
        df.where("NOT is_holdout")
        .groupBy("station")
        .agg(
            F.expr("avg(actual) AS mean_label"),
            F.expr("avg(temperature) AS mean_temperature"),
            F.expr(f"{slope_sql} AS slope"),
        )
    )
    predicted = F.expr(
        "mean_label + coalesce(slope * (temperature - mean_temperature), 0D)"
    )
    return (
        df.where("is_holdout")
        .join(coefficients, "station")
        .withColumn("predicted", predicted)
    )
