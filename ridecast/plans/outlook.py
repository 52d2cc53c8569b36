"""Job that forecasts ridership for future dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import FARE
from ridecast.functions.aggregates import forecast_total
from ridecast.models.catalog import MODELS
from ridecast.models.fits import Fits
from ridecast.models.tasks import value_or_raise
from ridecast.operators.enrich import day_features
from ridecast.operators.split import TEST_SIZE
from ridecast.plans.loading import build_feature_table
from ridecast.session import run_concurrently
from ridecast.sources.tables import read_inputs
from ridecast.storage.partitioned import PartitionedTable, partition_by_day
from ridecast.storage.workspace import materialize, resolve_output_folder

# A fare is active at a station if it was used on at least 14 of the last 28 days.
RECENT_DAYS, ACTIVE_DAYS = 28, 14

_SCHEMA = {"station": "string", "date": "date", "fares": "int", "forecast": "bigint"}


def find_active_fares(features: DataFrame, last_date: Column) -> DataFrame:
    """Return the active fares of stations with more than ``TEST_SIZE`` dates of history."""
    eligible_stations = (
        features.groupBy("station")
        .agg(F.count_distinct("date").alias("dates"))
        .where(F.col("dates") > TEST_SIZE)
    )
    return (
        features.where(F.col("date") > F.date_sub(last_date, RECENT_DAYS))
        .groupBy("station", *FARE)
        .count()
        .where(F.col("count") >= ACTIVE_DAYS)
        .join(eligible_stations, "station", "left_semi")
        .drop("count")
    )


def forecast_next_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 14,
    model: str = "linear",
) -> DataFrame:
    """Forecast each active station's passages for the days after the last observed date.

    The model is fitted on a station's full history, with the future dates marked as the holdout.
    Output is partitioned by day, and only the partitions for the forecast dates are overwritten.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    inputs = read_inputs(spark, data_dir)
    features = build_feature_table(inputs)
    last_date = F.lit(features.agg(F.max("date")).first()[0]).cast("date")
    future_date = F.explode(
        F.sequence(F.date_add(last_date, 1), F.date_add(last_date, horizon))
    )
    dates = spark.range(1, numPartitions=1).select(future_date.alias("date"))
    daily_features, fares = run_concurrently(
        spark,
        lambda: materialize(day_features(dates, inputs.weather, inputs.calendars)),
        lambda: materialize(find_active_fares(features, last_date)),
    )
    rows = (
        features.join(fares, "station", "left_semi")
        .unionByName(
            fares.withColumn("date", future_date).join(daily_features, "date"),
            allowMissingColumns=True,
        )
        .withColumn("is_holdout", F.col("date") > last_date)
    )
    predictions = (
        MODELS[model]
        .predict(Fits.of(rows))
        .select("station", "date", value_or_raise("predicted"))
    )
    forecasts = predictions.groupBy("station", "date").agg(
        F.count("*").cast("int").alias("fares"), forecast_total().alias("forecast")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/forecasts"
    table = PartitionedTable(spark, path, _SCHEMA, partition_by_day("date"))
    forecast_partitions = table.partitions_of(daily_features)
    table.replace(forecast_partitions, forecasts)
    return table.read(forecast_partitions)
