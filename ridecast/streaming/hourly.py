"""Daily tables maintained incrementally from the hourly feed, including corrections.

The stream tracks each record's versions in state, and emits a retraction and an insertion when a
record changes. Each batch writes only the net delta per key, and deltas are summed on read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridecast.columns import ENTRANCE, ENTRANCE_KEY, PANEL_KEY, PASSAGES
from ridecast.functions.aggregates import sum_or_zero
from ridecast.functions.names import station_name
from ridecast.models.linear import LinearModels
from ridecast.operators.enrich import enrich_all_dates
from ridecast.operators.evaluation import aggregate_daily_totals
from ridecast.operators.outliers import aggregate_network_totals, compute_product_fences
from ridecast.operators.panel import filter_passenger_rows
from ridecast.plans.loading import build_feature_table, build_station_fits
from ridecast.schemas import FEATURES_SCHEMA, PANEL_SCHEMA
from ridecast.sources.tables import Calendars, Inputs
from ridecast.storage.change_log import ChangeLog
from ridecast.storage.outputs import write_once
from ridecast.storage.workspace import materialize
from ridecast.streaming.runner import StreamJob, start

_TOTALS_SCHEMA = {
    "date": "date",
    "product_kind": "string",
    PASSAGES: "bigint",
    "lower_fence": "double",
}
_TABLE_SCHEMAS = {
    "features": FEATURES_SCHEMA,
    "alerts": _TOTALS_SCHEMA,
    "comparison": {**PANEL_SCHEMA, "predicted": "double"},
}


def compute_record_changes(feed: DataFrame) -> DataFrame:
    """Emit each batch's new versions (``records`` = 1) and retract superseded ones (-1).

    Versions are tagged with the batch timestamp, which Spark preserves when it replays a batch.
    """
    version = F.struct("received_at", *ENTRANCE_KEY, PASSAGES).alias("version")
    deltas = (
        F.struct(f"{name}.*", F.lit(sign).alias("records"))
        for name, sign in (("old", -1), ("new", 1))
    )
    return (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy("record_id")
        .agg(F.collect_set(F.struct(version, "batch_time")).alias("seen"))
        .withColumn("this_batch", F.current_timestamp())
        .selectExpr(
            "array_max(filter(seen, x -> x.batch_time != this_batch).version) AS old",
            "array_max(seen.version) AS new",
        )
        .where("old IS NULL OR old.received_at < new.received_at")
        .select(F.inline(F.array(*deltas)))
        .where("received_at IS NOT NULL")
    )


def _open_change_log(spark: SparkSession, folder: str, table: str) -> ChangeLog:
    def merge_deltas(df: DataFrame) -> DataFrame:
        sum_cols = PASSAGES, "records"
        attribute_cols = [
            column
            for column in df.columns
            if column not in (*_get_key_columns(table), *sum_cols)
        ]
        return df.groupBy(*_get_key_columns(table)).agg(
            *(F.sum(column).alias(column) for column in sum_cols),
            *(F.max_by(column, "batch").alias(column) for column in attribute_cols),
        )

    schema = {**_TABLE_SCHEMAS[table], "records": "bigint", "batch": "bigint"}
    return ChangeLog(spark, f"{folder}/{table}", schema, merge_deltas)


def _get_key_columns(table: str) -> list[str]:
    return [column for column in PANEL_KEY if column in _TABLE_SCHEMAS[table]]


def _read_current_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the merged change log, excluding keys whose records have all been retracted."""
    return (
        _open_change_log(spark, folder, table)
        .read()
        .where("records > 0")
        .select(*_TABLE_SCHEMAS[table])
    )


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``maintain_features``."""
    return _read_current_rows(spark, folder, "features")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``watch_low_days``."""
    totals = _read_current_rows(spark, folder, "alerts").withColumnRenamed(
        PASSAGES, "passages"
    )
    return totals.withColumn(
        "is_low", F.expr("coalesce(passages < lower_fence, false)")
    )


def read_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``track_forecasts``, aggregated to daily totals."""
    return aggregate_daily_totals(
        _read_current_rows(spark, folder, "comparison").withColumnRenamed(
            PASSAGES, "actual"
        )
    )


def _start_feed_aggregation(
    feed: DataFrame,
    folder: str,
    table: str,
    enrich: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a query that sums passenger deltas by key; ``enrich`` adds the remaining columns."""
    change_log = _open_change_log(feed.sparkSession, folder, table)

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            filter_passenger_rows(changes_df)
            .withColumns(
                {"date": F.col("transition_date"), "station": station_name(ENTRANCE)}
            )
            .withColumn(PASSAGES, F.col(PASSAGES) * F.col("records"))
            .groupBy(*_get_key_columns(table))
            .agg(sum_or_zero().alias(PASSAGES), F.sum("records").alias("records"))
        )
        change_log.append(
            enrich(deltas_df).withColumn("batch", F.lit(batch_id).cast("long")),
            batch_id,
        )

    return start(compute_record_changes(feed), folder, write_batch, every)


def maintain_features(
    feed: DataFrame,
    weather: DataFrame,
    calendars: Calendars,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Update the feature table from the feed. Low outliers are kept, as a day may be incomplete."""
    spark = feed.sparkSession

    def enrich(deltas_df: DataFrame) -> DataFrame:
        return enrich_all_dates(materialize(deltas_df, spark), weather, calendars)

    query = _start_feed_aggregation(feed, folder, "features", enrich, every)
    return StreamJob(query, partial(read_features, spark, folder))


def watch_low_days(
    feed: DataFrame, history: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Flag days on which a product's total is below the outlier fence computed from ``history``.

    The fences are persisted on the first run and then stay fixed. Late records can clear an alert.
    """
    spark = feed.sparkSession

    def compute_fences() -> DataFrame:
        return compute_product_fences(
            aggregate_network_totals(filter_passenger_rows(history))
        )

    def join_fences(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.join(fences, "product_kind", "left")

    fences = write_once(spark, f"{folder}/fences", compute_fences)
    query = _start_feed_aggregation(feed, folder, "alerts", join_fences, every)
    return StreamJob(query, partial(read_alerts, spark, folder))


def track_forecasts(
    feed: DataFrame, history: Inputs, folder: str, every: str | None = None
) -> StreamJob:
    """Score the feed with each station's linear model and track daily forecasts against actuals.

    The models are fitted on ``history`` and persisted on the first run; a restart reuses them.
    A station without a model has no forecast.
    """
    spark = feed.sparkSession

    def fit_models() -> DataFrame:
        return LinearModels.fit(build_station_fits(build_feature_table(history))).table

    def score(deltas_df: DataFrame) -> DataFrame:
        features_df = enrich_all_dates(
            materialize(deltas_df, spark), history.weather, history.calendars
        )
        return models.score(features_df, keep_unmodelled=True).withColumnRenamed(
            "actual", PASSAGES
        )

    models = LinearModels(write_once(spark, f"{folder}/linear_models", fit_models))
    query = _start_feed_aggregation(feed, folder, "comparison", score, every)
    return StreamJob(query, partial(read_comparison, spark, folder))
