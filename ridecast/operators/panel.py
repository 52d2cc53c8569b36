"""Aggregate raw gate counts into the daily panel: one row per date, fare and station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import ENTRANCE, ENTRANCE_KEY, FARE, PANEL_KEY, PASSAGES, PRODUCTS
from ridecast.functions.aggregates import sum_or_zero
from ridecast.functions.names import ENTRANCE_WORDS, station_name
from ridecast.storage.workspace import materialize

HAS_COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in ENTRANCE_KEY)


def filter_passenger_rows(
    transport: DataFrame, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Keep raw rows that have no null key columns and belong to a passenger product."""
    return transport.where(HAS_COMPLETE_KEY).where(
        F.col("product_kind").isin(*products)
    )


def with_stations(
    rows: DataFrame, entrance_words: Sequence[str] = ENTRANCE_WORDS
) -> DataFrame:
    """Add a ``station`` column derived from the entrance label."""
    return rows.withColumn("station", station_name(ENTRANCE, entrance_words))


def sum_passages(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum passages by ``key``, first renaming ``transition_date`` to ``date`` if present."""
    renamed = rows.withColumnRenamed("transition_date", "date")
    return renamed.groupBy(*key).agg(sum_or_zero().alias(PASSAGES))


def build_daily_panel(
    transport: DataFrame,
    products: Sequence[str] = PRODUCTS,
    entrance_words: Sequence[str] = ENTRANCE_WORDS,
    fare: Sequence[str] = FARE,
) -> DataFrame:
    """Sum ridership by date, station and the given ``fare`` columns.

    This takes one scan and one shuffle regardless of the number of entrance labels. Map-side
    partial aggregation reduces high-volume stations before the shuffle, which limits skew.
    """
    rows = with_stations(filter_passenger_rows(transport, products), entrance_words)
    return sum_passages(rows, ("date", *fare, "station"))


def materialize_by_station(panel: DataFrame) -> DataFrame:
    """Materialize the panel rebalanced by station, splitting oversized partitions.

    Co-locating a station's rows lets later per-station aggregations reduce on the map side.
    """
    return materialize(panel.hint("rebalance", "station"))


def upsert_panel(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target``, marking each key as inserted, updated or unchanged."""
    existing = target.withColumnRenamed(PASSAGES, "previous_passages")
    incoming = batch.withColumnRenamed(PASSAGES, "batch_passages")
    return existing.join(incoming, list(PANEL_KEY), "full").selectExpr(
        *PANEL_KEY,
        f"coalesce(batch_passages, previous_passages) AS {PASSAGES}",
        "previous_passages",
        """CASE WHEN previous_passages IS NULL THEN 'inserted'
                WHEN batch_passages != previous_passages THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )
