"""Data loading and preparation steps shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import PANEL_KEY
from ridecast.models.fits import Fits, measure
from ridecast.operators.enrich import build_features, build_normal_day_features
from ridecast.operators.outliers import drop_low_dates, aggregate_network_totals
from ridecast.operators.panel import (
    build_daily_panel,
    filter_passenger_rows,
    materialize_by_station,
    sum_passages,
    with_stations,
)
from ridecast.operators.split import TEST_SIZE, mark_holdout
from ridecast.plans.options import DEFAULT_OPTIONS, RunOptions
from ridecast.session import run_concurrently
from ridecast.sources.tables import Inputs, read_inputs, read_table
from ridecast.storage.workspace import materialize


def materialize_panel(transport: DataFrame) -> DataFrame:
    """Build and materialize the daily panel so that downstream reads do not recompute it."""
    return materialize_by_station(build_daily_panel(transport))


def build_feature_table(
    inputs: Inputs, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the feature table from ``inputs``, partitioned for per-station processing."""
    transport, weather, calendars = inputs
    panel = materialize_by_station(
        build_daily_panel(transport, options.products, options.entrance_words)
    )
    return build_features(
        panel, weather, calendars, options.team_columns, options.iqr_factor
    )


def build_features_for_stations(
    inputs: Inputs, stations: DataFrame, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the feature table for the given ``stations`` in a single scan of the ridership data.

    Low-outlier dates are still detected across the whole network, but the other stations are
    pre-aggregated to totals by date and product before the shuffle.
    """
    transport, weather, calendars = inputs
    selected = materialize(
        stations.select("station", F.lit(True).alias("wanted")).distinct()
    )
    detail_cols = (name for name in PANEL_KEY if name not in ("date", "product_kind"))
    rows = (
        with_stations(
            filter_passenger_rows(transport, options.products), options.entrance_words
        )
        .join(selected, "station", "left")
        .withColumns(
            {name: F.when(F.col("wanted"), F.col(name)) for name in detail_cols}
        )
    )
    panel = materialize(sum_passages(rows, PANEL_KEY))
    date_features = build_normal_day_features(
        panel, weather, calendars, options.team_columns, options.iqr_factor
    )
    return panel.where("station IS NOT NULL").join(date_features, "date")


def build_station_fits(features: DataFrame, test_size: int = TEST_SIZE) -> Fits:
    """Build one fit per station, holding out its latest ``test_size`` dates."""
    rows, sizes = run_concurrently(
        features.sparkSession,
        lambda: mark_holdout(features, test_size),
        lambda: measure(features),
    )
    return Fits.of(rows, sizes=sizes)


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network totals directly from raw rows; station normalization is not needed."""
    return aggregate_network_totals(
        filter_passenger_rows(read_table(spark, data_dir, "transport"))
    )


def load_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_low_dates(materialize_panel(read_table(spark, data_dir, "transport")))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_table(read_inputs(spark, data_dir))


def load_fits(spark: SparkSession, data_dir: str, test_size: int = TEST_SIZE) -> Fits:
    return build_station_fits(load_features(spark, data_dir), test_size)
