"""Jobs that detect and remove dates with abnormally low ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.columns import PASSAGES
from ridecast.operators import outliers
from ridecast.operators.panel import build_daily_panel
from ridecast.operators.split import TEST_SIZE
from ridecast.plans.loading import load_totals
from ridecast.sources.tables import read_table
from ridecast.storage.workspace import materialize


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower IQR fence of each product's daily network totals."""
    return outliers.compute_product_fences(load_totals(spark, data_dir))


def low_outlier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with abnormally low network ridership and the affected products."""
    return outliers.find_low_dates(load_totals(spark, data_dir))


def drop_outlier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily panel with low-outlier dates removed for all stations."""
    panel = materialize(build_daily_panel(read_table(spark, data_dir, "transport")))
    return outliers.drop_low_dates(panel)


def station_outlier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low outliers using per-station fences, to detect local closures and gate faults."""
    transport = read_table(spark, data_dir, "transport")
    totals = materialize(build_daily_panel(transport, fare=["product_kind"]))
    network_flags = outliers.flag_low_dates(outliers.aggregate_network_totals(totals))
    station_totals = totals.withColumnRenamed(PASSAGES, "passages")
    return (
        outliers.flag_low_totals(station_totals, series=("station", "product_kind"))
        .where("is_low")
        .join(network_flags.selectExpr("date", "is_low AS network_low"), "date", "left")
        .select(
            "station", "product_kind", "date", "passages", "lower_fence", "network_low"
        )
    )


def training_only_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare low outliers under fences computed with and without the holdout period."""
    return outliers.compare_training_fences(
        materialize(load_totals(spark, data_dir)), TEST_SIZE
    )


def outlier_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat low-outlier removal until convergence to find outliers masked by outages."""
    return outliers.find_low_dates_iteratively(load_totals(spark, data_dir))
