"""Low-outlier detection: dates where a product's total is strictly below its lower IQR fence.

Quartiles are computed on daily totals. A series has one total per date, so the memory needed for
exact quartiles is bounded by the number of dates, regardless of the raw row count.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES, PRODUCTS
from ridecast.functions.aggregates import IQR_FACTOR, lower_fence, quartiles
from ridecast.operators.panel import sum_passages
from ridecast.storage.workspace import discard_materialized, materialize


def aggregate_network_totals(rows: DataFrame) -> DataFrame:
    """Sum raw or panel rows into ``passages`` by date and product. Absent products get no row."""
    return sum_passages(rows, ("date", "product_kind")).withColumnRenamed(
        PASSAGES, "passages"
    )


def pivot_products(totals: DataFrame, products: Sequence[str] = PRODUCTS) -> DataFrame:
    """Pivot totals to one row per date and one lowercase column per product."""
    pivoted = (
        totals.groupBy("date").pivot("product_kind", list(products)).sum("passages")
    )
    return pivoted.toDF("date", *(product.lower() for product in products))


def compute_product_fences(totals: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Compute the date count, quartiles, IQR and lower fence for each product."""
    return (
        totals.groupBy("product_kind")
        .agg(F.count("*").alias("dates"), quartiles("passages").alias("q"))
        .withColumn("lower_fence", lower_fence(F.col("q"), factor))
        .selectExpr(
            "product_kind",
            "dates",
            "q[0] AS q1",
            "q[1] AS q3",
            "q[1] - q[0] AS iqr",
            "lower_fence",
        )
    )


def flag_low_totals(
    totals: DataFrame,
    series: Sequence[str] = ("product_kind",),
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """Add the per-series ``lower_fence`` and an ``is_low`` flag for totals below it."""
    return (
        totals.withColumn("q", quartiles("passages").over(Window.partitionBy(*series)))
        .withColumn("lower_fence", lower_fence(F.col("q"), factor))
        .withColumn("is_low", F.expr("passages < lower_fence"))
        .drop("q")
    )


def flag_low_dates(totals: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Return ``passages``, ``low_products`` and ``is_low`` (any product is low) for each date."""
    low_products_sql = "array_sort(collect_list(IF(is_low, product_kind, NULL)))"
    return (
        flag_low_totals(totals, factor=factor)
        .groupBy("date")
        .agg(
            F.expr(f"array_join({low_products_sql}, ',') AS low_products"),
            F.sum("passages").alias("passages"),
            F.max("is_low").alias("is_low"),
        )
    )


def find_low_dates(totals: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    return flag_low_dates(totals, factor).where("is_low").drop("is_low")


def find_normal_dates(totals: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    return flag_low_dates(totals, factor).where("NOT is_low").select("date")


def drop_low_dates(panel: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Drop dates on which any product's network total is a low outlier, for all stations."""
    low_dates = materialize(
        find_low_dates(aggregate_network_totals(panel), factor).select("date")
    )
    return panel.join(low_dates, "date", "left_anti")


def compare_training_fences(
    totals: DataFrame, test_size: int, factor: float = IQR_FACTOR
) -> DataFrame:
    """Return totals below either the full-history fence or the training-only fence.

    The training-only fence excludes the latest ``test_size`` dates.
    """
    recent_dates = (
        totals.select("date").distinct().orderBy(F.desc("date")).limit(test_size)
    )
    train_quartiles = quartiles(F.when(~F.col("is_recent"), F.col("passages")))
    train_fence = lower_fence(
        train_quartiles.over(Window.partitionBy("product_kind")), factor
    )
    return (
        flag_low_totals(totals, factor=factor)
        .withColumn(
            "is_recent", F.col("date") >= recent_dates.agg(F.min("date")).scalar()
        )
        .withColumn(
            "low_training", F.coalesce(F.col("passages") < train_fence, F.lit(False))
        )
        .where("is_low OR low_training")
        .selectExpr(
            "date",
            "product_kind",
            "passages",
            "is_recent",
            "is_low AS low_usual",
            "low_training",
        )
    )


def find_low_dates_iteratively(
    totals: DataFrame, factor: float = IQR_FACTOR
) -> DataFrame:
    """Remove low dates and recompute fences until convergence; return those dates by ``round_no``.

    Each iteration materializes its state to truncate lineage, so the query plan does not grow.
    """
    state = totals.withColumn("round_no", F.lit(None).cast("int"))
    is_active = F.col("round_no").isNull()
    active_passages = F.when(is_active, F.col("passages"))
    fence = lower_fence(
        quartiles(active_passages).over(Window.partitionBy("product_kind")), factor
    )
    any_low = F.max("is_low").over(Window.partitionBy("date"))
    for round_no in itertools.count(1):
        previous_state = state
        state = materialize(
            state.withColumn("is_low", active_passages < fence)
            .withColumn("round_no", F.coalesce("round_no", F.when(any_low, round_no)))
            .drop("is_low")
        )
        discard_materialized(previous_state)
        if state.where(F.col("round_no") == round_no).isEmpty():
            break
    removed_totals = state.where(~is_active)
    return removed_totals.groupBy("date", "round_no").agg(
        F.sum("passages").alias("passages")
    )
