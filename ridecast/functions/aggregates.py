"""Aggregate expressions for counts, outlier thresholds, forecasts and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES

# Number of interquartile ranges below Q1 that sets the threshold for low outliers.
IQR_FACTOR = 1.5

METRICS = ("mae", "mse", "r2")


def sum_or_zero(counts: Column | str = PASSAGES) -> Column:
    """Sum the counts, returning 0 if all values are null."""
    return F.coalesce(F.sum(counts), F.lit(0))


def quartiles(values: Column | str) -> Column:
    """Return the exact, linearly interpolated first and third quartiles as an array."""
    return F.percentile(values, [0.25, 0.75])


def lower_fence(quartile_array: Column, factor: float = IQR_FACTOR) -> Column:
    q1, q3 = quartile_array[0], quartile_array[1]
    return q1 - factor * (q3 - q1)


def forecast_total(predicted: str = "predicted") -> Column:
    """Sum a group's raw predictions into a passenger count, or null if there are none.

    Negative predictions offset positive ones before the sum is clipped at 0. The sum is rounded to
    six decimals before half-even rounding so that summation order cannot affect ties.
    """
    total = F.sum(predicted)
    return F.bround(F.round(F.when(total < 0, 0.0).otherwise(total), 6)).try_cast(
        "bigint"
    )


def error_metrics(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """Return ``mae``, ``mse`` and ``r2`` expressions for a group's raw predictions.

    ``r2`` is null for a single row. With constant actuals it is 1 for an exact fit and 0 otherwise.
    """
    error = f"({actual} - {predicted})"
    mse = f"avg({error} * {error})"
    r2 = f"""
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min({actual}) = max({actual}) THEN IF({mse} < 1e-12, 1D, 0D)
             ELSE 1 - try_divide({mse}, var_pop({actual}))
        END"""
    return [
        F.expr(f"avg(abs{error}) AS mae"),
        F.expr(f"{mse} AS mse"),
        F.expr(f"{r2} AS r2"),
    ]
