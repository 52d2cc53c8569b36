"""Per-station train/holdout splits and cross-validation folds.

Ranking runs on one aggregated row per station and date, so window partition size is bounded by
the number of dates, regardless of a station's row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import FARE, ROW_ORDER
from ridecast.storage.workspace import materialize

TEST_SIZE = 90
FOLDS = 3


def build_station_history(rows: DataFrame) -> DataFrame:
    """Count ``rows`` per station and date, and rank the dates by ``recency`` (1 is the latest)."""
    recency_window = Window.partitionBy("station").orderBy(F.desc("date"))
    return (
        rows.groupBy("station", "date")
        .agg(F.count("*").alias("rows"))
        .withColumn("recency", F.row_number().over(recency_window))
    )


def compute_holdout_bounds(
    history: DataFrame,
    test_size: Column | int = TEST_SIZE,
    key: Sequence[str] = ("station",),
) -> DataFrame:
    """Compute the holdout start and split sizes when holding out the latest ``test_size`` dates."""
    return (
        history.withColumn("held", F.col("recency") <= test_size)
        .groupBy(*key)
        .agg(
            F.expr("min(IF(held, date, NULL)) AS holdout_start"),
            F.expr("sum(IF(held, 0, rows)) AS train_rows"),
            F.expr("sum(IF(held, rows, 0)) AS holdout_rows"),
        )
    )


def apply_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join each row to every split in ``bounds`` for its station and add ``is_holdout``."""
    return rows.join(bounds, "station").withColumn(
        "is_holdout", F.expr("date >= holdout_start")
    )


def mark_holdout(rows: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Add ``is_holdout``, true for rows on a station's latest ``test_size`` observed dates."""
    if test_size < 1:
        raise ValueError("test_size must be at least 1")
    bounds = compute_holdout_bounds(build_station_history(rows), test_size).select(
        "station", "holdout_start"
    )
    return apply_bounds(rows, materialize(bounds)).drop("holdout_start")


def compute_rolling_bounds(history: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Compute the date range of each rolling holdout ``block`` (1 is the latest).

    A station's oldest block is excluded because it has no earlier dates to train on.
    """
    blocks = (
        history.groupBy(
            "station", F.expr(f"CAST(ceil(recency / {test_size}) AS INT) AS block")
        )
        .agg(F.min("date").alias("holdout_start"), F.max("date").alias("holdout_end"))
        .withColumn("oldest", F.max("block").over(Window.partitionBy("station")))
    )
    return blocks.where("block < oldest").drop("oldest")


def cut_blocks(
    rows: pa.Table, most: int | None = None, test_size: int = TEST_SIZE
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield up to ``most`` rolling (train, holdout) splits for one station, latest first.

    Arrow equivalent of ``compute_rolling_bounds``. ``rows`` must be sorted by ``ROW_ORDER``.
    """
    _, date_offsets = np.unique(rows["date"].to_numpy(), return_index=True)
    bounds = np.append(date_offsets, len(rows))[:0:-test_size]
    for end, start in islice(pairwise(bounds), most):
        yield rows[:start], rows[start:end]


def assign_folds(
    training: DataFrame, key: Sequence[str] = ("station",), folds: int = FOLDS
) -> DataFrame:
    """Assign a contiguous ``fold`` in date and fare order; earlier folds take the remainder.

    Equivalent to ``ntile`` without sorting or shuffling the full dataset. Per-date counts locate
    the boundary dates, only rows on those dates are ranked, and every row is then compared with
    the last row of each fold. Also adds ``all_rows``, the group's row count.
    """
    key = list(key)
    sort_key = f"struct({', '.join(ROW_ORDER)})"
    rank_in_day = F.row_number().over(Window.partitionBy(*key, "fold").orderBy(*FARE))
    end_cols = {fold: f"end_of_fold_{fold}" for fold in range(1, folds)}
    boundary_rows = (
        training.join(
            materialize(_find_fold_boundaries(training, key, folds)), [*key, "date"]
        )
        .withColumn("place", rank_in_day)
        .where("place = last_place")
        .groupBy(*key, "all_rows")
        .agg(
            *(
                F.expr(f"max(IF(fold = {n}, {sort_key}, NULL)) AS {c}")
                for n, c in end_cols.items()
            )
        )
    )
    fold_index_sql = " + ".join(
        f"CAST({sort_key} > {c} AS INT)" for c in end_cols.values()
    )
    joined = training.join(materialize(boundary_rows), key)
    return joined.withColumn("fold", F.expr(f"1 + {fold_index_sql}")).drop(
        *end_cols.values()
    )


def _find_fold_boundaries(
    training: DataFrame, key: Sequence[str], folds: int
) -> DataFrame:
    """Find the end date of every fold except the last.

    ``last_place`` is the 1-based position of the fold's final row within that date.
    """
    window = Window.partitionBy(*key)
    fold_end_sql = (
        f"fold * (all_rows DIV {folds}) + least(fold, mod(all_rows, {folds}))"
    )
    return (
        training.groupBy(*key, "date")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "rows_before", F.sum("rows").over(window.orderBy("date")) - F.col("rows")
        )
        .withColumn("all_rows", F.sum("rows").over(window))
        .withColumn("fold", F.expr(f"explode(sequence(1, {folds - 1}))"))
        .withColumn("last_place", F.expr(f"{fold_end_sql} - rows_before"))
        .where("last_place BETWEEN 1 AND rows")
    )


def assign_folds_by_sorting(
    training: DataFrame, key: Sequence[str] = ("station",), folds: int = FOLDS
) -> DataFrame:
    """Assign the same folds as ``assign_folds`` with ``ntile``. Each group must fit in one task."""
    window_sql = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(ROW_ORDER)}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return training.selectExpr(
        "*",
        f"count(*) OVER ({window_sql} {unbounded_frame}) AS all_rows",
        f"ntile({folds}) OVER ({window_sql}) AS fold",
    )


def leave_each_fold_out(rows_with_folds: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Replicate the output of ``assign_folds`` once per ``fold``, marking that fold as the holdout.

    Groups with fewer rows than folds are dropped.
    """
    return (
        rows_with_folds.where(f"all_rows >= {folds}")
        .withColumnRenamed("fold", "own_fold")
        .selectExpr("*", f"explode(sequence(1, {folds})) AS fold")
        .withColumn("is_holdout", F.expr("fold = own_fold"))
        .drop("own_fold", "all_rows")
    )


def cut_folds(
    training: pa.Table, folds: int = FOLDS
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield a (train, holdout) split for each fold of one group.

    Arrow equivalent of ``leave_each_fold_out``. ``training`` must be sorted by ``ROW_ORDER``.
    """
    if len(training) >= folds:
        for fold_indices in np.array_split(np.arange(len(training)), folds):
            start, end = fold_indices[0], fold_indices[-1] + 1
            yield pa.concat_tables([training[:start], training[end:]]), training[
                start:end
            ]
