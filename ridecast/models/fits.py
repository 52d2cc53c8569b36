"""Input data for many independent fits, split by whether a single task can hold each fit.

A fit covers one station, optionally for a specific fold, block or run setting. Most fits are small:
each is one Spark group, and thousands are trained in one job with one shuffle. A station that is
too large for one task is hash-partitioned into shards, whose partial sums combine to give the same
model. Size therefore affects only the partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import ALL_FEATURES, FARE, PASSAGES, ROW_ORDER, FeatureSet
from ridecast.operators.encoding import (
    join_lookup,
    get_encoded_features,
    fit_encoders,
    unpack_encoders,
)
from ridecast.operators.split import (
    assign_folds,
    assign_folds_by_sorting,
    cut_folds,
    leave_each_fold_out,
)
from ridecast.storage.workspace import materialize

_log = logging.getLogger(__name__)

SEED = 42

# Maximum number of feature values (rows times vector length) per group: 64 MB of doubles.
MAX_CELLS_PER_TASK = 2**23

# A task processes its groups sequentially, so exceeding these increases runtime but not memory use.
_ROWS_PER_TASK, _MAX_TASKS = 1_000_000, 100_000

ROW_HASH = f"xxhash64({', '.join(ROW_ORDER)})"

# Trained model tables by name. ``models`` has one row per fit, with its encoder and ``error``.
FittedTables = Mapping[str, DataFrame]


class SizeStats(NamedTuple):
    """The total row count and the stations with more than ``task_cells`` values, if any."""

    rows: int
    large_stations: DataFrame | None
    task_cells: int


def measure(
    df: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    task_cells: int = MAX_CELLS_PER_TASK,
) -> SizeStats:
    """Find the stations that may be too large for one task.

    Fare feature cardinalities are counted exactly, and a day feature's cardinality is at most the
    number of months or years. This bounds the station's feature vector length under any split.
    """
    day_cardinality = "greatest(12, year(max(last_date)) - year(min(first_date)) + 1)"
    fare_cardinalities = (f"count(DISTINCT {name})" for name in features.of_fare)
    vocab_size = " + ".join(
        [f"{len(features.of_day)} * {day_cardinality}", *fare_cardinalities]
    )
    stations = (
        df.groupBy("station", *FARE)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
        .groupBy("station")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr(
                f"sum(rows) > {task_cells} / ({len(features.numeric)} + {vocab_size}) AS is_large"
            ),
        )
    )
    ((n_rows, n_large),) = stations.selectExpr(
        "sum(rows)", "count_if(is_large)"
    ).collect()
    if not n_large:
        return SizeStats(n_rows or 0, None, task_cells)
    _log.warning("%d station(s) exceed one task and will be trained in parts", n_large)
    return SizeStats(
        n_rows, materialize(stations.where("is_large").select("station")), task_cells
    )


class OverlappingFits(NamedTuple):
    """A single copy of the ``rows`` shared by small fits that differ only in their last key column.

    ``cut`` takes a group sorted by ``ROW_ORDER`` and yields the training and holdout rows of
    fit 1, 2, ...
    """

    rows: DataFrame
    cut: Callable[[pa.Table], Iterator[tuple[pa.Table, pa.Table]]]


@dataclass(frozen=True)
class Fits:
    """Feature rows with ``is_holdout``, grouped by ``key`` into independent fits.

    ``settings`` are additional columns that are constant within a fit, such as the random ``seed``.
    Fits with fewer than ``min_train_rows`` are skipped. When ``small`` duplicates rows across fits,
    ``overlap`` lets them be shuffled once and replicated only within a task.
    """

    small: DataFrame
    large: DataFrame | None
    key: tuple[str, ...]
    features: FeatureSet
    sizes: SizeStats
    settings: tuple[str, ...] = ("seed",)
    min_train_rows: int = 1
    overlap: OverlappingFits | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("station",),
        features: FeatureSet = ALL_FEATURES,
        sizes: SizeStats | None = None,
    ) -> Fits:
        """Split rows into small and large fits, computing ``sizes`` if not provided."""
        sizes = sizes or measure(df, features)
        if "seed" not in df.columns:
            df = df.withColumn("seed", F.lit(SEED))
        if sizes.large_stations is None:
            return cls(df, None, tuple(key), features, sizes)
        small = df.join(sizes.large_stations, "station", "left_anti")
        large = df.join(sizes.large_stations, "station", "left_semi")
        return cls(small, large, tuple(key), features, sizes)

    @property
    def rows(self) -> DataFrame:
        return self.small if self.large is None else self.small.unionByName(self.large)

    def _change_rows(self, transform: Callable[[DataFrame], DataFrame]) -> Fits:
        large = None if self.large is None else transform(self.large)
        return replace(self, small=transform(self.small), large=large, overlap=None)

    def training(self) -> Fits:
        return self._change_rows(lambda df: df.where("NOT is_holdout"))

    def at_least(self, min_train_rows: int) -> Fits:
        """Keep only the fits with at least ``min_train_rows`` training rows."""
        return replace(self, min_train_rows=min_train_rows)

    def among(self, selection_df: DataFrame) -> Fits:
        """Keep the fits whose key is in ``selection_df``, adding its other columns as settings."""
        extra_settings = (name for name in selection_df.columns if name not in self.key)
        selected_fits = self._change_rows(
            lambda df: df.join(selection_df, list(self.key))
        )
        return replace(selected_fits, settings=(*self.settings, *extra_settings))

    def folds(self) -> Fits:
        """Expand each fit into one per held-out ``fold``, if every fold has a training row."""

        def expand_folds(
            assign_fn: Callable[..., DataFrame], df: DataFrame
        ) -> DataFrame:
            return leave_each_fold_out(assign_fn(df.where("NOT is_holdout"), self.key))

        small = expand_folds(assign_folds_by_sorting, self.small)
        large = None if self.large is None else expand_folds(assign_folds, self.large)
        key = (*self.key, "fold")
        overlap = OverlappingFits(self.training().small, cut_folds)
        return replace(
            self, small=small, large=large, key=key, min_train_rows=1, overlap=overlap
        )

    @property
    def _cores(self) -> int:
        return self.small.sparkSession.sparkContext.defaultParallelism

    @property
    def keeps_all_cores_busy(self) -> bool:
        """Whether there are enough rows to use every core when Spark sizes partitions by bytes."""
        return self.sizes.rows >= self._cores * _ROWS_PER_TASK

    def tasks(self, waves: int = 2) -> int:
        """Return the number of training tasks, with at least ``waves`` tasks per core."""
        return max(
            waves * self._cores, min(self.sizes.rows // _ROWS_PER_TASK, _MAX_TASKS)
        )

    def short_tasks(self, target_rows: int) -> int:
        """Return a task count aiming for about ``target_rows`` per task, using 2 to 24 waves."""
        return self.tasks(
            waves=min(max(self.sizes.rows // (self._cores * target_rows), 2), 24)
        )

    def encoded_large(self) -> EncodedFits | None:
        """Fit encoders for the large fits, if any, each with its settings and ``shards`` count.

        The rows are read many times, so they are repartitioned across all cores and materialized.
        """
        if self.large is None:
            return None
        df = materialize(self.large.repartition(self.tasks(), *self.key, *ROW_ORDER))
        group_cols = tuple(dict.fromkeys((*self.key, *self.settings)))
        task_cells = self.sizes.task_cells
        encoders = (
            fit_encoders(df, group_cols, self.features)
            .where(f"train_rows >= {self.min_train_rows}")
            .withColumn(
                "load", F.expr("(train_rows + holdout_rows) * length") / task_cells
            )
        )
        return EncodedFits(df, self.key, materialize(encoders)).sharded_for(copies=1)


@dataclass(frozen=True)
class EncodedFits:
    """Fits of any size, with a table of ``encoders`` fitted in Spark (one row per fit)."""

    rows: DataFrame
    key: tuple[str, ...]
    encoders: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("station",),
        features: FeatureSet = ALL_FEATURES,
    ) -> EncodedFits:
        return cls(df, tuple(key), materialize(fit_encoders(df, key, features)))

    @classmethod
    def to_score(
        cls, df: DataFrame, key: Sequence[str], models: DataFrame
    ) -> EncodedFits:
        """Prepare new feature rows for scoring with stored models by marking them as holdout."""
        valid_models = materialize(
            models.where("error IS NULL")
            .join(df.groupBy(*key).agg(F.count("*").alias("new_rows")), list(key))
            .withColumn("load", F.expr("new_rows * length") / MAX_CELLS_PER_TASK)
        )
        holdout_df = df.withColumn("is_holdout", F.lit(True))
        return cls(holdout_df, tuple(key), valid_models).sharded_for(copies=1)

    def sharded_for(self, copies: Column | int) -> EncodedFits:
        """Set each fit's ``shards`` so a task can hold the given number of copies of a shard."""
        n_shards = F.greatest(F.ceil(F.col("load") * copies), F.lit(1)).cast("int")
        return replace(self, encoders=self.encoders.withColumn("shards", n_shards))

    @property
    def features(self) -> FeatureSet:
        return get_encoded_features(self.encoders)

    def where(self, condition: str) -> EncodedFits:
        """Filter the rows, leaving the encoders unchanged."""
        return replace(self, rows=self.rows.where(condition))

    def beside_encoders(self) -> DataFrame:
        """Join each row to its unpacked encoder and rename the label to ``actual``."""
        df = self.rows.withColumnRenamed(PASSAGES, "actual")
        non_key_cols = set(df.columns) - set(self.key)
        return join_lookup(
            df, unpack_encoders(self.encoders).drop(*non_key_cols), self.key
        )

    def in_shards(self, n_partitions: int | None = None) -> EncodedFits:
        """Hash-partition each fit into its ``shards``, each a group with a copy of the encoder."""
        key = (*self.key, "shard")
        joined_df = self.rows.join(
            self.encoders.select(*self.key, "shards"), list(self.key)
        )
        sharded_df = joined_df.withColumn("shard", F.expr(hash_partition_sql("shards")))
        if n_partitions:
            sharded_df = sharded_df.repartition(n_partitions, *key)
        return EncodedFits(sharded_df, key, replicate_per_shard(self.encoders))


def hash_partition_sql(n_buckets: str) -> str:
    """Return SQL that hashes a fit's rows evenly and deterministically into ``n_buckets``."""
    return f"CAST(pmod({ROW_HASH}, {n_buckets}) AS INT)"


def replicate_per_shard(encoders: DataFrame) -> DataFrame:
    """Replicate each encoder for every ``shard`` of its fit."""
    return encoders.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
