"""K-nearest-neighbour search by Euclidean distance between scaled feature vectors.

A squared distance is the sum of a day component and a fare component. The day component is a
lower bound for all rows of a date, so the search starts with the most similar training dates and
expands only while a closer row could still lie outside the search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import FARE, PASSAGES, ROW_ORDER
from ridecast.models.examples import ROW_FIELDS, Examples
from ridecast.models.fits import (
    MAX_CELLS_PER_TASK,
    EncodedFits,
    Fits,
    FittedTables,
    hash_partition_sql,
    replicate_per_shard,
)
from ridecast.models.tasks import apply_per_part, apply_per_small_fit
from ridecast.operators.encoding import fit_encoders
from ridecast.storage.workspace import materialize

N_NEIGHBOURS = 5
NEIGHBOUR_ORDER = tuple(f"neighbour_{name}" for name in ROW_ORDER)

_NEIGHBOURS_SCHEMA = ", ".join(
    [
        ROW_FIELDS,
        *(f"neighbour_{field}" for field in ROW_FIELDS.split(", ")),
        "neighbour_no int, rounded_square double, distance double, predicted double",
    ]
)

# Compare squared distances at six decimals so that floating-point noise does not break ties.
_DECIMALS = 6
_INITIAL_DATE_COUNT = 8
_ROW_BATCH_SIZE = 32


@dataclass(frozen=True)
class NearestNeighbours:
    """Predicts the unweighted mean label of the nearest training rows."""

    count: int = N_NEIGHBOURS

    @property
    def min_train_rows(self) -> int:
        return self.count

    def predict(self, fits: Fits) -> DataFrame:
        return _average_neighbour_labels(
            find_nearest_neighbours(fits, self.count), fits.key
        )

    def fit(self, fits: Fits) -> FittedTables:
        """Return the encoders as ``models`` and the training data to search as ``rows``."""
        train_df = fits.training().rows
        features = fits.features
        encoders_df = fit_encoders(train_df, fits.key, features).where(
            f"train_rows >= {self.count}"
        )
        columns = (
            *fits.key,
            *ROW_ORDER,
            PASSAGES,
            *features.numeric,
            *features.categorical,
        )
        return {
            "models": encoders_df.withColumn("error", F.lit(None).cast("string")),
            "rows": train_df.select(*dict.fromkeys(columns), "is_holdout"),
        }

    def score(
        self, fitted: FittedTables, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        queries = EncodedFits.to_score(df, key, fitted["models"])
        train_df = fitted["rows"]
        combined = replace(
            queries, rows=train_df.union(queries.rows.select(*train_df.columns))
        )
        return _average_neighbour_labels(
            _find_nearest_in_tiles(
                combined, self.count, self.count, MAX_CELLS_PER_TASK
            ),
            key,
        )


def _average_neighbour_labels(
    neighbours_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    predictions_df = neighbours_df.where("neighbour_no = 1 OR error IS NOT NULL")
    return predictions_df.select(
        *key, *ROW_ORDER, "actual", "predicted", "seconds", "error"
    )


def find_nearest_neighbours(
    fits: Fits, count: int = N_NEIGHBOURS, recall: float = 1.0
) -> DataFrame:
    """Return each holdout row's ``count`` nearest training rows, ranked by ``neighbour_no``.

    The first ``ceil(recall * count)`` neighbours of every row are exact regardless of fit size,
    with ties going to the earlier row. The rest are approximate: the nearest among the candidates
    the search visited. ``predicted`` is the mean label of a row's neighbours.
    """
    fits = fits.at_least(count)
    n_exact = math.ceil(recall * count)
    small_df = apply_per_small_fit(
        fits,
        partial(_search_neighbours, count=count, certain=n_exact),
        _NEIGHBOURS_SCHEMA,
    )
    if (large_fits := fits.encoded_large()) is None:
        return small_df
    large_df = _find_nearest_in_tiles(large_fits, count, n_exact, fits.sizes.task_cells)
    return small_df.union(large_df.select(*small_df.columns))


def _find_nearest_in_tiles(
    fits: EncodedFits, count: int, certain: int, task_cells: int
) -> DataFrame:
    row_window = Window.partitionBy(*fits.key, *ROW_ORDER)
    distance_window = row_window.orderBy("rounded_square", *NEIGHBOUR_ORDER)
    search = partial(_search_neighbours, count=count, certain=certain)
    return (
        apply_per_part(
            _build_tiles(fits, count, task_cells), search, _NEIGHBOURS_SCHEMA
        )
        .withColumn("neighbour_no", F.dense_rank().over(distance_window))
        .where(F.col("neighbour_no") <= count)
        # Deduplicate: a pair of rows appears once per subset of fare features they match on.
        .withColumn(
            "previous_no", F.lag("neighbour_no", default=0).over(distance_window)
        )
        .where("neighbour_no > previous_no")
        .withColumn("distance", F.max("distance").over(distance_window))
        .withColumn("predicted", F.avg("neighbour_actual").over(row_window))
    )


def _build_tiles(fits: EncodedFits, count: int, task_cells: int) -> EncodedFits:
    """Build bounded-size tiles so that every holdout row shares one with each of its neighbours.

    Consider the ``subset`` of fare features on which a neighbour matches its holdout row. No row
    with the same date and ``shared`` values is farther away, so the neighbour is among the first
    ``count`` of them. Only those training rows are candidates, and they are compared only with
    holdout rows in the same ``bucket``. The cost is thus linear in the row count, not quadratic.

    A bucket with too many holdout rows is split into ``shards``, with its training rows replicated
    to each.
    """
    key = list(fits.key)
    bucket_key = [*fits.key, "subset", "bucket"]
    rows_per_side = F.expr(f"ceil({task_cells} / 2 / length)")
    encoders_df = fits.encoders.drop("shards").withColumn("side_rows", rows_per_side)
    bucketed_df = (
        fits.rows.join(encoders_df.select(*key, "train_rows", "side_rows"), key)
        .selectExpr(
            "*",
            f"posexplode({_subsets_sql(fits.features.of_fare)}) AS (subset, shared)",
        )
        .withColumn(
            "bucket", F.expr("pmod(xxhash64(shared), ceil(train_rows / side_rows))")
        )
    )
    holdout_df = bucketed_df.where("is_holdout")
    candidate_window = Window.partitionBy(*key, "date", "subset", "shared").orderBy(
        *FARE
    )
    candidates_df = (
        bucketed_df.where("NOT is_holdout")
        .withColumn("place", F.row_number().over(candidate_window))
        .where(F.col("place") <= count)
        .drop("place")
    )

    shard_count = F.expr("CAST(ceil(count(*) / max(side_rows)) AS INT) AS shards")
    buckets_df = materialize(holdout_df.groupBy(*bucket_key).agg(shard_count))
    shard_ids = F.expr(
        f"IF(is_holdout, array({hash_partition_sql('shards')}), sequence(0, shards - 1))"
    )
    tile_key = (*bucket_key, "shard")
    tiles_df = holdout_df.union(candidates_df).join(buckets_df, bucket_key)
    tiles_df = tiles_df.withColumn("shard", F.explode(shard_ids))
    return EncodedFits(
        tiles_df, tile_key, replicate_per_shard(buckets_df.join(encoders_df, key))
    )


def _subsets_sql(columns: Sequence[str]) -> str:
    """Build SQL for an array holding the values of every subset of the columns."""
    subsets = (
        names
        for size in range(len(columns) + 1)
        for names in combinations(columns, size)
    )
    arrays = ", ".join(f"array({', '.join(names)})" for names in subsets)
    return f"array({arrays})"


def _search_neighbours(examples: Examples, count: int, certain: int) -> dict | None:
    holdout = examples.holdout
    training = examples.training
    if not len(holdout) or not len(training):
        return None
    count = min(count, len(training))
    indices, sq_dists = map(
        np.concatenate, zip(*_search_by_date(holdout, training, count, certain))
    )
    query_idx = np.arange(len(holdout)).repeat(count)
    train_columns = training.identity()
    return {
        **{name: column.take(query_idx) for name, column in holdout.identity().items()},
        **{
            f"neighbour_{name}": column.take(indices.ravel())
            for name, column in train_columns.items()
        },
        "neighbour_no": np.tile(np.arange(1, count + 1), len(holdout)),
        "rounded_square": sq_dists.round(_DECIMALS).ravel(),
        # Keep distances monotonic: in a tie, the earlier row may be slightly farther unrounded.
        "distance": np.sqrt(np.maximum.accumulate(sq_dists, axis=1)).ravel(),
        "predicted": training.label[indices].mean(axis=1)[query_idx],
    }


def _search_by_date(
    holdout: Examples, training: Examples, count: int, certain: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbour indices and squared distances for each batch of holdout rows."""
    (query_days, query_day_idx), (train_days, train_day_idx) = _days(holdout), _days(
        training
    )
    query_fares = holdout.one_hots(holdout.features.of_fare)
    train_fares = training.one_hots(training.features.of_fare)
    for day_idx, day_vector in enumerate(query_days):
        day_sq_dists = np.square(train_days - day_vector).sum(axis=1)
        lower_bounds = day_sq_dists[train_day_idx]
        day_fares = query_fares[query_day_idx == day_idx]
        for batch in np.split(
            day_fares, range(_ROW_BATCH_SIZE, len(day_fares), _ROW_BATCH_SIZE)
        ):
            for sq_radius in _iter_search_radii(day_sq_dists):
                candidates = np.flatnonzero(lower_bounds <= sq_radius)
                if len(candidates) < count:
                    continue
                fare_sq_dists = _hamming_distances(batch, train_fares[candidates])
                best, sq_dists = _select_k_smallest(
                    lower_bounds[candidates] + fare_sq_dists, count
                )
                if (sq_dists[:, :certain] < sq_radius - 2 * 10.0**-_DECIMALS).all():
                    break
            yield candidates[best], sq_dists


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between two sets of binary vectors."""
    return left.sum(axis=1, keepdims=True) + (1 - 2 * left) @ right.T


def _select_k_smallest(
    sq_dists: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and values of each row's ``count`` smallest entries; ties go to the first."""
    rounded = sq_dists.round(_DECIMALS)
    indices = np.empty((len(sq_dists), count), int)
    for rank in range(count):
        indices[:, rank] = rounded.argmin(axis=1)
        rounded[np.arange(len(sq_dists)), indices[:, rank]] = np.inf
    return indices, np.take_along_axis(sq_dists, indices, axis=1)


def _days(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the day feature vector of each distinct date, and each row's index into them."""
    dates = examples.table["date"].to_numpy()
    _, first_idx, day_idx = np.unique(dates, return_index=True, return_inverse=True)
    days = Examples(examples.table.take(first_idx), examples.fit)
    return np.hstack([days.scaled(), days.one_hots(days.features.of_day)]), day_idx


def _iter_search_radii(day_sq_dists: np.ndarray) -> Iterator[float]:
    """Yield squared radii that each cover four times as many dates, ending with infinity."""
    n_dates = _INITIAL_DATE_COUNT
    while n_dates < len(day_sq_dists):
        yield np.partition(day_sq_dists, n_dates)[n_dates]
        n_dates *= 4
    yield np.inf
