"""Random forest and gradient-boosted tree learners: training targets and ensemble predictions.

A fitted model consists of a ``FitProfile`` of the training rows and a list of rounds, each a set
of trees that were grown together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np

from ridecast.columns import FeatureSet
from ridecast.models.examples import Examples, make_rng
from ridecast.models.tree_growth import BinnedRows, FareDayGrid, Splits, Trees

# Maximum number of quantile bins per numeric feature, as in MLlib.
MAX_BINS = 32

# Approximate rows per batch when summing a forest's trees. Trees are grown two batches at a time.
_ROWS_PER_BATCH = 150_000

# Poisson(1) CDF scaled to 32 bits. A row's bootstrap weight is how many of these its hash exceeds.
_POISSON_THRESHOLDS = np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])


class Candidate(NamedTuple):
    """One hyperparameter combination. A forest without ``max_depth`` is fully grown."""

    trees: int
    max_depth: int | None = None
    learning_rate: float | None = None


def select_candidates(
    candidates: Sequence[Candidate], fit: Mapping[str, Any]
) -> Sequence[Candidate]:
    """Return the fit's selected ``candidate``, or all candidates if none has been selected."""
    return [candidates[fit["candidate"] - 1]] if fit.get("candidate") else candidates


def ordered_feature_mask(features: FeatureSet) -> list[bool]:
    """Flag the numeric features, in code order: fare levels, numeric bins, then day levels."""
    names = (*features.of_fare, *features.numeric, *features.of_day)
    return [name in features.numeric for name in names]


class FitProfile(NamedTuple):
    """Per-fit training statistics. Targets are rounded to ``quantum`` so that sums are exact."""

    thresholds: Sequence[Sequence[float]]
    fills: Sequence[float]
    mean: float
    lowest: float
    highest: float
    quantum: float

    @classmethod
    def of_days(
        cls,
        numeric: np.ndarray,
        row_counts: np.ndarray,
        label_stats: Sequence[float],
        max_bins: int,
    ) -> FitProfile:
        """Build a profile from per-date features and row counts, and the label sum, min and max."""
        thresholds, fill_values = [], []
        for values in numeric.T:
            is_present = ~np.isnan(values)
            min_value = values[is_present].min() if is_present.any() else 0.0
            shifted_sum = math.fsum(
                (values[is_present] - min_value) * row_counts[is_present]
            )
            fill_values.append(
                min_value + shifted_sum / max(row_counts[is_present].sum(), 1)
            )
            thresholds.append(
                _compute_bin_thresholds(
                    np.where(is_present, values, fill_values[-1]), max_bins
                )
            )
        label_sum, min_value, max_value = label_stats
        quantum = 2.0 ** (
            math.frexp(row_counts.sum() * max(max_value, -min_value, 1))[1] - 52
        )
        return cls(
            thresholds,
            fill_values,
            label_sum / row_counts.sum(),
            min_value,
            max_value,
            quantum,
        )

    @classmethod
    def of_rows(cls, training: Examples, max_bins: int) -> FitProfile:
        dates = training.table["date"].to_numpy()
        label = training.label
        _, first_indices, row_counts = np.unique(
            dates, return_index=True, return_counts=True
        )
        label_stats = label.sum(), label.min(), label.max()
        return cls.of_days(
            training.numbers()[first_indices], row_counts, label_stats, max_bins
        )

    def splits(
        self, features: FeatureSet, vocabulary: Mapping[str, Sequence]
    ) -> Splits:
        fare_sizes, day_sizes = (
            [len(vocabulary[x]) for x in names]
            for names in (features.of_fare, features.of_day)
        )
        return Splits.of(
            [*fare_sizes, *map(len, self.thresholds), *day_sizes],
            ordered_feature_mask(features),
        )

    def codes(self, examples: Examples) -> np.ndarray:
        numeric = examples.numbers()
        features = examples.features
        imputed = np.where(np.isnan(numeric), self.fills, numeric)
        bins = map(np.searchsorted, self.thresholds, imputed.T)
        parts = [
            examples.places(features.of_fare),
            *bins,
            examples.places(features.of_day),
        ]
        return np.ascontiguousarray(np.column_stack(parts), np.int32)

    def rounded(self, targets: np.ndarray) -> np.ndarray:
        return np.rint(targets / self.quantum) * self.quantum


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct_values = np.unique(values)
    midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) <= max_bins:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins)
    return np.unique(midpoints.take(midpoints.searchsorted(quantiles), mode="clip"))


@dataclass(frozen=True)
class Forest:
    """Random forest that averages unpruned trees and considers every feature at every split.

    A smaller forest is a prefix of a larger one, and a shallower tree is a truncation of a deeper
    one, so all candidates can be evaluated from a single forest.
    """

    bootstrap: bool = True
    max_bins: int = MAX_BINS
    min_leaf_rows = 1
    penalty = 0.0

    def round_sizes(self, candidates: Sequence[Candidate]) -> list[int]:
        return [max(candidate.trees for candidate in candidates)]

    def depth_for(self, candidates: Sequence[Candidate]) -> int | None:
        depths = [candidate.max_depth for candidate in candidates]
        return None if None in depths else max(depths)

    def weights(self, training: Examples, tree_indices: range) -> np.ndarray:
        """Return bootstrap weights per tree and row, from a hash of the seed, tree and row key."""
        if not self.bootstrap:
            return np.ones((len(tree_indices), len(training)))
        salts = make_rng(training.fit["seed"]).integers(
            2**64, size=tree_indices.stop, dtype=np.uint64
        )
        hashes = training.row_hash.view(np.uint64) * (salts[tree_indices, None] | 1)
        exceeded = np.less.outer(
            _POISSON_THRESHOLDS.astype(np.uint32), (hashes >> 32).astype(np.uint32)
        )
        return exceeded.sum(axis=0, dtype=np.uint8).astype(float)

    def targets(self, training: Examples, profile: FitProfile, *_) -> np.ndarray:
        return profile.rounded(training.label)

    def fit(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        *_,
    ) -> Iterator[Trees]:
        """Fit the forest and yield its complete trees one at a time."""
        for trees, _ in self._grow(training, profile, candidates, None):
            yield from trees.apart()

    def fit_and_predict(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        query_codes: np.ndarray,
    ) -> np.ndarray:
        """Return the same result as ``predict``, growing only the paths ``query_codes`` follow."""
        tree_batches = self._grow(training, profile, candidates, query_codes)
        batch_size = _trees_per_batch(len(training) + len(query_codes))
        leaf_batches = (
            (trees, leaves[start : start + batch_size])
            for trees, leaves in tree_batches
            for start in range(0, len(leaves), batch_size)
        )
        return _average_tree_predictions(
            leaf_batches, profile, len(query_codes), candidates
        )

    def _grow(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        query_codes: np.ndarray | None,
    ) -> Iterator[tuple[Trees, np.ndarray | None]]:
        splits = profile.splits(training.features, training.fit["vocabulary"])
        binned = BinnedRows(profile.codes(training), splits)
        label = self.targets(training, profile)
        (num_trees,), depth = self.round_sizes(candidates), self.depth_for(candidates)
        num_rows, goes_right = len(label), None
        if query_codes is not None:
            num_rows = num_rows + len(query_codes)
            goes_right = splits.goes_right(query_codes)
        batch_size = 2 * _trees_per_batch(num_rows)
        for start in range(0, num_trees, batch_size):
            weights = self.weights(
                training, range(start, min(start + batch_size, num_trees))
            )
            yield binned.grow_paths(label, weights, depth, profile.mean, goes_right)

    def predict(
        self,
        rounds: Iterator[Trees],
        profile: FitProfile,
        codes: np.ndarray,
        candidates: Sequence[Candidate],
    ) -> np.ndarray:
        """Return predictions with shape (rows, candidates)."""
        leaf_batches = ((trees, trees.descend(codes)) for trees in rounds)
        return _average_tree_predictions(leaf_batches, profile, len(codes), candidates)


def _trees_per_batch(num_rows: int) -> int:
    return max(_ROWS_PER_BATCH // num_rows, 1)


def _average_tree_predictions(
    leaf_batches: Iterator[tuple[Trees, np.ndarray]],
    profile: FitProfile,
    num_rows: int,
    candidates: Sequence[Candidate],
) -> np.ndarray:
    """Average consecutive (trees, leaf indices) batches into (rows, candidates) predictions."""
    sums = np.zeros((len(candidates), num_rows))
    tree_offset = 0
    for trees, leaves in leaf_batches:
        depths = {candidate.max_depth for candidate in candidates}
        values_by_depth = {depth: trees.values_at(depth)[leaves] for depth in depths}
        for total, candidate in zip(sums, candidates):
            total += values_by_depth[candidate.max_depth][
                : max(candidate.trees - tree_offset, 0)
            ].sum(axis=0)
        tree_offset += len(leaves)
    means = sums.T / [candidate.trees for candidate in candidates]
    return means.clip(profile.lowest, profile.highest)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting initialized with the mean label. ``penalty`` shrinks leaf values towards 0.

    Candidates with the same learning rate share their first trees. Rounds are stored
    consecutively, one learning rate after another.
    """

    depth: int
    min_leaf_rows: int = 1
    penalty: float = 0.0
    max_bins: int = MAX_BINS

    def round_sizes(self, candidates: Sequence[Candidate]) -> list[int]:
        return [1] * sum(_max_trees_by_learning_rate(candidates).values())

    def depth_for(self, _: Sequence[Candidate]) -> int:
        return self.depth

    def weights(self, training: Examples, _: range) -> np.ndarray:
        return np.ones((1, len(training)))

    def targets(
        self,
        training: Examples,
        profile: FitProfile,
        previous_rounds: Sequence[Trees],
        candidates: Sequence[Candidate],
    ) -> np.ndarray:
        """Return the residuals to fit in the round that follows ``previous_rounds``."""
        for rate, num_rounds in _max_trees_by_learning_rate(candidates).items():
            if len(previous_rounds) < num_rounds:
                stages = self.stages(
                    previous_rounds, profile, profile.codes(training), rate
                )
                return profile.rounded(
                    training.label - next(islice(stages, len(previous_rounds), None))
                )
            previous_rounds = previous_rounds[num_rounds:]
        raise IndexError("All rounds have been grown")

    def fit(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        *_,
    ) -> Iterator[Trees]:
        trees_by_rate = {rate: [] for rate in _max_trees_by_learning_rate(candidates)}
        for rates, build_trees, _ in self._boost(training, profile, candidates):
            for rate, tree in zip(rates, build_trees().apart()):
                trees_by_rate[rate].append(tree)
        return chain.from_iterable(trees_by_rate.values())

    def fit_and_predict(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        query_codes: np.ndarray,
    ) -> np.ndarray:
        """Return the same result as ``predict``, scoring ``query_codes`` during training."""
        predictions = np.full((len(query_codes), len(candidates)), profile.mean)
        rounds = self._boost(training, profile, candidates, query_codes)
        for round_no, (rates, _, round_predictions) in enumerate(rounds, start=1):
            for index, candidate in enumerate(candidates):
                if candidate.trees == round_no:
                    predictions[:, index] = round_predictions[
                        rates.index(candidate.learning_rate)
                    ]
        return predictions

    def _boost(
        self,
        training: Examples,
        profile: FitProfile,
        candidates: Sequence[Candidate],
        *query_codes: np.ndarray,
    ) -> Iterator[tuple[list[float], Callable[[], Trees], np.ndarray]]:
        """Yield each round's active rates, a builder for their trees and the query predictions."""
        label = training.label
        features = training.features
        max_trees = _max_trees_by_learning_rate(candidates)
        codes = np.vstack([profile.codes(training), *query_codes])
        num_train_rows = len(label)
        splits = profile.splits(features, training.fit["vocabulary"])
        grid = FareDayGrid(codes, splits, len(features.of_fare), num_train_rows)
        rates = sorted(max_trees, key=max_trees.get, reverse=True)
        predictions = np.full((len(rates), len(codes)), profile.mean)
        for round_no in range(max(max_trees.values())):
            rates = [rate for rate in rates if max_trees[rate] > round_no]
            residuals = profile.rounded(
                label - predictions[: len(rates), :num_train_rows]
            )
            build_trees, values = grid.grow(
                residuals, self.depth, self.min_leaf_rows, self.penalty
            )
            for rate_predictions, rate, value in zip(predictions, rates, values):
                rate_predictions += rate * value
            yield rates, build_trees, predictions[:, num_train_rows:]

    def stages(
        self,
        rounds: Iterator[Trees],
        profile: FitProfile,
        codes: np.ndarray,
        rate: float,
    ) -> Iterator[np.ndarray]:
        """Yield the staged predictions after 0, 1, 2, ... rounds."""
        yield (predictions := np.full(len(codes), profile.mean))
        for tree in rounds:
            yield (
                predictions := predictions + rate * tree.value[tree.descend(codes)[0]]
            )

    def predict(
        self,
        rounds: Iterator[Trees],
        profile: FitProfile,
        codes: np.ndarray,
        candidates: Sequence[Candidate],
    ) -> np.ndarray:
        """Return predictions with shape (rows, candidates)."""
        predictions = dict.fromkeys(
            (candidate.learning_rate, candidate.trees) for candidate in candidates
        )
        for rate, num_rounds in _max_trees_by_learning_rate(candidates).items():
            stages = enumerate(
                self.stages(islice(rounds, num_rounds), profile, codes, rate)
            )
            predictions.update(
                {(rate, n): stage for n, stage in stages if (rate, n) in predictions}
            )
        return np.column_stack(
            [
                predictions[candidate.learning_rate, candidate.trees]
                for candidate in candidates
            ]
        )


def _max_trees_by_learning_rate(candidates: Sequence[Candidate]) -> dict[float, int]:
    """Map each learning rate to the largest tree count among its candidates."""
    return dict(
        sorted((candidate.learning_rate, candidate.trees) for candidate in candidates)
    )
