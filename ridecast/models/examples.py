"""One group's feature rows inside a task, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridecast.columns import FARE, PASSAGES, ROW_ORDER, FeatureSet

ROW_FIELDS = f"date date, {', '.join(f'{name} string' for name in FARE)}, actual bigint"


class Examples:
    """Training rows first, and each side in row order.

    ``fit`` is the encoder of the rows' fit together with its settings. Values are encoded here
    rather than before the shuffle, which keeps the shuffled rows narrow.
    """

    def __init__(self, table: pa.Table, fit: Mapping[str, Any]):
        self.table, self.fit = table, fit
        self.features = FeatureSet(tuple(fit["means"]), tuple(fit["vocabulary"]))

    def __len__(self) -> int:
        return len(self.table)

    @property
    def is_training(self) -> np.ndarray:
        return ~self.table["is_holdout"].to_numpy()

    @property
    def training(self) -> Examples:
        return Examples(self.table.slice(0, self.is_training.sum()), self.fit)

    @property
    def holdout(self) -> Examples:
        return Examples(self.table.slice(self.is_training.sum()), self.fit)

    @property
    def label(self) -> np.ndarray:
        return self.table[PASSAGES].to_numpy().astype(float)

    @property
    def row_hash(self) -> np.ndarray:
        """A hash of each row's date and fare, which no layout changes."""
        return self.table["row_hash"].to_numpy()

    def identity(self) -> dict[str, pa.ChunkedArray]:
        """The columns of ``ROW_FIELDS``."""
        return {
            **{name: self.table[name] for name in ROW_ORDER},
            "actual": self.table[PASSAGES],
        }

    def numbers(self) -> np.ndarray:
        """The raw numeric features, with NaN for a null."""
        columns = [self.table[name].to_numpy() for name in self.features.numeric]
        return np.column_stack(columns).astype(float, copy=False)

    def scaled(self) -> np.ndarray:
        """The numeric features as z-scores; 0 for a null or a feature that training never saw."""
        means = np.array(list(self.fit["means"].values()), float)
        deviations = [deviation or 1.0 for deviation in self.fit["deviations"].values()]
        scores = (self.numbers() - means) / deviations
        return np.where(np.isnan(scores), 0.0, scores)

    def places(self, names: Sequence[str]) -> np.ndarray:
        """The rank of each row's level in each feature's vocabulary; -1 for an unseen level."""
        places = np.empty((len(self), len(names)), int)
        for number, name in enumerate(names):
            levels = pa.array(self.fit["vocabulary"][name], self.table[name].type)
            places[:, number] = pc.index_in(self.table[name], levels).fill_null(-1)
        return places

    def one_hots(self, names: Sequence[str]) -> np.ndarray:
        sizes = [len(self.fit["vocabulary"][name]) for name in names]
        ranks = np.array([rank for size in sizes for rank in range(size)])
        return (self.places(names).repeat(sizes, axis=1) == ranks).astype(float)

    def dense(self) -> np.ndarray:
        """The scaled vectors: z-scores followed by one-hots."""
        return np.hstack([self.scaled(), self.one_hots(self.features.categorical)])


# Predicts rows with the stored model that is their ``fit``.
Predictor = Callable[[Examples], np.ndarray]


def fit_encoder(training: pa.Table, features: FeatureSet) -> dict[str, Any]:
    """The encoder of a fit whose training rows are all at hand; see ``learn_encoders``."""
    means, deviations = {}, {}
    for name in (*features.numeric, PASSAGES):
        known = training[name].drop_null().to_numpy().astype(float)
        # Measured from its lowest value, a constant has exactly that mean and no deviation.
        means[name] = known.min() + (known - known.min()).mean() if len(known) else None
        deviations[name] = np.sqrt(
            np.square(known - (means[name] or 0)).sum() / len(training)
        )
    vocabulary = {
        x: sorted(training[x].unique().to_pylist()) for x in features.categorical
    }
    return {
        "train_rows": len(training),
        "label_mean": means.pop(PASSAGES),
        "label_deviation": deviations.pop(PASSAGES),
        "means": means,
        "deviations": deviations,
        "vocabulary": vocabulary,
        "length": len(means) + sum(map(len, vocabulary.values())),
    }


def make_rng(seed: int, *stream: int) -> np.random.Generator:
    """Random numbers that depend on nothing but a run's seed, which may be negative."""
    return np.random.default_rng([seed & 0xFFFFFFFF, *stream])


def to_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a two-dimensional array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    rows, length = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * length, matrix.ravel()
    )
