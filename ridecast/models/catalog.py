"""Registry of the models that a run can select by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from ridecast.models.fits import Fits, FittedTables
from ridecast.models.kernel_svr import KernelSvr
from ridecast.models.linear import LeastSquares
from ridecast.models.neighbours import NearestNeighbours
from ridecast.models.neural import Perceptron
from ridecast.models.solving import SolverModel
from ridecast.models.tree_learners import Boosting, Candidate, Forest
from ridecast.models.trees import TreeModel


class Model(Protocol):
    @property
    def min_train_rows(self) -> int:
        """The minimum number of training rows required per fit."""

    def predict(self, fits: Fits) -> DataFrame:
        """Train every fit and return predictions for its holdout rows.

        The columns are the key, date and fare, ``actual``, ``predicted``, the fit's duration in
        ``seconds`` and its ``error``, if it failed.
        """

    def fit(self, fits: Fits) -> FittedTables:
        """Train every fit and return the state needed for scoring as tables that can be saved."""

    def score(
        self, fitted: FittedTables, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Score the feature rows whose key has a model. Returns the same columns as ``predict``."""


# Hyperparameter grids, listed in tie-breaking order.
FOREST_GRID = tuple(
    Candidate(n_trees, max_depth=depth) for depth in (None, 10) for n_trees in (50, 100)
)
BOOSTING_GRID = tuple(
    Candidate(n_trees, learning_rate=rate)
    for rate in (0.01, 0.1)
    for n_trees in (100, 200)
)

LINEAR = SolverModel(LeastSquares())
GRADIENT_BOOSTING = TreeModel(Boosting(depth=3), (Candidate(100, learning_rate=0.1),))

TUNED_MODELS: Mapping[str, TreeModel] = {
    "random_forest": TreeModel(Forest(), FOREST_GRID),
    "boosted_deep": TreeModel(Boosting(depth=6, penalty=1.0), BOOSTING_GRID),
    "boosted_leaf_limited": TreeModel(
        Boosting(depth=5, min_leaf_rows=20), BOOSTING_GRID
    ),
}

MODELS: Mapping[str, Model] = {
    "linear": LINEAR,
    "decision_tree": TreeModel(Forest(bootstrap=False, max_bins=256), (Candidate(1),)),
    "gradient_boosting": GRADIENT_BOOSTING,
    **TUNED_MODELS,
    "kernel_svr": SolverModel(KernelSvr()),
    "knn": NearestNeighbours(),
    "mlp": SolverModel(Perceptron()),
}

DEFAULT_MODELS = ("linear", "decision_tree", "gradient_boosting", *TUNED_MODELS)
