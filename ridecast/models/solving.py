"""Training for models whose iterations need only sums over the training rows.

The algorithm is the same at any data size. A small fit runs all its iterations in a single task.
A large fit is sharded: each iteration summarises the shards in parallel, sums the summaries and
updates the parameters, with all large fits sharing one Spark job.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models.examples import ROW_FIELDS, Examples, Predictor
from ridecast.models.fits import EncodedFits, Fits, FittedTables
from ridecast.models.stepping import iterate_until_done
from ridecast.models.tasks import encoder_fields, apply_per_part, apply_per_small_fit

_SCORED_FIELDS = f"{ROW_FIELDS}, predicted double, train_rows bigint"


class FitMetadata(NamedTuple):
    """Fit-level metadata, computed before training and available to every shard."""

    length: int
    variance: float
    label_mean: float
    label_deviation: float
    seed: int


def get_fit_metadata(fit: Mapping[str, Any]) -> FitMetadata:
    """Extract metadata from an encoder. ``variance`` covers all elements of the training vectors.

    On the training set, each non-constant standardised feature has mean 0 and variance 1, and
    each one-hot encoded feature contributes a single 1 per row.
    """
    length = fit["length"]
    num_categorical = len(fit["vocabulary"])
    num_nonconstant = sum(stddev > 0 for stddev in fit["deviations"].values())
    variance = (num_nonconstant + num_categorical) / length - (
        num_categorical / length
    ) ** 2
    return FitMetadata(
        length, variance, fit["label_mean"], fit["label_deviation"], fit["seed"]
    )


class Solver(ABC):
    """Base class for models defined by a flat parameter vector and an iterative update.

    If a summary is not a plain sum over rows, the result depends on how rows are partitioned.
    Such models set ``lane_cells`` to hash-partition their rows into buckets of about that many
    values. The buckets are the same whether they run in a single task or as separate shards.
    """

    max_steps = 1
    must_converge = False
    lane_cells = None

    def design(self, metadata: FitMetadata, vectors: np.ndarray) -> np.ndarray:
        """Build the design matrix from feature vectors."""
        return vectors

    def start(self, metadata: FitMetadata) -> np.ndarray:
        """Return the initial parameters."""
        return np.zeros(1)

    @abstractmethod
    def summarize(
        self,
        metadata: FitMetadata,
        parameters: np.ndarray,
        design_matrix: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Summarise a batch of training rows as a flat array that can be summed across shards."""

    @abstractmethod
    def advance(
        self, metadata: FitMetadata, parameters: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Return the updated parameters and whether training is complete."""

    @abstractmethod
    def apply(
        self, metadata: FitMetadata, parameters: np.ndarray, design_matrix: np.ndarray
    ) -> np.ndarray:
        """Return a prediction for each row of the design matrix."""

    def step(
        self,
        metadata: FitMetadata,
        parameters: np.ndarray,
        summary: np.ndarray,
        iteration: int,
    ) -> tuple[np.ndarray, bool]:
        parameters, done = self.advance(metadata, parameters, summary)
        if self.must_converge and not done and iteration == self.max_steps:
            raise ArithmeticError(f"No convergence in {iteration} steps")
        return parameters, bool(done) or iteration == self.max_steps

    def fit(self, training: Examples) -> np.ndarray:
        """Run all iterations on in-memory rows and return the fitted parameters."""
        metadata = get_fit_metadata(training.fit)
        buckets = [(self.design(metadata, training.dense()), training.label)]
        if self.lane_cells:
            bucket_ids = training.row_hash % -(
                -len(training) * metadata.length // self.lane_cells
            )
            buckets = [
                [array[bucket_ids == bucket_id] for array in buckets[0]]
                for bucket_id in np.unique(bucket_ids)
            ]
        parameters = self.start(metadata)
        for iteration in count(1):
            summary = sum(
                self.summarize(metadata, parameters, *bucket) for bucket in buckets
            )
            parameters, done = self.step(metadata, parameters, summary, iteration)
            if done:
                return parameters

    def predict(self, examples: Examples, parameters: Sequence[float]) -> np.ndarray:
        metadata = get_fit_metadata(examples.fit)
        return self.apply(
            metadata, np.asarray(parameters), self.design(metadata, examples.dense())
        )


def _score_rows(
    solver: Solver, examples: Examples, parameters: Sequence[float]
) -> dict:
    predicted = solver.predict(examples, parameters)
    train_rows = [examples.fit["train_rows"]] * len(examples)
    return {**examples.identity(), "predicted": predicted, "train_rows": train_rows}


def _score_shards(solver: Solver, fits: EncodedFits) -> DataFrame:
    def score_shard(shard: Examples) -> dict:
        return _score_rows(solver, shard, shard.fit["parameters"])

    return apply_per_part(
        fits.where("is_holdout").in_shards(), score_shard, _SCORED_FIELDS
    ).drop("shard")


@dataclass(frozen=True)
class SolverModel:
    """A model that delegates training and scoring to a ``Solver``."""

    solver: Solver
    min_train_rows = 1

    def predict(self, fits: Fits) -> DataFrame:
        solver = self.solver

        def fit_and_score(examples: Examples) -> dict:
            return _score_rows(solver, examples.holdout, solver.fit(examples.training))

        scored_df = apply_per_small_fit(
            fits, fit_and_score, _SCORED_FIELDS, slow=solver.max_steps > 1
        )
        if (large_fits := fits.encoded_large()) is None:
            return scored_df
        trained_fits = replace(
            large_fits, encoders=_solve_in_shards(large_fits, solver, fits.tasks())
        )
        return scored_df.unionByName(_score_shards(solver, trained_fits))

    def fit(self, fits: Fits) -> FittedTables:
        return {"models": solve(fits, self.solver)}

    def score(
        self, fitted: FittedTables, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return _score_shards(
            self.solver, EncodedFits.to_score(df, key, fitted["models"])
        )

    def predictor(self) -> Predictor:
        solver = self.solver
        return lambda examples: solver.predict(examples, examples.fit["parameters"])


def solve(fits: Fits, solver: Solver) -> DataFrame:
    """Train each fit and return its encoder, ``parameters``, ``seconds`` and any ``error``."""
    fits, encoder_ddl = fits.training(), encoder_fields(fits)

    def train(training: Examples) -> dict:
        return {
            **{name: [training.fit[name]] for name in encoder_ddl},
            "parameters": [solver.fit(training)],
        }

    output_fields = f"{', '.join(encoder_ddl.values())}, parameters array<double>"
    models_df = apply_per_small_fit(
        fits, train, output_fields, slow=solver.max_steps > 1
    )
    if (large_fits := fits.encoded_large()) is None:
        return models_df
    return models_df.union(
        _solve_in_shards(large_fits, solver, fits.tasks()).select(*models_df.columns)
    )


def _solve_in_shards(fits: EncodedFits, solver: Solver, num_tasks: int) -> DataFrame:
    """Train across shards and return encoders with ``parameters``, ``seconds`` and ``error``."""

    def get_parameters(fit: Mapping[str, Any]) -> np.ndarray:
        return (
            np.array(fit["parameters"])
            if fit["steps"]
            else solver.start(get_fit_metadata(fit))
        )

    def summarize(shard: Examples) -> np.ndarray:
        metadata = get_fit_metadata(shard.fit)
        design_matrix = solver.design(metadata, shard.dense())
        return solver.summarize(
            metadata, get_parameters(shard.fit), design_matrix, shard.label
        )

    def update_state(fit: Mapping[str, Any], summary: np.ndarray) -> dict:
        steps = fit["steps"] + 1
        parameters, done = solver.step(
            get_fit_metadata(fit), get_parameters(fit), summary, steps
        )
        return {"parameters": parameters, "steps": steps, "done": done}

    initial_state_df = fits.encoders.selectExpr(
        "*", "0 AS steps", "array(0D) AS parameters"
    )
    if solver.lane_cells:
        num_buckets = F.expr(
            f"CAST(ceil(train_rows * length / {solver.lane_cells}) AS INT)"
        )
        initial_state_df = initial_state_df.withColumn("shards", num_buckets)
    return iterate_until_done(
        replace(fits, encoders=initial_state_df), summarize, update_state, num_tasks
    )
