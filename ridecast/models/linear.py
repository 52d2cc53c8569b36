"""Least squares with an intercept, solved from each fit's Gram matrix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES
from ridecast.models.fits import Fits
from ridecast.models.solving import FitMetadata, Solver, solve
from ridecast.models.tasks import value_or_raise
from ridecast.operators.encoding import (
    join_lookup,
    get_encoded_features,
    level_index_sql,
    scaled_value,
    unpack_encoders,
)
from ridecast.storage.outputs import write_table
from ridecast.storage.workspace import materialize

# Singular values below 1e-5 of the largest count as zero; eigenvalues are their squares.
EIGENVALUE_CUTOFF = 1e-10


def centre_gram_matrix(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and scatter matrix, given the Gram matrix of ``[1, columns]``."""
    count, sums = gram[0, 0], gram[0, 1:]
    return sums / count, gram[1:, 1:] - np.outer(sums, sums) / count


@dataclass(frozen=True)
class LeastSquares(Solver):
    """Minimum-norm least squares, since one-hot encodings that keep every level are collinear.

    The parameters hold an intercept followed by the coefficients for each entry of ``omissions``.
    Each entry lists feature indices to exclude, and all entries share one pass over the rows.
    """

    omissions: tuple[tuple[int, ...], ...] = ((),)

    def summarize(
        self,
        metadata: FitMetadata,
        parameters: np.ndarray,
        design: np.ndarray,
        label: np.ndarray,
    ) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(label)), design, label - metadata.label_mean]
        )
        return (augmented.T @ augmented).ravel()

    def advance(
        self, metadata: FitMetadata, parameters: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        means, scatter = centre_gram_matrix(summary.reshape(metadata.length + 2, -1))
        solutions = np.zeros((len(self.omissions), metadata.length + 1))
        for solution, omitted in zip(solutions, self.omissions):
            used = np.setdiff1d(np.flatnonzero(scatter.diagonal()[:-1]), omitted)
            inverse = np.linalg.pinv(
                scatter[np.ix_(used, used)], EIGENVALUE_CUTOFF, hermitian=True
            )
            solution[1 + used] = inverse @ scatter[used, -1]
            solution[0] = metadata.label_mean + means[-1] - means[:-1] @ solution[1:]
        return solutions.ravel(), True

    def apply(
        self, metadata: FitMetadata, parameters: np.ndarray, design: np.ndarray
    ) -> np.ndarray:
        return parameters[0] + design @ parameters[1 : metadata.length + 1]


def _solve_or_raise(fits: Fits, solver: LeastSquares) -> DataFrame:
    solved_df = solve(fits, solver).withColumn(
        "parameters", value_or_raise("parameters")
    )
    return solved_df.drop("seconds", "error")


@dataclass(frozen=True)
class LinearModels:
    """A table of fitted models, with the encoder and ``parameters`` for each key."""

    table: DataFrame
    key: tuple[str, ...] = ("station",)

    @classmethod
    def fit(cls, fits: Fits, path: str | None = None) -> LinearModels:
        """Fit all models and write them to ``path``, or materialize them if no path is given."""
        models_df = _solve_or_raise(fits, LeastSquares())
        return cls(
            write_table(models_df, path) if path else materialize(models_df), fits.key
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, key: Sequence[str] = ("station",)
    ) -> LinearModels:
        return cls(spark.read.parquet(path), tuple(key))

    def score(self, df: DataFrame, keep_unmodelled: bool = False) -> DataFrame:
        """Add the raw ``predicted`` column to feature rows and rename the label to ``actual``.

        Rows without a model are dropped, or get a null prediction if ``keep_unmodelled`` is set.
        """
        features = get_encoded_features(self.table)
        # Fold each numeric coefficient into its feature's scaling factor. Each categorical feature
        # gets its own coefficient array, with a leading 0 for unseen levels.
        weights, terms = {}, ["parameters[0]"]
        for index, name in enumerate(features.numeric, start=1):
            weights[f"factor_{name}"] = F.expr(
                f"coalesce(factor_{name} * parameters[{index}], 0D)"
            )
            terms.append(scaled_value(name))
        offset_sql = str(len(features.numeric) + 2)
        for name in features.categorical:
            coefficients_sql = f"slice(parameters, {offset_sql}, size(levels_{name}))"
            weights[f"weights_{name}"] = F.expr(
                f"concat(array(0D), {coefficients_sql})"
            )
            terms.append(f"get(weights_{name}, CAST({level_index_sql(name)} AS INT))")
            offset_sql += f" + size(levels_{name})"
        models_df = unpack_encoders(self.table).withColumns(weights)
        return (
            join_lookup(df, models_df, self.key, "left" if keep_unmodelled else "inner")
            .withColumn("predicted", F.expr(" + ".join(terms)))
            .withColumnRenamed(PASSAGES, "actual")
        )

    def coefficients(self) -> DataFrame:
        """Return one row per model and term (``intercept``, numeric feature, ``feature=level``)."""
        features = get_encoded_features(self.table)
        numeric_sql = ", ".join(
            f"'{name}'" for name in ("intercept", *features.numeric)
        )
        levels_sql = ", ".join(
            f"transform(vocabulary.{name}, level -> concat('{name}=', CAST(level AS STRING)))"
            for name in features.categorical
        )
        terms_sql = f"concat(array({numeric_sql}), {levels_sql})"
        return self.table.selectExpr(
            *self.key,
            f"inline(arrays_zip({terms_sql}, parameters)) AS (term, coefficient)",
        )


def ablate(fits: Fits, factors: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return each fit's holdout MSE with all features and without each factor's numeric ones."""
    numeric, key = fits.features.numeric, fits.key
    omissions = [
        tuple(numeric.index(name) for name in names) for names in factors.values()
    ]
    size_sql = f"CAST(size(parameters) / {len(factors) + 1} AS INT)"
    variants_df = (
        materialize(_solve_or_raise(fits, LeastSquares(((), *omissions))))
        .withColumn("variant", F.expr(f"explode(sequence(0, {len(factors)}))"))
        .withColumn(
            "parameters",
            F.expr(f"slice(parameters, variant * {size_sql} + 1, {size_sql})"),
        )
    )
    mse_exprs = (
        F.expr(f"avg(IF(variant = {n}, miss * miss, NULL)) AS {name}")
        for n, name in enumerate(("mse_full", *factors))
    )
    return (
        LinearModels(variants_df, key)
        .score(fits.rows.where("is_holdout"))
        .withColumn("miss", F.expr("actual - predicted"))
        .groupBy(*key)
        .agg(*mse_exprs)
        .unpivot([*key, "mse_full"], list(factors), "factor", "mse_without")
        .select(*key, "factor", "mse_full", "mse_without")
    )
