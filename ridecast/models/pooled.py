"""Pooled models trained across all stations, which can also forecast stations with no history."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import ALL_FEATURES, PASSAGES, ROW_ORDER, FeatureSet
from ridecast.models.examples import Examples, from_matrix, to_matrix
from ridecast.models.fits import SEED, EncodedFits
from ridecast.models.linear import EIGENVALUE_CUTOFF, LinearModels, centre_gram_matrix
from ridecast.models.tasks import sum_arrays
from ridecast.models.trees import TreeModel
from ridecast.operators.encoding import dense_vector
from ridecast.session import run_concurrently
from ridecast.storage.workspace import materialize

# Stations whose mean labels are within about 10% of each other fall into the same size class.
_SIZE_CLASS = "round(10 * asinh(mean_label))"
_MAX_CELLS_PER_TASK = 15_000

_SUMS_SCHEMA = pa.schema({"station": pa.string(), "sums": pa.list_(pa.float64())})


def _build_pooled_fit(df: DataFrame, features: FeatureSet) -> EncodedFits:
    """Encode all rows as one fit, excluding ``station`` so vectors don't grow with the network."""
    categorical = tuple(name for name in features.categorical if name != "station")
    return EncodedFits.learn(df, (), replace(features, categorical=categorical))


def _select_predictions(df: DataFrame, prediction_sql: str) -> DataFrame:
    return df.selectExpr(
        "station", *ROW_ORDER, "actual", f"{prediction_sql} AS predicted"
    )


def predict_pooled_linear(
    df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Score every holdout row using one least-squares model with station fixed effects.

    The fixed effects are partialled out rather than solved for (Frisch-Waugh-Lovell), so the size
    of the system depends only on the shared features, not on the station count. Each station's
    effect is then its mean residual. The result is the exact minimum-norm solution.
    """
    pool = _build_pooled_fit(df, features)
    if (encoder := pool.encoders.first()) is None:
        return _select_predictions(pool.beside_encoders(), "0D")

    sums_df = materialize(
        _compute_training_sums(
            df.where("NOT is_holdout"), encoder.asDict(recursive=True)
        )
    )
    station_sums_df = sums_df.where("station IS NOT NULL")
    total_gram, between_gram, means_gram = run_concurrently(
        df.sparkSession,
        partial(_collect_square_matrix, sums_df.where("station IS NULL")),
        partial(_sum_products, station_sums_df, "1 / sums[0]"),
        partial(_sum_products, station_sums_df, "1 / pow(sums[0], 2)"),
    )
    means, means_scatter = centre_gram_matrix(means_gram)
    slopes = _solve_min_norm_slopes(
        centre_gram_matrix(total_gram)[1],
        (total_gram - between_gram)[1:, 1:],
        means_scatter,
    )

    terms = F.zip_with(
        "sums", F.lit(np.r_[0.0, -slopes, 1.0]), lambda x, weight: x * weight
    )
    mean_residual = F.aggregate(terms, F.lit(0.0), operator.add) / F.expr("sums[0]")
    model = LinearModels(
        pool.encoders.withColumn("parameters", F.lit(np.r_[0.0, slopes])), ()
    )
    holdout_df = (
        model.score(df.where("is_holdout"))
        .join(
            station_sums_df.select("station", mean_residual.alias("level")),
            "station",
            "left",
        )
        .fillna(float(means[-1] - means[:-1] @ slopes), ["level"])
    )
    return _select_predictions(holdout_df, "label_mean + level + predicted")


def _compute_training_sums(train_df: DataFrame, encoder: dict) -> DataFrame:
    """Compute each station's ``sums`` of ``[1, vector, centred label]`` over its training rows.

    The row with a null station holds the Gram matrix of those columns across all stations. Both
    are computed in one pass, which shuffles only partial sums.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            examples = Examples(pa.table(batch), encoder)
            label = examples.label - encoder["label_mean"]
            augmented = np.column_stack([np.ones(len(batch)), examples.dense(), label])
            sums = pd.DataFrame(augmented).groupby(batch["station"].to_pandas()).sum()
            yield pa.record_batch(
                [pa.array(sums.index), from_matrix(sums.to_numpy())], _SUMS_SCHEMA
            )
            yield pa.record_batch(
                [[None], [(augmented.T @ augmented).ravel()]], _SUMS_SCHEMA
            )

    input_df = train_df.select(
        "station", PASSAGES, *encoder["means"], *encoder["vocabulary"]
    )
    partial_sums_df = input_df.mapInArrow(
        summarize, "station string, sums array<double>"
    )
    return sum_arrays(partial_sums_df, ["station"], "sums")


def _sum_products(stations: DataFrame, weight: str) -> np.ndarray:
    """Compute the weighted Gram matrix of the per-station ``sums``."""

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = to_matrix(batch["sums"])
            gram = (sums.T * batch["weight"].to_numpy()) @ sums
            yield pa.record_batch({"sums": [gram.ravel()]})

    weighted_df = stations.selectExpr("sums", f"{weight} AS weight")
    return _collect_square_matrix(
        sum_arrays(
            weighted_df.mapInArrow(compute_gram, "sums array<double>"), (), "sums"
        )
    )


def _collect_square_matrix(frame: DataFrame) -> np.ndarray:
    """Collect a one-row table's ``sums`` as a square matrix about as wide as a feature vector."""
    ((values,),) = frame.select("sums").collect()
    return np.reshape(values, (math.isqrt(len(values)), -1))


def _solve_min_norm_slopes(
    total: np.ndarray, within: np.ndarray, between: np.ndarray
) -> np.ndarray:
    """Return the within-station least-squares slopes that minimise the norm, fixed effects included.

    The arguments are scatter matrices of ``[features, label]``: over all rows, within stations,
    and between station means.
    """
    eigvals, eigvecs = np.linalg.eigh(within[:-1, :-1])
    nonzero = eigvals > EIGENVALUE_CUTOFF * max(np.linalg.norm(total[:-1, :-1], 2), 1)
    slopes = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ within[:-1, -1] / eigvals[nonzero]
    )
    null_basis = eigvecs[:, ~nonzero]
    between_xx = between[:-1, :-1]
    hessian = np.eye(null_basis.shape[1]) + null_basis.T @ between_xx @ null_basis
    return slopes + null_basis @ np.linalg.solve(
        hessian, null_basis.T @ (between[:-1, -1] - between_xx @ slopes)
    )


def predict_pooled_boosting(
    df: DataFrame,
    model: TreeModel,
    features: FeatureSet = ALL_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Score every holdout row using one MLlib gradient-boosted model trained on all stations.

    Each station is encoded as the size class of its mean training label; unseen stations use the
    global mean. Rows with identical features are aggregated into one weighted row, which leaves a
    squared-error fit unchanged and keeps the hundreds of training passes from growing with the
    station count.
    """
    pool = _build_pooled_fit(df, features)
    if (encoder := pool.encoders.first()) is None:
        return _select_predictions(pool.beside_encoders(), "0D")

    def with_vectors(input_df: DataFrame) -> DataFrame:
        vector = F.array_append(
            dense_vector(pool.features, scaled=False), F.col("size_class")
        )
        return (
            replace(pool, rows=input_df).beside_encoders().withColumn("vector", vector)
        )

    means_df = (
        df.where("NOT is_holdout")
        .groupBy("station")
        .agg(F.avg(PASSAGES).alias("mean_label"))
    )
    binned_df = (
        df.join(materialize(means_df), "station", "left")
        .fillna(encoder.label_mean, ["mean_label"])
        .withColumn("size_class", F.expr(_SIZE_CLASS))
    )
    aggregated_df = (
        binned_df.where("NOT is_holdout")
        .groupBy("size_class", *pool.features.numeric, *pool.features.categorical)
        .agg(F.avg(PASSAGES).alias(PASSAGES), F.count("*").alias("rows"))
    )
    weighted_df = materialize(
        with_vectors(aggregated_df).select("vector", "actual", "rows")
    )
    # MLlib samples rows to choose splits, so a reproducible fit needs fixed partitioning and order.
    n_partitions = math.ceil(weighted_df.count() / _MAX_CELLS_PER_TASK)
    train_df = weighted_df.repartition(n_partitions, "vector").sortWithinPartitions(
        "actual", "rows", "vector"
    )

    (candidate,), vector = model.candidates, array_to_vector("vector")
    estimator = GBTRegressor(
        labelCol="actual",
        weightCol="rows",
        maxIter=candidate.trees,
        # MLlib fits each tree to twice the residual, so halve the step to match the learning rate.
        stepSize=candidate.learning_rate / 2,
        maxDepth=model.learner.depth,
        maxBins=model.learner.max_bins,
        minInstancesPerNode=model.learner.min_leaf_rows,
        seed=seed,
    )
    gbt_model = estimator.fit(train_df.withColumn("features", vector))
    holdout_df = with_vectors(binned_df.where("is_holdout")).withColumn(
        "features", vector
    )
    return _select_predictions(gbt_model.transform(holdout_df), "prediction")
