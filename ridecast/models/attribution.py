"""Attribute predictions to feature groups using exact Shapley values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import WEATHER
from ridecast.models.examples import ROW_FIELDS, Examples, Predictor
from ridecast.models.fits import EncodedFits
from ridecast.models.tasks import value_or_raise, apply_per_part


def _mask_features(table: pa.Table, feature_names: Sequence[str]) -> pa.Table:
    """Set flags to 0 and weather to null, which every model imputes with the training mean."""
    for name in feature_names:
        masked = pa.repeat(
            pa.scalar(None if name in WEATHER else 0, table[name].type), len(table)
        )
        table = table.set_column(
            table.column_names.index(name), table.field(name), masked
        )
    return table


def _predict_coalitions(
    examples: Examples, predict: Predictor, factors: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return predictions indexed by coalition and row, masking factors outside the coalition.

    Most factors are already inactive on most days, so only distinct variants are scored.
    """
    variants, active_bits = [examples.table], np.zeros(len(examples), int)
    for bit, feature_names in enumerate(factors):
        variants = [
            _mask_features(table, feature_names) for table in variants
        ] + variants
        for name in feature_names:
            column = examples.table[name]
            is_active = (
                column.is_valid().to_numpy()
                if name in WEATHER
                else column.to_numpy() != 0
            )
            active_bits[is_active] |= 1 << bit
    coalitions = np.arange(len(variants))[:, None]
    canonical_indices = coalitions & active_bits
    is_distinct = canonical_indices == coalitions
    predictions = np.empty(canonical_indices.shape)
    distinct_variants = pa.concat_tables(map(pa.Table.filter, variants, is_distinct))
    predictions[is_distinct] = predict(Examples(distinct_variants, examples.fit))
    return np.take_along_axis(predictions, canonical_indices, axis=0)


def explain_days(
    models: EncodedFits, predict: Predictor, factors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``actual``, ``predicted``, ``base`` and each factor's Shapley value per key and date.

    A coalition's value is the prediction with all other factors masked. A factor's Shapley value is
    its marginal contribution averaged over all permutations of the factors.
    """
    n_factors = len(factors)
    coalitions = np.arange(2 ** len(factors))
    weights = np.array(
        [1 / (n_factors * comb(n_factors - 1, size)) for size in range(n_factors)]
    )

    def compute_shapley_values(shard: Examples) -> dict:
        predictions = _predict_coalitions(shard, predict, list(factors.values()))
        columns = {
            **shard.identity(),
            "predicted": predictions[-1],
            "base": predictions[0],
        }
        for bit, factor in enumerate(factors):
            without_factor = coalitions[coalitions >> bit & 1 == 0]
            contributions = (
                predictions[without_factor | 1 << bit] - predictions[without_factor]
            )
            columns[factor] = weights[np.bitwise_count(without_factor)] @ contributions
        return columns

    value_cols = ("predicted", "base", *factors)
    schema = ", ".join([ROW_FIELDS, *(f"{name} double" for name in value_cols)])
    return (
        apply_per_part(models.in_shards(), compute_shapley_values, schema)
        .groupBy(*models.key, value_or_raise("date"))
        .agg(*(F.sum(name).alias(name) for name in ("actual", *value_cols)))
    )
