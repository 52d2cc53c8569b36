"""Imputation, scaling and one-hot encoding, learned separately for each fit from its training rows.

MLlib's transformers learn one set of statistics per call. Here a single aggregation computes them
for all fits, producing an encoder table with one row per fit that is applied with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import ALL_FEATURES, PASSAGES, FeatureSet


def fit_encoders(
    df: DataFrame,
    key: Sequence[str] = ("station",),
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Fit one encoder for each ``key`` that has training rows.

    ``means``, ``deviations`` and ``vocabulary`` are structs with one field per feature. Standard
    deviations are computed after mean imputation and are exactly 0 for constant features.
    ``length`` is the feature vector size. The result also includes the row counts and the mean and
    standard deviation of the training labels.
    """
    counts = _count_by_day_features(df, key, features).unionByName(
        _count_by_fare_features(df, key, features), allowMissingColumns=True
    )
    fit_window = f"PARTITION BY {', '.join([*key, 'day_rows IS NULL'])}"
    min_exprs = (
        f"min({x}) OVER ({fit_window}) AS lowest_{x}" for x in features.numeric
    )
    label_mean = "try_divide(sum(label_sum), sum(train_rows))"
    label_variance = (
        f"try_divide(sum(label_squares), sum(train_rows)) - pow({label_mean}, 2)"
    )
    num_levels = " + ".join(f"size(vocabulary.{x})" for x in features.categorical)
    return (
        counts.selectExpr("*", *min_exprs)
        .groupBy(*key)
        .agg(
            F.expr("sum(train_rows) AS train_rows"),
            F.expr("sum(holdout_rows) AS holdout_rows"),
            F.expr(f"{label_mean} AS label_mean"),
            F.expr(f"sqrt(greatest({label_variance}, 0D)) AS label_deviation"),
            F.expr(f"{_struct_sql(_mean_sql, features.numeric)} AS means"),
            F.expr(f"{_struct_sql(_stddev_sql, features.numeric)} AS deviations"),
            F.expr(
                f"{_struct_sql(_training_levels_sql, features.categorical)} AS vocabulary"
            ),
        )
        .where("train_rows > 0")
        .selectExpr("*", f"{len(features.numeric)} + {num_levels} AS length")
    )


def _count_by_day_features(
    df: DataFrame, key: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Count training rows grouped by their date-level features.

    Rows for the same date share these features, so each fit is reduced to at most one row per
    date, and the many statistics are computed from a tenth of the input.
    """
    group_cols = dict.fromkeys((*key, *features.numeric, *features.of_day))
    return (
        df.where("NOT is_holdout")
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS day_rows"))
    )


def _count_by_fare_features(
    df: DataFrame, key: Sequence[str], features: FeatureSet
) -> DataFrame:
    label = f"IF(is_holdout, NULL, CAST({PASSAGES} AS DOUBLE))"
    return df.groupBy(*key, *features.of_fare).agg(
        F.expr("count_if(NOT is_holdout) AS train_rows"),
        F.expr("count_if(is_holdout) AS holdout_rows"),
        F.expr(f"sum({label}) AS label_sum"),
        F.expr(f"sum({label} * {label}) AS label_squares"),
    )


def _moment_sql(x: str, power: int) -> str:
    """Return SQL for the row-weighted sum of ``(x - min(x)) ** power`` over non-null values.

    Shifting by the minimum makes a constant sum to exactly 0 and avoids precision loss from large
    offsets.
    """
    return f"sum(day_rows * pow({x} - lowest_{x}, {power}))"


def _mean_sql(x: str) -> str:
    return f"min({x}) + {_moment_sql(x, 1)} / {_moment_sql(x, 0)}"


def _stddev_sql(x: str) -> str:
    sum_squared_deviations = (
        f"{_moment_sql(x, 2)} - pow({_moment_sql(x, 1)}, 2) / {_moment_sql(x, 0)}"
    )
    return f"sqrt(try_divide(greatest({sum_squared_deviations}, 0D), sum(train_rows)))"


def _training_levels_sql(x: str) -> str:
    return f"sort_array(collect_set(IF(coalesce(day_rows, train_rows) > 0, {x}, NULL)))"


def _struct_sql(field_sql: Callable[[str], str], names: Sequence[str]) -> str:
    return f"struct({', '.join(f'{field_sql(name)} AS {name}' for name in names)})"


def get_encoded_features(encoders: DataFrame) -> FeatureSet:
    """Return the features that an encoder table was fitted on."""
    schema = encoders.schema
    return FeatureSet(
        *(tuple(schema[name].dataType.names) for name in ("means", "vocabulary"))
    )


def unpack_encoders(encoders: DataFrame) -> DataFrame:
    """Add the flat columns used by ``scaled_value``, ``filled_value`` and ``level_index_sql``.

    Edge cases are handled here, once per encoder. This keeps the per-row code small enough for the
    JVM to compile, which makes encoding several times faster.
    """
    features = get_encoded_features(encoders)
    columns = ["*"]
    for x in features.numeric:
        factor = (
            f"IF(means.{x} IS NULL, 0D, coalesce(try_divide(1D, deviations.{x}), 1D))"
        )
        columns += [f"coalesce(means.{x}, 0D) AS mean_{x}", f"{factor} AS factor_{x}"]
    columns += [
        f"coalesce(vocabulary.{x}, array()) AS levels_{x}" for x in features.categorical
    ]
    return encoders.selectExpr(*columns)


def scaled_value(x: str) -> str:
    """Return SQL for a mean-imputed z-score, or 0 if the feature has no training values."""
    return f"coalesce(({x} - mean_{x}) * factor_{x}, 0D)"


def filled_value(x: str) -> str:
    """Return SQL for a mean-imputed raw value, or 0 if the feature has no training values."""
    return f"IF(factor_{x} = 0, 0D, coalesce({x}, mean_{x}))"


def level_index_sql(x: str) -> str:
    """Return SQL for a level's 1-based vocabulary index, or 0 for an unseen level."""
    return f"coalesce(array_position(levels_{x}, {x}), 0L)"


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` on ``key``. With an empty key, attach its single row to every input row."""
    if key:
        return df.join(lookup, list(key), how)
    joined = df.withColumn("only_row", lookup.select(F.struct("*")).scalar())
    return joined.where("only_row IS NOT NULL").select(*df.columns, "only_row.*")


def dense_vector(features: FeatureSet, scaled: bool) -> Column:
    """Build the dense feature vector for a row joined to its unpacked encoder.

    Numeric features come before the one-hot values when scaled, and after them otherwise.
    """
    numeric_sql = f"array({', '.join(map(scaled_value if scaled else filled_value, features.numeric))})"
    one_hot_sql = ", ".join(
        f"transform(levels_{x}, level -> IF(level <=> {x}, 1D, 0D))"
        for x in features.categorical
    )
    return F.expr(
        f"concat({numeric_sql}, {one_hot_sql})"
        if scaled
        else f"concat({one_hot_sql}, {numeric_sql})"
    )
