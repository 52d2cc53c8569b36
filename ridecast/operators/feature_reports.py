"""Per-station reports on training vocabularies, unseen levels and holdout feature drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import ALL_FEATURES, PASSAGES, FeatureSet

_USAGE_SUM_COLUMNS = ("train_rows", "holdout_rows", "passages")


def count_level_usage(df: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Count training and holdout rows by station, categorical feature and level.

    Rows are pre-aggregated by day features and by fare features, so only the counts are unpivoted.
    """
    dtypes = dict(df.dtypes)

    def count_levels(names: Sequence[str]) -> DataFrame:
        counts = df.groupBy(*dict.fromkeys(("station", *names))).agg(
            F.expr("count_if(NOT is_holdout) AS train_rows"),
            F.expr("count_if(is_holdout) AS holdout_rows"),
            F.expr(f"sum({PASSAGES}) AS passages"),
            F.expr("min(date) AS first_date"),
        )
        stack_args = ", ".join(
            f"{features.categorical.index(name)}, '{name}', CAST({name} AS STRING), "
            f"CAST({'NULL' if dtypes[name] == 'string' else name} AS DOUBLE)"
            for name in names
        )
        stack_sql = (
            f"stack({len(names)}, {stack_args}) AS (order, feature, level, number)"
        )
        return counts.selectExpr(
            "station", *_USAGE_SUM_COLUMNS, "first_date", stack_sql
        )

    return (
        reduce(
            DataFrame.union,
            map(count_levels, filter(None, (features.of_day, features.of_fare))),
        )
        .groupBy("station", "order", "feature", "level", "number")
        .agg(
            *(F.sum(x).alias(x) for x in _USAGE_SUM_COLUMNS),
            F.min("first_date").alias("first_date"),
        )
    )


def build_vocabulary(usage: DataFrame) -> DataFrame:
    """Assign one-hot positions to training levels, sorted by feature, then numeric or text value."""
    position_window = Window.partitionBy("station").orderBy("order", "number", "level")
    position = F.row_number().over(position_window) - 1
    return usage.where("train_rows > 0").select(
        "station", "feature", "level", position.alias("position"), "train_rows"
    )


def find_holdout_only_levels(usage: DataFrame) -> DataFrame:
    """Return levels that appear only in the holdout, for stations that have training rows."""
    has_train_rows = (
        F.max("train_rows").over(Window.partitionBy("station", "feature")) > 0
    )
    return (
        usage.withColumn("trained", has_train_rows)
        .where("trained AND train_rows = 0")
        .select("station", "feature", "level", "holdout_rows", "passages", "first_date")
    )


def compute_holdout_drift(
    df: DataFrame, numeric_cols: Sequence[str] = ALL_FEATURES.numeric
) -> DataFrame:
    """Measure each numeric feature's drift between a station's training and holdout dates.

    ``shift`` is the difference in means, in training standard deviations. ``dates_outside`` counts
    the holdout dates outside the training range, where a model has to extrapolate.
    """
    train_value = "IF(is_holdout, NULL, value)"
    holdout_value = "IF(is_holdout, value, NULL)"
    window_sql = "OVER (PARTITION BY station, feature)"
    in_train_range = f"value BETWEEN min({train_value}) {window_sql} AND max({train_value}) {window_sql}"
    train_stddev = (
        f"IF(min({train_value}) < max({train_value}), stddev_pop({train_value}), NULL)"
    )
    return (
        df.select("station", "date", "is_holdout", *numeric_cols)
        .distinct()
        .unpivot(["station", "is_holdout"], list(numeric_cols), "feature", "value")
        .selectExpr("*", f"{in_train_range} AS within")
        .groupBy("station", "feature")
        .agg(
            F.expr(f"avg({train_value}) AS train_mean"),
            F.expr(f"avg({holdout_value}) AS holdout_mean"),
            F.expr(
                f"(avg({holdout_value}) - avg({train_value})) / {train_stddev} AS shift"
            ),
            F.expr("count_if(NOT within) AS dates_outside"),
        )
        .where("train_mean IS NOT NULL")
    )
