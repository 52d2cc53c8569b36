"""Jobs that train, score and evaluate per-station linear models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import ALL_FEATURES, ROW_ORDER, TEAMS, WEATHER
from ridecast.functions.aggregates import error_metrics
from ridecast.models.attribution import explain_days
from ridecast.models.catalog import GRADIENT_BOOSTING, LINEAR
from ridecast.models.fits import EncodedFits, Fits, OverlappingFits, measure
from ridecast.models.linear import LinearModels, ablate
from ridecast.models.tasks import value_or_raise
from ridecast.operators import evaluation
from ridecast.operators.split import (
    apply_bounds,
    cut_blocks,
    compute_rolling_bounds,
    build_station_history,
)
from ridecast.plans.loading import load_features, load_fits
from ridecast.session import run_concurrently
from ridecast.storage.outputs import write_table
from ridecast.storage.workspace import materialize, resolve_output_folder

# External demand factors, mapped to their feature columns.
FACTORS = {
    "weather": WEATHER,
    "holidays": ("is_bank_holiday",),
    "football": TEAMS,
    "school": ("schools_open",),
    "ramadan": ("is_ramadan",),
    "all": ALL_FEATURES.numeric,
}


def _score_holdout(fits: Fits) -> DataFrame:
    return LINEAR.predict(fits).withColumn("predicted", value_or_raise("predicted"))


def _report_per_fit(fits: Fits, *extra_aggs: Column) -> DataFrame:
    """Compute ``extra_aggs``, train and test row counts, and error metrics for each fit."""
    row_counts = F.expr("max(train_rows) AS train_rows"), F.expr(
        "count(*) AS test_rows"
    )
    return (
        _score_holdout(fits)
        .groupBy(*fits.key)
        .agg(*extra_aggs, *row_counts, *error_metrics())
    )


def fit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a least-squares model for each station, and return the coefficients."""
    fits = load_fits(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/linear_models"
    return LinearModels.fit(fits, path).coefficients()


def score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each station's linear model, then reload it and score the holdout rows."""
    fits = load_fits(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/linear_models"
    LinearModels.fit(fits, path)
    scored = LinearModels.load(spark, path).score(fits.rows.where("is_holdout"))
    return scored.select("station", *ROW_ORDER, "actual", "predicted")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row-level error metrics for each station's linear backtest."""
    return evaluation.compute_error_metrics(_score_holdout(load_fits(spark, data_dir)))


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each station's linear model and write its daily forecasts, actuals and metrics."""
    scored = materialize(_score_holdout(load_fits(spark, data_dir)))
    scored = scored.withColumn("model", F.lit("linear"))
    key = ("station", "model")
    folder = resolve_output_folder(spark, output_dir)
    daily, _ = run_concurrently(
        spark,
        lambda: write_table(
            evaluation.aggregate_daily_totals(scored, key), f"{folder}/daily"
        ),
        lambda: write_table(
            evaluation.compute_error_metrics(scored, key), f"{folder}/metrics"
        ),
    )
    return daily


def network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station forecasts and actual passages into daily network totals."""
    scored = _score_holdout(load_fits(spark, data_dir))
    return evaluation.aggregate_network_daily(evaluation.aggregate_daily_totals(scored))


def error_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's forecast error by day type, such as holidays or rainy days."""
    fits = load_fits(spark, data_dir)
    scored = LinearModels.fit(fits).score(fits.rows.where("is_holdout"))
    return evaluation.errors_by_day_type(scored)


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each station's linear model on three training folds to assess stability."""
    return _report_per_fit(load_fits(spark, data_dir).folds())


def _build_rolling_fits(features: DataFrame, most: int | None = None) -> Fits:
    """Build an expanding-window fit for each of a station's latest ``most`` holdout blocks."""
    sizes = measure(features)
    blocks = compute_rolling_bounds(build_station_history(features))
    if most is not None:
        blocks = blocks.where(F.col("block") <= most)
    if sizes.large_stations is not None:
        blocks = materialize(blocks)
    replicated = apply_bounds(features, blocks).where("date <= holdout_end")
    unreplicated = Fits.of(
        features.withColumn("is_holdout", F.lit(False)), sizes=sizes
    ).small
    overlap = OverlappingFits(unreplicated, partial(cut_blocks, most=most))
    return replace(
        Fits.of(replicated, ("station", "block"), sizes=sizes), overlap=overlap
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear backtest over rolling holdouts to reduce seasonal bias in the evaluation."""
    fits = _build_rolling_fits(load_features(spark, data_dir))
    date_range_aggs = F.min("date").alias("first_date"), F.max("date").alias(
        "last_date"
    )
    return _report_per_fit(fits, *date_range_aggs)


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Add prediction intervals to holdout forecasts, calibrated on the preceding block's residuals.

    That block is scored by a model that was not trained on it, so its residuals are out-of-sample.
    Stations with too little history for two holdout blocks are omitted.
    """
    fits = _build_rolling_fits(load_features(spark, data_dir), most=2)
    daily = materialize(
        evaluation.aggregate_daily_totals(_score_holdout(fits), fits.key)
    )
    return evaluation.with_prediction_intervals(
        daily.where("block = 1"), daily.where("block = 2"), coverage
    )


def factor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study of the weather, holiday, football, school and Ramadan features."""
    return ablate(load_fits(spark, data_dir), FACTORS)


def explain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily forecast into a baseline plus weather and per-event contributions."""
    fits = load_fits(spark, data_dir)
    models = {"linear": LINEAR, "gradient_boosting": GRADIENT_BOOSTING}
    factors = {name: features for name, features in FACTORS.items() if name != "all"}

    def explain_model(name: str) -> DataFrame:
        fitted = models[name].fit(fits)["models"]
        holdout = fits.rows.where("is_holdout")
        encoded = EncodedFits.to_score(holdout, fits.key, fitted).sharded_for(
            2 ** len(factors)
        )
        attributions = explain_days(encoded, models[name].predictor(), factors)
        return attributions.select(
            "station", F.lit(name).alias("model"), *attributions.columns[1:]
        )

    return DataFrame.union(
        *run_concurrently(spark, *(partial(explain_model, name) for name in models))
    )
