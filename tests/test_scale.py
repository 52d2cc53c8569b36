"""Scalability tests for large or skewed data, based on query plans and job results."""

from dataclasses import replace

import pytest

from ridecast.models.catalog import LINEAR, TUNED_MODELS
from ridecast.models.fits import measure
from ridecast.operators.encoding import fit_encoders
from ridecast.plans import linear, low_days, training_data
from ridecast.plans.sql import load_query
from ridecast.session import settings
from ridecast.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_iqr_fences_skips_station_name_normalization(spark, data_dir, plan_of):
    assert "regexp" not in plan_of(low_days.iqr_fences(spark, data_dir))


def test_fits_exceeding_task_limit_are_classified_as_large(fits):
    cell_count_expr = "(train_rows + holdout_rows) * length"
    cell_counts = dict(
        fit_encoders(fits.rows).selectExpr("station", cell_count_expr).collect()
    )
    large_stations_df = measure(
        fits.rows, task_cells=min(cell_counts.values()) - 1
    ).large_stations
    assert cell_counts.keys() <= {station for (station,) in large_stations_df.collect()}


def test_results_are_unchanged_with_auto_broadcast_disabled(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        folds_df = training_data.cv_folds(spark, data_dir)
        assert_same_rows(folds_df, run_sql(data_dir, load_query("cv_folds")))


def test_rows_are_not_replicated_per_fold(fits, plan_of):
    folds = fits.folds()
    shared_df, replicated_df = (
        LINEAR.predict(x) for x in (folds, replace(folds, overlap=None))
    )
    assert not any(
        operator in plan_of(shared_df) for operator in ("Generate", "Window")
    )
    assert_same_rows(shared_df.drop("seconds"), replicated_df.drop("seconds"))


def test_fold_partition_count_scales_with_row_count(fits, plan_of):
    large_fits = replace(fits, sizes=fits.sizes._replace(rows=5 * 10**9))
    assert ", 5000), REPARTITION_BY_NUM" in plan_of(LINEAR.predict(large_fits.folds()))


def test_rows_are_not_replicated_per_backtest_block(spark, data_dir, plan_of):
    assert "holdout_end" not in plan_of(linear.rolling_backtest(spark, data_dir))


@pytest.mark.parametrize(
    ("rows_per_core", "waves"), [(1000, 2), (280_000, 7), (3_000_000, 24)]
)
def test_refit_partition_count_scales_with_row_count(
    spark, fits, plan_of, rows_per_core, waves
):
    cores = spark.sparkContext.defaultParallelism
    model = TUNED_MODELS["boosted_deep"]
    resized_fits = replace(fits, sizes=fits.sizes._replace(rows=rows_per_core * cores))
    scores_df = fits.rows.selectExpr(
        "station", "1 AS candidate", "0D AS seconds", "true AS is_best"
    )
    refitted_df = model.refit(resized_fits, scores_df.distinct())
    assert f", {waves * cores}), REPARTITION_BY_NUM" in plan_of(refitted_df)
    assert f", {24 * cores}), REPARTITION_BY_NUM" in plan_of(
        model.cross_validate(resized_fits)
    )
