"""Tests for the linear regression jobs, using NumPy least squares as the reference."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ridecast.columns import ALL_FEATURES, PASSAGES, TEAMS, WEATHER
from ridecast.plans import linear
from ridecast.plans.sql import load_query
from tests.support import brute_force
from tests.support.brute_force import ROW_KEY, compute_metrics, stations
from tests.support.compare import as_tuples, assert_same_rows

pytestmark = pytest.mark.usefixtures("shared_fits")


@pytest.fixture(scope="module")
def scored(split_rows):
    return brute_force.score_holdout(split_rows, brute_force.linear)


def compute_expected_report(train, test) -> tuple:
    return (
        len(train),
        len(test),
        *compute_metrics(test, brute_force.linear(train, test)),
    )


def assign_date_blocks(rows) -> pd.Series:
    return (rows.date.rank(method="dense", ascending=False).astype(int) - 1) // 90 + 1


def test_coefficients(spark, data_dir, split_rows):
    expected = []
    for station, train, _ in stations(split_rows):
        intercept, weights = brute_force.fit_least_squares(train)
        expected += [
            (station, *term) for term in (("intercept", intercept), *weights.items())
        ]
    assert_same_rows(linear.fit_linear(spark, data_dir), expected)


def test_reloaded_models_score_holdout(spark, data_dir, scored):
    expected = scored[[*ROW_KEY, PASSAGES, "predicted"]]
    assert_same_rows(linear.score_holdout(spark, data_dir), expected)


def test_daily_forecasts_and_metrics(spark, data_dir, scored, tmp_path):
    daily_df = linear.forecast_vs_actual(spark, data_dir, str(tmp_path))
    assert_same_rows(
        daily_df.where("model = 'linear'").drop("model"),
        brute_force.aggregate_daily(scored),
    )
    by_station = scored.groupby("station")
    expected_metrics = [
        (name, len(group), *compute_metrics(group, group.predicted))
        for name, group in by_station
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/metrics").drop("model"), expected_metrics
    )
    assert_same_rows(linear.regression_metrics(spark, data_dir), expected_metrics)


def test_network_forecast(spark, data_dir, scored):
    expected = [
        (
            day,
            len(group),
            group.forecast.sum(),
            group.actual.sum(),
            group.miss.sum(),
            group.miss.abs().sum(),
        )
        for day, group in brute_force.aggregate_daily(scored)
        .eval("miss = forecast - actual")
        .groupby("date")
    ]
    assert_same_rows(linear.network_forecast(spark, data_dir), expected)


def test_error_by_day_type(spark, data_dir, scored):
    daily = brute_force.aggregate_daily(scored).merge(
        scored.drop_duplicates(["station", "date"])
    )
    day_type_masks = pd.DataFrame(
        {
            "holiday": daily.is_bank_holiday == 1,
            "match": daily[list(TEAMS)].any(axis=1),
            "school_break": daily.schools_open == 0,
            "ramadan": daily.is_ramadan == 1,
            "weekend": daily.day_of_week > 4,
            "wet": (daily.precip > 0) | (daily.snow > 0),
            "no_weather": daily[list(WEATHER)].isna().all(axis=1),
        }
    )
    expected = [
        (
            name,
            day_type,
            len(group),
            group.forecast.sum(),
            group.actual.sum(),
            group.miss.abs().mean(),
        )
        for day_type, mask in day_type_masks.assign(
            ordinary=~day_type_masks.any(axis=1)
        ).items()
        for name, group in daily.eval("miss = forecast - actual")[mask].groupby(
            "station"
        )
    ]
    assert_same_rows(linear.error_by_day_type(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, split_rows):
    expected = [
        (station, fold_no, *compute_expected_report(*fold))
        for station, train, _ in stations(split_rows, at_least=3)
        for fold_no, fold in enumerate(brute_force.folds(train), start=1)
    ]
    assert_same_rows(linear.cross_validate_linear(spark, data_dir), expected)


def test_rolling_backtest(spark, data_dir, split_rows):
    expected = []
    for station, rows in split_rows.groupby("station"):
        blocks = assign_date_blocks(rows)
        for block in range(1, blocks.max()):
            train = rows[blocks > block]
            test = rows[blocks == block]
            expected.append(
                (
                    station,
                    block,
                    min(test.date),
                    max(test.date),
                    *compute_expected_report(train, test),
                )
            )
    assert_same_rows(linear.rolling_backtest(spark, data_dir), expected)


def test_forecast_intervals(spark, data_dir, split_rows):
    def forecast_block(rows, blocks, block):
        train = rows[blocks > block]
        test = rows[blocks == block]
        return brute_force.aggregate_daily(
            test.assign(predicted=brute_force.linear(train, test))
        )

    expected = []
    for station, rows in split_rows.groupby("station"):
        if (blocks := assign_date_blocks(rows)).max() > 2:
            calibration = forecast_block(rows, blocks, 2)
            margin = sorted(abs(calibration.forecast - calibration.actual))[80]
            expected += [
                (
                    station,
                    day,
                    forecast,
                    max(forecast - margin, 0),
                    forecast + margin,
                    actual,
                )
                for _, day, forecast, actual in as_tuples(
                    forecast_block(rows, blocks, 1)
                )
            ]
    assert_same_rows(linear.forecast_intervals(spark, data_dir), expected)


def test_factor_ablation(spark, data_dir, split_rows):
    def compute_mse(train, holdout, excluded=()) -> float:
        features = [name for name in ALL_FEATURES.numeric if name not in excluded]
        return compute_metrics(holdout, brute_force.linear(train, holdout, features))[1]

    factors = {
        "weather": [
            "precip",
            "wind_spd",
            "temperature",
            "relative_humidity",
            "clouds",
            "snow",
        ],
        "holidays": ["is_bank_holiday"],
        "football": ["fenerbahce", "besiktas", "galatasaray"],
        "school": ["schools_open"],
        "ramadan": ["is_ramadan"],
    }
    factors["all"] = sum(factors.values(), [])
    expected = [
        (
            station,
            factor,
            compute_mse(train, holdout),
            compute_mse(train, holdout, excluded),
        )
        for station, train, holdout in stations(split_rows)
        for factor, excluded in factors.items()
    ]
    assert_same_rows(linear.factor_ablation(spark, data_dir), expected)
