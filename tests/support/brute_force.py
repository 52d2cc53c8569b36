"""Brute-force pandas reference implementations of encoding, models and metrics for a single fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from ridecast.columns import ALL_FEATURES, PASSAGES, ROW_ORDER
from ridecast.plans.sql import inline_dependencies
from tests.support.compare import as_tuples, run_sql

ROW_KEY = ["station", *ROW_ORDER]
Predictor = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def split_by_sql(data_dir: str) -> pd.DataFrame:
    """Build the feature table with ``is_holdout`` using DuckDB, sorted by ``ROW_KEY``."""
    sql = """
-- uses: holdout_split, described_dates
SELECT * FROM holdout_split JOIN described_dates USING (date)"""
    return (
        run_sql(data_dir, inline_dependencies(sql))
        .to_pandas()
        .sort_values(ROW_KEY, ignore_index=True)
    )


def stations(rows: pd.DataFrame, at_least: int = 1) -> Iterator[tuple]:
    """Yield ``(station, train, holdout)`` for stations with ``at_least`` or more training rows."""
    for station, station_rows in rows.groupby("station"):
        if (~station_rows.is_holdout).sum() >= at_least:
            yield station, station_rows[~station_rows.is_holdout], station_rows[
                station_rows.is_holdout
            ]


def folds(train: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    for validation_index in np.array_split(train.index, 3):
        yield train.drop(validation_index), train.loc[validation_index]


def encode(train, rows, scaled=True, numeric=ALL_FEATURES.numeric) -> pd.DataFrame:
    """Impute and optionally scale numeric features, and one-hot encode all categoricals in ``train``."""
    numeric_cols = {}
    for name in numeric:
        non_null = train[name].dropna()
        mean = non_null.iloc[0] if non_null.nunique() == 1 else non_null.mean()
        imputed = rows[name].fillna(mean).astype(float)
        std = train[name].fillna(mean).std(ddof=0) if non_null.nunique() > 1 else 1
        numeric_cols[name] = (
            0.0 if non_null.empty else (imputed - mean) / std if scaled else imputed
        )
    one_hot_cols = {
        f"{name}={level}": (rows[name] == level).astype(float)
        for name in ALL_FEATURES.categorical
        if name in train
        for level in sorted(set(train[name]))
    }
    return pd.DataFrame(
        numeric_cols | one_hot_cols if scaled else one_hot_cols | numeric_cols
    )


def fit_least_squares(train, numeric=ALL_FEATURES.numeric) -> tuple[float, pd.Series]:
    x = encode(train, train, numeric=numeric)
    y = train[PASSAGES]
    weights = np.linalg.lstsq(x - x.mean(), y - y.mean(), rcond=1e-5)[0]
    return y.mean() - x.mean() @ weights, pd.Series(weights, x.columns)


def linear(train, rows, numeric=ALL_FEATURES.numeric) -> np.ndarray:
    intercept, weights = fit_least_squares(train, numeric)
    return (intercept + encode(train, rows, numeric=numeric) @ weights).to_numpy()


def squared_distances(train, rows, numeric=ALL_FEATURES.numeric) -> np.ndarray:
    x_train, x_query = (
        encode(train, df, numeric=numeric).to_numpy() for df in (train, rows)
    )
    return np.array([((x_train - row) ** 2).sum(axis=1) for row in x_query])


def knn(train, rows, numeric=ALL_FEATURES.numeric) -> np.ndarray:
    neighbor_indices = np.argsort(
        squared_distances(train, rows, numeric).round(6), kind="stable"
    )[:, :5]
    return train[PASSAGES].to_numpy()[neighbor_indices].mean(axis=1)


def score_holdout(
    rows: pd.DataFrame, predict: Predictor, at_least: int = 1
) -> pd.DataFrame:
    """Return holdout rows with a ``predicted`` column for stations with enough training rows."""
    return pd.concat(
        holdout.assign(predicted=predict(train, holdout))
        for _, train, holdout in stations(rows, at_least)
    )


def compute_metrics(rows: pd.DataFrame, predicted) -> tuple:
    actual = rows[PASSAGES].to_numpy(float)
    mae = np.abs(actual - predicted).mean()
    mse = np.square(actual - predicted).mean()
    if len(actual) == 1:
        return mae, mse, None
    return mae, mse, 1 - mse / actual.var() if np.ptp(actual) else float(mse < 1e-12)


def whole_forecast(predicted) -> int:
    return round(round(max(float(sum(predicted)), 0), 6))


def aggregate_daily(rows: pd.DataFrame) -> pd.DataFrame:
    grouped = rows.groupby(["station", "date"], as_index=False)
    return grouped.agg(forecast=("predicted", whole_forecast), actual=(PASSAGES, "sum"))


def expected_tracked_forecasts(
    history: pd.DataFrame, feed: pd.DataFrame
) -> list[tuple]:
    """Forecast each station-day in ``feed`` with linear models fitted on the training split of ``history``."""
    train_by_station = {station: train for station, train, _ in stations(history)}
    forecasts = []
    for station, station_rows in feed.groupby("station"):
        if station in train_by_station:
            forecasts += as_tuples(
                aggregate_daily(
                    station_rows.assign(
                        predicted=linear(train_by_station[station], station_rows)
                    )
                )
            )
        else:
            forecasts += as_tuples(
                aggregate_daily(station_rows.assign(predicted=0.0)).assign(
                    forecast=None
                )
            )
    return forecasts
