"""Tests for non-linear models on Spark: exact results where possible, else holdout accuracy."""

import numpy as np
import pytest

from ridecast.columns import PASSAGES
from ridecast.models.tree_learners import Boosting, Candidate
from ridecast.models.trees import FOLD_SCORE_COLUMNS, TreeModel
from ridecast.plans.loading import load_fits
from tests.support import brute_force
from tests.support.brute_force import ROW_KEY, split_by_sql, stations
from tests.support.compare import assert_same_rows
from tests.support.session import get_sample_data_path

pytestmark = pytest.mark.usefixtures("shared_fits")

FOREST_GRID = [(50, None, None), (100, None, None), (50, 10, None), (100, 10, None)]
BOOSTING_GRID = [
    (100, None, 0.01),
    (200, None, 0.01),
    (100, None, 0.1),
    (200, None, 0.1),
]


@pytest.fixture(scope="module")
def sample(spark):
    sample_dir = get_sample_data_path("sf0.001")
    return load_fits(spark, sample_dir), split_by_sql(sample_dir)


def compute_baseline_error_ratios(
    predictions, split_rows, min_train_rows: int, power: int = 2
) -> list[float]:
    """Return each station's holdout error relative to the best constant fit to its training data.

    Stations with constant training labels are skipped because a model can only learn that constant.
    """
    expected = brute_force.score_holdout(split_rows, lambda *_: 0.0, min_train_rows)
    assert_same_rows(predictions[[*ROW_KEY, "actual"]], expected[[*ROW_KEY, PASSAGES]])
    assert np.isfinite(predictions.predicted).all()
    ratios = []
    for station, train, _ in stations(split_rows, at_least=50):
        holdout = predictions[predictions.station == station]
        baselines = train[PASSAGES].agg(["median", "mean"])
        if train[PASSAGES].nunique() > 1:
            baseline_error = (
                abs(holdout.actual - baselines.iloc[power - 1]) ** power
            ).mean()
            ratios.append(
                (abs(holdout.actual - holdout.predicted) ** power).mean()
                / baseline_error
            )
    return ratios


def test_cross_validation_uses_out_of_fold_predictions(fits, split_rows):
    mean_model = TreeModel(Boosting(1), (Candidate(0, learning_rate=0.1),))
    scores_df = mean_model.cross_validate(fits).select("station", *FOLD_SCORE_COLUMNS)

    def score_folds(train):
        for fold_train, validation in brute_force.folds(train):
            yield brute_force.compute_metrics(validation, fold_train[PASSAGES].mean())[
                2
            ]

    expected = [
        (name, *score_folds(train))
        for name, train, _ in stations(split_rows, at_least=3)
    ]
    assert_same_rows(scores_df, expected)
