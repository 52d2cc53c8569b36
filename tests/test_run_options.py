"""Tests for backtests with a custom feature table and feature selection."""

import pytest
from ridecast.plans.options import RunOptions
from ridecast.plans.sql import inline_dependencies
from ridecast.schemas import InputError

NUMERIC = ("mercan_f_k_", "yokspor", "besiktas", "temperature", "is_ramadan")

HOLDOUT_SPLIT_EXTRA_CLUBS_SQL = inline_dependencies("""
-- uses: holdout_split, described_dates, home_matches
SELECT * EXCLUDE (year), 0 AS yokspor,
       (date IN (SELECT date FROM home_matches WHERE team = 'mercan f.k.'))::INT AS mercan_f_k_
FROM holdout_split JOIN described_dates USING (date)""")


def test_default_features_use_configured_teams():
    numeric = RunOptions(teams=("1461 spor",)).features.numeric
    assert "home_1461_spor" in numeric and "besiktas" not in numeric


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        ({"teams": ("snow",)}, "named like another column"),
        ({"teams": ("a b", "a.b")}, "named like another column"),
        ({"numeric": ("precip", "yokspor")}, "Unknown features: yokspor"),
        ({"categorical": ("precip",)}, "Unknown features: precip"),
    ],
)
def test_invalid_options_raise_input_error(choices, complaint):
    with pytest.raises(InputError, match=complaint):
        RunOptions(**choices)
