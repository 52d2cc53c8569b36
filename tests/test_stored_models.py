"""Tests for reusing persisted models: scoring, refreshing and feature attribution."""

from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridecast.models.attribution import explain_days
from ridecast.models.fits import EncodedFits
from ridecast.operators.encoding import fit_encoders
from ridecast.plans import linear
from ridecast.plans.sql import load_query
from tests.support.brute_force import stations
from tests.support.compare import assert_same_rows
from tests.support.models import QUICK_MODELS

FACTORS = ["weather", "holidays", "football", "school", "ramadan"]


def test_attributions_match_exact_shapley_values(fits, split_rows):
    flags = ["schools_open", "fenerbahce", "is_bank_holiday"]

    def predict(school, match, holiday):
        return 1.0 + school + 10 * school * match + 100 * school * holiday

    models_df = fit_encoders(fits.rows).withColumn("error", F.lit(None).cast("string"))
    actual_df = explain_days(
        EncodedFits.to_score(fits.rows, fits.key, models_df),
        lambda examples: predict(*(examples.table[name].to_numpy() for name in flags)),
        {name: [name] for name in flags},
    )
    rows = split_rows[
        split_rows.station.isin([name for name, *_ in stations(split_rows)])
    ]
    coalition_values = {
        frozenset(coalition): predict(
            *(rows[name] * (name in coalition) for name in flags)
        )
        for size in range(4)
        for coalition in combinations(flags, size)
    }
    expected = rows[["station", "date"]].assign(**dict.fromkeys(flags, 0.0))
    for order in permutations(flags):
        for i, name in enumerate(order):
            preceding = frozenset(order[:i])
            expected[name] += (
                coalition_values[preceding | {name}] - coalition_values[preceding]
            ) / 6
    expected_totals = expected.groupby(["station", "date"], as_index=False).sum()
    assert_same_rows(actual_df.select("station", "date", *flags), expected_totals)


def test_inactive_factor_requires_no_extra_predictions(fits):
    non_holiday_df = fits.rows.where("is_holdout").withColumn(
        "is_bank_holiday", F.lit(0)
    )
    models_df = fit_encoders(fits.rows).withColumn("error", F.lit(None).cast("string"))
    actual_df = explain_days(
        EncodedFits.to_score(non_holiday_df, fits.key, models_df),
        lambda examples: np.full(
            len(examples), float(len(examples) - examples.fit["new_rows"])
        ),
        {"holidays": ["is_bank_holiday"]},
    )
    assert_same_rows(actual_df.select("predicted", "holidays").distinct(), [(0.0, 0.0)])


def test_persisted_forest_scores_without_replicating_rows_per_tree(fits, capsys):
    model = QUICK_MODELS["random_forest"]
    holdout_df = fits.rows.where("is_holdout")
    model.score(model.fit(fits), holdout_df, fits.key).explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 1
