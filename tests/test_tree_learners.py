"""The in-task trees, checked against a plain recursive tree."""

import numpy as np
import pyarrow as pa
import pytest

from ridecast.columns import PASSAGES, FeatureSet
from ridecast.models.examples import Examples, fit_encoder
from ridecast.models.tree_growth import BinnedRows, FareDayGrid
from ridecast.models.tree_learners import Boosting, Candidate, Forest, FitProfile

FEATURES = FeatureSet(("precip", "temperature"), ("day_of_week", "product_kind"))
NUM_ROWS = 300


@pytest.fixture(scope="module")
def examples() -> Examples:
    """Some fares on some days, with the training rows repeated as the holdout."""
    chance = np.random.default_rng(5)
    day, fare = np.divmod(chance.permutation(400)[:NUM_ROWS], 4)
    numeric = chance.integers(25, size=(100, 2))[day].astype(float)
    places = np.column_stack([day % 7, fare]) + 1
    label = 50 * fare + numeric[:, 0] * (day % 7 > 4) + chance.normal(size=NUM_ROWS)
    names = (*FEATURES.numeric, *FEATURES.categorical, PASSAGES, "date", "row_hash")
    hashes = chance.integers(-(2**63), 2**63, NUM_ROWS)
    training = pa.table([*numeric.T, *places.T, label, day, hashes], names)
    is_holdout = np.arange(2 * NUM_ROWS) >= NUM_ROWS
    both = pa.concat_tables([training] * 2).append_column("is_holdout", [is_holdout])
    return Examples(both, {**fit_encoder(training, FEATURES), "seed": 42})


def predict(learner, examples, candidates) -> np.ndarray:
    profile = FitProfile.of_rows(examples.training, learner.max_bins)
    codes = profile.codes(examples.holdout)
    rounds = learner.fit(examples.training, profile, candidates, codes)
    return learner.predict(rounds, profile, codes, candidates)


def compute_stages(learner, examples, trees, rate):
    profile = FitProfile.of_rows(examples.training, learner.max_bins)
    rounds = learner.fit(
        examples.training, profile, [Candidate(trees, learning_rate=rate)]
    )
    return learner.stages(rounds, profile, profile.codes(examples), rate)


def fit_reference_tree(x, y, depth, min_leaf=1, penalty=0.0) -> np.ndarray:
    """The fitted values of a tree that tries every split of every column."""

    def score(part) -> float:
        return part.sum() ** 2 / (len(part) + penalty)

    best, chosen = score(y), None
    for left in (
        column <= value for column in x.T for value in np.unique(column) if depth
    ):
        if (
            min_leaf <= left.sum() <= len(y) - min_leaf
            and score(y[left]) + score(y[~left]) > best
        ):
            best = score(y[left]) + score(y[~left])
            chosen = left
    fitted = np.full(len(y), y.sum() / (len(y) + penalty))
    for side in () if chosen is None else (chosen, ~chosen):
        fitted[side] = fit_reference_tree(
            x[side], y[side], depth - 1, min_leaf, penalty
        )
    return fitted


def test_a_tree_cut_at_any_depth_is_the_greedy_one(examples):
    x = examples.training.dense()
    y = examples.training.label
    candidates = [Candidate(1, max_depth=depth) for depth in (1, 4, None)]
    found = predict(Forest(bootstrap=False), examples, candidates)
    assert np.allclose(
        found.T, [fit_reference_tree(x, y, depth) for depth in (1, 4, NUM_ROWS)]
    )


def test_a_weight_counts_as_copies_of_the_row(examples):
    x = examples.training.dense()
    y = examples.training.label
    weights = np.random.default_rng(1).integers(3, size=(2, NUM_ROWS))
    profile = FitProfile.of_rows(examples.training, 32)
    codes = profile.codes(examples.training)
    binned = BinnedRows(codes, profile.splits(FEATURES, examples.fit["vocabulary"]))
    trees = binned.grow(profile.rounded(y), weights, 3)
    for found, copies in zip(trees.value[trees.descend(codes)], weights):
        expected = fit_reference_tree(x.repeat(copies, 0), y.repeat(copies), 3)
        assert np.allclose(found.repeat(copies), expected)


@pytest.mark.parametrize(
    "learner", [Boosting(3), Boosting(6, penalty=1.0), Boosting(5, 20)]
)
def test_boosting_adds_greedy_trees_to_the_mean(examples, learner):
    x = examples.training.dense()
    y = examples.training.label
    expected = np.full(NUM_ROWS, y.mean())
    for stage in compute_stages(learner, examples, 4, 0.3):
        assert np.allclose(stage, np.tile(expected, 2))
        tree = fit_reference_tree(
            x, y - expected, learner.depth, learner.min_leaf_rows, learner.penalty
        )
        expected = expected + 0.3 * tree


@pytest.mark.parametrize(
    ("learner", "candidates"),
    [
        (Forest(), [Candidate(3), Candidate(7), Candidate(3, max_depth=2)]),
        (
            Boosting(3),
            [Candidate(n, learning_rate=rate) for n in (2, 5) for rate in (0.01, 0.1)],
        ),
    ],
)
def test_candidates_that_share_trees_predict_as_they_would_alone(
    examples, learner, candidates
):
    alone = [predict(learner, examples, [candidate]) for candidate in candidates]
    assert np.allclose(predict(learner, examples, candidates), np.hstack(alone))


def test_a_broken_counter_does_not_derail_boosting(examples):
    label = examples.label
    label[7] = 5e9
    table = examples.table.drop_columns(PASSAGES).append_column(PASSAGES, [label])
    spiked = Examples(table, examples.fit)
    stages = compute_stages(Boosting(3), spiked, 100, 0.1)
    errors = [np.square(label - stage)[:NUM_ROWS].mean() for stage in stages]
    assert np.all(np.diff(errors) <= 0)


@pytest.mark.parametrize("learner", [Boosting(6, penalty=1.0), Boosting(5, 20)])
def test_all_rates_are_boosted_and_scored_in_one_pass(examples, learner, monkeypatch):
    candidates = [
        Candidate(n, None, rate) for n, rate in [(3, 0.01), (2, 0.1), (5, 0.1)]
    ]
    training = examples.training
    profile = FitProfile.of_rows(training, learner.max_bins)
    # New days and fares, some with levels that training never saw.
    asked = np.random.default_rng(2).integers(-1, 4, (80, 4), np.int32)
    trees = learner.fit(training, profile, candidates)
    expected = learner.predict(trees, profile, asked, candidates)
    rounds, grow = [], FareDayGrid.grow
    monkeypatch.setattr(
        FareDayGrid, "grow", lambda *given: rounds.append(len(given[1])) or grow(*given)
    )
    assert np.array_equal(
        learner.fit_and_predict(training, profile, candidates, asked), expected
    )
    assert rounds == [2, 2, 2, 1, 1]


@pytest.mark.parametrize("learner", [Boosting(6, penalty=1.0), Boosting(5, 20)])
def test_boosting_sums_its_levels_without_filling_histograms(
    examples, learner, monkeypatch
):
    monkeypatch.delattr(BinnedRows, "left_sums")
    x = examples.training.dense()
    y = examples.training.label
    _, stage = compute_stages(learner, examples, 1, 1.0)
    tree = fit_reference_tree(
        x, y - y.mean(), learner.depth, learner.min_leaf_rows, learner.penalty
    )
    assert np.allclose(stage[:NUM_ROWS], y.mean() + tree)


def test_whole_counts_grow_the_same_trees_as_fractions_of_them(examples):
    training = examples.training
    counts = np.rint(training.label)
    profile = FitProfile.of_rows(training, 32)
    weights = np.random.default_rng(1).integers(3, size=(5, NUM_ROWS))
    codes = profile.codes(training)
    splits = profile.splits(FEATURES, examples.fit["vocabulary"])
    binned = BinnedRows(codes, splits)
    whole, quarters = (
        binned.grow(label, weights, None) for label in (counts, counts / 4)
    )
    assert all(map(np.array_equal, whole, quarters._replace(value=4 * quarters.value)))
    paths, leaves = binned.grow_paths(
        counts, weights, None, 0.0, splits.goes_right(codes[:20])
    )
    assert len(paths.value) < len(whole.value)
    assert np.array_equal(paths.value[leaves], whole.value[whole.descend(codes[:20])])


@pytest.mark.parametrize("scale", [0.05, 1, -1, 10**6])
def test_nodes_of_few_rows_wait_for_each_other_and_split_as_others_do(
    examples, scale, monkeypatch
):
    profile = FitProfile.of_rows(examples.training, 32)
    codes = profile.codes(examples.training)
    binned = BinnedRows(codes, profile.splits(FEATURES, examples.fit["vocabulary"]))
    counts = np.rint(examples.training.label * scale)
    weights = (
        np.random.default_rng(1).integers(3, size=(5, NUM_ROWS))
        * (np.arange(5) > 0)[:, None]
    )
    sizes, part = [], BinnedRows._part
    monkeypatch.setattr(
        BinnedRows, "_part", lambda *x: sizes.append(len(x[1])) or part(*x)
    )
    found = binned.grow(counts, weights, None)
    assert sizes.count(7) == 1 and sizes.count(2) <= 6
    monkeypatch.setattr("ridecast.models.tree_growth._FEW_ROWS", 1)
    assert all(map(np.array_equal, found, binned.grow(counts, weights, None)))


@pytest.mark.parametrize("learner", [Boosting(5, 20), Boosting(30, 3)])
def test_boosting_scores_rows_without_assembling_its_trees(
    examples, learner, monkeypatch
):
    training = examples.training
    candidates = [Candidate(2, None, 0.5), Candidate(1, None, 1.0)]
    x = training.dense()
    y = training.label
    profile = FitProfile.of_rows(training, 32)
    expected = predict(learner, examples, candidates)
    monkeypatch.delattr("ridecast.models.tree_growth.Splits.trees")
    found = learner.fit_and_predict(
        training, profile, candidates, profile.codes(training)
    )
    assert np.array_equal(found, expected)
    tree = fit_reference_tree(x, y - y.mean(), learner.depth, learner.min_leaf_rows)
    assert np.allclose(found[:, 1], y.mean() + tree)


def build_binned_rows(examples) -> BinnedRows:
    profile = FitProfile.of_rows(examples.training, 32)
    splits = profile.splits(FEATURES, examples.fit["vocabulary"])
    return BinnedRows(profile.codes(examples.training), splits)


@pytest.mark.parametrize("depth", [2, None])
@pytest.mark.parametrize("scale", [0, 0.05, 1, -1, 1001, 10**7 + 1])
def test_nodes_of_some_rows_need_no_histograms(examples, scale, depth, monkeypatch):
    binned = build_binned_rows(examples)
    counts = np.rint(examples.training.label * scale)
    weights = np.random.default_rng(1).integers(1, 4, size=(40, NUM_ROWS))
    weights *= np.arange(NUM_ROWS) % 12 == np.arange(40)[:, None] % 13
    # Fractions of counts are split by histograms, however few the rows.
    expected = binned.grow(counts / 2**10, weights, depth)
    monkeypatch.delattr(BinnedRows, "_left_of")
    found = binned.grow(counts, weights, depth)
    assert all(
        map(np.array_equal, found, expected._replace(value=2**10 * expected.value))
    )


@pytest.mark.parametrize("scale", [0.25, 1, 10**7 + 1])
def test_the_roots_of_a_forest_are_summed_together(examples, scale, monkeypatch):
    binned = build_binned_rows(examples)
    label = np.rint(examples.training.label) * scale
    weights = (
        np.random.default_rng(1).integers(3, size=(12, NUM_ROWS))
        * (np.arange(12) != 3)[:, None]
    )
    alone = [binned.grow(label, own[None], 1) for own in weights]
    monkeypatch.delattr(BinnedRows, "_histograms")
    monkeypatch.setattr("ridecast.models.tree_growth._SIDES_AT_ONCE", 2**12)
    for found, expected in zip(
        binned.grow(label, weights, 1).apart(), alone, strict=True
    ):
        assert all(map(np.array_equal, found, expected))
