"""Tests for fits too large for a single task, triggered by lowering the per-task size limit."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES, PRODUCTS
from ridecast.models.catalog import MODELS
from ridecast.models.fits import Fits, measure
from ridecast.models.linear import LinearModels
from ridecast.models.neighbours import NEIGHBOUR_ORDER, find_nearest_neighbours
from ridecast.models.neural import Perceptron
from ridecast.models.solving import SolverModel
from ridecast.models.tree_learners import Boosting, Candidate, Forest
from ridecast.models.trees import TreeModel, compute_error_curve
from ridecast.operators.evaluation import compute_error_metrics
from ridecast.operators.split import mark_holdout
from ridecast.plans.loading import load_features
from ridecast.session import settings
from ridecast.storage.workspace import materialize
from tests.support import brute_force, network
from tests.support.brute_force import ROW_KEY
from tests.support.compare import assert_same_rows
from tests.support.models import QUICK_MODELS


@pytest.fixture(scope="module")
def rows(spark, network_dir):
    features_df = load_features(spark, network_dir).where(
        F.col("station").isin("ALFA", "")
    )
    return materialize(mark_holdout(features_df))


@pytest.fixture(scope="module")
def whole(rows):
    return Fits.of(rows)


@pytest.fixture(scope="module")
def sharded(rows):
    fits = Fits.of(rows, sizes=measure(rows, task_cells=12_000))
    assert_same_rows(
        fits.encoded_large().encoders.select("station", "shards"), [("ALFA", 4)]
    )
    assert_same_rows(fits.small.select("station").distinct(), [("",)])
    return fits


@pytest.mark.parametrize("name", MODELS)
def test_sharding_preserves_predictions(whole, sharded, name):
    model = QUICK_MODELS[name]
    assert_same_rows(
        *(model.predict(fits).drop("seconds") for fits in (sharded, whole))
    )


@pytest.mark.parametrize("name", ["random_forest", "boosted_leaf_limited"])
def test_sharding_preserves_cross_validation_scores(whole, sharded, name):
    model = QUICK_MODELS[name]
    assert_same_rows(
        *(model.cross_validate(fits).drop("seconds") for fits in (sharded, whole))
    )


@pytest.mark.parametrize("name", ["decision_tree", "gradient_boosting"])
def test_sharded_tree_fit_then_score_matches_predict(whole, sharded, name):
    model = QUICK_MODELS[name]
    scored_df = model.score(
        model.fit(sharded), whole.rows.where("is_holdout"), whole.key
    )
    assert_same_rows(scored_df.drop("seconds"), model.predict(whole).drop("seconds"))


def test_sharding_preserves_neighbours_guaranteed_by_recall(whole, sharded):
    def find_top_three(fits, recall):
        neighbours_df = find_nearest_neighbours(fits, recall=recall).where(
            "neighbour_no <= 3"
        )
        return neighbours_df.select(
            *ROW_KEY, "neighbour_no", *NEIGHBOUR_ORDER
        ).toArrow()

    exact = find_top_three(whole, recall=1)
    for fits in (whole, sharded):
        assert_same_rows(find_top_three(fits, recall=0.6), exact)


def test_spark_job_count_is_independent_of_large_station_count(spark, rows):
    def count_jobs(num_stations: int) -> int:
        station_col = F.explode(F.lit([f"HUB {i}" for i in range(num_stations)]))
        hubs_df = materialize(
            rows.where("station = 'ALFA'").withColumn("station", station_col)
        )
        fits = Fits.of(hubs_df, sizes=measure(hubs_df, task_cells=12_000))
        spark.sparkContext.setJobGroup(job_group := f"{num_stations} hubs", "")
        TreeModel(Boosting(1), (Candidate(2, learning_rate=0.1),)).predict(fits).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_jobs(5) == count_jobs(1)


def test_large_fit_failure_does_not_affect_other_fits(rows):
    class FailingBoosting(Boosting):
        def targets(self, training, *args):
            if training.fit["seed"] == 13:
                raise ValueError("made up for the test")
            return super().targets(training, *args)

    seeded_df = rows.where("station = 'ALFA'").withColumn(
        "seed", F.explode(F.lit([12, 13]))
    )
    fits = Fits.of(
        seeded_df, ("station", "seed"), sizes=measure(rows, task_cells=12_000)
    )
    scored_df = TreeModel(
        FailingBoosting(1), (Candidate(2, learning_rate=0.1),)
    ).predict(fits)
    status_df = scored_df.groupBy("seed").agg(F.count("predicted") > 0, F.max("error"))
    expected_error = "ValueError('made up for the test')"
    assert_same_rows(status_df, [(12, True, None), (13, False, expected_error)])


def test_knn_matches_reference_with_many_sparse_fare_categories(spark, tmp_path):
    rng = random.Random(2)
    transport = [
        (day, *fare, "HUB", rng.randrange(100))
        for day in network.DAYS[:130]
        for fare in product(
            "ABC", "VWXYZ" if day > network.DAYS[100] else "VWXY", PRODUCTS
        )
        if rng.random() < 0.3
    ]
    input_dir = network.write(tmp_path, transport=transport)
    rows = mark_holdout(load_features(spark, input_dir))
    scored_df = MODELS["knn"].predict(
        Fits.of(rows, sizes=measure(rows, task_cells=12_000))
    )
    expected = brute_force.score_holdout(
        brute_force.split_by_sql(input_dir), brute_force.knn
    )
    assert_same_rows(
        scored_df.select(*ROW_KEY, "predicted"), expected[[*ROW_KEY, "predicted"]]
    )


def test_distributed_tree_with_local_subtrees_matches_single_task_tree(rows, whole):
    model = TreeModel(Forest(bootstrap=False), (Candidate(1, max_depth=3),))
    subtree_fits = Fits.of(rows, sizes=measure(rows, task_cells=25_000))
    assert_same_rows(
        *(model.predict(fits).drop("seconds") for fits in (subtree_fits, whole))
    )


def test_large_node_without_split_gain_becomes_leaf(rows):
    constant_df = rows.withColumn(PASSAGES, F.expr("IF(is_holdout, 0L, 7L)"))
    scored_df = MODELS["decision_tree"].predict(
        Fits.of(constant_df, sizes=measure(constant_df, task_cells=100))
    )
    assert_same_rows(
        scored_df.groupBy("predicted").count(),
        [(7.0, rows.where("is_holdout").count())],
    )


def test_sharding_preserves_linear_coefficients(whole, sharded):
    assert_same_rows(
        *(LinearModels.fit(fits).coefficients() for fits in (sharded, whole))
    )


def test_sharding_preserves_error_curve(whole, sharded):
    model = QUICK_MODELS["gradient_boosting"]
    curve = compute_error_curve(sharded, model).toPandas().sort_values("round_no")
    assert_same_rows(compute_error_curve(whole, model), curve)
    (metrics,) = (
        compute_error_metrics(model.predict(whole)).where("station = 'ALFA'").collect()
    )
    alfa_curve = curve[curve.station == "ALFA"]
    assert (
        list(alfa_curve.round_no) == [0, 1, 2, 3]
        and (np.diff(alfa_curve.train_mse) < 0).all()
    )
    assert alfa_curve.holdout_mse.iloc[-1] == pytest.approx(metrics.mse)


@pytest.mark.parametrize(
    "model",
    [TreeModel(Forest(), (Candidate(5),)), SolverModel(Perceptron(max_steps=3))],
)
def test_randomness_depends_only_on_seed(rows, whole, model):
    baseline = model.predict(whole).drop("seconds").collect()
    assert_same_rows(
        model.predict(Fits.of(rows.repartition(3))).drop("seconds"), baseline
    )
    reseeded_df = model.predict(Fits.of(rows.withColumn("seed", F.lit(-1)))).drop(
        "seconds"
    )
    assert sorted(reseeded_df.collect()) != sorted(baseline)
