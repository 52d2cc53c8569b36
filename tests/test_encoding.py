import pytest

from ridecast.columns import PASSAGES
from ridecast.operators.split import assign_folds, assign_folds_by_sorting
from ridecast.plans import training_data
from ridecast.schemas import PANEL_SCHEMA, to_ddl
from tests.support import brute_force, network
from tests.support.brute_force import ROW_KEY
from tests.support.compare import as_tuples, assert_same_rows


def encoded_rows(split_rows, scaled: bool):
    """Yield (labeled row, feature vector) pairs for every station with training data."""
    for _, train, holdout in brute_force.stations(split_rows):
        for rows in (train, holdout):
            vectors = brute_force.encode(train, rows, scaled).to_numpy().tolist()
            yield from zip(as_tuples(rows[[*ROW_KEY, "is_holdout", PASSAGES]]), vectors)


def test_standardize(spark, data_dir, split_rows):
    expected = [
        (*row[:-1], *vector[:12])
        for row, vector in encoded_rows(split_rows, scaled=True)
    ]
    assert_same_rows(training_data.standardize(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "scaled"),
    [
        (training_data.assemble_features, True),
        (training_data.assemble_tree_features, False),
    ],
)
def test_feature_vectors_match_reference(spark, data_dir, split_rows, job, scaled):
    expected = [(*row, vector) for row, vector in encoded_rows(split_rows, scaled)]
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("assign", [assign_folds, assign_folds_by_sorting])
def test_fold_boundaries_can_split_rows_with_same_date(spark, assign):
    folds_by_size = {
        1: [1],
        2: [1, 2],
        4: [1, 1, 2, 3],
        11: [1] * 4 + [2] * 4 + [3] * 3,
    }
    expected = [
        (network.DAYS[n // 9], "DIREKT", "ABZabzÇçŞ"[n % 9], "TAM", str(size), 0, fold)
        for size, folds in folds_by_size.items()
        for n, fold in enumerate(folds)
    ]
    df = spark.createDataFrame(
        [row[:-1] for row in reversed(expected)], to_ddl(PANEL_SCHEMA)
    )
    assert_same_rows(assign(df).select(*PANEL_SCHEMA, "fold"), expected)
