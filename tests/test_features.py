"""Outlier detection, schema validation and feature table cases not covered by the reference SQL."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from ridecast.operators import outliers
from ridecast.operators.enrich import discover_teams, team_columns
from ridecast.plans.sql import load_query
from ridecast.schemas import InputError, conform_to_schema
from ridecast.session import settings
from tests.support import network
from tests.support.compare import as_tuples, assert_same_rows


def create_totals_df(spark, counts):
    rows = [(network.DAYS[n], "TAM", count) for n, count in enumerate(counts)]
    return spark.createDataFrame(
        rows, "date date, product_kind string, passages bigint"
    )


def test_only_totals_strictly_below_lower_fence_are_outliers(spark):
    totals_df = create_totals_df(spark, [1, 70, 100, 105, 110, 115, 120, 125, 900])
    assert_same_rows(
        outliers.compute_product_fences(totals_df),
        [("TAM", 9, 100.0, 120.0, 20.0, 70.0)],
    )
    assert_same_rows(outliers.find_low_dates(totals_df), [(network.DAYS[0], "TAM", 1)])


def test_iterative_detection_finds_masked_outliers(spark):
    outliers_df = outliers.find_low_dates_iteratively(
        create_totals_df(spark, [1, 70, 100, 105, 110, 115, 120, 125, 900])
    )
    assert_same_rows(outliers_df, [(network.DAYS[0], 1, 1), (network.DAYS[1], 2, 70)])


def test_schema_validation_reports_all_errors(spark):
    with pytest.raises(InputError, match="start_date is string.*end_date is missing"):
        conform_to_schema(spark.createDataFrame([], "start_date string"), "school")


def test_conform_to_schema_casts_timestamp_to_date(spark):
    timestamp_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-01-01 19:00:00' AS date, 1 AS other"
    )
    assert as_tuples(conform_to_schema(timestamp_df, "holidays")) == [
        (date(2024, 1, 1),)
    ]


def test_team_columns_avoid_name_collisions():
    columns = team_columns(["", "1907", "a b", "a.b", "besiktas", "home_snow", "snow"])
    expected = [
        "home_",
        "home_1907",
        "a_b",
        "home_a_b",
        "besiktas",
        "home_snow",
        "home_home_snow",
    ]
    assert list(columns.values()) == expected


def test_team_count_is_limited_only_by_pivot_max_values(spark):
    football_df = spark.range(2001).selectExpr(
        "current_date AS date", "'club' || id AS home"
    )
    assert len(discover_teams(football_df)) == 2001
    with settings(spark, {"spark.sql.pivotMaxValues": "10"}):
        with pytest.raises(AnalysisException, match="pivotMaxValues"):
            discover_teams(football_df)
