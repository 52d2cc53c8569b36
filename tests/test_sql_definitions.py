"""Check that each job with a reference SQL query matches its rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pyarrow as pa
import pytest

from ridecast.plans import sql
from ridecast.plans.catalog import JOBS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.session import get_sample_data_path

JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_definition(results, data_dir, name):
    expected = run_sql(data_dir, sql.load_query(name))
    assert len(expected)
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", ["ingest_weather_json"])
def test_job_matches_its_definition_on_sample_data(spark, name):
    sample_dir = get_sample_data_path("sf0.001")
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql(sample_dir, sql.load_query(name))
    )
