from __future__ import annotations

import pytest

from ridecast.plans.loading import load_fits
from tests.support import network
from tests.support.brute_force import split_by_sql
from tests.support.session import create_local_session, get_sample_data_path


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of TEST_DATA_DIR, not on made-up tables",
    )


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def network_dir(tmp_path_factory) -> str:
    return network.write(tmp_path_factory.mktemp("network"))


@pytest.fixture(scope="session")
def data_dir(request, network_dir) -> str:
    dataset_name = request.config.getoption("--tables", None)
    return get_sample_data_path(dataset_name) if dataset_name else network_dir


@pytest.fixture(scope="session")
def fits(spark, data_dir):
    return load_fits(spark, data_dir)


@pytest.fixture(scope="session")
def split_rows(data_dir):
    return split_by_sql(data_dir)


@pytest.fixture
def shared_fits(monkeypatch, fits):
    """Patch ``load_fits`` so jobs reuse the session-scoped fits instead of recomputing them."""
    for module in ("learners", "linear"):
        monkeypatch.setattr(f"ridecast.plans.{module}.load_fits", lambda *_: fits)
