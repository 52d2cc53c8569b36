"""Helpers for creating the test Spark session and locating sample data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from ridecast.session import JVM_OPTIONS, build_session


def create_local_session() -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the speedup on tiny tables.
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -XX:TieredStopAtLevel=1",
        # Prevent workers from importing this package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", test_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
