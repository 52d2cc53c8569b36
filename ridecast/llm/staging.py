"""Materialize intermediate results of long jobs to limit disk usage and tolerate executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridecast.session import settings
from ridecast.storage.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back.

    Aggregates are also staged before being joined back to their source rows, because Spark's skew
    join optimization only splits a hot key across tasks if both sides are shuffled for that join.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
