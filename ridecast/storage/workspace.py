"""Manage intermediate tables and default outputs on storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ridecast.storage.folder import OwnedFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ridecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new folder under the checkpoint folder."""
    return (
        output_dir
        or OwnedFolder(spark, get_checkpoint_folder(spark), "ridecast-output").path
    )


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    The copy truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so it is broadcast in a join only when small enough. It is deleted by
    ``discard_materialized``, or when the application or the enclosing ``scratch_scope`` exits. The
    result is bound to ``target_session``, if given.
    """
    spark = target_session or df.sparkSession
    scratch = OwnedFolder(spark, get_checkpoint_folder(spark), "ridecast-scratch")
    if (stack := _cleanup_stack.get()) is None:
        scratch.remove_at_exit()
    else:
        stack.callback(scratch.remove)
    df.write.mode("append").parquet(scratch.path)
    materialized_df = spark.read.schema(df.schema).parquet(scratch.path)
    _materialized_folders[materialized_df] = scratch
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if scratch := _materialized_folders.pop(df, None):
            scratch.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this scope on exit, to bound disk usage in long-running loops."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
