"""Partitioned Parquet tables with partition-level overwrites and upserts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.schemas import Schema, to_ddl, empty_frame
from ridecast.session import run_concurrently, settings
from ridecast.storage.folder import COMPLETION_MARKER, Folder, OwnedFolder

_log = logging.getLogger(__name__)

_STAGING_DIR = "_staging"
_ROWS = "rows"
_PARTITIONS = "partitions.json"
_READY = "ready"
_PUBLISHED = "published"

# Each task writes up to this many partitions concurrently before falling back to a sort.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression for its non-null, path-safe string value."""

    column: str
    sql: str


def partition_by_day(column: str) -> Partitioning:
    return Partitioning(
        "day", f"coalesce(date_format({column}, 'yyyy-MM-dd'), 'undated')"
    )


def partition_by_month(column: str) -> Partitioning:
    return Partitioning(
        "year_month", f"coalesce(date_format({column}, 'yyyy-MM'), 'undated')"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A plain partitioned Parquet table that supports one writer at a time.

    Spark commits overwritten partitions one by one, so a failure mid-commit can lose data.
    ``update`` therefore fully stages the new partitions first, and the next update recovers
    any staged change that was not published.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Partitioning

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty.

        Fully staged changes are visible even if publishing them was interrupted.
        """
        folder = Folder(self.spark, self.path)
        prefix = f"{self.partitioning.column}="
        existing = {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }
        paths = []
        for stage in self._unpublished():
            existing -= set(json.loads(stage.read_text(_PARTITIONS)))
            paths.append(f"{stage.path}/{_ROWS}")
        selected = existing if partitions is None else existing & set(partitions)
        paths += [f"{self.path}/{prefix}{value}" for value in sorted(selected)]
        df = self._scan(*paths) if paths else empty_frame(self.spark, self.schema)
        if partitions is not None and len(paths) > len(selected):
            df = df.where(F.expr(self.partitioning.sql).isin(*partitions))
        return df

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0]
            for row in rows.selectExpr(self.partitioning.sql).distinct().collect()
        }

    def create_if_missing(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Run the initial load, unless an earlier run has completed it."""
        folder = Folder(self.spark, self.path)
        if not folder.has(COMPLETION_MARKER):
            self._write(build_initial_df(), "static")
            folder.write_text(COMPLETION_MARKER)
        self.recover()

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must not be read from this table.

        This bulk load skips the shuffle, so each task writes a file to every partition it touches.
        """
        self.recover()
        with settings(self.spark, UNSORTED_WRITE_SETTINGS):
            self._write(rows, "dynamic", rebalance=False)

    def update(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which may leave them empty."""
        self.recover()
        if not partitions:
            return
        stage = OwnedFolder(self.spark, f"{self.path}/{_STAGING_DIR}", "change")
        transform(self.read(partitions)).select(*self.schema).write.parquet(
            f"{stage.path}/{_ROWS}"
        )
        stage.write_text(_PARTITIONS, json.dumps(sorted(partitions)))
        stage.write_text(_READY)
        self._publish(stage)
        stage.remove_file(_READY)
        stage.remove()

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Replace the entire contents of ``partitions`` with ``rows``."""
        self.update(partitions, lambda _: rows)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same key. This is idempotent."""
        self.update(
            self.partitions_of(rows),
            lambda existing_df: existing_df.join(
                rows, list(key), "left_anti"
            ).unionByName(rows),
        )

    def recover(self) -> None:
        """Publish any fully staged changes left by an interrupted update."""
        for stage in self._unpublished():
            _log.warning("Finishing the interrupted update %s", stage.path)
            self._publish(stage)
            stage.write_text(_PUBLISHED)

    def _unpublished(self) -> list[Folder]:
        staging = Folder(self.spark, f"{self.path}/{_STAGING_DIR}")
        stages = (
            Folder(self.spark, f"{staging.path}/{name}") for name in staging.names()
        )
        return [
            stage for stage in stages if stage.has(_READY) and not stage.has(_PUBLISHED)
        ]

    def _publish(self, stage: Folder) -> None:
        df = self._scan(f"{stage.path}/{_ROWS}")
        _, written_partitions = run_concurrently(
            self.spark,
            lambda: self._write(df, "dynamic"),
            lambda: self.partitions_of(df),
        )
        for stale_partition in (
            set(json.loads(stage.read_text(_PARTITIONS))) - written_partitions
        ):
            name = f"{self.partitioning.column}={stale_partition}"
            if Folder(self.spark, self.path).has(name):
                df.limit(0).write.mode("overwrite").parquet(f"{self.path}/{name}")

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _write(
        self, rows: DataFrame, overwrite_mode: str, rebalance: bool = True
    ) -> None:
        column = self.partitioning.column
        rows = rows.select(*self.schema, F.expr(self.partitioning.sql).alias(column))
        if rebalance:
            # Rebalance to avoid small files and split skewed partitions across tasks.
            rows = rows.hint("rebalance", column)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(column)
            .parquet(self.path)
        )
        _log.info("Updated %s", self.path)
