"""An append-only table with atomic batch commits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridecast.schemas import Schema, to_ddl, empty_frame
from ridecast.storage.folder import COMPLETION_MARKER, Folder, OwnedFolder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalStore:
    """A table with one folder per batch. Reads ignore folders without a completion marker."""

    spark: SparkSession
    path: str
    schema: Schema

    def append(self, df: DataFrame) -> None:
        batch_folder = OwnedFolder(self.spark, self.path, "instalment")
        df.select(*self.schema).write.mode("append").parquet(batch_folder.path)
        batch_folder.write_text(COMPLETION_MARKER)
        _log.info("Stored %s", batch_folder.path)

    def read(self) -> DataFrame:
        folder = Folder(self.spark, self.path)
        committed = [
            name for name in folder.names() if folder.has(f"{name}/{COMPLETION_MARKER}")
        ]
        if not committed:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(*(f"{self.path}/{name}" for name in committed))
