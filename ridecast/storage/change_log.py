"""A log-structured table whose update cost scales with the size of the change."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridecast.schemas import Schema, to_ddl, empty_frame
from ridecast.storage.folder import COMPLETION_MARKER, Folder

_log = logging.getLogger(__name__)

_SEGMENT_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


@dataclass(frozen=True)
class ChangeLog:
    """A log that stores each batch as a Parquet segment, committed by a completion marker.

    ``merge`` reduces changes to at most one row per key, and must also accept its own output. Every
    ``fan_in`` segments at the same level are compacted into one, so reads open few segments and a
    row is rewritten only a logarithmic number of times. Reads skip segments superseded by
    compaction.
    """

    spark: SparkSession
    path: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def read(self) -> DataFrame:
        return self._merged(self._segments())

    def next_batch(self) -> int:
        return max((segment.stop for segment in self._segments()), default=0)

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write the latest batch and compact if due. Replaying the batch overwrites it."""
        self._write(changes_df, range(batch_id, batch_id + 1))
        segment_size = self.fan_in
        while (batch_id + 1) % segment_size == 0:
            segment = range(batch_id + 1 - segment_size, batch_id + 1)
            self._write(self._merged(self._segments(inside=segment)), segment)
            segment_size *= self.fan_in

    def _segments(self, inside: range | None = None) -> list[range]:
        """List committed segments that are not superseded, or those to compact into ``inside``."""
        folder, active = Folder(self.spark, self.path), []
        matches = filter(None, map(_SEGMENT_PATTERN.fullmatch, folder.names()))
        segment_dirs = {
            range(int(match[1]), int(match[2]) + 1): match[0] for match in matches
        }
        for segment in sorted(
            segment_dirs, key=lambda segment: (segment.start, -segment.stop)
        ):
            if inside and not (segment.start in inside and len(segment) < len(inside)):
                continue
            is_superseded = active and segment.start in active[-1]
            if not is_superseded and folder.has(
                f"{segment_dirs[segment]}/{COMPLETION_MARKER}"
            ):
                active.append(segment)
        return active

    def _path_of(self, segment: range) -> str:
        return f"{self.path}/batches-{segment[0]}-{segment[-1]}"

    def _merged(self, segments: list[range]) -> DataFrame:
        if not segments:
            return self.merge(empty_frame(self.spark, self.schema))
        reader = self.spark.read.schema(to_ddl(self.schema))
        return self.merge(reader.parquet(*map(self._path_of, segments)))

    def _write(self, df: DataFrame, segment: range) -> None:
        path = self._path_of(segment)
        df.select(*self.schema).write.mode("overwrite").parquet(path)
        Folder(self.spark, path).write_text(COMPLETION_MARKER)
        _log.info("Stored %s", path)
