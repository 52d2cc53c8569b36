"""Minimizer-based candidate generation for duplicate passage detection.

A window's anchor (minimizer) is its smallest n-gram hash. Identical windows have the same anchor,
so a window whose anchor occurs once in the corpus is unique and can be pruned. Adjacent windows
usually share an anchor, so this filter needs far fewer rows than there are windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.arrays import (
    split_batches,
    merge_ranges,
    find_run_starts,
    rolling_hashes,
)
from ridecast.llm.documents import DOCUMENT_KEY
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

# Returns one hash per word or byte in a batch of texts, plus each text's start and end offsets.
UnitHasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

_POSITION_MASK = 2**32 - 1


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return minima & _POSITION_MASK


def find_duplicate_candidates(
    texts: DataFrame, hasher: UnitHasher, window_size: int, gram: int
) -> DataFrame:
    """Return ``ranges`` of window starts per document key, covering every duplicated window.

    A range's ``family`` is the lowest ``doc`` containing its anchor. Identical windows always
    share a family, and all windows of a repeated passage usually do.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=2**17):
            hashes, text_starts, text_ends = hasher(chunk["text"])
            ngram_hashes = rolling_hashes(hashes, gram)
            anchor_indices = _sliding_argmin(ngram_hashes, window_size - gram + 1)
            starts = np.sort(np.append(find_run_starts(anchor_indices), text_starts))
            row_indices = np.searchsorted(text_starts, starts, side="right") - 1
            stops = np.minimum(
                np.append(starts[1:], len(anchor_indices)),
                text_ends[row_indices] - window_size + 1,
            )
            non_empty = stops > starts
            starts, stops, row_indices = (
                starts[non_empty],
                stops[non_empty],
                row_indices[non_empty],
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in DOCUMENT_KEY},
                    "anchor": ngram_hashes[anchor_indices[starts]].view(np.int64),
                    "start": (starts - text_starts[row_indices]).astype(np.int32),
                    "count": (stops - starts).astype(np.int32),
                }
            )

    schema = "doc long, variant int, anchor long, start int, count int"
    # Compute the anchors twice: materializing them could use as much disk space as the corpus.
    anchors_df = texts.mapInArrow(extract_anchors, schema)
    counts_df = anchors_df.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("doc").alias("family")
    )
    duplicate_anchors_df = stage(counts_df.where("n > 1").drop("n"))
    ranges_df = stage(
        anchors_df.join(duplicate_anchors_df, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "count", "family")).alias("ranges"))
    )
    discard_materialized(duplicate_anchors_df)
    return ranges_df


def extend_and_merge_ranges(
    ranges: pa.ListScalar, extension: int = 0
) -> list[tuple[int, int]]:
    """Extend a document's (start, count) ranges by ``extension`` and return their union."""
    if not ranges.is_valid:
        return []
    starts, counts = (
        ranges.values.field(name).to_numpy() for name in ("start", "count")
    )
    starts, ends = merge_ranges(starts, starts + counts + extension)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
