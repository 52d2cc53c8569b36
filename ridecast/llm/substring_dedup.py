"""Remove duplicate passages by compacting the corpus's De Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1. A text is therefore a walk, and a duplicate passage is a path shared by several walks. A node
is a junction if its occurrences differ in the preceding or following word. The graph does not
branch between junctions, so joining the junctions back to the walks splits them into compacted
paths (unitigs) without iteration (Minkin, Pham and Medvedev, 2017). Two walks that share an edge
share its entire unitig. A unitig is a duplicate only if the words at two of its source positions
are verified to match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from ridecast.llm.anchors import (
    SPANS_TYPE,
    extend_and_merge_ranges,
    find_duplicate_candidates,
)
from ridecast.llm.arrays import (
    Spans,
    split_batches,
    mix64,
    split_words,
    rolling_hashes,
    window_starts,
)
from ridecast.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    document_text,
    select_key_and_text,
)
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

WINDOW_WORDS = 35

_WALKS_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int32(), "start": pa.int32(), "text": pa.binary()}
)


def _hash_word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.bounds[:-1], words.bounds[1:]


def _slice_text_bytes(words: Spans, row: int, start: int, end: int) -> np.ndarray:
    """Return the bytes of text ``row`` covering the word range ``[start, end)``."""
    row_offset = words.bounds[row]
    return words.data[
        words.starts[row_offset + start] : words.ends[row_offset + end - 1]
    ]


def _build_candidate_walks(texts: DataFrame, window: int) -> DataFrame:
    """Extract whitespace-normalized candidate duplicates; only their edges need to be graphed."""

    def extract_walks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"])
            rows, starts, passages = zip(
                *(
                    (
                        row,
                        start,
                        b" ".join(
                            bytes(_slice_text_bytes(words, row, start, end)).split()
                        ),
                    )
                    for row, ranges in enumerate(chunk["ranges"])
                    for start, end in (
                        (a, b + window - 1) for a, b in extend_and_merge_ranges(ranges)
                    )
                ),
                strict=True,
            )
            keys = chunk.select(DOCUMENT_KEY).take(list(rows))
            yield pa.record_batch(
                [*keys.columns, starts, passages], schema=_WALKS_SCHEMA
            )

    ranges = find_duplicate_candidates(
        texts, _hash_word_units, window, gram=(window + 1) // 2
    )
    walks = texts.join(ranges, DOCUMENT_KEY).mapInArrow(
        extract_walks, "doc long, variant int, start int, text binary"
    )
    walks = stage(walks.withColumn("walk", F.monotonically_increasing_id()))
    discard_materialized(ranges)
    return walks


def _explode_walk_steps(walks: DataFrame, window: int) -> DataFrame:
    """Return one row per walk ``step``, with its ``node`` and a hash of the two adjacent words."""
    node_width = window - 1

    def explode_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"])
            hashes = np.append(words.hashes(), np.uint64(0))
            starts, rows = window_starts(words.bounds, node_width)
            steps = starts - words.bounds[rows]
            prev_hashes = np.where(steps > 0, hashes[starts - 1], 0)
            next_hashes = np.where(
                starts + node_width < words.bounds[rows + 1],
                hashes[starts + node_width],
                0,
            )
            yield pa.record_batch(
                {
                    "node": rolling_hashes(hashes, node_width)[starts].view(np.int64),
                    "sides": (mix64(prev_hashes) + next_hashes).view(np.int64),
                    "walk": chunk["walk"].take(rows),
                    "step": steps.astype(np.int32),
                }
            )

    schema = "node long, sides long, walk long, step int"
    return walks.select("walk", "text").mapInArrow(explode_steps, schema)


def _find_junction_steps(walks: DataFrame, window: int) -> DataFrame:
    """Return the steps at which each walk visits a junction, omitting walks that have none."""
    walk_steps = _explode_walk_steps(walks, window)
    is_junction = (F.min("sides") != F.max("sides")).alias("branches")
    junctions = stage(
        walk_steps.groupBy("node").agg(is_junction).where("branches").select("node")
    )
    junction_steps = stage(
        walk_steps.join(junctions, "node", "left_semi")
        .groupBy("walk")
        .agg(F.collect_list("step").alias("junctions"))
    )
    discard_materialized(junctions)
    return junction_steps


def compact_paths(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per unitig occurrence, with its document key, ``start`` and word ``count``.

    ``unitig`` is the SHA-256 of the words in that range, so collisions in the graph's shorter
    hashes cannot cause different passages to match.
    """

    def split_at_junctions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words, paths = split_words(chunk["text"]), []
            last_steps = (np.diff(words.bounds) - window + 1).tolist()
            for row, junctions in enumerate(chunk["junctions"].to_pylist()):
                split_points = sorted({0, *(junctions or ()), last_steps[row]})
                for start, stop in pairwise(split_points):
                    end = stop + window - 1
                    digest = hashlib.sha256(
                        _slice_text_bytes(words, row, start, end)
                    ).digest()
                    paths.append((row, start, end - start, digest))
            rows, starts, counts, digests = map(list, zip(*paths, strict=True))
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(rows) for name in DOCUMENT_KEY},
                    "start": chunk["start"].to_numpy()[rows] + np.int32(starts),
                    "count": np.int32(counts),
                    "unitig": digests,
                }
            )

    if window < 2:
        raise ValueError("An edge needs at least two words")
    walks = _build_candidate_walks(select_key_and_text(docs), window)
    junction_steps = _find_junction_steps(walks, window)
    schema = "doc long, variant int, start int, count int, unitig binary"
    paths = stage(
        walks.join(junction_steps, "walk", "left").mapInArrow(
            split_at_junctions, schema
        )
    )
    discard_materialized(walks, junction_steps)
    return paths


def _find_repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    paths = compact_paths(docs, window)
    duplicate_unitigs = stage(
        paths.groupBy("unitig").agg(F.count("*").alias("n")).where("n > 1")
    )
    ranges = stage(
        paths.join(duplicate_unitigs, "unitig", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "count")).alias("ranges"))
    )
    discard_materialized(paths, duplicate_unitigs)
    return ranges


def _remove_spans(words: Spans, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove ``spans`` from a text and join the remaining segments with newlines."""
    boundaries = [
        0,
        *(bound for span in spans for bound in span),
        np.diff(words.bounds[row : row + 2])[0],
    ]
    retained_spans = zip(boundaries[0::2], boundaries[1::2], strict=True)
    return b"\n".join(
        _slice_text_bytes(words, row, start, end)
        for start, end in retained_spans
        if start < end
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and those within a single document. Each output row has the non-text input columns in
    the struct ``row``, ``n_words``, the half-open word ranges ``removed_spans``, ``n_removed``, and
    ``kept_text``. ``kept_text`` is the original text if nothing was removed, otherwise the
    remaining segments joined with newlines.

    Null and empty texts have no words. Rows with a null id are processed normally. Each copy of a
    duplicate row counts as an occurrence, so its windows are removed from every copy.
    """

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words, texts = (
                split_words(chunk["text"]),
                chunk["text"].cast(pa.binary()).to_pylist(),
            )
            spans = [extend_and_merge_ranges(ranges) for ranges in chunk["ranges"]]
            deduped_texts = [
                _remove_spans(words, i, s) if s else texts[i]
                for i, s in enumerate(spans)
            ]
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "n_words": np.diff(words.bounds),
                    "removed_spans": pa.array(spans, SPANS_TYPE),
                    "n_removed": [sum(end - start for start, end in s) for s in spans],
                    "kept_text": pa.array(deduped_texts, pa.string()),
                }
            )

    passthrough_cols = F.struct("*").dropFields("text").alias("row")
    keyed_docs = docs.select(*document_key(), document_text(), passthrough_cols)
    schema = StructType([keyed_docs.schema["row"]]).add("n_words", "long")
    schema.add("removed_spans", from_arrow_type(SPANS_TYPE)).add("n_removed", "long")
    docs_with_ranges = keyed_docs.join(
        _find_repeated_ranges(docs, window), DOCUMENT_KEY, "left"
    )
    return docs_with_ranges.mapInArrow(
        remove_duplicates, schema.add("kept_text", "string")
    )
