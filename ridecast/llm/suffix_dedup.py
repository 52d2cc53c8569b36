"""Exact substring deduplication with a suffix array (Lee et al., 2022), keeping first occurrences.

Suffixes that share a prefix are adjacent in the suffix array, which is built with the
difference-cover algorithm. Anchors filter out segments that provably contain no duplicates and
partition the rest into families, with no prefix shared across families. Families that fit in one
task are sorted in memory; larger ones use a distributed sort that gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.anchors import (
    SPANS_TYPE,
    extend_and_merge_ranges,
    find_duplicate_candidates,
)
from ridecast.llm.arrays import (
    split_batches,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    concat_text_bytes,
)
from ridecast.llm.columnar import RECORDS_PER_BUCKET, compress_ints, decompress_ints
from ridecast.llm.difference_cover import (
    SymbolBlocks,
    sort_suffixes_in_memory,
    suffix_sort,
)
from ridecast.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    document_text,
    select_key_and_text,
)
from ridecast.llm.sample_sort import Records, flag_duplicates
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

MIN_BYTES = 100

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
# Longer segments are split into overlapping pieces so one text cannot create an oversized block.
_MAX_SEGMENT_STARTS = 2**16
_ORIGIN_DTYPES = {"doc": np.int64, "variant": np.int32, "start": np.int32}
_RANGES_SCHEMA = "doc long, variant int, start int, count int"


def _hash_byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = concat_text_bytes(texts)
    return _BYTE_HASHES.take(data), offsets[:-1], offsets[1:] - 1


def _merge_adjacent_ranges(ranges: pa.ListArray) -> Iterator[tuple[int, int, int, int]]:
    """Merge adjacent ranges of the same row and family into ``(row, start, end, family)``."""
    rows = lengths_to_segment_ids(ranges.value_lengths().to_numpy())
    starts, counts, families = (
        field.to_numpy() for field in ranges.flatten().flatten()
    )
    order = np.lexsort((starts, rows))
    starts, counts, families = starts[order], counts[order], families[order]
    run_starts = find_run_starts(
        rows, families, starts - lengths_to_offsets(counts)[:-1]
    )
    ends = starts[run_starts] + np.add.reduceat(counts, run_starts)
    return zip(
        *(
            x.tolist()
            for x in (rows[run_starts], starts[run_starts], ends, families[run_starts])
        )
    )


def _extract_segments(
    texts: DataFrame, ranges_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract segments covering the substrings starting in each range, with origin and family."""

    def slice_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            contents = chunk["text"].cast(pa.binary()).to_pylist()
            records = []
            for row, start, end, family in _merge_adjacent_ranges(chunk["ranges"]):
                for first in range(start, end, _MAX_SEGMENT_STARTS):
                    last = min(first + _MAX_SEGMENT_STARTS, end) - 1
                    records.append(
                        (row, first, contents[row][first : last + min_bytes], family)
                    )
            rows, starts, segments, families = map(list, zip(*records, strict=True))
            columns = {"start": np.int32(starts), "text": segments, "family": families}
            yield pa.record_batch(
                {name: chunk[name].take(rows) for name in DOCUMENT_KEY} | columns
            )

    schema = "doc long, variant int, start int, text binary, family long"
    return (
        texts.join(ranges_df, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .mapInArrow(slice_texts, schema)
    )


def _concat_segments(stretches: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """Concatenate segments in document order; return the symbols, origins and offsets."""
    sorted_segments = stretches.sort_by(
        [(name, "ascending") for name in _ORIGIN_DTYPES]
    )
    data, offsets = concat_text_bytes(sorted_segments["text"])
    # Byte 255 never occurs in UTF-8, so adding 1 frees symbol 0 for use as a segment terminator.
    symbols = data + 1
    symbols[offsets[1:] - 1] = 0
    sources = sorted_segments.select(list(_ORIGIN_DTYPES)).append_column(
        "offset", pa.array(offsets[:-1])
    )
    return symbols, sources.to_struct_array()


def _resolve_origins(sources: pa.StructArray, positions: np.ndarray) -> Records:
    """Map positions in the concatenated symbols to their source document and byte offset."""
    doc, variant, start, offset = (field.to_numpy() for field in sources.flatten())
    source_idx = np.searchsorted(offset, positions, side="right") - 1
    starts = (start[source_idx] + positions - offset[source_idx]).astype(np.int32)
    return {"doc": doc[source_idx], "variant": variant[source_idx], "start": starts}


def _build_repeat_ranges(
    sources: pa.StructArray, is_repeat: np.ndarray
) -> pa.RecordBatch:
    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False))
    counts = (boundaries[1::2] - boundaries[::2]).astype(np.int32)
    return pa.record_batch(
        _resolve_origins(sources, boundaries[::2]) | {"count": counts}
    )


def _find_repeats_local(
    stretches: DataFrame, min_bytes: int, n_blocks: int
) -> DataFrame:
    """Find repeats in small families: hash-partition by family, then sort each block in memory."""

    def find_block_repeats(block: pa.Table) -> pa.Table:
        symbols, sources = _concat_segments(pa.concat_batches(block.to_batches()))
        positions, order = sort_suffixes_in_memory(symbols, min_bytes)
        is_repeat = np.zeros(len(symbols), bool)
        is_repeat[positions] = True
        is_repeat[positions[np.minimum.reduceat(order.permutation, order.firsts)]] = (
            False
        )
        return pa.table(_build_repeat_ranges(sources, is_repeat))

    block_id = F.pmod(F.xxhash64("family"), n_blocks)
    return (
        stretches.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(find_block_repeats, _RANGES_SCHEMA)
    )


def _find_repeats_distributed(
    stretches: DataFrame, min_bytes: int, n_symbols: int, bucket_records: int
) -> DataFrame:
    """Find repeats in large families: split into blocks, then sort suffixes across all blocks."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, sources in map(
            _concat_segments, split_batches(batches, size=bucket_records // 2)
        ):
            source_list = pa.ListArray.from_arrays([0, len(sources)], sources)
            yield pa.record_batch(
                {"sources": source_list, "bytes": [compress_ints(symbols)]}
            )

    def resolve_block_origins(block: pa.StructScalar, positions: np.ndarray) -> Records:
        return _resolve_origins(block["sources"].values, positions)

    def flags_to_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sources, flags in zip(batch["sources"], batch["verdicts"], strict=True):
                yield _build_repeat_ranges(sources.values, decompress_ints(flags, bool))

    source_type = "struct<doc: long, variant: int, start: int, offset: long>"
    schema = f"sources array<{source_type}>, bytes binary"
    packed_df = stretches.sort("family", *_ORIGIN_DTYPES).mapInArrow(
        build_blocks, schema
    )
    blocks_df = stage(packed_df.withColumn("block", F.monotonically_increasing_id()))
    with suffix_sort(
        SymbolBlocks(blocks_df, "bytes", n_symbols, 0xFF), min_bytes, bucket_records
    ) as sort:
        flags_df = flag_duplicates(sort, resolve_block_origins, _ORIGIN_DTYPES)
    return flags_df.join(blocks_df.select("block", "sources"), "block").mapInArrow(
        flags_to_ranges, _RANGES_SCHEMA
    )


def find_repeated_starts(
    docs: DataFrame, min_bytes: int, bucket_records: int
) -> DataFrame:
    """Return, per document key, the byte ``ranges`` where repeats of earlier substrings start."""
    texts_df = select_key_and_text(docs)
    candidates_df = find_duplicate_candidates(
        texts_df, _hash_byte_units, min_bytes, gram=(min_bytes + 1) // 2
    )
    segments_df = stage(_extract_segments(texts_df, candidates_df, min_bytes))
    families_df = stage(
        segments_df.groupBy("family").agg(F.sum(F.length("text") + 1).alias("size"))
    )
    is_large = F.col("size") > bucket_records // 2
    n_symbols, n_large_symbols = families_df.agg(
        F.sum("size"), F.sum(F.when(is_large, F.col("size")))
    ).first()

    large_families_df = stage(families_df.where(is_large))
    small_df = segments_df.join(large_families_df, "family", "left_anti")
    repeats_df = _find_repeats_local(
        small_df, min_bytes, 8 * (n_symbols or 0) // bucket_records + 1
    )
    if n_large_symbols:
        large_df = segments_df.join(large_families_df, "family", "left_semi")
        repeats_df = repeats_df.union(
            _find_repeats_distributed(
                large_df, min_bytes, n_large_symbols, bucket_records
            )
        )
    ranges = F.collect_list(F.struct("start", "count")).alias("ranges")
    doc_ranges_df = stage(repeats_df.groupBy(*DOCUMENT_KEY).agg(ranges))
    discard_materialized(candidates_df, segments_df, families_df, large_families_df)
    return doc_ranges_df


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_records: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then byte offset. They may overlap but never span
    documents. Returns ``doc_id``, ``n_bytes``, the half-open ``removed_spans``, ``n_removed`` and
    the ``kept`` bytes for each input row. Removal may split a multi-byte character in ``kept``.
    ``bucket_records`` affects only partitioning, not the result.

    Null and empty texts have zero bytes. Rows with the same id and text count as one document.
    Different texts with the same id are ordered by text hash. Texts with a null id are also
    ordered by hash, and sort after all ids below 2**62.
    """

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            contents, deduplicated = chunk["text"].cast(pa.binary()).to_pylist(), []
            spans = [
                extend_and_merge_ranges(ranges, min_bytes - 1)
                for ranges in chunk["ranges"]
            ]
            for content, removed_spans in zip(contents, spans, strict=True):
                boundaries = [
                    0,
                    *(offset for span in removed_spans for offset in span),
                    len(content),
                ]
                deduplicated.append(
                    b"".join(
                        content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
                    )
                )
            sizes = np.int64([len(content) for content in contents])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": sizes,
                    "removed_spans": pa.array(spans, SPANS_TYPE),
                    "n_removed": sizes - [len(content) for content in deduplicated],
                    "kept": deduplicated,
                }
            )

    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")
    schema = (
        "doc_id long, n_bytes long, removed_spans array<struct<start: int, end: int>>,"
        " n_removed long, kept binary"
    )
    keyed_df = docs.select(*document_key(), document_id(), document_text())
    ranges_df = find_repeated_starts(docs, min_bytes, bucket_records)
    return keyed_df.join(ranges_df, DOCUMENT_KEY, "left").mapInArrow(
        remove_spans, schema
    )
