"""Explode a corpus into hashed n-grams, hash-partitioned into buckets that stay small at scale."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.llm.arrays import SortOrder, split_batches, stable_argsort, split_words
from ridecast.llm.columnar import (
    build_bucket_rows,
    to_binary_cells,
    get_cell_offsets,
    compress_ints,
    decompress_ints,
    from_binary_cells,
)
from ridecast.llm.documents import document_id, document_key, document_text
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

BLOCK_BYTES = 2**22
LOOKUP_RESULTS_SCHEMA = "block long, bucket long, answers binary"

_BLOCKS_SCHEMA = (
    "documents array<struct<doc: long, variant: int, doc_id: long>>, n_words long,"
    " bounds binary, vocabulary binary, codes binary"
)


class Block(NamedTuple):
    """A batch of documents as word hashes; document ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    documents: pa.StructArray
    words: np.ndarray
    bounds: np.ndarray


def read_block(rows: pa.RecordBatch | pa.Table, index: int = 0) -> Block:
    vocabulary = np.frombuffer(rows["vocabulary"][index].as_py(), np.uint64)
    words = vocabulary[decompress_ints(rows["codes"][index])]
    return Block(
        rows["documents"][index].values, words, decompress_ints(rows["bounds"][index])
    )


def build_word_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Stage the corpus as numbered blocks of whole documents; return them and the word count.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=block_bytes):
            words = split_words(pc.ascii_lower(chunk["text"]))
            encoded_words = pc.dictionary_encode(words.hashes())
            documents = chunk.drop_columns("text").to_struct_array()
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays(
                        [0, len(documents)], documents
                    ),
                    "n_words": [len(encoded_words)],
                    "bounds": [compress_ints(words.bounds)],
                    "vocabulary": [encoded_words.dictionary.to_numpy().tobytes()],
                    "codes": [compress_ints(encoded_words.indices.to_numpy())],
                }
            )

    texts = docs.select(*document_key(), document_id(), document_text())
    encoded = texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    blocks = stage(encoded.withColumn("block", F.monotonically_increasing_id()))
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def assign_bucket(ngram: Column, n_buckets: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(ngram, 32) * n_buckets, 32).alias("bucket")


def bucket_ranges(n_buckets: int, sweeps: int) -> list[range]:
    """Split the buckets into one range per pass, limiting disk usage to a single pass's shuffle."""
    step = -(-n_buckets // sweeps)
    return [
        range(start, min(start + step, n_buckets))
        for start in range(0, n_buckets, step)
    ]


def explode_ngrams(
    blocks: DataFrame,
    ngram_fn: Callable[[Block], np.ndarray],
    n_buckets: int,
    bucket_range: range,
) -> DataFrame:
    """Return each block's distinct ``ngrams`` and ``counts`` for the buckets in ``bucket_range``.

    Counts are pre-aggregated, so a block emits one record per n-gram regardless of its frequency.
    """

    def get_bucket_ids(ngrams: np.ndarray) -> np.ndarray:
        return ((ngrams >> 32) * n_buckets) >> 32

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block_id in enumerate(batch["block"].to_pylist()):
                ngrams = ngram_fn(read_block(batch, i))
                buckets = get_bucket_ids(ngrams)
                selected = ngrams[
                    (buckets >= bucket_range.start) & (buckets < bucket_range.stop)
                ]
                distinct, counts = np.unique(selected, return_counts=True)
                counts = counts.astype(np.uint32)
                yield build_bucket_rows(
                    block_id, get_bucket_ids(distinct), ngrams=distinct, counts=counts
                )

    return blocks.mapInArrow(
        count_ngrams, "block long, bucket long, ngrams binary, counts binary"
    )


def sum_counts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, SortOrder]:
    """Return a bucket's distinct n-grams, their total counts, and the sort order of its records."""
    ngrams = from_binary_cells(bucket["ngrams"], np.uint64)
    counts = from_binary_cells(bucket["counts"], np.uint32)
    order = stable_argsort(ngrams - ngrams.min())
    totals = np.add.reduceat(counts[order.permutation], order.firsts, dtype=np.int64)
    return ngrams[order.permutation[order.firsts]].view(np.int64), totals, order


def build_lookup_results(bucket: pa.Table, values: np.ndarray) -> pa.Table:
    """Encode one lookup value per record in a bucket, keyed by the record's source block."""
    offsets = get_cell_offsets(bucket["ngrams"], np.int64)
    return bucket.select(["block", "bucket"]).append_column(
        "answers", to_binary_cells(values, offsets)
    )


def map_blocks(
    blocks: DataFrame,
    lookup_results: list[DataFrame],
    dtype: np.dtype,
    block_fn: Callable[[Block, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each block and the lookup results for its distinct n-grams.

    Runs as many passes as there are DataFrames in ``lookup_results``, then discards the
    materialized blocks and lookup results.
    """

    def process_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        return block_fn(
            read_block(block),
            from_binary_cells(rows.sort_by("bucket")["answers"], dtype),
        )

    inputs = (blocks, reduce(DataFrame.union, lookup_results))
    results = []
    for pass_index in range(len(lookup_results)):
        in_pass = F.pmod(F.xxhash64("block"), len(lookup_results)) == pass_index
        block_groups, lookup_groups = (
            df.where(in_pass).groupBy("block") for df in inputs
        )
        results.append(
            stage(
                block_groups.cogroup(lookup_groups).applyInArrow(process_block, schema)
            )
        )
    discard_materialized(blocks, *lookup_results)
    return reduce(DataFrame.union, results)
