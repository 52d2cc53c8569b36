"""Language model scoring with stupid backoff (Brants et al., 2007), implemented with joins.

The model is a hash-partitioned table of n-gram counts that is never collected to a single node.
Documents are exploded into n-grams with the same partitioning and joined to it. The counts are
then mapped back to their documents, where backoff is applied per word and the scores are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.arrays import (
    SortOrder,
    stable_argsort,
    lengths_to_segment_ids,
    find_run_starts,
    rolling_hashes,
    window_starts,
)
from ridecast.llm.columnar import RECORDS_PER_BUCKET, from_binary_cells
from ridecast.llm.ngram_tables import (
    LOOKUP_RESULTS_SCHEMA,
    Block,
    build_lookup_results,
    assign_bucket,
    bucket_ranges,
    explode_ngrams,
    map_blocks,
    sum_counts,
    build_word_blocks,
)
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
)


class NgramCounts(NamedTuple):
    """N-gram model: count ``n`` per hashed ``ngram`` up to ``order``, from ``n_words`` words."""

    table: DataFrame
    order: int
    n_words: int


def _hash_ngrams(block: Block, order: int) -> np.ndarray:
    """Return a block's n-gram hashes: all unigrams, then all bigrams, and so on up to ``order``."""
    return np.concatenate(
        [
            rolling_hashes(block.words, n)[window_starts(block.bounds, n)[0]]
            for n in range(1, order + 1)
        ]
    )


def _iter_ngram_passes(
    blocks_df: DataFrame, order: int, n_buckets: int
) -> Iterator[tuple[range, DataFrame]]:
    for buckets in bucket_ranges(n_buckets, sweeps=order + 1):
        yield buckets, explode_ngrams(
            blocks_df, partial(_hash_ngrams, order=order), n_buckets, buckets
        )


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    def count_bucket(bucket: pa.Table) -> pa.Table:
        ngrams, totals, _ = sum_counts(bucket)
        return pa.table({"ngram": ngrams, "n": totals}).filter(totals >= min_count)

    return ngrams_df.groupBy("bucket").applyInArrow(count_bucket, "ngram long, n long")


def _join_counts(
    ngrams_df: DataFrame, counts_df: DataFrame, dtype: np.dtype
) -> DataFrame:
    """Left-join n-grams to the count table per bucket. Unmatched n-grams get a count of 0."""

    def join_bucket(bucket: pa.Table, counts: pa.Table) -> pa.Table:
        indices = pc.index_in(
            from_binary_cells(bucket["ngrams"], np.int64),
            counts["ngram"].combine_chunks(),
        )
        return build_lookup_results(
            bucket, counts["n"].take(indices).fill_null(0).to_numpy().astype(dtype)
        )

    return (
        ngrams_df.groupBy("bucket")
        .cogroup(counts_df.groupBy("bucket"))
        .applyInArrow(join_bucket, LOOKUP_RESULTS_SCHEMA)
    )


def _count_in_document(sort_order: SortOrder, doc_indices: np.ndarray) -> np.ndarray:
    """Count each n-gram within its document. A stable sort keeps those occurrences contiguous."""
    run_starts = find_run_starts(
        lengths_to_segment_ids(sort_order.run_lengths()),
        doc_indices[sort_order.permutation],
    )
    doc_runs = SortOrder(sort_order.permutation, run_starts)
    return doc_runs.spread(doc_runs.run_lengths().astype(np.int32))


def _score_block(
    block: Block,
    joined: np.ndarray,
    order: int,
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    """Score a block's documents, given the ``joined`` count of each of its distinct n-grams."""
    doc_lengths = np.diff(block.bounds)
    word_to_doc = lengths_to_segment_ids(doc_lengths)
    windows = [window_starts(block.bounds, n) for n in range(1, order + 1)]
    sort_order = stable_argsort(_hash_ngrams(block, order))
    ngram_counts = sort_order.spread(joined).astype(np.int64)
    if leave_out:
        ngram_to_doc = np.concatenate(
            [doc_indices for _, doc_indices in windows], dtype=np.int32
        )
        ngram_counts = np.maximum(
            ngram_counts - _count_in_document(sort_order, ngram_to_doc), 0
        )
    # ``context_counts[i]`` is the count of the (n-1)-gram that starts at word ``i``.
    context_counts = np.maximum(n_words - leave_out * doc_lengths[word_to_doc], 1)
    scores = 1 / context_counts
    backed_off = np.zeros(len(word_to_doc), bool)
    for n, (starts, _) in enumerate(windows, 1):
        counts, ngram_counts = np.split(ngram_counts, [len(starts)])
        last_indices = starts + n - 1
        is_unseen = counts == 0
        frequencies = counts / np.maximum(context_counts[starts], 1)
        scores[last_indices] = np.where(
            is_unseen, backoff * scores[last_indices], frequencies
        )
        backed_off[last_indices], context_counts[starts] = is_unseen, counts
        if n == 1:
            is_unknown = is_unseen
    sum_by_doc = partial(np.bincount, minlength=len(doc_lengths))
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "n_words": doc_lengths,
            "n_unknown": sum_by_doc(word_to_doc[is_unknown]),
            "n_backed_off": sum_by_doc(word_to_doc[backed_off]),
            "log10_score": sum_by_doc(word_to_doc, np.log10(scores)).astype(float),
        }
    )


def count_ngrams(
    docs: DataFrame, order: int = NGRAM_ORDER, bucket_records: int = RECORDS_PER_BUCKET
) -> NgramCounts:
    """Count all n-grams in a trusted reference corpus for use in scoring other documents."""
    blocks_df, n_words = build_word_blocks(docs)
    passes = _iter_ngram_passes(blocks_df, order, order * n_words // bucket_records + 1)
    count_dfs = [
        stage(_build_count_table(ngrams_df, min_count=1)) for _, ngrams_df in passes
    ]
    discard_materialized(blocks_df)
    return NgramCounts(reduce(DataFrame.union, count_dfs), order, n_words)


def score_documents(
    docs: DataFrame,
    model: NgramCounts | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    bucket_records: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Score each document with ``model``, or with leave-one-out counts from ``docs`` if omitted.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
    ``backoff`` for each word dropped from its context. An unknown word backs off once more, to
    1 / corpus word count. Text is split on ASCII whitespace and A-Z is lowercased. N-grams never
    cross document boundaries and are identified by 64-bit hashes.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backed_off``, the summed ``log10_score`` and
    ``perplexity`` (lower for more typical text) for each row. Null and empty texts get a score of 0
    and a null perplexity. IDs do not affect scoring and may be null, and duplicate rows are treated
    as separate documents.
    """
    leave_out = model is None
    order = order if leave_out else model.order
    if order < 1:
        raise ValueError("The order must be at least 1")
    blocks_df, n_input_words = build_word_blocks(docs)
    n_words = n_input_words if leave_out else model.n_words
    n_buckets = order * max(n_input_words, n_words) // bucket_records + 1
    joined_dfs = []
    dtype = np.min_scalar_type(n_words)
    for buckets, ngrams_df in _iter_ngram_passes(blocks_df, order, n_buckets):
        # Singleton n-grams have a leave-one-out count of 0, so they can be pruned.
        counts_df = (
            _build_count_table(ngrams_df, min_count=2) if leave_out else model.table
        )
        counts_df = counts_df.select(
            "ngram", "n", assign_bucket(F.col("ngram"), n_buckets)
        )
        counts_df = counts_df.where(F.col("bucket").between(buckets[0], buckets[-1]))
        joined_dfs.append(stage(_join_counts(ngrams_df, counts_df, dtype)))
    score_fn = partial(
        _score_block, order=order, n_words=n_words, backoff=backoff, leave_out=leave_out
    )
    scores_df = map_blocks(blocks_df, joined_dfs, dtype, score_fn, _SCORES_SCHEMA)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )
