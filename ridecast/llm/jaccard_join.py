"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

Shingle document frequencies are first computed over the whole corpus. They order each document's
shingles from rare to frequent and bound its overlap with the rest of the corpus, which prunes most
documents. The remaining sets are deduplicated and then joined using the token-group matrix.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridecast.llm.arrays import (
    lengths_to_offsets,
    stable_argsort,
    find_run_starts,
    rolling_hashes,
    window_starts,
)
from ridecast.llm.columnar import RECORDS_PER_BUCKET
from ridecast.llm.documents import DOCUMENT_KEY, select_key_and_row
from ridecast.llm.ngram_tables import (
    LOOKUP_RESULTS_SCHEMA,
    Block,
    build_lookup_results,
    bucket_ranges,
    explode_ngrams,
    map_blocks,
    sum_counts,
    build_word_blocks,
)
from ridecast.llm.staging import stage
from ridecast.llm.token_groups import MAX_GROUP_MEMBERS, cluster_similar_sets
from ridecast.storage.workspace import discard_materialized

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "family": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "n_probed": pa.int32(),
        "n_indexed": pa.int32(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int32(), "doc_id": pa.int64(), "size": pa.int64()}
)


def _extract_shingles(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its distinct (document, shingle) index pairs."""
    starts, doc_indices = window_starts(block.bounds, width)
    hashes = [rolling_hashes(block.words, width)[starts]]
    doc_indices = [doc_indices]
    for length in range(1, width):
        if len(short_docs := np.flatnonzero(np.diff(block.bounds) == length)):
            hashes.append(rolling_hashes(block.words, length)[block.bounds[short_docs]])
            doc_indices.append(short_docs)
    order = stable_argsort(shingles := np.concatenate(hashes))
    pairs = np.sort(np.concatenate(doc_indices) << 32 | order.ranks())
    pairs = pairs[find_run_starts(pairs)]
    return shingles[order.permutation[order.firsts]], pairs >> 32, pairs & (2**32 - 1)


def _log_document_frequencies(bucket: pa.Table) -> pa.Table:
    """Compute each shingle's log-scaled document frequency; 0 means it occurs in one document."""
    _, doc_freqs, order = sum_counts(bucket)
    return build_lookup_results(
        bucket, order.spread(np.ceil(4 * np.log2(doc_freqs)).astype(np.uint8))
    )


def _build_set_record(
    shingles: np.ndarray, log_freqs: np.ndarray, threshold: Fraction
) -> tuple:
    """Build the ``_SET_SCHEMA`` record for a document with enough shared shingles to match.

    ``shingles`` must be sorted. By prefix filtering (Xiao et al., 2008), two similar sets share a
    token among the larger set's first ``n_probed`` and the smaller set's first ``n_indexed``.
    ``family`` is a min-hash that ignores the rarest shingles.
    """
    order = np.argsort(log_freqs, kind="stable")[np.count_nonzero(log_freqs == 0) :]
    n_probed = len(order) - ceil(threshold * len(shingles)) + 1
    n_indexed = len(order) - ceil(2 * threshold / (1 + threshold) * len(shingles)) + 1
    min_hash = shingles[log_freqs >= log_freqs[order[n_probed - 1]]][-1]
    return (
        xxhash.xxh3_128_digest(shingles),
        min_hash,
        shingles[order],
        n_probed,
        max(n_indexed, 0),
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, bucket_records: int
) -> DataFrame:
    """Return each row's shingle set ``size``, plus ``_SET_SCHEMA`` fields for join candidates."""

    def extract_document_shingles(block: Block) -> np.ndarray:
        distinct_shingles, _, shingle_indices = _extract_shingles(block, width)
        return distinct_shingles[shingle_indices]

    def build_block_sets(block: Block, log_freqs: np.ndarray) -> pa.Table:
        distinct_shingles, doc_indices, shingle_indices = _extract_shingles(
            block, width
        )
        shingles = distinct_shingles[shingle_indices].view(np.int64)
        log_freqs = log_freqs[shingle_indices]
        sizes = np.bincount(doc_indices, minlength=len(block.documents))
        n_shared = np.bincount(doc_indices[log_freqs > 0], minlength=len(sizes))
        is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
        offsets = lengths_to_offsets(sizes)
        set_records = [None] * len(sizes)
        for i in np.flatnonzero(is_candidate & (sizes > 0)):
            doc_slice = slice(offsets[i], offsets[i + 1])
            set_records[i] = _build_set_record(
                shingles[doc_slice], log_freqs[doc_slice], threshold
            )
        columns = [
            *block.documents.flatten(),
            sizes,
            *pa.array(set_records, pa.struct(_SET_SCHEMA)).flatten(),
        ]
        return pa.table(columns, schema=schema)

    schema = pa.schema([*_DOCUMENT_SCHEMA, *_SET_SCHEMA])
    blocks, n_words = build_word_blocks(docs)
    n_buckets = n_words // bucket_records + 1
    log_freqs = [
        stage(
            explode_ngrams(blocks, extract_document_shingles, n_buckets, buckets)
            .groupBy("bucket")
            .applyInArrow(_log_document_frequencies, LOOKUP_RESULTS_SCHEMA)
        )
        for buckets in bucket_ranges(n_buckets, sweeps=3)
    ]
    return map_blocks(
        blocks, log_freqs, np.uint8, build_block_sets, from_arrow_schema(schema)
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool = False,
    group_members: int = MAX_GROUP_MEMBERS,
    bucket_records: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Return all rows by key; join candidates also get their component's ``first`` document."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    documents = _build_shingle_sets(
        docs, shingle_words, exact_threshold, bucket_records
    )
    doc_sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "doc_id"
    )
    distinct_sets = stage(
        documents.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(doc_sort_key).alias("first"),
            *(F.first(name).alias(name) for name in ("size", *_SET_SCHEMA.names[1:])),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    clustered = cluster_similar_sets(
        distinct_sets, exact_threshold, count_links, group_members
    )
    clustered = stage(
        clustered.join(
            distinct_sets.select("node", "digest", "copies", "first"), "node"
        )
    )
    representatives = stage(
        clustered.groupBy("root").agg(F.min("first").alias("first"))
    )
    discard_materialized(distinct_sets)
    # Replace null digests with per-document values that never match, to avoid null-key join skew.
    digest = F.coalesce("digest", F.concat_ws(" ", *DOCUMENT_KEY).cast("binary")).alias(
        "digest"
    )
    components = clustered.drop("first").join(representatives, "root")
    return documents.select(*_DOCUMENT_SCHEMA.names, digest).join(
        components, "digest", "left"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = False,
    group_members: int = MAX_GROUP_MEMBERS,
    bucket_records: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes the set of 64-bit
    hashes of its ``shingle_words``-word shingles; a shorter text is a single shingle. Two documents
    are linked if their Jaccard similarity is greater than or equal to ``threshold``.
    ``count_links`` adds ``n_links``, which takes quadratic time in large near-duplicate clusters.
    ``group_members`` and ``bucket_records`` affect only the data layout, not the result.

    Null and empty texts have no shingles and are never linked. Duplicate rows are linked like any
    other identical texts. Rows with a null id are linked as usual, and ``component_id`` is null
    only if every id in the component is null.
    """
    clustered = _cluster_documents(
        docs, shingle_words, threshold, count_links, group_members, bucket_records
    )
    n_links = F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias(
        "n_links"
    )
    return clustered.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        *([n_links] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the smallest-id row of each ``near_duplicate_groups`` component, with all its columns.

    Rows with the same id and text are deduplicated. Ties on id are broken by a hash of the text.
    """
    clustered = _cluster_documents(docs, shingle_words, threshold)
    duplicate_keys = stage(
        clustered.where("doc <> first.doc OR variant <> first.variant").select(
            *DOCUMENT_KEY
        )
    )
    rows = select_key_and_row(docs).join(duplicate_keys, DOCUMENT_KEY, "left_anti")
    return rows.dropDuplicates(DOCUMENT_KEY).select("row.*")
