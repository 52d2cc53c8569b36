from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ridecast.llm.columnar import compress_ints, decompress_ints
from ridecast.llm.difference_cover import (
    SymbolBlocks,
    sort_suffixes_in_memory,
    suffix_sort,
)
from ridecast.llm.queries import repeated_bytes
from ridecast.llm.sample_sort import rank_records, sort_key
from ridecast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import row_multiset


def reference_suffix_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(content[start : start + min_length])
        n_spans = np.count_nonzero(
            np.diff(duplicate_mask, prepend=False) & duplicate_mask
        )
        deduped = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(content),
            duplicate_mask.sum(),
            n_spans,
            deduped,
        )
    return [results[row] for row in rows]


def test_report_matches_reference_on_edge_case_rows(spark, corpus_dir, rows):
    expected = [
        (*counts, sha256(deduped).hexdigest())
        for *counts, deduped in reference_suffix_dedup(rows, 100)
    ]
    assert row_multiset(repeated_bytes(spark, corpus_dir)) == Counter(expected)


def test_dedup_matches_reference_when_groups_exceed_bucket_size(docs, rows):
    result_df = remove_repeated_bytes(docs, bucket_records=8000)
    expected = [
        (doc_id, deduped) for doc_id, *_, deduped in reference_suffix_dedup(rows, 100)
    ]
    assert row_multiset(result_df, "doc_id", "kept") == Counter(expected)


@pytest.mark.parametrize("depth", [1, 4, 5, 6, 7, 17, 100])
def test_in_memory_sort_ranks_suffixes_by_prefix(depth):
    symbols = np.random.default_rng(depth).choice(
        np.uint8([0, 1, 2]), 3000, p=[0.002, 0.988, 0.01]
    )
    positions, order = sort_suffixes_in_memory(symbols, depth)
    prefixes = {
        i: bytes(symbols[i : i + depth]) for i in range(len(symbols) - depth + 1)
    }
    assert positions.tolist() == [
        i for i, prefix in prefixes.items() if 0 not in prefix
    ]
    expected = np.unique([prefixes[i] for i in positions], return_inverse=True)[1]
    assert order.ranks().tolist() == expected.tolist()


def test_distributed_sort_ranks_suffixes_by_prefix(spark):
    rng, depth = np.random.default_rng(2), 20
    texts = [rng.choice([1, 2], size, p=[0.9, 0.1]) for size in (400, 401, 402)]
    rows = [(block_id, compress_ints(text)) for block_id, text in enumerate(texts)]
    blocks_df = spark.createDataFrame(rows, "block long, symbols binary").coalesce(1)
    with suffix_sort(
        SymbolBlocks(blocks_df, "symbols", 1203, 2), depth, bucket_records=500
    ) as suffixes:
        ranks_df, _ = rank_records(suffixes)
    prefix_ranks = {
        (tuple(texts[block_id][start : start + depth]), rank)
        for block_id, compressed_ranks in ranks_df.collect()
        for start, rank in enumerate(
            decompress_ints(pa.scalar(compressed_ranks))[: 1 - depth]
        )
    }
    prefixes, ranks = zip(*sorted(prefix_ranks), strict=True)
    assert len(set(prefixes)) == len(prefixes) > 100
    assert min(ranks) > 0 and (np.diff(ranks) > 0).all()


def test_composite_sort_key_preserves_order_of_wide_columns():
    columns = np.random.default_rng(3).integers(0, 4, (3, 500), np.uint64) << 61
    sorted_rows = columns.T[np.argsort(sort_key(*columns))].tolist()
    assert sorted_rows == sorted(columns.T.tolist())


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []
