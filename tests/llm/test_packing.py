import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

from ridecast.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    min_bins_lower_bound,
)
from ridecast.llm.packing import assemble_sequences, pack_documents
from ridecast.llm.queries import packed_pieces
from ridecast.llm.token_lookup import resolve_tokenizer_path
from tests.llm.test_token_counts import reference_token_ids

VOCABULARY_FILE = "word_bpe_49k.json"


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using dynamic programming over all subsets."""
    dp = [(1, 0)]
    for mask in range(1, 2 ** len(sizes)):
        transitions = (
            (*dp[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        )
        dp.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for n_bins, load, size in transitions
            )
        )
    return dp[-1][0]


def iter_token_chunks(rows, capacity):
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(VOCABULARY_FILE, [row[1] for row in rows]),
        strict=True,
    ):
        for start in range(0, len(ids) + 1, capacity):
            yield doc_id, start, tuple([*ids, 0][start : start + capacity])


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(15, 50), (1, 100)] + [(20, 45)] * 4))
            for _ in range(10)
        ]
        bins = pack_by_bin_completion(sizes, 100, steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            min_bins_lower_bound(sizes, 100)
            <= len(bins)
            == optimal_bin_count(sizes, 100)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert n_improved > 5


def test_bin_completion_packs_all_items_when_step_limit_is_reached():
    sizes = random.Random(2).choices(range(300, 900), k=2000)
    for max_steps in (0, 50, 20_000):
        bins = pack_by_bin_completion(sizes, 2048, max_steps)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
        assert len(bins) <= len(best_fit_decreasing(sizes, 2048))


def test_edge_case_rows_are_chunked_and_packed_contiguously(spark, corpus_dir, rows):
    pieces = packed_pieces(spark, corpus_dir).collect()
    sequences = defaultdict(list)
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (
            doc_id,
            start // 2048,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, start, ids in iter_token_chunks(rows, 2048)
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets and end <= 2048
    assert len(sequences) == -(-sum(piece.length for piece in pieces) // 2048)


def test_sharded_packing_preserves_all_tokens(docs, rows):
    pieces_df = pack_documents(
        docs,
        resolve_tokenizer_path(VOCABULARY_FILE),
        512,
        with_ids=True,
        shard_pieces=90,
    )
    actual = Counter()
    for row in assemble_sequences(pieces_df).collect():
        assert len(row.ids) <= 512
        spans = zip(row.doc_ids, row.offsets, [*row.offsets[1:], None], strict=True)
        actual.update(
            (doc_id, tuple(row.ids[start:end])) for doc_id, start, end in spans
        )
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids in iter_token_chunks(rows, 512)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        pack_documents(no_docs, resolve_tokenizer_path(VOCABULARY_FILE)).collect() == []
    )
