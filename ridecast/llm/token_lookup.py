"""Executor-side tokenization that caches pre-tokens and encodes only cache misses.

A pre-token is a span of text whose boundaries no token crosses. The tokenizer library assigns it
the same ids in isolation as in any surrounding text, so the ids can be cached.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridecast.llm.arrays import (
    Spans,
    expand_ranges,
    lengths_to_offsets,
    split_words,
    concat_text_bytes,
)

# A worker's cache is cleared when it holds this many pre-tokens, or eight times as many ids.
MAX_CACHE_ENTRIES = 2**21

EncodeFn = Callable[[list[str]], list[list[int]]]

# A pre-tokenizer is used only if it preserves the token ids of these texts.
_PROBE_TEXTS = (
    "It's one of the  best,\tisn't it?\n\n  12 345 (naïve) 東京 <|endoftext|> </s> . . end \r\n",
    " in the New York of a  b ́c",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(name: str, content: bytes) -> EncodeFn:
    """Load an encoder from a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary."""
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: processor.encode(texts, num_threads=1)
    raise ValueError(f"{name} is neither a .json nor a .model vocabulary")


def _split_on_spaces(texts: pa.Array, keep_space: bool) -> Spans:
    """Split on single spaces between visible ASCII characters.

    The space is kept at the start of the next span if ``keep_space`` is set, and dropped otherwise.
    """
    data, offsets = concat_text_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    spaces = np.flatnonzero(is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]) + 1
    starts = np.sort(
        np.concatenate([offsets[:-1], spaces if keep_space else spaces + 1])
    )
    ends = np.sort(np.concatenate([offsets[1:] - 1, spaces]))
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def _select_pre_tokenizer(encode: EncodeFn) -> Callable[[pa.Array], Spans]:
    """Return the first pre-tokenizer that preserves the token ids of the probe texts.

    Tokenizers may drop whitespace, attach it to the next word, or prepend a space to every text.
    """
    for pre_tokenize in (
        split_words,
        lambda texts: _split_on_spaces(texts, keep_space=True),
        lambda texts: _split_on_spaces(texts, keep_space=False),
    ):
        spans = pre_tokenize(pa.array(_PROBE_TEXTS))
        ids_per_span = encode(spans.strings(np.arange(len(spans.starts))).to_pylist())
        if list(chain(*ids_per_span)) == list(chain(*encode(list(_PROBE_TEXTS)))):
            return pre_tokenize
    raise ValueError(
        "This tokenizer's tokens span words, so it has no pre-tokens to look up"
    )


class TokenTable(NamedTuple):
    """An open-addressing hash table mapping pre-token hashes to token counts and id offsets."""

    keys: np.ndarray
    lengths: np.ndarray  # -1 marks a free slot
    starts: np.ndarray

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, or the first free slot if it is absent."""
        slot_mask = len(self.keys) - 1
        slots = (hashes & slot_mask).astype(np.int64)
        pending = np.flatnonzero(self.keys[slots] != hashes)
        while len(pending := pending[self.lengths[slots[pending]] >= 0]):
            slots[pending] = (slots[pending] + 1) & slot_mask
            pending = pending[self.keys[slots[pending]] != hashes[pending]]
        return slots

    def insert(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Insert hashes and return their slots. Hashes must be distinct and not yet present."""
        pending = np.arange(len(hashes))
        while len(pending):
            slots = self.slots(hashes[pending])
            self.keys[slots] = hashes[pending]
            is_inserted = self.keys[slots] == hashes[pending]
            self.lengths[slots[is_inserted]] = lengths[pending[is_inserted]]
            pending = pending[~is_inserted]
        return self.slots(hashes)


def empty_table(capacity: int, with_ids: bool = False) -> TokenTable:
    """Allocate a table for ``capacity`` pre-tokens with a load factor of at most 0.5."""
    size = 1 << (2 * max(capacity, 1) - 1).bit_length()
    starts = np.zeros(size if with_ids else 0, np.int32)
    return TokenTable(np.zeros(size, np.uint64), np.full(size, -1, np.int32), starts)


class CachingTokenizer:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(
        self, name: str, content: bytes, cache_entries: int = MAX_CACHE_ENTRIES
    ):
        self.encode = load_encoder(name, content)
        self.pre_tokens = _select_pre_tokenizer(self.encode)
        self._limit = cache_entries
        self._forget(cache_entries)

    def _forget(self, capacity: int) -> None:
        self._table, self._n_entries = empty_table(capacity, with_ids=True), 0
        self._ids, self._n_ids = np.empty(8 * capacity, np.uint32), 0

    def _remember(self, hashes: np.ndarray, pre_tokens: list[str]) -> np.ndarray:
        encoded = self.encode(pre_tokens)
        lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        offsets = self._n_ids + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._n_ids : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._n_entries, self._n_ids = self._n_entries + len(hashes), offsets[-1]
        slots = self._table.insert(hashes, lengths)
        self._table.starts[slots] = offsets[:-1]
        return slots

    def _cached(
        self, spans: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cache slots of the pre-tokens at ``indices``, encoding any cache misses."""
        if (
            self._n_entries + len(indices) > self._limit
            or self._n_ids > 8 * self._limit
        ):
            self._forget(max(self._limit, len(np.unique(hashes))))
        slots = self._table.slots(hashes)
        misses = np.flatnonzero(self._table.lengths[slots] < 0)
        if len(misses):
            new_hashes, first_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            pre_tokens = spans.strings(indices[misses[first_idx]]).to_pylist()
            slots[misses] = self._remember(new_hashes, pre_tokens)[inverse]
        return slots

    def count(self, texts: pa.Array, frequent_table: TokenTable) -> np.ndarray:
        """Count tokens per text using ``frequent_table``, falling back to the cache."""
        spans = self.pre_tokens(texts)
        hashes = spans.hashes()
        lengths = frequent_table.lengths[frequent_table.slots(hashes)]
        misses = np.flatnonzero(lengths < 0)
        slots = self._cached(spans, misses, hashes[misses])
        lengths[misses] = self._table.lengths[slots]
        return np.diff(lengths_to_offsets(lengths)[spans.bounds])

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        spans = self.pre_tokens(texts)
        slots = self._cached(spans, np.arange(len(spans.starts)), spans.hashes())
        lengths = self._table.lengths[slots]
        ids = self._ids[expand_ranges(self._table.starts[slots], lengths)]
        return ids, lengths_to_offsets(lengths)[spans.bounds]


def broadcast_tokenizer(
    spark, path: str, cache_entries: int = MAX_CACHE_ENTRIES
) -> Callable[[], CachingTokenizer]:
    """Broadcast a vocabulary file and return a function that gets the worker's tokenizer.

    Python workers reuse broadcast values across tasks, so a cache stored in one is reused too.
    """
    with open(path, "rb") as file:
        broadcast = spark.sparkContext.broadcast({"vocabulary": file.read()})

    def get_tokenizer() -> CachingTokenizer:
        worker_state = broadcast.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(
                path, worker_state["vocabulary"], cache_entries
            )
        return worker_state["tokenizer"]

    return get_tokenizer
