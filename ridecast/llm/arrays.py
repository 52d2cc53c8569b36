"""Vectorized helpers for text batches on executors: word splitting, hashing and range merging."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for each step's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19

# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 32


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``column``."""
    # Allocate and free a large array so the C allocator reuses memory for smaller ones. Otherwise
    # the OS zeroes new pages for each allocation, which would account for half of the runtime.
    np.empty(2**25 - 2**13, np.uint8)
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        chunk_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


class Spans(NamedTuple):
    """Byte spans in a batch of texts. Text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _GOLDEN
        for offset in range(0, _LONG_SPAN, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunks = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunks)
        for i in np.flatnonzero(lengths > _LONG_SPAN):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the selected spans as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[expand_ranges(self.starts[indices], lengths)]
        buffers = pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(len(lengths), *buffers)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their offsets."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, line_feed
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def find_byte_spans(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find maximal runs of bytes where ``mask`` is true. The mask must exclude newlines."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> Spans:
    """Split texts into word spans on ASCII whitespace."""
    data, offsets = concat_text_bytes(texts)
    return find_byte_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` hashes by recursive doubling."""
    if width == 1:
        return hashes
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hashes(hashes, width - suffix_width)
    window_hashes = prefix_hashes[:-suffix_width] * pow(_GOLDEN, suffix_width, 2**64)
    window_hashes += (hashes if suffix_width == 1 else prefix_hashes)[
        width - suffix_width :
    ]
    return window_hashes


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and text index of each window of ``width`` items that fits in one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return expand_ranges(bounds[:-1], counts), lengths_to_segment_ids(counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a flat array of indices, preserving range order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


class SortOrder(NamedTuple):
    """A sort permutation and the start index of each run of equal elements within it."""

    permutation: np.ndarray
    firsts: np.ndarray

    def run_lengths(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.permutation))

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        """Scatter each run's value to the original positions of its elements."""
        values = np.empty(len(self.permutation), run_values.dtype)
        values[self.permutation] = np.repeat(run_values, self.run_lengths())
        return values

    def ranks(self) -> np.ndarray:
        return self.spread(np.arange(len(self.firsts)))


def stable_argsort(keys: np.ndarray) -> SortOrder:
    """Return the stable sort order of unsigned 64-bit keys.

    NumPy's sort is several times faster than argsort, so this sorts packed values with the key's
    high bits on top and its index in the low bits. A second sort fixes the few keys that
    truncation leaves out of order.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> max(bit_length(keys) + index_bits - 64, 0)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    permutation = (packed & (2**index_bits - 1)).view(np.int64)
    sorted_keys = keys[permutation]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        permutation = permutation[correction]
        sorted_keys = sorted_keys[correction]
    return SortOrder(permutation, find_run_starts(sorted_keys))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
