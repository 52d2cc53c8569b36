"""Suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. Sort the triples at positions 1 and 2 modulo 3 (the sample) and name each one by its rank.
2. Recursively sort the suffixes of the reduced string of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after a common shift of
   0, 1 or 2, so two symbols and two ranks are enough to compare them.
4. Compare adjacent suffixes in the same way to detect equal prefixes.

Only the first ``depth`` symbols of a suffix are compared, so the recursion ends after a few levels
regardless of text size. A rank covers whole triples only, so each record also stores the trailing
symbols of the prefix to keep comparisons exact. Symbol 0 is the string terminator, and prefixes
that would cross it are excluded.

``suffix_sort`` runs each of these sorts as a shuffle. ``sort_suffixes_in_memory`` runs the same
steps within a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.llm.arrays import SortOrder, stable_argsort
from ridecast.llm.columnar import compress_ints, decompress_ints
from ridecast.llm.sample_sort import (
    Records,
    SortSpec,
    rank_records,
    sort_key,
    complete_record_mask,
)
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized


class SymbolBlocks(NamedTuple):
    """Rows with a ``block`` id and compressed symbols in ``column``, ``length`` symbols in total."""

    blocks: DataFrame
    column: str
    length: int
    highest: int


def _sample_positions(length: int) -> np.ndarray:
    """Return the positions 1 modulo 3, followed by the positions 2 modulo 3.

    Each half runs past the end of the input, so that a 0 separates them in the reduced string.
    """
    return np.append(np.arange(1, length + 1, 3), np.arange(2, length + 1, 3))


def _shift_symbols(symbols: np.ndarray, shifts: Iterable[int]) -> list[np.ndarray]:
    shifts = list(shifts)
    padded = np.pad(symbols, (0, max(shifts)))
    return [padded[shift : shift + len(symbols)] for shift in shifts]


def _sample_triples(symbols: np.ndarray) -> list[np.ndarray]:
    padded = np.pad(symbols, (0, 3))
    positions = _sample_positions(len(symbols))
    return [padded[shift:][positions] for shift in range(3)]


def _symbols_to_records(symbols: list[np.ndarray]) -> Records:
    return {f"symbol{i}": column for i, column in enumerate(symbols)}


def _get_dtypes(records: Records) -> dict[str, np.dtype]:
    return {name: column.dtype for name, column in records.items()}


def _argsort_tuples(tuples: Records) -> SortOrder:
    return stable_argsort(sort_key(*tuples.values()))


def _build_tuple_sort_spec(
    strings: SymbolBlocks, tuples: Callable, n_records: int, bucket_records: int
) -> SortSpec:
    column = strings.column
    symbol_dtype = np.min_scalar_type(strings.highest)
    return SortSpec(
        strings.blocks,
        lambda row: _symbols_to_records(
            tuples(decompress_ints(row[column], symbol_dtype))
        ),
        _argsort_tuples,
        _get_dtypes(_symbols_to_records(tuples(np.empty(0, symbol_dtype)))),
        n_records,
        bucket_records,
    )


def _name_triples(strings: SymbolBlocks, bucket_records: int) -> SymbolBlocks:
    """Build the reduced string by assigning each sampled triple a lexicographic name.

    Triples of single-byte symbols are bit-packed into a name instead of being ranked.
    """
    column = strings.column
    length = 2 * strings.length // 3 + 1
    if strings.highest > 0xFF:
        names, max_name = rank_records(
            _build_tuple_sort_spec(strings, _sample_triples, length, bucket_records)
        )
        return SymbolBlocks(names, "verdicts", length, max_name)

    def pack_triples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, symbols in zip(
                batch["block"].to_pylist(), batch[column], strict=True
            ):
                a, b, c = _sample_triples(decompress_ints(symbols, np.uint32))
                names = np.where(a * b * c > 0, a << 16 | b << 8 | c, 0)
                yield pa.record_batch(
                    {"block": [block], "names": [compress_ints(names)]}
                )

    names = strings.blocks.select("block", column).mapInArrow(
        pack_triples, "block long, names binary"
    )
    return SymbolBlocks(stage(names), "names", length, 2**24 - 1)


def merge_order(suffixes: Records) -> SortOrder:
    """Sort suffixes by two leading symbols, ``near`` and ``far`` ranks, and trailing symbols."""
    first, second, residue, near_rank, far_rank, *tail_symbols = suffixes.values()
    tail_key = sort_key(*tail_symbols)
    if tail_key.max(initial=0) >> 32:
        tail_key = stable_argsort(tail_key).ranks().astype(np.uint32)
    mod0, mod1, mod2 = (np.flatnonzero(residue == r) for r in (3, 1, 2))

    sample = np.append(mod1, mod2)
    sample = sample[
        stable_argsort(sort_key(near_rank[sample], tail_key[sample])).permutation
    ]
    indices = np.append(mod0, mod1)
    shift1_keys = sort_key(
        first[indices], np.append(near_rank[mod0], far_rank[mod1]), tail_key[indices]
    )
    mod0_order = stable_argsort(shift1_keys[: len(mod0)]).permutation
    mod0 = mod0[mod0_order]
    indices = np.append(mod0, mod2)
    shift2_keys = sort_key(
        first[indices], second[indices], far_rank[indices], tail_key[indices]
    )
    insert_positions = np.searchsorted(
        np.sort(shift1_keys[len(mod0) :]), shift1_keys[mod0_order]
    )
    insert_positions += np.searchsorted(
        np.sort(shift2_keys[len(mod0) :]), shift2_keys[: len(mod0)]
    )
    order = np.insert(sample, insert_positions, mod0)

    # Compare adjacent suffixes by their ranks at the shift where both reach a sampled position.
    residue, near_rank, far_rank = residue[order], near_rank[order], far_rank[order]
    use_far_rank = np.zeros((4, 4), bool)
    use_far_rank[[1, 2, 3], [3, 3, 2]] = True
    left_rank = np.where(
        use_far_rank[residue[:-1], residue[1:]], far_rank[:-1], near_rank[:-1]
    )
    right_rank = np.where(
        use_far_rank[residue[1:], residue[:-1]], far_rank[1:], near_rank[1:]
    )
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = left_rank != right_rank
    for symbols in (first[order], second[order], tail_key[order]):
        is_run_start[1:] |= symbols[1:] != symbols[:-1]
    return SortOrder(order, np.flatnonzero(is_run_start))


def _build_suffix_records(
    symbols: np.ndarray, sample_ranks: np.ndarray, depth: int
) -> Records:
    """Build one ``merge_order`` input record per position. Residue 0 is encoded as 3."""
    ranks = np.zeros(len(symbols) + 1, sample_ranks.dtype)
    ranks[_sample_positions(len(symbols))] = sample_ranks
    shift0_ranks, shift1_ranks, shift2_ranks = _shift_symbols(ranks[:-1], range(3))
    residue = np.tile(np.uint8([3, 1, 2]), len(symbols) // 3 + 1)[: len(symbols)]
    first, second, *tail_symbols = _shift_symbols(
        symbols, (0, 1, *range(3 * _recursive_prefix_depth(depth), depth))
    )
    return {
        "first": first,
        "second": second,
        "residue": residue,
        "near": np.where(residue == 3, shift1_ranks, shift0_ranks),
        "far": np.where(residue == 1, shift1_ranks, shift2_ranks),
        **_symbols_to_records(tail_symbols),
    }


def _recursive_prefix_depth(depth: int) -> int:
    """Return the next level's depth: how many triples fit in the prefix after a shift of 2."""
    return (depth - 2) // 3


def sort_suffixes_in_memory(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, SortOrder]:
    """Return the start positions and sort order of a single string's suffixes."""

    def sort_complete_records(
        records: Records, argsort: Callable[[Records], SortOrder]
    ) -> tuple[np.ndarray, SortOrder]:
        positions = np.flatnonzero(complete_record_mask(records))
        return positions, argsort(
            {name: column[positions] for name, column in records.items()}
        )

    def scatter_ranks(positions: np.ndarray, order: SortOrder) -> np.ndarray:
        ranks = np.zeros(len(triples[0]), np.uint32)
        ranks[positions] = order.ranks() + 1
        return ranks

    if _recursive_prefix_depth(depth) < 1:
        return sort_complete_records(
            _symbols_to_records(_shift_symbols(symbols, range(depth))), _argsort_tuples
        )
    triples = _sample_triples(symbols)
    names = scatter_ranks(
        *sort_complete_records(_symbols_to_records(triples), _argsort_tuples)
    )
    sample_ranks = scatter_ranks(
        *sort_suffixes_in_memory(names, _recursive_prefix_depth(depth))
    )
    return sort_complete_records(
        _build_suffix_records(symbols, sample_ranks, depth), merge_order
    )


@contextmanager
def suffix_sort(
    strings: SymbolBlocks, depth: int, bucket_records: int
) -> Iterator[SortSpec]:
    """Rank the sampled suffixes across the cluster and yield a ``SortSpec`` for all suffixes."""
    if _recursive_prefix_depth(depth) < 1:
        extract_prefixes = partial(_shift_symbols, shifts=range(depth))
        yield _build_tuple_sort_spec(
            strings, extract_prefixes, strings.length, bucket_records
        )
        return

    names = _name_triples(strings, bucket_records)
    with suffix_sort(
        names, _recursive_prefix_depth(depth), bucket_records
    ) as sample_spec:
        ranks, max_rank = rank_records(sample_spec)
    discard_materialized(names.blocks)
    column, symbol_dtype, rank_dtype = strings.column, *map(
        np.min_scalar_type, (strings.highest, max_rank)
    )
    yield SortSpec(
        strings.blocks.join(ranks.withColumnRenamed("verdicts", "ranks"), "block"),
        lambda row: _build_suffix_records(
            decompress_ints(row[column], symbol_dtype),
            decompress_ints(row["ranks"], rank_dtype),
            depth,
        ),
        merge_order,
        _get_dtypes(
            _build_suffix_records(
                np.empty(0, symbol_dtype), np.empty(0, rank_dtype), depth
            )
        ),
        strings.length,
        bucket_records,
    )
    discard_materialized(ranks)
