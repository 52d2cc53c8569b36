"""Array-based squared-error regression trees, grown level by level from aggregated statistics.

Rows are vectors of small integer ``codes``. Weights are integers and targets are multiples of a
common power of two, so every sum is exact in double precision regardless of summation order.
``find_best_splits`` therefore selects the same splits whether the sums come from one task or many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import count, groupby, islice
from typing import NamedTuple

import numpy as np

# Sentinel feature indices: a leaf, a node awaiting its sums, or a link to a separate subtree.
LEAF, GROWING, BRANCH = -1, -2, -3

_BUNDLE_BINS = 32

# Number of sums per chunk of nodes, sized to fit in the CPU cache.
_SUMS_PER_CHUNK = 2**15

# Nodes with at most this many rows are batched by size and split without histograms.
_FEW_ROWS = 7

# Up to this many rows per node, multiplying by the split masks is cheaper than using histograms.
_SOME_ROWS = 28

# With at least this many roots, one matrix product is cheaper than a scatter-add per root.
_MANY_ROOTS = 8

# Number of mask elements per batch of rows, sized to fit in the CPU cache.
_SIDES_AT_ONCE = 2**16

# Direction in which a candidate split routes a row. The leaf sentinel routes it to neither child.
_NOWHERE, _LEFT, _RIGHT = range(3)

# Cache a node's sums for its children only if there are at most this many sums per row.
_CACHED_SUMS_PER_ROW = 12

# Block size small enough for BLAS to multiply without first copying either operand.
_PANEL_WIDTH = 32


class Trees(NamedTuple):
    """Nodes of one or more trees in level order. A row goes left if ``low <= code <= high``."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, columns: Mapping[str, Sequence]) -> Trees:
        return cls(*(np.array(columns[name]) for name in cls._fields))

    @property
    def roots(self) -> int:
        return len(self.feature) - 2 * np.count_nonzero(self.feature >= 0)

    def depths(self) -> np.ndarray:
        sizes, start = [self.roots], 0
        while sizes[-1]:
            level = self.feature[start : start + sizes[-1]]
            start = start + sizes[-1]
            sizes.append(2 * np.count_nonzero(level >= 0))
        return np.repeat(np.arange(len(sizes)), sizes)

    def _inherited(self, values: np.ndarray, depth: int) -> np.ndarray:
        """Return a copy of ``values`` with those at ``depth`` propagated to all descendants."""
        values, start, end = values.copy(), 0, self.roots
        for level in count():
            inherited = values[start:end][self.feature[start:end] >= 0].repeat(2)
            if not len(inherited):
                return values
            start, end = end, end + len(inherited)
            if level >= depth:
                values[start:end] = inherited

    def values_at(self, depth: int | None) -> np.ndarray:
        """Return each node's prediction when the trees are truncated at ``depth``."""
        return self.value if depth is None else self._inherited(self.value, depth)

    def apart(self) -> list[Trees]:
        """Return a separate ``Trees`` instance for each tree."""
        if (num_trees := self.roots) == 1:
            return [self]
        tree_ids = self._inherited(np.arange(len(self.feature)), 0)
        nodes_by_tree = (np.flatnonzero(tree_ids == root) for root in range(num_trees))
        return [Trees(*(column[nodes] for column in self)) for nodes in nodes_by_tree]

    def descend(self, codes: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Return the node reached after at most ``depth`` splits, indexed by tree and row."""
        roots, is_internal = self.roots, self.feature >= 0
        left_child = roots + 2 * (np.cumsum(is_internal) - 1)
        nodes = np.arange(roots).repeat(len(codes))
        active = np.arange(roots * len(codes))
        row_start = np.tile(np.arange(len(codes)) * codes.shape[1], roots)
        for _ in islice(count(), depth):
            if not len(active := active[is_internal[nodes[active]]]):
                break
            curr = nodes[active]
            code = codes.take(row_start[active] + self.feature[curr])
            nodes[active] = left_child[curr] + (
                (code < self.low[curr]) | (code > self.high[curr])
            )
        return nodes.reshape(roots, len(codes))


class Splits(NamedTuple):
    """Candidate splits. Index 0, the leaf sentinel, sends all rows left, so its sums are totals."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, widths: Sequence[int], ordered: Sequence[bool]) -> Splits:
        """Build threshold splits for ordered features and one-vs-rest splits for the others."""
        feature = np.repeat(np.arange(len(widths)), widths)
        high = np.concatenate([np.arange(width) for width in widths])
        low = np.where(np.array(ordered)[feature], 0, high)
        return cls(
            np.append(LEAF, feature), np.append(0, low), np.append(max(widths), high)
        )

    def sides(self, codes: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return a mask of the rows sent left by each candidate of features ``[start, end)``."""
        bounds = self.feature.searchsorted(range(start, end + 1))
        low, high = (
            limit.astype(codes.dtype)[:, None] for limit in (self.low, self.high)
        )
        columns = zip(
            codes.T.take(range(start, end), axis=0), map(slice, bounds, bounds[1:])
        )
        return np.vstack(
            [(code >= low[span]) & (code <= high[span]) for code, span in columns]
        ).T

    def goes_right(self, codes: np.ndarray) -> np.ndarray:
        """Return the right-child mask by candidate and row, all False for the leaf sentinel."""
        right = np.logical_not(self.sides(codes, LEAF, codes.shape[1]).T, order="C")
        right[0] = False
        return right

    def trees(
        self, split_ids: Sequence[np.ndarray], values: Sequence[np.ndarray]
    ) -> Trees:
        ids = np.concatenate(split_ids)
        return Trees(
            *(column[ids].astype(np.int32) for column in self), np.concatenate(values)
        )


def _compute_split_gains(
    left_sums: Sequence[np.ndarray], min_leaf: int = 1, penalty: float = 0.0
) -> np.ndarray:
    left_weight = left_sums[0]
    left_total = left_sums[1]
    node_weight = left_weight[:, :1]
    node_total = left_total[:, :1]
    right_weight = node_weight - left_weight
    is_valid = (
        np.minimum(left_weight, right_weight) >= min_leaf if min_leaf > 1 else None
    )
    if penalty:
        gain = left_total * left_total
        right_score = node_total - left_total
        gain /= left_weight + penalty
        right_weight += penalty
        right_score *= right_score
        right_score /= right_weight
        gain += right_score
        gain -= gain[:, :1].copy()
    else:
        gain = left_total * node_weight
        gain -= node_total * left_weight
        gain *= gain
        right_weight *= left_weight
        # Avoid division by zero. The epsilon only affects zero divisors, where the gain is 0.
        right_weight += 1e-300
        gain /= right_weight
    if is_valid is not None:
        gain *= is_valid
    return gain


def find_best_splits(
    left_sums: np.ndarray, min_leaf: int = 1, penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain candidate (the first on ties) and its children's sums.

    ``left_sums`` holds the left child's weight and weighted target sum, by node and candidate.
    """
    split_ids = _compute_split_gains(left_sums, min_leaf, penalty).argmax(axis=1)
    return split_ids, _compute_child_sums(left_sums, split_ids)


def _compute_child_sums(left_sums: np.ndarray, split_ids: np.ndarray) -> np.ndarray:
    (internal,) = split_ids.nonzero()
    child_sums = left_sums[:, :, 0].take(internal, axis=1).repeat(2, axis=1)
    child_sums[:, ::2] = selected_sums = left_sums[:, internal, split_ids[internal]]
    child_sums[:, 1::2] -= selected_sums
    return child_sums


def compute_node_values(
    sums: Sequence[np.ndarray], penalty: float = 0.0, empty: float = 0.0
) -> np.ndarray:
    return np.where(sums[0] > 0, sums[1] / np.maximum(sums[0] + penalty, 1), empty)


def _prime_allocator() -> None:
    # Once a large array has been freed, the C allocator reuses memory for all smaller arrays
    # instead of requesting new pages from the OS at every tree level.
    np.empty(2**25 - 2**16, np.uint8)


class BinnedRows:
    """Binned training rows for building the histograms of many nodes at once.

    Adjacent features are bundled while their combined bin count stays small, so that boolean and
    low-cardinality features do not each require a pass over the rows.
    """

    def __init__(self, codes: np.ndarray, splits: Splits):
        # Each bundle is (first feature, bin index per row, left-child mask by bin and candidate).
        bundles = [(LEAF, np.zeros(len(codes), int), np.ones((1, 1)))]
        for feature in range(codes.shape[1]):
            start = feature
            column = codes[:, feature].astype(int)
            if (
                len(np.unique(combined := column * len(codes) + bundles[-1][1]))
                <= _BUNDLE_BINS
            ):
                start, column = bundles.pop()[0], combined
            _, first_idx, row_bins = np.unique(
                column, return_index=True, return_inverse=True
            )
            bundles.append(
                (start, row_bins, splits.sides(codes[first_idx], start, feature + 1))
            )
        self._codes, self._splits = codes, splits
        self._bins = np.stack([row_bins for _, row_bins, _ in bundles])
        self._bundles, self._bin_count = [], 0
        for row_bins, (start, _, left_mask) in zip(self._bins, bundles):
            bins = slice(self._bin_count, self._bin_count + len(left_mask))
            first_idx = int(splits.feature.searchsorted(start))
            candidates = slice(first_idx, first_idx + left_mask.shape[1])
            self._bundles.append((bins, left_mask.astype(np.float32, "C"), candidates))
            row_bins += bins.start
            self._bin_count = bins.stop
        _prime_allocator()

    def left_sums(
        self, node_ids: np.ndarray, rows: np.ndarray, stats: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Aggregate ``stats`` (weight + 1j * weighted target) for ``find_best_splits``."""
        return self._left_of(self._histograms(node_ids, rows, stats, num_nodes))

    def _histograms(
        self, node_ids: np.ndarray, rows: np.ndarray, stats: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        hist = np.zeros(num_nodes * self._bin_count, stats.dtype)
        offsets = node_ids * self._bin_count
        for row_bins in self._bins:
            indices = row_bins.take(rows, mode="clip")
            indices += offsets
            np.add.at(hist, indices, stats)
        return hist.reshape(num_nodes, self._bin_count)

    def _root_histograms(self, stats: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Build root histograms together from ``stats`` by tree and row, as roots share rows."""
        sums = np.zeros((2 * len(trees), self._bin_count), stats.real.dtype)
        step = _SIDES_AT_ONCE // self._bin_count + 1
        for start in range(0, len(self._codes), step):
            batch = stats[trees, start : start + step]
            bins = self._bins[:, start : start + step]
            one_hot = np.zeros((bins.shape[1], self._bin_count), sums.dtype)
            one_hot[np.arange(len(one_hot)), bins] = 1
            sums += np.concatenate([batch.real, batch.imag]) @ one_hot
        return sums[: len(trees)] + 1j * sums[len(trees) :]

    def _left_of(self, histograms: np.ndarray) -> np.ndarray:
        bin_sums = np.concatenate([histograms.real, histograms.imag])
        left_sums = np.empty((len(bin_sums), len(self._splits.feature)), bin_sums.dtype)
        for bins, left_mask, candidates in self._bundles:
            np.matmul(bin_sums[:, bins], left_mask, out=left_sums[:, candidates])
        return left_sums.reshape(2, len(histograms), left_sums.shape[1]).astype(
            float, copy=False
        )

    def grow(
        self,
        label: np.ndarray,
        weights: np.ndarray,
        depth: int | None,
        empty: float = 0.0,
    ) -> Trees:
        """Grow an unpruned tree per row of ``weights``; a tree without rows predicts ``empty``."""
        return self.grow_paths(label, weights, depth, empty, None)[0]

    def grow_paths(
        self,
        label: np.ndarray,
        weights: np.ndarray,
        depth: int | None,
        empty: float,
        query_goes_right: np.ndarray | None,
    ) -> tuple[Trees, np.ndarray | None]:
        """Grow only the paths that query rows take; also return their leaves, by tree and row.

        ``query_goes_right`` is ``Splits.goes_right`` for those rows. If None, every path is grown.
        """
        root_values = compute_node_values(
            np.stack([weights.sum(axis=1), weights @ label]), empty=empty
        )
        state = _GrowthState(
            root_values, weights > 0, self._goes_right, query_goes_right, depth
        )
        (stats, is_exact), parent_cache = _pack_label_stats(label, weights), None
        # Defer smaller nodes until the larger ones are done, to batch them across all levels.
        while len(state.nodes):
            is_large = state.postpone(_SOME_ROWS if is_exact else 1)
            split_ids, sums, parent_cache = self._split_large(
                state, stats, is_large, parent_cache
            )
            state.split(split_ids, sums)
        state.resume()
        while len(state.nodes):
            state.split(*self._split_medium(state, stats, state.postpone(_FEW_ROWS)))
        state.resume()
        while len(state.nodes):
            state.split(*self._split_small(state, stats))
        return state.finish(self._splits)

    @cached_property
    def _goes_right(self) -> np.ndarray:
        return self._splits.goes_right(self._codes)

    @cached_property
    def _right_by_row(self) -> np.ndarray:
        return self._goes_right.T.copy().view(np.uint8)

    @cached_property
    def _right_bits(self) -> np.ndarray:
        """``_goes_right`` bit-packed with 64 candidates per word, least significant bit first."""
        packed = np.packbits(self._right_by_row, axis=1, bitorder="little")
        return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view("<u8").T.copy()

    @property
    def _worth_deriving(self) -> int:
        return len(self._splits.feature) // _CACHED_SUMS_PER_ROW

    def _summed(
        self, is_large: np.ndarray, sizes: np.ndarray, has_parents: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes to aggregate directly and, per node, the sibling derived from it or -1.

        The larger sibling is derived by histogram subtraction: parent minus smaller sibling.
        """
        is_summed = is_large.copy()
        derived = np.full(len(sizes), -1)
        if has_parents:
            num_pairs = len(sizes) // 2
            larger = np.arange(num_pairs) + num_pairs * (
                sizes[:num_pairs] < sizes[num_pairs:]
            )
            larger = larger[is_large[larger] & (sizes[larger] > self._worth_deriving)]
            derived[larger - num_pairs] = larger
            is_summed[larger - num_pairs], is_summed[larger] = True, False
        return np.flatnonzero(is_summed), derived

    def _split_large(
        self,
        state: _GrowthState,
        stats: np.ndarray,
        is_large: np.ndarray,
        parent_cache: tuple | None,
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Compute ``_GrowthState.split`` inputs from histograms, plus the next ``parent_cache``."""
        sizes = state.known.sizes
        split_ids = np.zeros(len(sizes), int)
        sums = np.empty((2, 2, len(sizes)))
        summed, derived = self._summed(is_large, sizes, parent_cache is not None)
        is_cached = is_large & (sizes > self._worth_deriving)
        cache_idx = is_cached.cumsum() - 1
        cache = np.empty((cache_idx[-1] + 1, self._bin_count), stats.dtype)
        for nodes in _iter_node_chunks(summed, self._bin_count):
            if parent_cache is None and len(nodes) >= _MANY_ROOTS:
                hist = self._root_histograms(stats.reshape(len(sizes), -1), nodes)
            else:
                entries, rows = state.entries_of(nodes)
                node_ids = np.arange(len(nodes)).repeat(sizes[nodes])
                hist = self._histograms(node_ids, rows, stats[entries], len(nodes))
            (direct,), (to_subtract,) = (
                is_large[nodes].nonzero(),
                (derived[nodes] >= 0).nonzero(),
            )
            hist = hist.take(np.concatenate([direct, to_subtract]), axis=0)
            if len(siblings := derived[nodes[to_subtract]]):
                (parents, parent_hist), child_hist = parent_cache, hist[len(direct) :]
                np.subtract(
                    parent_hist.take(parents[siblings], axis=0),
                    child_hist,
                    out=child_hist,
                )
            nodes = np.concatenate([nodes[direct], siblings])
            left_sums = self._left_of(hist)
            split_ids[nodes] = best = _compute_split_gains(left_sums).argmax(axis=1)
            sums[:, 0, nodes] = left_sums[:, np.arange(len(nodes)), best]
            sums[:, 1, nodes] = left_sums[:, :, 0]
            (to_cache,) = is_cached[nodes].nonzero()
            cache[cache_idx[nodes[to_cache]]] = hist.take(to_cache, axis=0)
        return split_ids, sums, (np.tile(cache_idx[split_ids > 0], 2), cache)

    def _split_medium(
        self, state: _GrowthState, stats: np.ndarray, is_medium: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``_GrowthState.split`` inputs with one small matrix product per node."""
        split_ids = np.zeros(len(is_medium), int)
        sums = np.empty((2, 2, len(is_medium)))
        if not len(nodes := np.flatnonzero(is_medium)):
            return split_ids, sums
        nodes = nodes[state.known.sizes[nodes].astype(np.uint16).argsort(kind="stable")]
        sizes, (entries, rows) = state.known.sizes[nodes], state.entries_of(nodes)
        bounds = np.append(0, sizes.cumsum())
        entry_stats = stats.take(entries, mode="clip")
        totals = np.add.reduceat(entry_stats, bounds[:-1]).astype(complex)
        # Summed over either child, this gives the difference squared in ``_compute_split_gains``.
        excess = totals.real.repeat(sizes) * entry_stats.imag
        excess -= totals.imag.repeat(sizes) * entry_stats.real
        max_abs = np.maximum(
            np.add.reduceat(abs(excess), bounds[:-1]) / 2, totals.real**2
        )
        right = np.empty((2, len(nodes)))
        step = _SUMS_PER_CHUNK // len(self._splits.feature) + 1
        for start in range(0, len(nodes), step):
            batch = slice(start, min(start + step, len(nodes)))
            span = slice(bounds[start], bounds[batch.stop])
            exact_dtype = np.float32 if max_abs[batch].max() < 2**24 else float
            terms = np.array([entry_stats.real[span], excess[span]], exact_dtype)
            side_sums = self._sum_right(rows[span], terms, sizes[batch])
            split_ids[nodes[batch]], right[:, batch] = _find_best_splits_by_excess(
                side_sums, totals.real[batch]
            )
        right[1] = (right[1] + right[0] * totals.imag) / totals.real
        sums[:, 1, nodes] = totals.real, totals.imag
        sums[:, 0, nodes] = totals.real - right[0], totals.imag - right[1]
        return split_ids, sums

    def _sum_right(
        self, rows: np.ndarray, terms: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Sum both ``terms`` over the rows that go right, by node and candidate."""
        right = np.empty((2, len(sizes), len(self._splits.feature)), terms.dtype)
        by_node = right.swapaxes(0, 1)
        for size, nodes, span in _iter_equal_size_batches(
            sizes, _SIDES_AT_ONCE // right.shape[2]
        ):
            right_mask = self._right_by_row.take(rows[span].reshape(-1, size), axis=0)
            batch_terms = terms[:, span].reshape(2, -1, size).swapaxes(0, 1)
            np.matmul(batch_terms, right_mask.astype(terms.dtype), out=by_node[nodes])
        return right

    def _split_small(
        self, state: _GrowthState, stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``_GrowthState.split`` inputs for nodes with few rows."""
        sizes = state.known.sizes * state.is_open()
        split_ids = np.zeros(len(sizes), int)
        sums = np.empty((2, 2, len(sizes)))
        for size in range(2, sizes.max() + 1):
            for nodes in _iter_node_chunks(
                np.flatnonzero(sizes == size), 2 ** (size - 1)
            ):
                entries, rows = (
                    x.reshape(-1, size).T.copy() for x in state.entries_of(nodes)
                )
                split_ids[nodes], sums[:, 0, nodes], sums[:, 1, nodes] = self._part(
                    rows, stats[entries]
                )
        return split_ids, sums

    def _part(self, rows: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the best split, left sums and totals for each node (a column of ``rows``).

        A small node has fewer two-way row partitions than candidates, so score each partition once.
        """
        (size, num_nodes), row_stats = rows.shape, np.array(
            [stats.real, stats.imag], float
        )
        bits = self._right_bits.take(rows, axis=1, mode="clip")
        # For each subset excluding the first row: its sums and the candidates that split it off.
        sums = np.empty((2, 2 ** (size - 1), num_nodes))
        split_bits = np.empty((len(bits), *sums.shape[1:]), np.uint64)
        sums[:, 0], split_bits[:, 0] = 0, 2**64 - 1
        for i in range(1, size):
            without_row = slice(2 ** (i - 1))
            with_row = slice(2 ** (i - 1), 2**i)
            np.add(sums[:, without_row], row_stats[:, i, None], out=sums[:, with_row])
            diff_bits = bits[:, i, None] ^ bits[:, :1]
            np.bitwise_and(
                split_bits[:, without_row], diff_bits, out=split_bits[:, with_row]
            )
            split_bits[:, without_row] &= ~diff_bits
        sums[:, 0] = totals = sums[:, -1] + row_stats[:, 0]
        gain = _compute_split_gains(sums.mT).T
        gain *= np.bitwise_or.reduce(split_bits) != 0
        best_gain = gain.max(axis=0)
        best_idx = np.flatnonzero(gain == np.where(best_gain > 0, best_gain, np.nan))
        split_ids = (best_gain > 0) * len(self._splits.feature)
        np.minimum.at(
            split_ids,
            best_idx % num_nodes,
            _find_lowest_set_bits([x.ravel()[best_idx] for x in split_bits]),
        )
        goes_right = self._goes_right.ravel()[split_ids * len(self._codes) + rows]
        return split_ids, totals - (row_stats * goes_right).sum(axis=1), totals


def _pack_label_stats(
    label: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return each entry as weight + 1j * weighted label, and whether their products are exact.

    Counts are summed in single precision when that is exact. Without histograms, a split may be
    scored from either side, which gives the same gain only if the products are also exact.
    """
    max_weight = weights.sum(axis=1).max()
    max_total = (weights @ np.abs(label)).max()
    is_exact = (label == np.rint(label)).all() and max_weight * max_total < 2**52
    fits_float32 = is_exact and max(max_weight, max_total) < 2**24
    stats = np.empty(weights.shape, np.complex64 if fits_float32 else complex)
    stats.real, stats.imag = weights, weights * label
    return stats.ravel(), is_exact


def _find_lowest_set_bits(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of the lowest set bit in each bitset of multiple 64-bit words."""
    indices = np.zeros(len(words[0]), int)
    for word in reversed(words):
        indices *= word == 0
        indices += np.bitwise_count(~word & (word - 1))
    return indices


def _iter_node_chunks(nodes: np.ndarray, sums_per_node: int) -> Iterator[np.ndarray]:
    step = max(_SUMS_PER_CHUNK // sums_per_node, 1)
    return (nodes[start : start + step] for start in range(0, len(nodes), step))


def _iter_equal_size_batches(
    sizes: np.ndarray, batch_rows: int
) -> Iterator[tuple[int, slice, slice]]:
    """Yield (size, nodes, rows) for adjacent equal-size nodes, about ``batch_rows`` rows each."""
    node = row = 0
    for size, group in groupby(sizes.tolist()):
        end = node + len(list(group))
        while num_nodes := min(batch_rows // size + 1, end - node):
            yield size, slice(node, node + num_nodes), slice(
                row, row + num_nodes * size
            )
            node = node + num_nodes
            row = row + num_nodes * size


def _find_best_splits_by_excess(
    side_sums: np.ndarray, node_weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match ``find_best_splits`` using one side's weight and excess; also return those two sums."""
    divisor = node_weight.astype(side_sums.dtype)[:, None] - side_sums[0]
    divisor *= side_sums[0]
    # Avoid division by zero. The epsilon only affects zero divisors, where the gain is 0.
    divisor += 1e-30
    gain = side_sums[1].astype(float)
    gain *= gain
    gain /= divisor
    best = gain.argmax(axis=1)
    return best, side_sums.reshape(2, -1).take(
        best + np.arange(0, gain.size, gain.shape[1]), axis=1
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    indices = (starts + sizes - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


class _NodeEntries:
    """Entries stored contiguously by node. An entry is a flat index into a (tree, row) array."""

    def __init__(self, entries: np.ndarray, sizes: np.ndarray):
        self.entries = entries
        self.sizes = sizes
        self._ends = sizes.cumsum()

    def of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries and sizes of the given nodes."""
        sizes = self.sizes[nodes]
        return self.entries[_concat_ranges(self._ends[nodes] - sizes, sizes)], sizes

    def parted(
        self, routing: np.ndarray, shifts: np.ndarray, internal: np.ndarray
    ) -> _NodeEntries:
        """Partition the ``internal`` nodes into all left then all right children, without sorting.

        ``routing`` is indexed by candidate and row; ``shifts`` is each node's split ID - tree ID.
        """
        indices = (shifts * routing.shape[1]).repeat(self.sizes)
        indices += self.entries
        directions = routing.take(indices, mode="clip")
        (left,), (right,) = (directions == _LEFT).nonzero(), (
            directions == _RIGHT
        ).nonzero()
        entries = np.empty(len(left) + len(right), int)
        self.entries.take(left, mode="clip", out=entries[: len(left)])
        self.entries.take(right, mode="clip", out=entries[len(left) :])
        sizes = left.searchsorted(self._ends[internal])
        sizes[1:] -= sizes[:-1].copy()
        return _NodeEntries(
            entries, np.concatenate([sizes, self.sizes[internal] - sizes])
        )


class _GrowthState:
    """State of trees being grown: the frontier ``nodes`` and their training and query entries."""

    def __init__(
        self,
        root_values: np.ndarray,
        in_bag: np.ndarray,
        train_goes_right: np.ndarray,
        query_goes_right: np.ndarray | None,
        depth: int | None,
    ):
        self._ways = [
            x.view(np.uint8) + _LEFT
            for x in (train_goes_right, query_goes_right)
            if x is not None
        ]
        for routing in self._ways:
            routing[0] = _NOWHERE
        self._runs = [_NodeEntries(np.flatnonzero(in_bag), in_bag.sum(axis=1))]
        self._reached = None
        if query_goes_right is not None:
            sizes = np.full(len(root_values), query_goes_right.shape[1])
            self._runs.append(_NodeEntries(np.arange(sizes.sum()), sizes))
            self._reached = np.empty(sizes.sum(), int)
        self.nodes = self._tree = np.arange(len(root_values))
        self._levels_left = np.full(
            len(root_values), in_bag.shape[1] if depth is None else depth
        )
        # Nodes are numbered in creation order, with each right child directly after its sibling.
        self._picks, self._child = np.zeros(
            (2, 2 * len(self.known.entries) + len(root_values)), int
        )
        self._values = [root_values]
        self._count = len(root_values)
        self._waiting = []
        # Mask of deferred frontier nodes, whose rows have not yet reached a leaf.
        self._waits = np.False_

    @property
    def known(self) -> _NodeEntries:
        return self._runs[0]

    def is_open(self) -> np.ndarray:
        """Return a mask of the nodes that can be split and lie on a requested path."""
        return (
            (self.known.sizes > 1)
            & (self._runs[-1].sizes > 0)
            & (self._levels_left > 0)
        )

    def entries_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the training entries of the given nodes and their row indices."""
        entries, sizes = self.known.of(nodes)
        return entries, entries - (self._tree[nodes] * self._ways[0].shape[1]).repeat(
            sizes
        )

    def postpone(self, max_rows: int) -> np.ndarray:
        """Defer splittable nodes with at most ``max_rows`` rows and return a mask of the rest."""
        is_open = self.is_open()
        is_larger = self.known.sizes > max_rows
        self._waits = is_open & ~is_larger
        nodes = np.flatnonzero(self._waits)
        deferred = [col[nodes] for col in (self.nodes, self._tree, self._levels_left)]
        self._waiting.append(
            deferred + [col for entries in self._runs for col in entries.of(nodes)]
        )
        return is_open & is_larger

    def resume(self) -> None:
        """Restore all deferred nodes as the frontier."""
        if not self._waiting:
            return
        self.nodes, self._tree, self._levels_left, *cols = map(
            np.concatenate, zip(*self._waiting)
        )
        self._runs, self._waiting = list(map(_NodeEntries, cols[::2], cols[1::2])), []

    def split(self, split_ids: np.ndarray, sums: np.ndarray) -> None:
        """Advance to the children. ``sums`` holds left-child and parent weight and target sums."""
        (internal,) = (split_ids > 0).nonzero()
        if self._reached is not None:
            entries, sizes = self._runs[1].of(
                leaves := np.flatnonzero((split_ids == 0) & ~self._waits)
            )
            self._reached[entries] = self.nodes[leaves].repeat(sizes)
        shifts, self._waits = split_ids - self._tree, np.False_
        self._runs = [
            x.parted(routing, shifts, internal)
            for x, routing in zip(self._runs, self._ways)
        ]
        parents = self.nodes[internal]
        left = self._count + 2 * np.arange(len(internal))
        self._picks[parents], self._child[parents] = split_ids[internal], left
        sums = sums.take(internal, axis=2, mode="clip")
        sums[:, 1] -= sums[:, 0]
        self._values.append(compute_node_values(sums).T.ravel())
        self.nodes, self._count = np.concatenate(
            [left, left + 1]
        ), self._count + 2 * len(internal)
        self._tree = np.concatenate([self._tree[internal]] * 2)
        self._levels_left = np.concatenate([self._levels_left[internal] - 1] * 2)

    def finish(self, splits: Splits) -> tuple[Trees, np.ndarray | None]:
        """Return the trees in level order and the query rows' leaf indices by tree and row."""
        levels = [np.arange(len(self._values[0]))]
        while len(children := self._child[levels[-1]]):
            levels.append(children.compress(children > 0).repeat(2))
            levels[-1][1::2] += 1
        order = np.concatenate(levels)
        trees = splits.trees(
            [self._picks[order]], [np.concatenate(self._values)[order]]
        )
        if self._reached is None:
            return trees, None
        inverse_order = np.empty(len(order), int)
        inverse_order[order] = np.arange(len(order))
        return trees, inverse_order[self._reached].reshape(len(levels[0]), -1)


class FareDayGrid:
    """A station's training rows as a fare-by-day grid, for fitting many shallow trees.

    The first ``num_fare_features`` features describe the fare and the rest the day. Each node is
    thus a Cartesian product of fares and days, stored as one binary mask over fares and then days.
    Aggregating a whole level takes a few matrix products instead of a pass over the rows.

    Only the first ``num_train`` rows of ``codes`` are used for training, but all are assigned a leaf.
    """

    def __init__(
        self, codes: np.ndarray, splits: Splits, num_fare_features: int, num_train: int
    ):
        fares, fare_ids = factorize_rows(codes[:, :num_fare_features])
        # The leading flag sorts training days before query days.
        is_query = np.arange(len(codes)) >= num_train
        days, day_ids = factorize_rows(
            np.column_stack([is_query, codes[:, num_fare_features:]])
        )
        fare_left = splits.sides(codes[fares], LEAF, num_fare_features)
        day_left = splits.sides(codes[days], num_fare_features, codes.shape[1])
        self._splits = splits
        self._shape = (len(fares), np.count_nonzero(days < num_train))
        self._cell, self._known_cell = (
            fare_ids * len(days) + day_ids,
            (fare_ids * self._shape[1] + day_ids)[:num_train],
        )
        # For each fare and then each training day, flag the candidates on its axis that send it left.
        left_mask = np.zeros((sum(self._shape), len(splits.feature)))
        left_mask[: len(fares), : fare_left.shape[1]] = fare_left
        left_mask[len(fares) :, fare_left.shape[1] :] = day_left[days < num_train]
        self._sides, self._rows = _pack_column_panels(left_mask), np.zeros(self._shape)
        np.add.at(self._rows.ravel(), self._known_cell, 1.0)
        # Right and left child masks per candidate. A split leaves the other axis unfiltered.
        self._kept = np.ones((2, len(splits.feature), len(fares) + len(days)), bool)
        fare_masks, day_masks = np.split(self._kept, [fare_left.shape[1]], axis=1)
        fare_masks[:, :, : len(fares)] = ~fare_left.T, fare_left.T
        day_masks[:, :, len(fares) :] = ~day_left.T, day_left.T
        self._kept[:, 0] = [[False], [True]]
        _prime_allocator()

    def grow(
        self, residuals: np.ndarray, depth: int, min_leaf: int, penalty: float
    ) -> tuple[Callable[[], Trees], list[np.ndarray]]:
        """Fit a tree to each row of ``residuals``.

        Return a function that assembles the trees, and their predictions by tree and row.
        """
        num_trees = len(residuals)
        cells = np.zeros((2, num_trees, *self._shape))
        cells[0] = self._rows
        for totals, addends in zip(cells[1], residuals):
            np.add.at(totals.ravel(), self._known_cell, addends)
        # Indexed by slot and tree. The right child reuses its parent's slot; the left gets a new one.
        masks = np.ones((1, num_trees, self._kept.shape[2]), bool)
        left_sums = self._sum_left(cells, masks)
        level_splits = []
        level_sums = [left_sums[..., 0].copy()]
        for level in range(1, depth + 1):
            by_node = left_sums.reshape(2, -1, left_sums.shape[3])
            split_ids = (
                _compute_split_gains(by_node, min_leaf, penalty)
                .argmax(axis=1)
                .reshape(-1, num_trees)
            )
            slots = _slots_to_split(split_ids)
            child_masks = self._kept.take(split_ids[slots], axis=1)
            child_masks &= masks[slots]
            masks[slots] = child_masks[0]
            masks = np.concatenate([masks, child_masks[1]])
            if level < depth:
                addends = self._sum_left(cells, child_masks[1])
            else:
                best_sums = by_node[:, np.arange(split_ids.size), split_ids.ravel()]
                left_sums = left_sums[..., :1]
                addends = best_sums.reshape(2, -1, num_trees, 1)[:, slots]
            left_sums[:, slots] -= addends
            left_sums = np.concatenate([left_sums, addends], axis=1)
            level_splits.append(split_ids)
            level_sums.append(left_sums[..., 0].copy())
        values = compute_node_values(level_sums[-1], penalty)
        predictions = [
            self._by_row(masks[:, tree], values[:, tree]) for tree in range(num_trees)
        ]
        return partial(self._assemble, level_splits, level_sums, penalty), predictions

    def _assemble(
        self,
        level_splits: Sequence[np.ndarray],
        level_sums: Sequence[np.ndarray],
        penalty: float,
    ) -> Trees:
        """Build the trees from each level's per-slot splits and sums, dropping empty slots."""
        num_trees = level_sums[0].shape[2]
        nodes = np.arange(num_trees)
        node_splits = []
        node_sums = [level_sums[0][:, 0]]
        for split_ids, child_sums in zip(level_splits, level_sums[1:]):
            node_splits.append(split_ids.take(nodes))
            internal = nodes[node_splits[-1] > 0]
            parents = np.arange(split_ids.size).reshape(split_ids.shape)[
                _slots_to_split(split_ids)
            ]
            nodes = internal.repeat(2)
            nodes[::2] = split_ids.size + parents.ravel().searchsorted(internal)
            node_sums.append(child_sums.reshape(2, -1).take(nodes, axis=1))
        values = compute_node_values(np.concatenate(node_sums, axis=1), penalty)
        return self._splits.trees([*node_splits, np.zeros(len(nodes), int)], [values])

    def _by_row(self, leaf_masks: np.ndarray, values: np.ndarray) -> np.ndarray:
        masks = leaf_masks.view(np.uint8).astype(float)
        num_fares = self._shape[0]
        return (
            (masks[:, :num_fares] * values[:, None]).T @ masks[:, num_fares:]
        ).ravel()[self._cell]

    def _sum_left(self, cells: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Return left-child row counts and residual sums by slot, tree and candidate."""
        num_fares, (num_panels, train_width, _) = self._shape[0], self._sides.shape
        masks = masks[:, :, :train_width].view(np.uint8).astype(float)
        # Each node's marginal sums by fare and then by day, over the cells of its tree.
        marginals = np.empty((2, *masks.shape))
        by_tree = masks.swapaxes(0, 1)
        out = marginals.swapaxes(1, 2)
        np.matmul(by_tree[..., num_fares:], cells.mT, out=out[..., :num_fares])
        np.matmul(by_tree[..., :num_fares], cells, out=out[..., num_fares:])
        marginals *= masks
        marginals = marginals.reshape(-1, train_width)
        left_sums = np.empty((len(marginals), num_panels, _PANEL_WIDTH))
        for start in range(0, len(marginals), _PANEL_WIDTH):
            batch = slice(start, start + _PANEL_WIDTH)
            np.matmul(
                marginals[batch], self._sides, out=left_sums[batch].swapaxes(0, 1)
            )
        return left_sums.reshape(2, *masks.shape[:2], num_panels * _PANEL_WIDTH)


def _slots_to_split(split_ids: np.ndarray) -> slice | np.ndarray:
    """Select slots with a split, or all if few. A selected leaf vacates its slot for a new one."""
    return (
        slice(len(split_ids))
        if len(split_ids) <= _PANEL_WIDTH
        else np.flatnonzero(split_ids.any(axis=1))
    )


def _pack_column_panels(matrix: np.ndarray) -> np.ndarray:
    """Pack the columns into zero-padded, contiguous, cache-line-aligned panels."""
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % _PANEL_WIDTH)])
    buffer = np.empty(padded.size + 8)
    offset = -buffer.ctypes.data % 64 // buffer.itemsize
    panels = buffer[offset : offset + padded.size].reshape(
        -1, len(matrix), _PANEL_WIDTH
    )
    panels[:] = padded.reshape(len(matrix), -1, _PANEL_WIDTH).swapaxes(0, 1)
    return panels


def factorize_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and the group ID of every row."""
    padded = np.pad(codes, [(0, 0), (0, 1)]).copy("C")
    row_keys = padded.view(f"V{padded[0].nbytes}").ravel()
    return np.unique(row_keys, return_index=True, return_inverse=True)[1:]
