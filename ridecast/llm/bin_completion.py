"""Bin completion (Korf, 2002): a branch-and-bound search that fills one bin at a time.

Each search node takes the largest remaining item and branches on the undominated completions of its
bin. A packing improves on the incumbent only if it uses at least one bin fewer, so a branch is
pruned once its wasted space rules that out. Best-fit decreasing provides the initial incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Free space next to large items counts as waste unless smaller items can fill it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


class _UnpackedItems:
    """Multiset of the items not yet packed. Sets of sizes and subset sums are integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.sizes = 0
        self.put_back(sizes)

    def put_back(self, items: Sequence[int]) -> None:
        for size in items:
            self.counts[size] += 1
            self.sizes |= 1 << size

    def take(self, items: Sequence[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.sizes ^= 1 << size

    def items(self) -> list[int]:
        return np.repeat(np.arange(self.capacity + 1), self.counts).tolist()

    def largest(self, max_size: int) -> int:
        """Return the largest remaining size up to ``max_size``, or -1 if there is none."""
        return (self.sizes & ((2 << max_size) - 1)).bit_length() - 1

    def subsets(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of items up to ``max_size`` that sum to ``total``, larger items first."""
        if total == 0:
            yield ()
            return
        min_size = (self.sizes & -self.sizes).bit_length() - 1
        if total <= max_size and self.counts[total]:
            yield (total,)
        size = self.largest(max(0, min(max_size, total - min_size)))
        while size > 0 and self.steps > 0:
            for copies in range(min(self.counts[size], total // size), 0, -1):
                self.steps -= 1
                for rest in self.subsets(total - copies * size, size - 1):
                    yield (size,) * copies + rest
            size = self.largest(size - 1)

    def dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether adding or swapping in an unpacked item gives a dominating completion."""
        single_sums = multi_sums = 0
        for size in completion:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        improving_sizes = (1 | single_sums | multi_sums) << 1 if slack else 0
        covered_slack = 1
        while covered_slack < slack:
            shift = min(covered_slack, slack - covered_slack)
            improving_sizes = improving_sizes | improving_sizes << shift
            covered_slack = covered_slack + shift
        return bool(self.sizes & (multi_sums | improving_sizes))

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item, fullest first.

        A yielded bin's items stay removed from the multiset until the generator resumes.
        """
        largest_size = self.largest(self.capacity)
        self.take((largest_size,))
        free_space = self.capacity - largest_size
        for slack in range(min(free_space, max_waste) + 1):
            for completion in self.subsets(free_space - slack, largest_size):
                self.steps -= 1
                self.take(completion)
                if not self.dominated(completion, slack):
                    yield (largest_size, *completion)
                self.put_back(completion)
        self.put_back((largest_size,))


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack all items into the fewest bins found within a search budget of ``steps``.

    The result is never worse than best-fit decreasing, and is optimal if the search ends early.
    """
    best_packing = best_fit_decreasing(sizes, capacity)
    if not best_packing:
        return best_packing
    lower_bound = min_bins_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    unpacked = _UnpackedItems(sizes, capacity, steps)
    path: list[Bin] = []
    waste = max_depth = 0

    def remaining_waste_budget() -> int:
        return (len(best_packing) - 1) * capacity - total_size - waste

    stack = [unpacked.completions(remaining_waste_budget())]
    while stack and len(best_packing) > lower_bound:
        next_bin = next(stack[-1], None)
        if next_bin is None:
            if len(path) > max_depth:
                # Complete the deepest dead ends with best fit, which often improves the incumbent.
                max_depth, remaining = len(path), unpacked.items()
                unpacked.steps -= len(remaining)
                best_packing = min(
                    best_packing,
                    path + best_fit_decreasing(remaining, capacity),
                    key=len,
                )
            if unpacked.steps <= 0:
                break
            stack.pop()
        else:
            path.append(next_bin)
            waste += capacity - sum(next_bin)
            if unpacked.sizes:
                stack.append(unpacked.completions(remaining_waste_budget()))
                continue
            best_packing = min(best_packing, list(path), key=len)
        if path:
            waste -= capacity - sum(path.pop())
    return best_packing
