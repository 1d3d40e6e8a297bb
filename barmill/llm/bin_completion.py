"""Bin packing for a single shard using bin completion (Korf 2002, 2003), a branch-and-bound search over whole bins.

Each node takes the longest remaining item and branches on the undominated completions of its bin, least waste first.
Best fit decreasing provides the initial incumbent. A branch is pruned when its waste rules out beating the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(residuals, length)
        residual = (
            residuals.pop(best_fit_index)
            if best_fit_index < len(residuals)
            else capacity
        )
        items = bins_by_residual[residual].pop() if residual < capacity else []
        items.append(length)
        bins_by_residual[residual - length].append(items)
        insort(residuals, residual - length)
    return [
        tuple(items)
        for residual in sorted(bins_by_residual)
        for items in bins_by_residual[residual]
    ]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The space left by an item longer than half a bin counts as waste unless enough short items exist to fill it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    residuals = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return int(-(-(sum(lengths) + min_waste) // capacity))


class _SearchState:
    """Tracks the unpacked items and the remaining step budget for enumerating bin completions."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.steps = steps
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.lengths: list[int] = []  # Distinct lengths of unpacked items, ascending
        self.put_back(lengths)

    def put_back(self, items: Sequence[int]) -> None:
        for length in items:
            self.counts[length] += 1
            if self.counts[length] == 1:
                insort(self.lengths, length)

    def take(self, items: Sequence[int]) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def items(self) -> list[int]:
        return [length for length in self.lengths for _ in range(self.counts[length])]

    def bins_around_longest(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the longest item, ordered by waste and then by item count.

        A yielded bin's items stay marked as packed until the iterator is advanced or closed.
        """
        longest = self.lengths[-1]
        residual = self.capacity - longest
        self.take([longest])
        try:
            for waste in range(min(max_waste, residual) + 1):
                for completion in self._fillings(residual - waste):
                    self.take(completion)
                    try:
                        if not self._dominated(completion, waste):
                            yield (longest, *completion)
                    finally:
                        self.put_back(completion)
        finally:
            self.put_back([longest])

    def _fillings(self, total: int) -> Iterator[Bin]:
        self.steps -= 1
        if not total:
            yield ()
        elif self.lengths:
            for num_items in range(
                -(-total // self.lengths[-1]), total // self.lengths[0] + 1
            ):
                if self.steps <= 0:
                    return
                yield from self._sums(total, num_items, total)

    def _sums(self, total: int, num_items: int, max_length: int) -> Iterator[Bin]:
        """Yield combinations of ``num_items`` items, each at most ``max_length``, that sum to ``total``.

        Evenly sized combinations come first, to save short items for later bins.
        """
        self.steps -= 1
        start = bisect_left(self.lengths, -(-total // num_items))
        end = bisect_right(
            self.lengths, min(max_length, total - (num_items - 1) * self.lengths[0])
        )
        for index in range(start, end):
            length = self.lengths[index]
            for copies in range(min(self.counts[length], total // length), 0, -1):
                if self.steps <= 0:
                    return
                if copies == num_items:
                    yield (length,) * copies
                else:
                    for rest in self._sums(
                        total - copies * length, num_items - copies, length - 1
                    ):
                        yield (length,) * copies + rest

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether the completion is dominated.

        It is if an unpacked item fits in the wasted space, or can replace either one shorter item or several items
        whose total length does not exceed its own.
        """
        self.steps -= len(completion)
        singles, subset_sums = set(), set()
        for length in completion:
            subset_sums |= {total + length for total in singles | subset_sums}
            singles.add(length)
        swap_ranges = [(n + 1, n + waste) for n in (0, *singles)] + [
            (n, n + waste) for n in subset_sums
        ]
        return any(
            bisect_left(self.lengths, low) < bisect_right(self.lengths, high)
            for low, high in swap_ranges
        )


def pack_lengths(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack ``lengths``, each from 1 to ``capacity``, into bins. The packing is optimal unless the search exhausts its
    ``steps`` budget, and never uses more bins than best fit decreasing."""
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    state = _SearchState(lengths, capacity, steps)
    branches: list[Iterator[Bin]] = []
    current_bins: list[Bin] = []
    waste_budget = (len(incumbent) - 1) * capacity - sum(
        lengths
    )  # Waste still allowed in a better packing
    while len(incumbent) > lower_bound and state.steps > 0:
        if len(branches) == len(current_bins):
            if waste_budget >= 0 and state.lengths:
                branches.append(state.bins_around_longest(waste_budget))
            else:
                if waste_budget >= 0:
                    waste_budget -= (len(incumbent) - len(current_bins)) * capacity
                    incumbent = list(current_bins)
                # Prune this node's remaining bins: they waste at least as much, so none can improve the packing.
                branches[-1].close()
                waste_budget += capacity - sum(current_bins.pop())
        elif next_bin := next(branches[-1], None):
            current_bins.append(next_bin)
            waste_budget -= capacity - sum(next_bin)
        elif state.steps > 0:
            branches.pop()
            if not current_bins:
                return incumbent
            waste_budget += capacity - sum(current_bins.pop())
    if len(incumbent) > lower_bound:
        for branch in branches[len(current_bins) :]:
            branch.close()
        incumbent = min(
            incumbent,
            current_bins + best_fit_decreasing(state.items(), capacity),
            key=len,
        )
    return incumbent
