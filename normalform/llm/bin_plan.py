"""Compute a bin packing plan from a histogram of item lengths.

Items of equal length are interchangeable, so each step processes all identical bins at once.
Time and memory scale with the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `count` bins with the same ordered (length, copies) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins proven to be part of an optimal packing and a histogram of the remaining items.

    Bin A dominates bin B if B's items can be grouped so that each group is no longer than a
    corresponding item in A. A bin that dominates all others containing a given item belongs to an
    optimal packing (Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem", Discrete Applied Mathematics 1990).
    """
    pool = _ItemPool(histogram)
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for length in pool.lengths[::-1]:
            while pool.counts[length] and (
                dominant := _find_dominant_bin(pool, length, capacity)
            ):
                # Removing items only removes alternatives, so copies of this bin also dominate.
                contents = Counter(dominant)
                fixed_bins.append(
                    BinGroup(tuple(contents.items()), pool.take_all(contents))
                )
                changed = True
    return fixed_bins, {length: pool.counts[length] for length in pool.lengths}


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    groups_by_space = [(capacity, BinGroup((), sum(histogram.values())))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            space, group = groups_by_space.pop(bisect_left(groups_by_space, (length,)))
            # The selected bin remains the best fit for items of this length until no more fit.
            copies = min(space // length, n_remaining)
            n_filled = min(group.count, n_remaining // copies)
            contents = (*group.contents, (length, copies))
            insort(
                groups_by_space, (space - length * copies, BinGroup(contents, n_filled))
            )
            if n_filled < group.count:
                insort(
                    groups_by_space,
                    (space, BinGroup(group.contents, group.count - n_filled)),
                )
            n_remaining -= n_filled * copies
    return [group for _, group in groups_by_space if group.contents]


class _ItemPool:
    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, limit: int, *excluded: int) -> int:
        """Return the largest item length up to `limit`, ignoring `excluded` items, or 0 if none."""
        return next(
            self._at(reversed(range(bisect_right(self.lengths, limit))), excluded), 0
        )

    def fit(self, n_items: int, space: int, longer_than: int, *excluded: int) -> bool:
        """Return whether `n_items` non-excluded items exceeding `longer_than` fit in `space`."""
        indices = range(bisect_right(self.lengths, longer_than), len(self.lengths))
        shortest = list(islice(self._at(indices, excluded), n_items))
        return len(shortest) == n_items and sum(shortest) <= space

    def take_all(self, contents: Counter) -> int:
        """Remove items to fill as many bins with `contents` as possible; return the bin count."""
        n_bins = min(
            self.counts[length] // copies for length, copies in contents.items()
        )
        for length, copies in contents.items():
            self.counts[length] -= n_bins * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return n_bins

    def _at(self, indices: Iterator[int], excluded: tuple[int, ...]) -> Iterator[int]:
        for length in map(self.lengths.__getitem__, indices):
            for _ in range(self.counts[length] - excluded.count(length)):
                yield length


def _find_dominant_bin(
    pool: _ItemPool, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a bin of up to three items that is dominant among bins with an item of `length`."""
    space = capacity - length
    second = pool.longest(space, length)
    if not second:
        return (length,)
    if second == space or not pool.fit(2, space, 0, length):
        return length, second
    if pool.fit(3, space, 0, length):
        return None
    if third := pool.longest(space - second, length, second):
        return None if pool.fit(2, space, third, length) else (length, second, third)
    for shorter in pool.lengths[: bisect_right(pool.lengths, space // 2)]:
        is_available = pool.longest(shorter, length) == shorter
        if (
            is_available
            and shorter + pool.longest(space - shorter, length, shorter) > second
        ):
            return None
    return length, second
