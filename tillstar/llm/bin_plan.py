"""Bin packing on a histogram of lengths: dominance reduction (Martello and Toth, 1990), then best fit decreasing.

Items of equal length are interchangeable, so identical bins are filled in bulk. Time and memory depend only on the
capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``bins`` identical bins with ``items[length]`` items of each length, ``fixed`` if set by dominance reduction."""

    bins: int
    items: Counter[int]
    fixed: bool = False


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack ``histogram[length]`` items of each length from 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter[int]]:
    """Return bins of up to three items that belong to some optimal packing, and a histogram of the remaining items.

    Bin A dominates bin B if B's items can be partitioned so that each subset is no larger than a distinct item of A.
    A bin that dominates all others with the same first item can be fixed without losing optimality. It stays dominant
    as items are removed, so it is repeated as often as the remaining items allow. Removing items can make other bins
    dominant, so the reduction runs until no more are found.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                items := _find_dominant_bin(remaining, length, capacity)
            ):
                fixed_patterns.append(
                    BinPattern(remaining.take_all(items), Counter(items), fixed=True)
                )
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, +remaining.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in, opening a new bin if there is none."""
    open_bins: list[tuple[int, BinPattern]] = []

    def get_free_space(entry: tuple[int, BinPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(open_bins, length, key=get_free_space)
            free_space, group = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, BinPattern(remaining, Counter()))
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(group.bins, remaining // items_per_bin)
            remaining -= bins_used * items_per_bin
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    BinPattern(
                        bins_used, group.items + Counter({length: items_per_bin})
                    ),
                ),
                key=get_free_space,
            )
            if group.items and bins_used < group.bins:
                insort(
                    open_bins,
                    (free_space, group._replace(bins=group.bins - bins_used)),
                    key=get_free_space,
                )
    return [pattern for _, pattern in open_bins]


class _RemainingItems:
    """A multiset of the item lengths not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, excluded: list[int]) -> int | None:
        indices = reversed(range(bisect_right(self.lengths, max_length)))
        return next(self._items(indices, excluded), None)

    def fit_together(
        self, num_items: int, free_space: int, excluded: list[int], longer_than: int = 0
    ) -> bool:
        """Return whether some ``num_items`` items, each longer than ``longer_than``, sum to at most ``free_space``."""
        indices = range(bisect_right(self.lengths, longer_than), len(self.lengths))
        shortest = list(islice(self._items(indices, excluded), num_items))
        return len(shortest) == num_items and sum(shortest) <= free_space

    def has_pair_between(self, low: int, high: int, excluded: list[int]) -> bool:
        """Return whether any two items have a total length in ``(low, high]``."""
        shorter_lengths = (
            length
            for length in self.lengths
            if 2 * length <= high and self.counts[length] > excluded.count(length)
        )
        return any(
            length + (self.longest(high - length, [*excluded, length]) or -length) > low
            for length in shorter_lengths
        )

    def take_all(self, items: list[int]) -> int:
        """Remove as many complete copies of ``items`` as possible and return the number of copies."""
        num_copies = min(self.counts[length] // items.count(length) for length in items)
        for length in items:
            self.counts[length] -= num_copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return num_copies

    def _items(self, indices: Iterable[int], excluded: list[int]) -> Iterator[int]:
        for index in indices:
            length = self.lengths[index]
            yield from repeat(length, self.counts[length] - excluded.count(length))


def _find_dominant_bin(
    remaining: _RemainingItems, first: int, capacity: int
) -> list[int] | None:
    free_space = capacity - first
    second = remaining.longest(free_space, [first])
    if second is None:
        return [first]
    if second == free_space:
        return [first, second]
    if remaining.fit_together(3, free_space, [first]):
        return None
    if not remaining.has_pair_between(second, free_space, [first]):
        return [first, second]
    third = remaining.longest(free_space - second, [first, second])
    if third is not None and not remaining.fit_together(
        2, free_space, [first], longer_than=third
    ):
        return [first, second, third]
    return None
