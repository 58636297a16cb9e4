"""Bin packing over a histogram of item lengths. Runtime depends on the bin capacity, not on the number of items."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins. ``items`` maps each item length to its count per bin."""

    items: Counter
    n_bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bin patterns: fix the dominant bins, then apply best-fit decreasing to the remainder."""
    fixed_patterns, remainder = fix_dominant_bins(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Fix bins of up to three items that belong to some optimal packing, and return them with the remaining items.

    Implements the Martello-Toth reduction ("Lower bounds and reduction procedures for the bin packing
    problem", 1990). Set A dominates set B if B can be partitioned into subsets that each fit in place of one item
    of A. Removing items only removes alternatives, so a dominant set is fixed repeatedly until its items run out,
    which may make other sets dominant in the next pass.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    prev_n_fixed = None
    while prev_n_fixed != len(fixed_patterns):
        prev_n_fixed = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                dominant_set := _find_dominant_set(remaining, length, capacity - length)
            ):
                items = Counter(dominant_set)
                fixed_patterns.append(BinPattern(items, remaining.take_all(items)))
    return fixed_patterns, +remaining.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that fits it. Identical bins are filled in one step."""

    def get_free_space(entry: tuple[int, BinPattern]) -> int:
        return entry[0]

    bins: list[tuple[int, BinPattern]] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            idx = bisect_left(bins, length, key=get_free_space)
            free_space, (items, n_bins) = (
                bins.pop(idx)
                if idx < len(bins)
                else (capacity, BinPattern(Counter(), n_remaining))
            )
            per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            if items and n_filled < n_bins:
                insort(
                    bins,
                    (free_space, BinPattern(items, n_bins - n_filled)),
                    key=get_free_space,
                )
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    BinPattern(items + Counter({length: per_bin}), n_filled),
                ),
                key=get_free_space,
            )
            n_remaining -= per_bin * n_filled
    return [pattern for _, pattern in bins]


class _RemainingItems:
    """Multiset of items not yet assigned to a bin. Lookups ignore one item per length listed in ``excluded``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def largest(self, max_length: int, *excluded: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        descending = (
            self.lengths[idx]
            for idx in reversed(range(bisect_right(self.lengths, max_length)))
        )
        return next(
            (
                length
                for length in descending
                if self.counts[length] > excluded.count(length)
            ),
            0,
        )

    def fit(
        self, n_items: int, longer_than: int, free_space: int, *excluded: int
    ) -> bool:
        """Return whether any ``n_items`` items, each exceeding ``longer_than``, fit together in ``free_space``."""
        shortest = list(islice(self._upwards(longer_than, excluded), n_items))
        return len(shortest) == n_items and sum(shortest) <= free_space

    def take_all(self, items: Counter) -> int:
        """Remove as many complete copies of ``items`` as possible, and return the number of copies removed."""
        n_copies = min(self.counts[length] // count for length, count in items.items())
        for length, count in items.items():
            self.counts[length] -= n_copies * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return n_copies

    def _upwards(self, longer_than: int, excluded: tuple[int, ...]) -> Iterator[int]:
        for idx in range(bisect_right(self.lengths, longer_than), len(self.lengths)):
            yield from repeat(
                self.lengths[idx],
                self.counts[self.lengths[idx]] - excluded.count(self.lengths[idx]),
            )


def _find_dominant_set(
    remaining: _RemainingItems, item: int, free_space: int
) -> tuple[int, ...] | None:
    """Return a set containing ``item`` that dominates all other feasible sets containing it, or None if unproven."""
    second = remaining.largest(free_space, item)
    if not second:
        return (item,)
    if second == free_space:
        return item, second
    if remaining.fit(3, 0, free_space, item):
        return None
    # At this point, every alternative has at most two more items, and neither is longer than ``second``.
    if third := remaining.largest(free_space - second, item, second):
        return (
            None if remaining.fit(2, third, free_space, item) else (item, second, third)
        )
    for shorter in remaining.lengths[
        : bisect_right(remaining.lengths, free_space // 2)
    ]:
        is_available = remaining.counts[shorter] > (shorter == item)
        if (
            is_available
            and shorter + remaining.largest(free_space - shorter, item, shorter)
            > second
        ):
            return None
    return item, second
