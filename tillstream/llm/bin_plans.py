"""Bin packing on a histogram of item lengths: dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so they are processed in bulk. Time and memory depend only on
the capacity, not on the number of items. The reduction follows Martello and Toth, "Lower bounds and
reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` bins. ``contents`` holds the ``(length, count)`` pairs of one bin."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_best_fit_pair(items: list[int], free_space: int) -> tuple[int, ...]:
    """Return the best-fitting pair from an ascending list, longer item first. Ties go to the most unequal pair."""
    best_pair = ()
    best_total = 0
    low = 0
    high = len(items) - 1
    while low < high and best_total < free_space:
        total = items[low] + items[high]
        if total > free_space:
            high -= 1
            continue
        if total > best_total:
            best_pair = (items[high], items[low])
            best_total = total
        low += 1
    return best_pair


def _find_dominant_set(items: list[int], free_space: int) -> tuple[int, ...] | None:
    """Return up to two items from an ascending list that dominate every other feasible set, or None.

    Set A dominates set B if B can be partitioned into subsets, each no longer than a distinct item of A.
    Swapping those subsets for the items never adds a bin, so some optimal packing contains A.
    """
    candidates = items[: bisect_right(items, free_space)]
    if not candidates:
        return ()
    longest = candidates[-1]
    if longest == free_space:
        return (longest,)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    pair = _find_best_fit_pair(candidates, free_space)
    if sum(pair) <= longest:
        return (longest,)
    next_longer = candidates[bisect_right(candidates, pair[1]) :][:2]
    return (
        pair
        if pair[0] == longest
        and (len(next_longer) < 2 or sum(next_longer) > free_space)
        else None
    )


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins of up to three items that provably belong to an optimal packing, and the remaining items.

    Removing items only removes alternatives, so a dominant set is reused until its items run out.
    Passes repeat until no more bins can be fixed.
    """
    remaining = +Counter(histogram)
    patterns = []
    changed = True
    # A dominance check inspects at most one item and three others, so four copies of each length are enough.
    items = [
        length for length in sorted(remaining) for _ in range(min(remaining[length], 4))
    ]
    while changed:
        changed = False
        for length in sorted(+remaining, reverse=True):
            while remaining[length]:
                index = bisect_left(items, length)
                dominant_set = _find_dominant_set(
                    items[:index] + items[index + 1 :], capacity - length
                )
                if dominant_set is None:
                    break
                contents = Counter((length, *dominant_set))
                num_bins = min(
                    remaining[size] // count for size, count in contents.items()
                )
                patterns.append(BinPattern(tuple(contents.items()), num_bins))
                for size, count in contents.items():
                    remaining[size] -= num_bins * count
                    items[bisect_left(items, size) : bisect_right(items, size)] = [
                        size
                    ] * min(remaining[size], 4)
                changed = True
    return patterns, +remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    by_free_space = [(capacity, BinPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (contents, num_bins) = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            # The chosen bin remains the best fit for items of this length until it runs out of space.
            count = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // count)
            insort(
                by_free_space,
                (
                    free_space - count * length,
                    BinPattern((*contents, (length, count)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(contents, num_bins - num_filled)),
                )
            remaining -= num_filled * count
    return [pattern for _, pattern in by_free_space if pattern.contents]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in ``histogram``, a mapping of length to item count."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)
