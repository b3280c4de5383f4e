"""Bin packing on a histogram of lengths: dominance reduction (Martello and Toth, 1990), then best fit decreasing.

Items of equal length are interchangeable, so both steps process groups of identical bins at once. Their running time
and output size depend only on the capacity, not on the number of items.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, whose ``contents`` are (item length, items per bin) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def _find_dominant_completion(
    counts: np.ndarray, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two lengths that dominate all other ways to fill ``free_space``, or None if none provably do.

    ``counts[length]`` is the number of available items. One set dominates another if the other can be partitioned into
    subsets that each fit in the space of one of its items; some optimal packing then uses the dominant set.
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return ()
    largest = int(lengths[-1])
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    max_items = np.searchsorted(np.cumsum(items[:3]), free_space, "right")
    if largest == free_space or max_items == 1:
        return (largest,)
    if max_items > 2:
        return None
    # For each item, find the index of the largest preceding item that fits in the bin with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= largest:
        return (largest,)
    if pair_indices[-1] >= 0 and items[pair_indices.max()] == items[pair_indices[-1]]:
        return largest, int(items[pair_indices[-1]])
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins that belong to some optimal packing, and the histogram of the remaining items.

    ``counts`` is indexed by length, from 0 to the capacity. Removing items only eliminates alternatives, so a dominant
    set is reused until its items run out.
    """
    counts, capacity, fixed_bins, previous_size = counts.copy(), len(counts) - 1, [], -1
    while len(fixed_bins) > previous_size:
        previous_size = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                completion = _find_dominant_completion(counts, capacity - length)
                counts[length] += 1
                if completion is None:
                    break
                contents = Counter((length, *completion))
                num_bins = min(
                    int(counts[item_length]) // per_bin
                    for item_length, per_bin in contents.items()
                )
                for item_length, per_bin in contents.items():
                    counts[item_length] -= num_bins * per_bin
                fixed_bins.append(BinGroup(tuple(contents.items()), num_bins))
    return fixed_bins, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin that can hold it, opening a new bin if none can."""
    capacity = len(counts) - 1
    free_spaces = []
    bins_by_free_space = defaultdict(list)

    def add_bin_group(free_space: int, contents: tuple, num_bins: int) -> None:
        if num_bins:
            bisect.insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(BinGroup(contents, num_bins))

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_index = bisect.bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_fit_index)
                if best_fit_index < len(free_spaces)
                else capacity
            )
            contents, num_bins = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            # A bin that just received an item remains the best fit as long as another of the same length fits.
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            add_bin_group(
                free_space - per_bin * length,
                (*contents, (length, per_bin)),
                num_filled,
            )
            add_bin_group(
                free_space, contents, num_bins - num_filled if contents else 0
            )
            remaining -= num_filled * per_bin
    return [
        group
        for free_space in sorted(bins_by_free_space)
        for group in bins_by_free_space[free_space]
    ]


def pack_histogram(counts: np.ndarray) -> list[BinGroup]:
    """Pack all items into bins using dominance reduction, then best fit decreasing on the remainder."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    return fixed_bins + best_fit_decreasing(remaining_counts)
