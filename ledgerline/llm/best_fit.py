"""Best-fit-decreasing bin packing with a segment tree over free space."""

from __future__ import annotations

import numpy as np


class FreeSpace:
    """Open bins by their free space; finds the tightest bin that an item fits.

    A segment tree over the possible amounts of free space counts the bins
    below each node, so the search takes a few steps, however many bins there
    are.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_number: int, free: int) -> None:
        """Open a bin, or put it back with the space it has left."""
        self.bins[free].append(bin_number)
        node = free + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Take out the bin with the least free space that is enough: (bin, free), or None."""
        node = needed + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.bins[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset within it of each item; items longer than ``capacity`` are an error."""
    if len(lengths) and int(lengths.max()) > capacity:
        raise ValueError(f"an item is longer than a bin of {capacity}")
    space = FreeSpace(capacity)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = space.take(length)
        if found is None:
            found, n_bins = (n_bins, capacity), n_bins + 1
        bins[item], free = found
        offsets[item] = capacity - free
        space.add(found[0], free - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of bins that items of these lengths need."""
    return fewest_bins_of_counts(np.bincount(lengths, minlength=capacity + 1), capacity)


def fewest_bins_of_counts(count: np.ndarray, capacity: int) -> int:
    """The same bound from the number of items of each length from 0 to ``capacity``, by dual-feasible functions.

    Such a function changes the sizes so that items that fit a bin together
    still do; the total of the changed sizes is then a bound as well.  Tried
    are those that round sizes to multiples of 1/k, and those that count large
    items as whole bins and leave out small ones.
    """
    count = count.astype(np.int64)
    size = np.arange(capacity + 1)
    best = 0
    for k in range(1, 21):
        exact = (k + 1) * size % capacity == 0
        changed = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(count @ changed) // (k * capacity)))
    n_below, total_below = np.concatenate(([0], np.cumsum(count))), np.concatenate(([0], np.cumsum(count * size)))
    small = np.arange(capacity // 2 + 1)
    large = n_below[-1] - n_below[capacity - small + 1]
    between = total_below[capacity - small + 1] - total_below[small]
    return max(best, int((-(-(large * capacity + between) // capacity)).max()))
