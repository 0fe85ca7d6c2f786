"""Best-fit decreasing bin packing, and lower bounds that can prove a packing optimal."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Maximum number of steps in the staircase functions tried for the lower bound.
MAX_STEPS = 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the first item placed in that bin) and offset within the bin.

    Items are placed longest first, with ties in input order, into the fullest bin that fits them.
    """
    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (index := bisect_left(free_spaces, length)) == len(free_spaces):
            free_space, bin_id = capacity, item
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms lengths so that items that fit in a bin still fit, so the
    transformed volume also gives a bound. This takes the best of two families by Fekete and Schepers
    ("New classes of fast lower bounds for bin packing problems", 2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = np.cumulative_sum(counts, include_initial=True)
    cum_volume = np.cumulative_sum(counts * sizes, include_initial=True)

    # Items below a threshold count as zero, and items that leave less free space than it count as a full bin.
    thresholds = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - thresholds + 1
    volumes = (
        cum_volume[large_cutoffs]
        - cum_volume[thresholds]
        + capacity * (len(lengths) - cum_counts[large_cutoffs])
    )
    bounds = [min(1, len(lengths)), -(-volumes.max() // capacity)]

    # Round lengths with a staircase function, except those that lie exactly on a step boundary.
    for num_steps in range(1, MAX_STEPS + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        bounds.append(
            -(
                -(counts @ np.where(remainder, step * capacity, sizes * num_steps))
                // (num_steps * capacity)
            )
        )
    return int(max(bounds))
