"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp."""

import heapq
import math
from collections.abc import Sequence

# A window is a (load, item indices) tuple. A partial partition is a min-heap of its non-empty
# windows, ordered by load; empty windows are implicit.
Window = tuple[int, list[int]]

_REBALANCE_PASSES = 6


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity`` and return each window's indices.

    Starts with the minimum number of windows that could hold the total length, then repartitions
    the items of any windows that overflow. Those items exceed the combined capacity of their
    windows, so the window count increases on every retry.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError("every length must be from 1 to the capacity")
    packed, pending = [], list(range(len(lengths)))
    while pending:
        items, pending = pending, []
        sizes = [lengths[item] for item in items]
        windows = partition(sizes, math.ceil(sum(sizes) / capacity))
        for load, indices in _rebalance_windows(windows, sizes):
            window = [items[index] for index in indices]
            if load <= capacity:
                packed.append(window)
            else:
                pending += window
    return packed


def partition(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items of positive length into at most ``num_windows`` windows of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest imbalance
    (maximum load minus minimum load) are merged repeatedly until one remains.
    """
    partials = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, first_max, first = heapq.heappop(partials)
        _, _, second_max, second = partials[0]
        smaller, windows = sorted((first, second), key=len)
        max_load = max(
            first_max, second_max, _merge_into(windows, smaller, num_windows)
        )
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heapreplace(
            partials, (min_load - max_load, tiebreaker, max_load, windows)
        )
    return partials[0][-1] if partials else []


def _rebalance_windows(windows: list[Window], lengths: Sequence[int]) -> list[Window]:
    """Repartition pairs of heavy and light windows wherever that reduces their imbalance.

    With two or three items per window, the initial partition's loads differ by several percent.
    """
    half = len(windows) // 2
    for shift in range(_REBALANCE_PASSES):
        windows = sorted(windows)
        for light in range(half):
            heavy = -1 - (light + shift) % half
            items = windows[light][1] + windows[heavy][1]
            pair = partition([lengths[item] for item in items], 2)
            if max(load for load, _ in pair) < windows[heavy][0]:
                windows[light], windows[heavy] = (
                    (load, [items[index] for index in indices])
                    for load, indices in pair
                )
    return windows


def _merge_into(target: list[Window], source: list[Window], num_windows: int) -> int:
    """Merge the heaviest source windows into the lightest targets; return the largest new load."""
    n_empty = min(num_windows - len(target), len(source))
    lightest = [(0, [])] * n_empty + [
        heapq.heappop(target) for _ in range(len(source) - n_empty)
    ]
    max_load = 0
    for (load, items), (src_load, src_items) in zip(
        lightest, sorted(source, reverse=True), strict=True
    ):
        heapq.heappush(target, (load + src_load, items + src_items))
        max_load = max(max_load, load + src_load)
    return max_load
