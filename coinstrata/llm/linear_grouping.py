"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Large items are sorted into groups of equal cardinality and rounded up to the group's maximum
length. This leaves few enough sizes for a linear program to choose the number of bins per
configuration. Actual lengths then replace the rounded ones, and small items are added by best fit.

Identical bins are handled together, so runtime depends on the capacity and not on the item count.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

GROUPS = 512
# Items longer than this fraction of the capacity count as large.
LARGE_SHARE = 1 / 3

_TOLERANCE = 1e-7

# A queue of (length, item count) pairs.
ItemQueue = deque[tuple[int, int]]


@dataclass(frozen=True)
class BinGroup:
    """``count`` identical bins, each with (length, item count) ``contents`` and ``free`` space."""

    count: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()


def _take_items(queue: ItemQueue, n_items: int) -> ItemQueue:
    """Remove and return up to ``n_items`` items from the front of ``queue``."""
    taken = deque()
    while n_items and queue:
        length, count = queue.popleft()
        if count > n_items:
            queue.appendleft((length, count - n_items))
        taken.append((length, min(count, n_items)))
        n_items -= taken[-1][1]
    return taken


def round_up(histogram: Mapping[int, int], groups: int) -> dict[int, ItemQueue]:
    """Split items into groups of equal cardinality, keyed by their rounded-up size."""
    queue = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // groups)
    rounded = {}
    while queue:
        rounded.setdefault(queue[0][0], deque()).extend(_take_items(queue, cardinality))
    return rounded


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack, returning for each size the best configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(start, start + sizes.min())
        residual = capacities[:, None] - sizes
        candidates = np.where(residual >= 0, best_value[residual] + dual_prices, 0)
        best_value[capacities] = np.maximum(candidates.max(axis=1), 0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_added[free_space] >= 0)):
        added = last_added[free_space[active]]
        configurations[active, added] += 1
        free_space[active] -= sizes[added]
    return configurations


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (as rows) and fractional bin counts that meet ``demands`` optimally.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.eye(len(sizes))
    inverse = np.eye(len(sizes))
    # Equal demands cause ties in the ratio test; a small perturbation prevents cycling.
    solution = demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    dual_prices = np.ones(len(sizes))
    while True:
        candidates = _best_configurations(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            return basis, inverse @ demands
        while (values := candidates @ dual_prices).max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            changed = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            inverse[changed] -= np.outer(direction[changed], pivot_row)
            solution -= direction * step
            dual_prices -= (values.max() - 1) * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )


def _fill_slots(slots: list[ItemQueue], capacity: int) -> Iterator[BinGroup]:
    """Yield bin groups, filling each bin with the next unrounded item from every slot."""
    while slots[0]:
        count = min(slot[0][1] for slot in slots)
        lengths = [_take_items(slot, count)[0][0] for slot in slots]
        yield BinGroup(count, capacity - sum(lengths), tuple(Counter(lengths).items()))


def _pack_large(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> Iterator[BinGroup]:
    """Yield bins from the rounded-down LP solution, leaving the few remaining items unpacked."""
    queues = round_up(histogram, groups)
    sizes = np.array(list(queues))
    demands = np.array([sum(count for _, count in queue) for queue in queues.values()])
    for configuration, lp_count in zip(
        *optimise_configurations(sizes, demands, capacity)
    ):
        per_bin = configuration.astype(int)
        count = max(
            min(
                int(lp_count + 1e-6),
                int((demands[per_bin > 0] // per_bin[per_bin > 0]).min()),
            ),
            0,
        )
        demands = demands - count * per_bin
        slots = [_take_items(queues[size], count) for size in sizes.repeat(per_bin)]
        yield from _fill_slots(slots, capacity)


def best_fit(
    packed: list[BinGroup], histogram: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Add items by best-fit decreasing, opening a new bin when no existing bin has space."""
    sort_key = attrgetter("free")
    packed = sorted(packed, key=sort_key)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(packed, length, key=sort_key)
            bins = (
                packed.pop(idx) if idx < len(packed) else BinGroup(remaining, capacity)
            )
            per_bin = min(bins.free // length, remaining)
            count = min(bins.count, remaining // per_bin)
            remaining -= count * per_bin
            filled = BinGroup(
                count, bins.free - per_bin * length, (*bins.contents, (length, per_bin))
            )
            insort(packed, filled, key=sort_key)
            if bins.contents and count < bins.count:
                insort(
                    packed,
                    BinGroup(bins.count - count, bins.free, bins.contents),
                    key=sort_key,
                )
    return packed


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    large_share: float = LARGE_SHARE,
) -> list[BinGroup]:
    """Return bins holding exactly the items in ``histogram``, a mapping of length to count."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    large = {
        size: n
        for size, n in histogram.items()
        if large_share * capacity < size < capacity
    }
    packed = list(_pack_large(large, capacity, groups)) if large else []
    remaining = Counter(histogram)
    for bins in packed:
        remaining.subtract(
            {length: per_bin * bins.count for length, per_bin in bins.contents}
        )
    return best_fit(packed, +remaining, capacity)
