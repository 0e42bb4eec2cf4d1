"""Bounded knapsack solver for selecting documents by length to meet a word budget."""

from __future__ import annotations

import numpy as np

# Portion of the budget solved exactly by dynamic programming. The DP table is about twice this size.
_EXACT_SOLVER_WORDS = 1 << 15


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``. ``sizes`` must be positive and ascending.

    Most of a large budget is allocated proportionally, which preserves the length distribution.
    A bounded knapsack then fills the remainder as closely as the remaining documents allow, so
    time and memory depend on the lengths rather than on the budget.
    """
    selected = _allocate_proportionally(
        sizes, counts, max(budget - _EXACT_SOLVER_WORDS, 0), rng
    )
    return selected + closest_subset_sum(
        sizes, counts - selected, budget - int(sizes @ selected), rng
    )


def closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-size counts whose total size is closest to ``budget``, preferring the lower total on ties."""
    items = [
        (size_idx, quantity)
        for size_idx, count in enumerate(counts.tolist())
        for quantity in _binary_split(count)
    ]
    rng.shuffle(items)

    # A total above twice the budget is worse than selecting nothing.
    reachable = np.zeros(2 * budget + 1, dtype=bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), dtype=np.int32)
    for item_idx, (size_idx, quantity) in enumerate(items):
        if reachable[budget]:
            break
        weight = int(sizes[size_idx]) * quantity
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        size_idx, quantity = items[backpointers[total]]
        selected[size_idx] += quantity
        total -= sizes[size_idx] * quantity
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length with stochastic rounding, carrying the error to shorter lengths."""
    fraction = budget / int(sizes @ counts)
    residual = 0.0
    selected = np.zeros_like(counts)
    for size_idx in reversed(range(len(sizes))):
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        residual += fraction * size * count
        quantity = max(
            0, min(int(residual / size + rng.random()), count, budget // size)
        )
        selected[size_idx] = quantity
        residual -= quantity * size
        budget -= quantity * size
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover every value up to ``count``."""
    parts = []
    while count:
        parts.append(min(1 << len(parts), count))
        count -= parts[-1]
    return parts
