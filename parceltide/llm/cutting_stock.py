"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

Runtime depends on the capacity and the number of length classes, not on the number of pieces.
"""

import numpy as np

_TOLERANCE = 1e-7
# Relative optimality gap at which the LP solver stops. It also stops within half a sequence of the optimum.
_GAP = 5e-4
_MAX_PRICINGS = 400
_PRICINGS_PER_POOL = 4
_SMOOTHING = 0.99


def length_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket lengths into classes and return the class sizes, in ascending order, and their demands.

    Each length is assigned to the smallest class that fits it. While there are more than ``max_classes``
    classes, the one that would add the least padding is merged into the next larger class.
    """
    sizes = np.flatnonzero(histogram)
    demands = histogram[sizes]
    while len(sizes) > max_classes:
        merge_idx = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_idx + 1] += demands[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demands = np.delete(demands, merge_idx)
    return sizes, demands


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each class, solving an unbounded knapsack by dynamic programming."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int32)
    for budget in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, budget, "right")
        values = prices[:num_feasible] + best_values[budget - sizes[:num_feasible]]
        best_class = values.argmax()
        if values[best_class] > 0:
            best_values[budget], patterns[budget] = (
                values[best_class],
                patterns[budget - sizes[best_class]],
            )
            patterns[budget, best_class] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional counts that meet the demands with a near-minimal number of sequences.

    Solves the LP relaxation with the revised simplex method, starting from one pattern per class. Dual
    prices feed the knapsack pricing subproblem, whose patterns enter the basis while any has a negative
    reduced cost. Raw dual prices oscillate, so they are smoothed toward those of the best lower bound
    so far (Wentges, 1997).
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / np.diag(basis))
    counts = basis_inverse @ demands
    lower_bound = sizes @ demands / capacity
    stability_center = sizes / capacity
    smoothing = _SMOOTHING
    pool = basis[:0]
    for _ in range(_MAX_PRICINGS):
        prices = smoothing * stability_center + (1 - smoothing) * basis_inverse.sum(
            axis=0
        )
        new_patterns = price_patterns(sizes, prices, capacity)
        prices /= (new_patterns @ prices).max()
        if prices @ demands > lower_bound:
            stability_center = prices
            lower_bound = prices @ demands
        if counts.sum() - lower_bound <= max(0.5, _GAP * lower_bound):
            break
        pool = np.vstack([new_patterns, pool])[: _PRICINGS_PER_POOL * len(sizes)]
        norms, smoothing = np.linalg.norm(pool, axis=1), 0
        for _ in range(len(sizes)):
            gains = (pool @ basis_inverse.sum(axis=0) - 1) / norms
            if gains.max() <= _TOLERANCE:
                break
            entering = pool[gains.argmax()]
            smoothing = _SMOOTHING
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(
                    (counts[eligible_rows] + _TOLERANCE) / direction[eligible_rows]
                )
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            basis_inverse[leaving], basis[leaving] = pivot_row, entering
            counts = np.maximum(basis_inverse @ demands, 0)
    return basis.astype(np.int64), counts


def _best_fill_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that includes the longest remaining piece, using a bitset subset-sum search."""
    pattern = np.zeros_like(remaining)
    pattern[np.flatnonzero(remaining)[-1]] = 1
    free_capacity = capacity - int(sizes @ pattern)
    pieces = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_capacity // sizes)
    )[::-1]
    reachable = [1]
    for size in sizes[pieces].tolist():
        if reachable[-1] >> free_capacity:
            break
        reachable.append(
            (reachable[-1] | reachable[-1] << size) & ((2 << free_capacity) - 1)
        )
    target_sum = reachable.pop().bit_length() - 1
    for piece, prev_reachable in reversed(list(zip(pieces, reachable))):
        if not prev_reachable >> target_sum & 1:
            pattern[piece] += 1
            target_sum -= int(sizes[piece])
    return pattern


def plan_patterns(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns (piece counts per class) and integer repeat counts that meet the demands exactly.

    The LP solution is rounded down, and the few remaining pieces are packed longest first.
    """
    plan, remaining = [], demands.copy()

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        if repeats := int(
            min(max_repeats, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, repeats))
            remaining[:] -= repeats * pattern

    if remaining.any():
        for pattern, count in zip(*solve_relaxation(sizes, demands, capacity)):
            add_pattern(pattern, count + _TOLERANCE)
    while remaining.any():
        add_pattern(_best_fill_pattern(sizes, remaining, capacity), np.inf)
    return plan
