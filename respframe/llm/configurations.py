"""The configuration linear program (LP) for bin packing, solved by column generation (Gilmore and Gomory, 1961).

A configuration gives the number of items of each size in one bin. The LP's size depends only on the number of sizes.
"""

import numpy as np

_TOLERANCE = 1e-7
# Stop once the solution is provably within this relative gap of the optimum, at the latest when no column improves it.
_OPTIMALITY_GAP = 2e-4


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one column per size: the highest-value configuration containing it, from a single knapsack table."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    columns = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(active_columns := np.flatnonzero(best_item[remaining_capacity] >= 0)):
        added_items = best_item[remaining_capacity[active_columns]]
        columns[added_items, active_columns] += 1
        remaining_capacity[active_columns] -= sizes[added_items]
    return columns


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and the fractional bin counts needed to pack `demands` items of `sizes`."""
    # Update the inverse only by pivoting: threaded LAPACK can hang in a process that has started a JVM.
    basis = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values would make the simplex method stall on ties.
    demands = demands + np.random.default_rng(0).random(len(sizes)) * 1e-3
    lower_bound = sizes @ demands / capacity
    while True:
        bin_counts = np.maximum(inverse @ demands, 0)
        dual_prices = inverse.sum(axis=0)
        columns = _best_configurations(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (dual_prices @ columns).max())
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(len(sizes)):
            gains = inverse.sum(axis=0) @ columns - 1
            if gains.max() < _TOLERANCE:
                break
            entering = columns[:, gains.argmax()]
            direction = inverse @ entering
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            bin_counts[leaving], inverse[leaving], basis[:, leaving] = (
                ratios[leaving],
                pivot_row,
                entering,
            )
    return basis.T.astype(np.int64), np.maximum(inverse @ demands, 0)
