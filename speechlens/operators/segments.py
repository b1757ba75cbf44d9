"""Cutting a series of vectors into stretches of similar ones, by dynamic programming."""

from __future__ import annotations

import numpy as np

# Totals that differ by less count as equal.
TOLERANCE = 1e-9


def best_stretches(products: np.ndarray, penalty: float = 1.5, shortest: int = 2) -> list[tuple[int, int]]:
    """(first, last) of every stretch of a series, given the inner products of all its vectors with each other.

    The spread of a stretch is the sum of squared distances from its vectors
    to their mean. The total of all spreads is least, where each cut costs
    ``penalty`` times the uncut series' spread, divided by its steps. Of
    equally good cuttings, the one with the fewest and then the earliest cuts
    is returned. Stretches have ``shortest`` vectors or more; a series too
    short for that is one stretch.
    """
    n = len(products)
    if n < 2 * shortest:
        return [(0, n - 1)] if n else []
    squares = np.concatenate([[0], np.cumsum(np.diag(products))])
    sums = np.zeros((n + 1, n + 1))
    sums[1:, 1:] = products.cumsum(0).cumsum(1)

    def spread(i: int, j: int) -> float:
        within = sums[j, j] - sums[i, j] - sums[j, i] + sums[i, i]
        return max(0.0, squares[j] - squares[i] - within / (j - i))

    cost = penalty * spread(0, n) / (n - 1)
    # least[k][i]: the smallest total of the vectors from i on in k stretches.
    least = [[0.0 if i == n else np.inf for i in range(n + 1)]]
    for _ in range(n // shortest):
        before = least[-1]
        least.append(
            [min((spread(i, j) + before[j] for j in range(i + shortest, n + 1)), default=np.inf) for i in range(n + 1)]
        )
    totals = [least[k][0] + cost * (k - 1) for k in range(1, len(least))]
    k = next(k for k, total in enumerate(totals, 1) if total <= min(totals) + TOLERANCE)
    allowed = min(totals) + TOLERANCE - cost * (k - 1)
    stretches, i, spent = [], 0, 0.0
    for left in range(k - 1, -1, -1):
        j = next(j for j in range(i + shortest, n + 1) if spent + spread(i, j) + least[left][j] <= allowed)
        spent += spread(i, j)
        stretches.append((i, j - 1))
        i = j
    return stretches
