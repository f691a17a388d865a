"""Level shifts in short series, by the best cut into segments."""

from __future__ import annotations

import math

import numpy as np


def best_cut(values: np.ndarray, shortest: int = 4, weight: float = 3.0) -> list[int]:
    """Where the segments of the cheapest cut of a series start, 0 first.

    A cut costs the squared deviations from each segment's mean, plus ``weight``
    times the noise times the logarithm of the series' length per segment. The noise is half the
    mean squared difference of neighbours. Of equal cuts the one with the
    fewest segments counts, then the one with the earlier starts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty = weight * (np.diff(values) ** 2).mean() / 2 * math.log(n)
    tolerance = 1e-9 * (squares[-1] + penalty)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            own = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, starts = best[start][0] + max(own, 0.0) + penalty, [*best[start][1], start]
            known = best[end]
            if known is None or cost < known[0] - tolerance or (cost <= known[0] + tolerance and (len(starts), starts) < (len(known[1]), known[1])):
                best[end] = (cost, starts)
    return best[n][1]
