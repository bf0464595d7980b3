"""Cutting a series into stretches of steady level.

The best cut is the one with the least squared distance of all levels to the mean of their stretch plus a
fixed price per stretch. It follows from the best cuts of all shorter series: the last stretch starts
somewhere, and what lies before it is cut at its best. Starts that can't win any more are dropped on the way,
so that a long series takes little more than one pass.
"""

from __future__ import annotations

import numpy as np


def steady_stretches(levels: np.ndarray, price: float) -> np.ndarray:
    """Index of the first level of every stretch of the cheapest cut.

    A start stays in play as long as some level exists for which a stretch from it beats every later start.
    That set is an interval, which each later start can only narrow; once empty, the start never wins again.
    """
    levels = np.asarray(levels, float)
    n = len(levels)
    total, squares = np.zeros(n + 1), np.zeros(n + 1)
    np.cumsum(levels, out=total[1:])
    np.cumsum(levels * levels, out=squares[1:])
    origin = np.zeros(n + 1, np.int64)
    # per start in play: its index, cost of all before it less its square sum, and the interval of levels
    start, cost = np.zeros(1, np.int64), np.full(1, price)
    low, high = np.full(1, -np.inf), np.full(1, np.inf)
    for end in range(1, n + 1):
        number = end - start
        mean = (total[end] - total[start]) / number
        lowest = cost + squares[end] - number * mean * mean
        best = lowest.argmin()
        origin[end] = start[best]
        reach = np.sqrt(np.maximum(lowest[best] + price - lowest, 0) / number)
        low, high = np.maximum(low, mean - reach), np.minimum(high, mean + reach)
        kept = (low <= high) & (lowest <= lowest[best] + price)
        start, low, high = (np.append(x[kept], new) for x, new in ((start, end), (low, -np.inf), (high, np.inf)))
        cost = np.append(cost[kept], lowest[best] + price - squares[end])
    cuts = []
    while n:
        n = origin[n]
        cuts.append(n)
    return np.array(cuts[::-1], np.int64)


def level_changes(levels: np.ndarray, strictness: float = 3.0) -> np.ndarray:
    """First level of every stretch, at a price that follows from the noise of the series itself.

    The price is `strictness` times the logarithm of the number of levels times half the mean squared step
    between neighbours. Levels that differ by at most a billionth of their size form one stretch."""
    levels = np.asarray(levels, float)
    size = np.abs(levels).max(initial=0.0)
    if len(levels) < 2 or np.ptp(levels / (size or 1)) <= 1e-9:
        return np.zeros(min(len(levels), 1), np.int64)
    scaled = levels / size
    scaled = (scaled - scaled.mean()) / np.ptp(scaled)
    return steady_stretches(scaled, strictness * np.log(len(levels)) * np.mean(np.diff(scaled) ** 2) / 2)
