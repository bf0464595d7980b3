"""Comparing stretches of evenly spaced levels: with another signal at a delay, and with each other."""

from __future__ import annotations

from typing import Optional

import numpy as np


def steady(values: np.ndarray) -> bool:
    """Whether values differ by no more than a billionth of their size."""
    low, high = values.min(), values.max()
    return high - low <= 1e-9 * max(abs(low), abs(high))


def best_delay(target: np.ndarray, signal: np.ndarray, farthest: int, least: int) -> Optional[tuple[int, float, int]]:
    """Delay (in steps), correlation and number of pairs at which ``signal`` follows ``target`` most closely.

    Both are levels on one grid of time, NaN where there is none. A delay counts with ``least`` pairs at which both vary.
    Of delays that correlate equally the smallest wins, and of two the positive one; None if none counts."""
    found = []
    for delay in range(-farthest, farthest + 1):
        x, y = (target[: len(target) - delay], signal[delay:]) if delay >= 0 else (target[-delay:], signal[:delay])
        both = ~(np.isnan(x) | np.isnan(y))
        x, y = x[both], y[both]
        if len(x) < least or steady(x) or steady(y):
            continue
        x, y = (v / np.abs(v).max() for v in (x, y))
        x, y = x - x.mean(), y - y.mean()
        found.append((delay, float((x @ y) / np.sqrt((x @ x) * (y @ y))), len(x)))
    if not found:
        return None
    most = max(abs(r) for _, r, _ in found) - 1e-9
    return min((f for f in found if abs(f[1]) >= most), key=lambda f: (abs(f[0]), -f[0]))


def window_sums(x: np.ndarray, width: int) -> np.ndarray:
    """Sum of every ``width`` neighbours, from sums of 1, 2, 4 and more: few additions, and none cancels another."""
    count, total, start, size = len(x) - width + 1, 0.0, 0, 1
    while size <= width:
        if width & size:
            total, start = total + x[start : start + count], start + size
        x, size = x[:-size] + x[size:], size * 2
    return total


def nearest_stretches(levels: np.ndarray, width: int, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For every stretch of ``width`` levels, its smallest distance to one that shares no level with it, and where that starts.

    The distance is the root mean square difference; infinity and -1 where there is no other stretch. Stretches are compared
    at one offset after the other, of which this call takes every ``parts``-th from ``part``."""
    count = len(levels) - width + 1
    size = np.ptp(levels) or 1.0
    scaled = (levels - levels[0]) / size
    least, where = np.full(count, np.inf), np.full(count, -1)
    for offset in range(width + part, count, parts):
        squares = window_sums((scaled[offset:] - scaled[:-offset]) ** 2, width)
        for own, other in ((slice(0, count - offset), offset), (slice(offset, count), -offset)):
            closer = np.flatnonzero(squares < least[own])
            least[own][closer] = squares[closer]
            where[own][closer] = closer + own.start + other
    return np.sqrt(least / width) * size, where
