"""Gradient-boosted trees for a yes-or-no target, fitted in memory on a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    """Complete trees of equal depth. Node i of a level leads to nodes 2 i and 2 i + 1 of the
    next, the second one if the node's feature exceeds its cut."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, least: float = 1.0):
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        if not len(y) or y.min() == y.max():
            return
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], 1)
        total = np.full(len(y), self.start)
        for _ in range(trees):
            p = logistic(total)
            slope, curve = y - p, p * (1 - p)
            node, levels = np.zeros(len(y), np.int64), []
            for level in range(depth):
                feature, cut, at = self._split(binned, node, slope, curve, 1 << level, bins, least)
                levels.append((feature, [float(cuts[f][c]) if c < len(cuts[f]) else float("inf") for f, c in zip(feature, at, strict=True)]))
                node = 2 * node + (binned[np.arange(len(y)), feature[node]] > cut[node])
            size = 1 << depth
            leaf = rate * np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1)
            total += leaf[node]
            self.trees.append((levels, leaf))

    @staticmethod
    def _split(binned: np.ndarray, node: np.ndarray, slope: np.ndarray, curve: np.ndarray, nodes: int, bins: int, least: float):
        """The feature and bin that best divide each node of a level."""
        best = np.full(nodes, 1e-6)
        feature, at = np.zeros(nodes, np.int64), np.full(nodes, bins)
        for f in range(binned.shape[1]):
            place = node * bins + binned[:, f]
            g, h = (np.bincount(place, w, nodes * bins).reshape(nodes, bins) for w in (slope, curve))
            left_g, left_h = g.cumsum(1), h.cumsum(1)
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < least) | (all_h - left_h < least)] = 0
            top = gain.argmax(1)
            better = gain[np.arange(nodes), top] > best
            best[better], feature[better], at[better] = gain[np.arange(nodes), top][better], f, top[better]
        return feature, at, at

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sum of the trees for each row, as log odds."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for levels, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, cut in levels:
                node = 2 * node + (x[rows, feature[node]] > np.array(cut)[node])
            total += leaf[node]
        return total

    def column(self, features: list[Column]) -> Column:
        """The same sum as a column expression, so that scoring needs no Python."""

        def below(levels: list, leaf: np.ndarray, level: int, node: int) -> Column:
            if level == len(levels):
                return F.lit(float(leaf[node]))
            feature, cut = levels[level][0][node], levels[level][1][node]
            left, right = (below(levels, leaf, level + 1, 2 * node + side) for side in (0, 1))
            return left if cut == float("inf") else F.when(features[feature] > cut, right).otherwise(left)

        total = F.lit(self.start)
        for levels, leaf in self.trees:
            total = total + below(levels, leaf, 0, 0)
        return total


class Isotonic:
    """Monotone calibration of scores to probabilities by pooling adjacent violators."""

    def __init__(self, scores: np.ndarray, y: np.ndarray):
        order = np.argsort(scores, kind="stable")
        blocks: list[list[float]] = []
        for s, v in zip(scores[order].tolist(), y[order].tolist(), strict=True):
            blocks.append([v, 1, s, s])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                v, n, _, high = blocks.pop()
                blocks[-1] = [blocks[-1][0] + v, blocks[-1][1] + n, blocks[-1][2], high]
        # half a case of either kind keeps small blocks from certainty
        self.at = np.array([x for b in blocks for x in b[2:]])
        self.value = np.maximum.accumulate(np.repeat([(b[0] + 0.1) / (b[1] + 0.2) for b in blocks], 2)) if blocks else np.zeros(0)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.at, self.value) if len(self.at) else logistic(scores)
