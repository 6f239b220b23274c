"""A random forest for two classes (Breiman, 2001) that numpy can apply inside a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees as parallel arrays. A row goes right if its feature is above the threshold.

    A leaf has itself as both children, so that all rows can take ``depth`` steps.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int = 48, depth: int = 14
    ) -> RandomForest:
        """Grow each tree on a bootstrap sample, splitting by Gini impurity among a random few features."""
        random, nodes = np.random.default_rng(0), []

        def grow(rows: np.ndarray, levels: int) -> int:
            index, share = len(nodes), labels[rows].mean()
            nodes.append((0, math.inf, (index, index), share))
            if (
                levels
                and 0 < share < 1
                and (split := _find_best_split(features[rows], labels[rows], random))
            ):
                right = features[rows, split[0]] > split[1]
                nodes[index] = (
                    *split,
                    (grow(rows[~right], levels - 1), grow(rows[right], levels - 1)),
                    share,
                )
            return index

        roots = [
            grow(random.integers(len(labels), size=len(labels)), depth)
            for _ in range(trees)
        ]
        return cls(np.array(roots), depth, *map(np.array, zip(*nodes)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The mean over the trees of the share of positive examples in the leaf that each row reaches."""
        nodes = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(self.depth):
            right = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = self.children[nodes, right.view(np.uint8)]
        return self.positive_share[nodes].mean(axis=1)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, random: np.random.Generator
) -> tuple[int, float] | None:
    varying = np.flatnonzero(np.ptp(features, axis=0) > 0)
    if not len(varying):
        return None
    tried = random.permutation(varying)[: math.isqrt(features.shape[1]) + 1]
    order = np.argsort(features[:, tried], axis=0)
    values = features[order, tried]
    left_rows = np.arange(1, len(labels))[:, None]
    left_positive = np.cumsum(labels[order], axis=0)[:-1]
    purity = left_positive**2 / left_rows + (labels.sum() - left_positive) ** 2 / (
        len(labels) - left_rows
    )
    purity[values[:-1] == values[1:]] = -1
    place, column = np.unravel_index(purity.argmax(), purity.shape)
    below, above = values[place : place + 2, column]
    return tried[column], min((below + above) / 2, np.nextafter(above, below))
