"""Gradient-boosted trees for a yes-or-no question (Friedman, 2001): fitted on a sample, applied as an expression."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.expressions import nested_literal
from orderloom.llm.fitting import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node ``n`` leads to ``2n + 2`` if its feature is above its threshold, else to ``2n + 1``."""

    features: list[int]
    thresholds: list[float]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 4,
        rate: float = 0.3,
    ) -> "BoostedTrees":
        """Newton steps on the logistic loss, with splits chosen from histograms over each feature's quantiles."""
        if not len(labels):
            return cls([], depth)
        cuts = np.array([_compute_split_thresholds(column) for column in features.T])
        bins = (features[:, :, None] > cuts).sum(axis=2)
        grown, log_odds = [], np.zeros(len(labels))
        for _ in range(trees):
            chance = sigmoid(log_odds)
            grown.append(
                _grow_tree(
                    bins, cuts, chance - labels, chance * (1 - chance), depth, rate
                )
            )
            log_odds += cls(grown[-1:], depth).predict(features)
        return cls(grown, depth)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The log-odds for each row of a sample."""
        log_odds = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[rows, np.take(tree.features, node)]
                        > np.take(tree.thresholds, node)
                    )
                )
            log_odds += np.take(tree.leaves, node - len(tree.features))
        return log_odds

    def log_odds(self, features: Column) -> Column:
        """The same for an array of doubles. The trees are data, so the expression does not grow with their number."""
        schema = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"

        def leaf(tree: Column) -> Column:
            def child(node: Column, _level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (
                        features[tree["features"][node]] > tree["thresholds"][node]
                    ).cast("int")
                )

            return tree["leaves"][
                F.aggregate(F.lit(list(range(self.depth))), F.lit(0), child)
                - (2**self.depth - 1)
            ]

        forest = nested_literal([asdict(tree) for tree in self.trees], schema)
        return F.aggregate(forest, F.lit(0.0), lambda total, tree: total + leaf(tree))


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Thresholds halfway between neighbouring values. The last one lies above all, and stands for not splitting."""
    different = np.unique(values)
    halfway = np.append((different[1:] + different[:-1]) / 2, np.finfo(np.float32).max)
    return halfway[np.linspace(0, len(halfway) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    cuts: np.ndarray,
    slope: np.ndarray,
    bend: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    width = bins.shape[1]
    node = np.zeros(len(bins), np.int64)
    features, thresholds = [], []
    for level in range(depth):
        cells, shape = (
            (node[:, None] * width + np.arange(width)) * _NUM_BINS + bins
        ).ravel(), (2**level, width, _NUM_BINS)
        left_slope, left_bend = (
            np.bincount(cells, np.repeat(values, width), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (slope, bend)
        )
        right_slope = left_slope[:, :, -1:] - left_slope
        right_bend = left_bend[:, :, -1:] - left_bend
        gain = left_slope**2 / (left_bend + _LEAF_L2_PENALTY) + right_slope**2 / (
            right_bend + _LEAF_L2_PENALTY
        )
        feature, cut = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _NUM_BINS)
        features += feature.tolist()
        thresholds += cuts[feature, cut].tolist()
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])
    leaves = (
        -rate
        * np.bincount(node, slope, 2**depth)
        / (np.bincount(node, bend, 2**depth) + _LEAF_L2_PENALTY)
    )
    return Tree(features, thresholds, leaves.round(6).tolist())
