"""Gradient-boosted trees for binary classification, with training and inference built on DataFrame operations.

Each tree level requires one aggregation, which sums the gradients and Hessians of the logistic loss by node,
feature and bin (Chen and Guestrin, 2016). Only these histograms are collected to the driver, regardless of the
number of training examples.
"""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    lit,
)

from quipuflow.llm.expressions import nested_literal
from quipuflow.llm.workspace import workspace

MAX_BIN = 255
ROWS_PER_TASK = 500_000
# Fixed-point resolution. Summing integer multiples of it makes the results independent of row order.
_UNIT = 2**-20
_TREE = "struct<features: array<int>, thresholds: array<int>, values: array<double>>"


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `ridge` is the L2 leaf penalty; `max_step` caps each leaf's absolute log-odds update."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    ridge: float = 1.0
    max_step: float = 2.0


@dataclass(frozen=True)
class Tree:
    """An array-backed binary decision tree with leaf outputs in `values`.

    Node n routes a row to child 2n + 2 if the feature value exceeds the threshold, otherwise to child 2n + 1.
    """

    features: tuple[int, ...] = ()
    thresholds: tuple[int, ...] = ()
    values: tuple[float, ...] = (0.0,)


def _leaf_index(tree: Column, bins: Column, depth: int) -> Column:
    def select_child(node: Column, _: Column) -> Column:
        return (
            2 * node
            + 1
            + (bins[tree["features"][node]] > tree["thresholds"][node]).cast("int")
        )

    return aggregate(array_repeat(lit(0), depth), lit(0), select_child) - (2**depth - 1)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete trees of equal `depth`, whose leaf values are added to the initial log odds `bias`."""

    bias: float
    depth: int
    trees: tuple[Tree, ...] = ()

    def probability(self, bins: Column) -> Column:
        """Predict the positive-class probability for an array of binned features."""
        trees = nested_literal([asdict(tree) for tree in self.trees], f"array<{_TREE}>")
        return aggregate(
            trees,
            lit(self.bias),
            lambda log_odds, tree: log_odds
            + tree["values"][_leaf_index(tree, bins, self.depth)],
            lambda log_odds: 1 / (1 + exp(-log_odds)),
        )


def fit_boosted_trees(
    train_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a model on all rows, using the columns `bins` (an array of values from 0 to `MAX_BIN`) and boolean `label`."""
    with workspace(train_df.sparkSession) as materialize:
        counts_df = materialize(
            train_df.groupBy("bins").agg(
                count("*").alias("size"), count_if("label").alias("ones")
            )
        )
        n_distinct, n_rows, n_positive = (
            counts_df.agg(count("*"), F.sum("size"), F.sum("ones")).fillna(0).first()
        )
        model = BoostedTrees(
            math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)), config.depth
        )
        if not 0 < n_positive < n_rows:
            return model
        n_partitions = math.ceil(n_distinct / ROWS_PER_TASK)
        counts_df = materialize(counts_df.repartition(n_partitions)).coalesce(
            n_partitions
        )
        for _ in range(config.trees):
            gradients_df = counts_df.withColumn(
                "p", model.probability(col("bins"))
            ).selectExpr(
                "bins",
                f"bigint((size * p - ones) / {_UNIT}) AS slope",
                f"bigint(size * p * (1 - p) / {_UNIT}) AS bend",
            )
            model = replace(
                model, trees=(*model.trees, _grow_tree(gradients_df, config))
            )
        return model


def _grow_tree(gradients_df: DataFrame, config: BoostingConfig) -> Tree:
    tree = Tree()
    for depth in range(config.depth):
        assigned_df = gradients_df.withColumn(
            "leaf", _leaf_index(nested_literal(asdict(tree), _TREE), col("bins"), depth)
        )
        exploded_df = assigned_df.selectExpr(
            "leaf", "posexplode(bins) AS (feature, bin)", "slope", "bend"
        )
        histograms = sorted(
            exploded_df.groupBy("leaf", "feature", "bin").sum("slope", "bend").collect()
        )
        splits = [
            _best_split([row for row in histograms if row.leaf == leaf], config)
            for leaf in range(2**depth)
        ]
        features, thresholds, values = zip(*splits)
        tree = Tree(
            tree.features + features, tree.thresholds + thresholds, sum(values, ())
        )
    return tree


def _best_split(
    histogram_rows: Iterable[Row], config: BoostingConfig
) -> tuple[int, int, tuple[float, float]]:
    """Return the feature, threshold and child values of a leaf's highest-gain split, keeping the first found on ties."""
    best_gain = -1.0
    best_split = (0, MAX_BIN, [(0, 0), (0, 0)])
    for feature, histogram in groupby(histogram_rows, lambda row: row.feature):
        _, _, bins, grads, hessians = zip(*histogram)
        for i in range(len(bins), 0, -1):
            child_sums = [
                (sum(grads[side]) * _UNIT, sum(hessians[side]) * _UNIT)
                for side in (slice(i), slice(i, None))
            ]
            if (
                gain := sum(
                    grad**2 / (hessian + config.ridge) for grad, hessian in child_sums
                )
            ) > best_gain:
                threshold = (
                    MAX_BIN if i == len(bins) else (bins[i - 1] + bins[i] - 1) // 2
                )
                best_gain = gain
                best_split = (feature, threshold, child_sums)
    feature, threshold, child_sums = best_split
    steps = (
        -config.learning_rate * grad / (hessian + config.ridge)
        for grad, hessian in child_sums
    )
    return (
        feature,
        threshold,
        tuple(min(max(step, -config.max_step), config.max_step) for step in steps),
    )
