"""Connected components of a graph given as an edge list with `bigint` node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quipuflow.operators.joins import lookup_join
from quipuflow.staging import collect_if_small, materialize


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each pair in `a` and `b`. A set's root is its smallest element."""
    roots = roots.copy()
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its `label`, leaving nodes missing from `labels` unchanged."""
    joined = lookup_join(
        df, labels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("label", node_col)).drop("label")


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with a representative node of its component as `label`.

    Each round merges every node into its neighbour with the lowest hash, shrinking the graph by a constant factor
    (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). This repeats until the remaining graph
    is within the broadcast limits. The result can be passed directly to `relabel`.
    """
    edges = materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if (local_edges := collect_if_small(edges)) is not None:
        nodes, endpoints = np.unique(
            np.append(local_edges["a"].to_numpy(), local_edges["b"].to_numpy()),
            return_inverse=True,
        )
        roots = union_sets(np.arange(len(nodes)), *np.split(endpoints, 2))
        return edges.sparkSession.createDataFrame(
            pa.table({"node": nodes, "label": nodes[roots]})
        )

    min_hash_node = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    merges = materialize(
        candidates.groupBy("node").agg(
            expr(f"min_by(offer, xxhash64({seed}, offer)) AS label")
        )
    )
    contracted = connected_components(
        relabel(relabel(edges, "a", merges), "b", merges), seed + 1
    )
    return materialize(
        relabel(merges.toDF("member", "group"), "group", contracted).toDF(
            "node", "label"
        )
    )
