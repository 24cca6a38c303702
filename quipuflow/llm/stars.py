"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from the `high` node to the `low` node. Neither step increases the edge count or collects a
node's neighbours: each is a min aggregation with a map-side combine, followed by a join that can split skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from quipuflow.llm.workspace import Store, aggregate_for_skew_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", least=F.min("low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .count()
        == 0
    )


def star_components(links: DataFrame, store: Store) -> DataFrame:
    """Label each `node` of a two-column undirected edge list with its `component`, the minimum reachable node.

    Component roots are omitted from the output. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_links = links.toDF("a", "b").where("a != b")
    edges = store(
        valid_links.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(small_star(large_star(edges)))
    return edges.toDF("node", "component")
