"""Exact DBSCAN that never enumerates the neighbours of a dense point, as their number grows with the table.

A point is core if its k-th nearest neighbour is within the radius. Core points are then aggregated into
grid cells small enough that all points in a cell are connected (Gan and Tao, 2015). Cells are clustered
in two passes: first by linking one representative point per cell, then by comparing the points of the
few nearby cells that are still in different components.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    transform,
)

from quipuflow.functions.vectors import to_matrix
from quipuflow.operators.blocks import compare_in_blocks
from quipuflow.operators.components import connected_components, union_sets, relabel
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.kdtree import KDTree
from quipuflow.operators.neighbours import (
    fit_regions,
    apply_in_neighbourhoods,
    nearest_neighbours,
)
from quipuflow.operators.ordering import with_row_number
from quipuflow.staging import materialize, materialize_summary

NOISE = -1
# Keeps rounding errors from making a cell too wide or a filter too strict.
_EPSILON = 1e-9
_LINK_SCHEMA = "a bigint, b bigint"
_CELL_SCHEMA = "struct<cell: array<bigint>, component: bigint, low: array<double>, high: array<double>>"


def dbscan(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    radii: Sequence[float],
    min_neighbours: int,
) -> DataFrame:
    """Return each row once per `radius`, with `is_core` and `cluster_no` (`NOISE` if unclustered).

    A neighbourhood includes the row itself and rows exactly at the radius. Clusters are numbered from 0,
    ordered by radius and then by the minimum `id_col` of their core points. A border point is assigned to
    the lowest-numbered cluster that reaches it. `df` is read more than once, and its features must be finite.
    """
    width, radii = len(feature_cols), [float(radius) for radius in radii]
    if min(radii) <= 0:
        raise ValueError("The radius must be positive.")
    points = df.withColumns({"id": col(id_col), "point": array(*feature_cols)})
    points_by_radius = (
        materialize(
            nearest_neighbours(
                points, min_neighbours, limit=max(radii), enough=min(radii)
            )
        )
        .withColumn("radius", explode(lit(radii)))
        .withColumn("is_core", expr(f"near[{min_neighbours - 1}].distance <= radius"))
    )
    cell = array(
        *(floor(col("point")[axis] / _cell_side(width)) for axis in range(width))
    )
    core = points_by_radius.where("is_core").withColumn("cell", cell)
    cell_labels = _cluster_cells(core, width)

    # A non-core row has fewer than `min_neighbours` neighbours, so `near` contains all of them.
    non_core = points_by_radius.where("NOT is_core")
    output_cols = [*df.columns, "radius", "is_core"]
    neighbour_sql = "explode(filter(near, entry -> entry.distance <= radius AND entry.id != id).id) AS neighbour"
    edges = materialize_summary(non_core.selectExpr("radius", "id", neighbour_sql))
    core_edges = lookup_join(
        core.selectExpr("radius", "id AS neighbour", "cell"),
        edges,
        ["radius", "neighbour"],
    )
    borders = (
        lookup_join(core_edges, cell_labels, ["radius", "cell"])
        .groupBy("radius", "id")
        .min("cluster_no")
    )
    labelled = non_core.join(borders, ["radius", "id"], "left").select(
        *output_cols, coalesce("min(cluster_no)", lit(NOISE))
    )
    return (
        lookup_join(core, cell_labels, ["radius", "cell"])
        .select(*output_cols, "cluster_no")
        .union(labelled)
    )


def _cell_side(width: int) -> Column:
    return col("radius") * ((1 - _EPSILON) / math.sqrt(width))


def _cluster_cells(core: DataFrame, width: int) -> DataFrame:
    """Return the `cluster_no` for each `radius` and `cell` that contains core points."""
    coords = [col("point")[axis] for axis in range(width)]
    cells = materialize(
        core.groupBy("radius", "cell")
        .agg(
            F.min("id").alias("id"),
            array(*(min_by(coord, "id") for coord in coords)).alias("point"),
            array(*map(F.min, coords)).alias("low"),
            array(*map(F.max, coords)).alias("high"),
        )
        .withColumn("component", monotonically_increasing_id())
    )
    representatives = cells.select("radius", "id", "point", "component")
    partitioner = fit_regions(cells)
    radius = col("radius")
    links = apply_in_neighbourhoods(
        representatives, partitioner, radius, _link_cells, _LINK_SCHEMA, by=["radius"]
    )
    cells = relabel(cells, "component", connected_components(links))

    # A cell is partitioned by its representative point and extends at most one side length beyond it.
    padding = _cell_side(width) * (1 + _EPSILON)
    extent = transform("low", lambda bound: bound - padding), transform(
        "high", lambda bound: bound + padding
    )
    schema = f"radius double, a {_CELL_SCHEMA}, b {_CELL_SCHEMA}"
    candidates = apply_in_neighbourhoods(
        cells, partitioner, radius, _candidate_cell_pairs, schema, extent, ["radius"]
    )
    candidates = materialize_summary(
        candidates.withColumn("scope", monotonically_increasing_id()), costly=True
    )
    if not candidates.isEmpty():
        cells = relabel(
            cells,
            "component",
            connected_components(_confirm_links(core, candidates, width)),
        )

    clusters = materialize_summary(
        cells.groupBy("radius", "component").agg(F.min("id").alias("first_id"))
    )
    numbered = with_row_number(clusters, ["radius", "first_id"], "position")
    labels = materialize_summary(
        numbered.selectExpr("component", "int(position - 1) AS cluster_no")
    )
    return materialize_summary(
        lookup_join(cells, labels, ["component"]).select("radius", "cell", "cluster_no")
    )


def _link_cells(cells: pa.Table, residents: int) -> Iterator[pa.Table]:
    """Link each cell to its union-find root, connecting all cells whose representatives are neighbours."""
    coords = to_matrix(cells["point"])
    roots = np.arange(len(cells))
    for cell_idx, neighbour_idx, _ in KDTree(coords[:residents]).within(
        cells["radius"][0].as_py(), coords
    ):
        roots = union_sets(roots, cell_idx, neighbour_idx)
    yield pa.table({"a": cells["component"], "b": cells["component"].take(roots)})


def _candidate_cell_pairs(cells: pa.Table, residents: int) -> Iterator[pa.Table]:
    """Yield pairs of cells in different components whose points' bounding boxes are within the radius."""
    low = to_matrix(cells["low"])
    high = to_matrix(cells["high"])
    component = cells["component"].to_numpy()
    component_ids, sizes = np.unique(component, return_counts=True)
    # Every candidate pair has a cell outside the largest component, so only those cells need to be queried.
    is_query = component != component_ids[sizes.argmax()]
    query_cells = np.flatnonzero(is_query)
    cell_structs = cells.select(["cell", "component", "low", "high"]).to_struct_array()
    for query_idx, b, _ in KDTree(low, high).within(
        cells["radius"][0].as_py(), low[query_cells], high[query_cells]
    ):
        a = query_cells[query_idx]
        is_candidate = (
            (component[a] != component[b])
            & (np.minimum(a, b) < residents)
            & (~is_query[b] | (a < b))
        )
        if is_candidate.any():
            a, b = a[is_candidate], b[is_candidate]
            yield pa.table(
                {
                    "radius": cells["radius"].take(a),
                    "a": cell_structs.take(a),
                    "b": cell_structs.take(b),
                }
            )


def _confirm_links(core: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return component links for the candidate cell pairs that contain a pair of neighbouring points."""
    sq_distance = " + ".join(
        f"pow(greatest(low[{i}] - point[{i}], point[{i}] - high[{i}], 0), 2)"
        for i in range(width)
    )
    cells = materialize_summary(
        candidates.selectExpr(
            "radius", "explode(array(a.cell, b.cell)) AS cell"
        ).distinct()
    )
    candidate_points = lookup_join(
        core.select("radius", "cell", "point", "id"), cells, ["radius", "cell"]
    )
    # Deduplicate points before joining them to the cell pairs, so that repeated rows cannot cause skew.
    points = materialize(candidate_points.drop("id").distinct())

    def get_points_near_cell(side: str, other_side: str) -> DataFrame:
        side_cols = (
            f"{side}.cell",
            f"{side}.component",
            f"{other_side}.low",
            f"{other_side}.high",
        )
        pair_bounds = materialize_summary(
            candidates.select("scope", "radius", *side_cols)
        )
        cell_points = lookup_join(points, pair_bounds, ["radius", "cell"])
        nearby_points = cell_points.where(
            f"sqrt({sq_distance}) <= radius * (1 + {_EPSILON})"
        )
        return nearby_points.select("scope", "radius", "component", "point")

    return compare_in_blocks(
        get_points_near_cell("a", "b"),
        get_points_near_cell("b", "a"),
        _link_if_near,
        _LINK_SCHEMA,
    )


def _link_if_near(ours: pa.Table, theirs: pa.Table) -> pa.Table:
    matches = KDTree(to_matrix(theirs["point"])).within(
        ours["radius"][0].as_py(), to_matrix(ours["point"])
    )
    num_links = int(any(len(query_idx) for query_idx, _, _ in matches))
    return pa.table(
        {"a": ours["component"][:num_links], "b": theirs["component"][:num_links]}
    )
