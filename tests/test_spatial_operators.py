"""Test neighbour search, connected components and DBSCAN against brute-force results."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from quipuflow import staging
from quipuflow.operators import kdtree, neighbours
from quipuflow.operators.components import connected_components
from quipuflow.operators.dbscan import dbscan
from quipuflow.operators.kdtree import SpatialPartitioner, KDTree
from tests import brute_force
from tests.support import approx, create_dataframe, collect_tuples

LATTICE_POINTS = arrays(
    float,
    st.tuples(st.integers(1, 150), st.integers(1, 4)),
    elements=st.integers(-3, 3),
)


def make_edge_case_points() -> np.ndarray:
    """Generate a dense cluster, planar layers, duplicate points (a third of the total) and distant outliers."""
    rng = np.random.default_rng(2)
    layers = np.c_[rng.normal(size=(150, 2)), rng.integers(2, 5, 150)]
    point_groups = [
        rng.normal(size=(150, 3)) / 2,
        layers,
        np.full((160, 3), 0.25),
        rng.normal(size=(15, 3)) * 1e3,
    ]
    return rng.permutation(np.vstack(point_groups))


def create_points_df(spark, points: np.ndarray):
    return create_dataframe(
        spark, "id bigint, point array<double>", enumerate(points.tolist())
    )


@settings(deadline=None)
@given(LATTICE_POINTS, st.integers(1, 20))
def test_kdtree_is_exact_with_tied_distances(points, k):
    tree = KDTree(points)
    exact_distances = brute_force.pairwise_distances(points)
    indices, distances = tree.nearest(points, k)
    assert np.array_equal(distances[:, : len(points)], np.sort(exact_distances)[:, :k])
    assert all(len(set(row)) == len(row) for row in indices[:, : len(points)].tolist())
    pairs = [
        pair
        for query_indices, neighbour_indices, _ in tree.within(2.0, points)
        for pair in zip(query_indices, neighbour_indices)
    ]
    assert sorted(pairs) == list(zip(*np.nonzero(exact_distances <= 2.0)))


def test_kdtree_limits_distance_computations_on_layered_points(monkeypatch):
    rng = np.random.default_rng(1)
    distance_counts = []
    original_gaps = kdtree._gaps
    points = np.c_[
        rng.normal(size=(50_000, 2)), rng.integers(0, [2, 3, 7], (50_000, 3))
    ]

    def spy_gaps(*args) -> np.ndarray:
        distances = original_gaps(*args)
        distance_counts.append(distances.size)
        return distances

    monkeypatch.setattr(kdtree, "_gaps", spy_gaps)
    KDTree(points).nearest(points, 5)
    assert sum(distance_counts) < 300 * len(points)


def test_spatial_partitions_stay_balanced_with_duplicate_points():
    rng = np.random.default_rng(0)
    points = rng.permutation(
        np.vstack([rng.normal(size=(20_000, 3)), np.zeros((10_000, 3))])
    )
    sizes = np.bincount(
        SpatialPartitioner(points[:4096], 32).home(
            points, rng.integers(2**63, size=len(points))
        )
    )
    assert len(sizes) == 32 and sizes.max() < 1.5 * sizes.mean()


def test_nearest_neighbours_and_pairs_are_exact(spark, scale):
    points = make_edge_case_points()
    points_df = create_points_df(spark, points)
    exact_distances = brute_force.pairwise_distances(points)
    neighbour_rows = collect_tuples(
        neighbours.nearest_neighbours(points_df, 5).selectExpr(
            "id", "near.distance", "near.id AS ids"
        )
    )
    assert [distances for _, distances, _ in neighbour_rows] == approx(
        np.sort(exact_distances)[:, :5].tolist()
    )
    assert all(
        exact_distances[point_id, ids].tolist() == approx(distances)
        and len(set(ids)) == 5
        for point_id, distances, ids in neighbour_rows
    )

    pairs_df = neighbours.pairs_within(points_df, 0.4).selectExpr(
        "a.id AS a", "b.id AS b"
    )
    assert collect_tuples(pairs_df, "a", "b") == list(
        zip(*np.nonzero(np.triu(exact_distances <= 0.4, 1)))
    )


def test_sampled_k_distances_are_computed_against_all_points(spark):
    points = make_edge_case_points()
    sampled_distances = neighbours.probe_k_distances(
        create_points_df(spark, points), len(points), 5, probes=100
    )
    exact_distances = np.sort(brute_force.pairwise_distances(points))[:, 4]
    assert (
        60 < len(sampled_distances) < 140
        and np.isclose(sampled_distances[:, None], exact_distances).any(axis=1).all()
    )


def test_connected_components_of_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 60)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, 1000 + leaf) for leaf in range(200)]
        + [(-1, -2)] * 2
    )
    nodes_by_label = {}
    for node, label in connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges)
    ).collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 1200)),
    ]
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def run_dbscan(
    spark, points: np.ndarray, radii: list[float], min_neighbours: int
) -> list[tuple]:
    features = [f"x{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["id bigint", *(f"{name} double" for name in features)])
    points_df = create_dataframe(
        spark,
        schema,
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )
    clustered_df = dbscan(points_df, "id", features, radii, min_neighbours).select(
        "radius", "id", "is_core", "cluster_no"
    )
    return [row[2:] for row in collect_tuples(clustered_df, "radius", "id")]


def test_dbscan_matches_brute_force_at_several_radii(spark, scale, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", max(staging.BROADCAST_ROWS, 40))
    points, radii, expected, cluster_offset = (
        make_edge_case_points(),
        [0.3, 0.5, 1.05],
        [],
        0,
    )
    for radius in radii:
        core_mask, labels = brute_force.dbscan(points, radius, 5)
        expected += [
            (is_core, label + cluster_offset if label >= 0 else -1)
            for is_core, label in zip(core_mask, labels)
        ]
        cluster_offset += max(labels) + 1
    assert run_dbscan(spark, points, radii, 5) == expected


def test_dbscan_merges_cells_whose_representatives_are_beyond_radius(spark):
    # The cell representatives (lowest IDs) are at 0.01 and 1.99; only 0.6 and 1.4 are close enough to link the cells.
    points = np.array([0.01, 1.99, 0.6, 1.4, 3.01, 3.5, 50])[:, None]
    assert [label for _, label in run_dbscan(spark, points, [1.0], 2)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        -1,
    ]


def test_dbscan_assigns_shared_border_point_to_first_cluster(spark):
    points = np.array([3, 3, 3, 2, 1, 0, -1, -1, -1], dtype=float)[:, None]
    assert (
        run_dbscan(spark, points, [1.0], 4)
        == [(True, 0)] * 4 + [(False, 0)] + [(True, 1)] * 4
    )
