"""Brute-force reference implementations of the distributed algorithms, for small inputs."""

import hashlib
import unicodedata
from itertools import groupby

import numpy as np


def pairwise_distances(
    points: np.ndarray, other_points: np.ndarray | None = None
) -> np.ndarray:
    other_points = points if other_points is None else other_points
    return np.sqrt(((points[:, None] - other_points[None]) ** 2).sum(axis=2))


def dbscan(
    points: np.ndarray, radius: float, min_neighbours: int
) -> tuple[list[bool], list[int]]:
    """Return core point flags and cluster labels. Points must be sorted by ID."""
    adjacency = pairwise_distances(points) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed], frontier = labels.max() + 1, [seed]
            while frontier:
                new_members = np.flatnonzero(adjacency[frontier.pop()] & (labels < 0))
                labels[new_members] = labels[seed]
                frontier += list(new_members[is_core[new_members]])
    return is_core.tolist(), labels.tolist()


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = pairwise_distances(points) @ membership
    cluster_sizes = membership.sum(axis=0)
    own_cluster_size = membership @ cluster_sizes
    intra_dist = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        own_cluster_size > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_inertia(points: np.ndarray, k: int, restarts: int = 30) -> float:
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(restarts):
        centroids = points[rng.integers(len(points))][None]
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=squared_distances / squared_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(25):
            centroids = cluster_centroids(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        min_inertia = min(
            min_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return min_inertia


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that no cluster is empty, assignments are stable, and inertia is close to the best known value."""
    assert sorted(set(labels)) == list(range(k))
    centroid_distances = pairwise_distances(points, cluster_centroids(points, labels))
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        centroid_distances[np.arange(len(points)), labels] ** 2
    ).sum() <= 1.02 * best_inertia(points, k)


def token_counts(text: str) -> np.ndarray:
    def is_token_char(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "Nd"))

    counts = np.zeros(256)
    for is_token, characters in groupby(text.lower(), is_token_char):
        counts[hashlib.md5("".join(characters).encode()).digest()[0]] += is_token
    return counts


def cosine_similarity(left, right) -> float:
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(np.dot(left, right) / norm_product) if norm_product else 0.0


def top_k_matches(query, vectors_by_key: dict, k: int) -> list[tuple]:
    """Return (key, score) pairs for the `k` vectors with the highest cosine similarity to `query`."""
    scored = [
        (key, cosine_similarity(query, vector))
        for key, vector in vectors_by_key.items()
    ]
    return sorted(scored, key=lambda entry: (-round(entry[1], 9), entry[0]))[:k]
