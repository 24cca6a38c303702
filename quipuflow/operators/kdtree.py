"""K-d trees for spatial partitioning in Spark and for neighbour search within a partition.

Nodes are split at the mean rather than the median. A split therefore falls in the gap next to a distant cluster
instead of inside a dense one, and never separates the tied values of discrete features such as counts and ranks.
Coordinates are stored axis-major (one axis per row), which NumPy reads fastest.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BUCKET_SIZE = 24
LEAVES_PER_REGION = 4
_PAIRS_AT_ONCE = 8_192

# The lower and upper corners of a set of boxes. For points, both are the same array.
BoundingBoxes = tuple[np.ndarray, np.ndarray]


def _to_axis_major(low: np.ndarray, high: np.ndarray | None = None) -> BoundingBoxes:
    lower = np.ascontiguousarray(low.T)
    return lower, lower if high is None else np.ascontiguousarray(high.T)


def _gaps(
    boxes: BoundingBoxes,
    which: np.ndarray,
    others: BoundingBoxes,
    which_others: np.ndarray,
) -> np.ndarray:
    """Return the minimum distance between each pair of boxes indexed by `which` and `which_others`."""
    sq_distance = 0.0
    all_points = boxes[0] is boxes[1] and others[0] is others[1]
    for low, high, other_low, other_high in zip(*boxes, *others):
        gap = other_low[which_others] - high[which]
        if not all_points:
            gap = np.maximum(np.maximum(gap, low[which] - other_high[which_others]), 0)
        sq_distance = sq_distance + np.square(gap, out=gap)
    return np.sqrt(sq_distance)


class _Nodes(NamedTuple):
    """Tree nodes as parallel arrays. Each covers `size` points from `start` in tree order. Node 0 is the root."""

    start: np.ndarray
    size: np.ndarray
    # Index of the left child (the right child follows it), or 0 for a leaf.
    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    depth: np.ndarray

    def parents_by_depth(self) -> list[np.ndarray]:
        """Return the internal nodes of each level, starting from the root."""
        return [
            np.flatnonzero((self.depth == depth) & (self.child > 0))
            for depth in range(self.depth[-1])
        ]


def _split(
    points: np.ndarray, order: np.ndarray, start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Partition each node's slice of `order` in place along its highest-variance axis.

    Returns the split axis, split value and left child size of each node.
    """
    node = np.arange(len(size)).repeat(size)
    first = size.cumsum() - size
    positions = np.arange(len(node)) + (start - first)[node]
    node_points = points[order[positions]]
    offsets = node_points - node_points[first][node]
    means = np.add.reduceat(offsets, first) / size[:, None]
    axis = (np.add.reduceat(offsets**2, first) / size[:, None] - means**2).argmax(
        axis=1
    )

    axis_idx = np.arange(len(node)), axis[node]
    is_right = offsets[axis_idx] > means[node, axis[node]]
    split_order = np.argsort(2 * node + is_right, kind="stable")
    order[positions], values = (
        order[positions][split_order],
        node_points[axis_idx][split_order],
    )
    left_size = size - np.add.reduceat(is_right, first)
    # Split a node in half if all of its points are identical.
    left_size = np.where(left_size % size == 0, size // 2, left_size)
    starts = np.c_[first, first + left_size].ravel()
    return (
        axis,
        (
            np.maximum.reduceat(values, starts)[0::2]
            + np.minimum.reduceat(values, starts)[1::2]
        )
        / 2,
        left_size,
    )


def _build_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, _Nodes]:
    """Build a tree with at most `leaf_size` points per leaf, and return the point order and the nodes."""
    order = np.arange(len(points))
    levels = []
    node_count = 0
    start = np.array([0])
    size = np.array([len(points)])
    while len(start):
        node_count = node_count + len(start)
        is_inner = size > leaf_size
        axis = np.zeros_like(start)
        split_value = np.zeros(len(start))
        left_size = np.zeros_like(start)
        if is_inner.any():
            axis[is_inner], split_value[is_inner], left_size[is_inner] = _split(
                points, order, start[is_inner], size[is_inner]
            )
        child = np.where(is_inner, node_count + 2 * (is_inner.cumsum() - 1), 0)
        levels.append(
            _Nodes(
                start, size, child, axis, split_value, np.full(len(start), len(levels))
            )
        )
        start = np.c_[start, start + left_size][is_inner].ravel()
        size = np.c_[left_size, size - left_size][is_inner].ravel()
    return order, _Nodes(*map(np.concatenate, zip(*levels)))


def _leaves_within_radius(
    nodes: _Nodes, bounds: BoundingBoxes, boxes: BoundingBoxes, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (box, leaf) index pairs where the leaf is within the box's radius, in batches of bounded size."""
    stack = [(np.arange(len(radii)), np.zeros(len(radii), dtype=np.int64))]
    while stack:
        box, node = stack.pop()
        if len(box) > _PAIRS_AT_ONCE:
            stack += zip(np.array_split(box, 2), np.array_split(node, 2))
            continue
        in_range = _gaps(boxes, box, bounds, node) <= radii[box]
        leaf_mask = in_range & (nodes.child[node] == 0)
        inner_mask = in_range & (nodes.child[node] > 0)
        if leaf_mask.any():
            yield box[leaf_mask], node[leaf_mask]
        if inner_mask.any():
            stack.append(
                (
                    box[inner_mask].repeat(2),
                    (nodes.child[node[inner_mask], None] + [0, 1]).ravel(),
                )
            )


class SpatialPartitioner:
    """Partitions all of space into `count` regions, each a few boxes holding an equal share of a sample.

    Points exactly on a split plane are distributed to both sides, so even identical points are spread out.
    """

    def __init__(self, sample: np.ndarray, count: int):
        self.count = count
        self._nodes = nodes = _build_tree(
            sample, max(len(sample) // (count * LEAVES_PER_REGION), 1)
        )[1]
        self._region = (nodes.start + nodes.size // 2) * count // max(len(sample), 1)
        low = np.full((sample.shape[1], len(nodes.start)), -np.inf)
        self._bounds = low, high = low, -low
        for parents in nodes.parents_by_depth():
            left = nodes.child[parents]
            axis = nodes.axis[parents]
            for corner in self._bounds:
                corner[:, left] = corner[:, left + 1] = corner[:, parents]
            high[axis, left] = low[axis, left + 1] = nodes.cut[parents]

    def home(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return each point's region. On a split plane, the bits of its random 64-bit tiebreaker pick the side."""
        nodes = self._nodes
        node = np.zeros(len(points), dtype=np.int64)
        for depth in range(nodes.depth[-1]):
            split_offset = (
                points[np.arange(len(points)), nodes.axis[node]] - nodes.cut[node]
            )
            side = np.where(
                split_offset == 0, tiebreakers >> depth % 64 & 1, split_offset > 0
            )
            node = np.where(nodes.child[node] > 0, nodes.child[node] + side, node)
        return self._region[node]

    def in_reach(
        self, low: np.ndarray, high: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (box, region) pairs where the region is within the box's radius, sorted by box."""
        matches = _leaves_within_radius(
            self._nodes, self._bounds, _to_axis_major(low, high), radii
        )
        pairs = [box * self.count + self._region[leaf] for box, leaf in matches]
        return np.divmod(
            np.unique(np.concatenate([np.empty(0, dtype=np.int64), *pairs])), self.count
        )


class KDTree:
    """A spatial index of points, or of boxes if `high` is given. Requires at least one item."""

    def __init__(self, low: np.ndarray, high: np.ndarray | None = None):
        self._order, self._nodes = _build_tree(low, BUCKET_SIZE)
        self._items = _to_axis_major(
            low[self._order], None if high is None else high[self._order]
        )
        self._bounds = self._enclose(self._items[0], np.minimum), self._enclose(
            self._items[1], np.maximum
        )

    def _enclose(self, corners: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        nodes = self._nodes
        leaves = np.flatnonzero(self._nodes.child == 0)
        leaves = leaves[nodes.start[leaves].argsort()]
        bound = np.empty((len(corners), len(nodes.start)))
        bound[:, leaves] = reducer.reduceat(corners, nodes.start[leaves], axis=1)
        for parents in reversed(nodes.parents_by_depth()):
            bound[:, parents] = reducer(
                bound[:, nodes.child[parents]], bound[:, nodes.child[parents] + 1]
            )
        return bound

    def _pairs(
        self, boxes: BoundingBoxes, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (box, tree position, distance) for items in range. The caller may shrink `radii` while iterating."""
        for box, leaf in _leaves_within_radius(self._nodes, self._bounds, boxes, radii):
            size = self._nodes.size[leaf]
            box = box.repeat(size)
            position = np.arange(len(box)) + (
                self._nodes.start[leaf] + size - size.cumsum()
            ).repeat(size)
            distance = _gaps(boxes, box, self._items, position)
            in_range = distance <= radii[box]
            yield box[in_range], position[in_range], distance[in_range]

    def within(
        self, radius: float, low: np.ndarray, high: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, item, distance) for all pairs at most `radius` apart, in batches of bounded size."""
        for query, position, distance in self._pairs(
            _to_axis_major(low, high), np.full(len(low), radius)
        ):
            yield query, self._order[position], distance

    def nearest(
        self,
        points: np.ndarray,
        k: int,
        limit: np.ndarray | float = np.inf,
        enough: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's `k` nearest items and their distances, nearest first.

        Missing neighbours have infinite distance. The search radius is capped at `limit`, and the search
        for a point stops early once `k` items are within `enough`.
        """
        boxes = _to_axis_major(points)
        query_idx = np.arange(len(points))
        # A window of items around each point's position in tree order gives an initial distance bound.
        window_size = min(max(BUCKET_SIZE, 2 * k), len(self._order))
        window_start = np.clip(
            self._place_of(boxes, query_idx) - window_size // 2,
            0,
            len(self._order) - window_size,
        )
        distances = _gaps(
            boxes,
            query_idx[:, None],
            self._items,
            window_start[:, None] + np.arange(window_size),
        )
        top_k = distances.argsort(axis=1)[:, :k]
        positions = np.zeros((len(points), k), dtype=np.int64)
        best_distances = np.full((len(points), k), np.inf)
        positions[:, :window_size] = window_start[:, None] + top_k
        best_distances[:, :window_size] = np.take_along_axis(distances, top_k, axis=1)

        radii = search_radius(best_distances[:, -1], limit, enough)
        for query, position, distance in self._pairs(boxes, radii):
            is_new = (position < window_start[query]) | (
                position >= window_start[query] + window_size
            )
            updated = _merge_nearest(
                positions,
                best_distances,
                query[is_new],
                position[is_new],
                distance[is_new],
            )
            radii[updated] = search_radius(
                best_distances[updated, -1], radii[updated], enough
            )
        return self._order[positions], best_distances

    def _place_of(self, boxes: BoundingBoxes, which: np.ndarray) -> np.ndarray:
        """Return the middle position of a leaf near each box, found by greedy descent to the nearer child."""
        nodes = self._nodes
        node = np.zeros(len(which), dtype=np.int64)
        while len(which := which[nodes.child[node[which]] > 0]):
            child = nodes.child[node[which]]
            left_distance, right_distance = (
                _gaps(boxes, which, self._bounds, child + side) for side in (0, 1)
            )
            node[which] = child + (right_distance < left_distance)
        return nodes.start[node] + nodes.size[node] // 2


def _merge_nearest(
    best_items: np.ndarray,
    best_distances: np.ndarray,
    queries: np.ndarray,
    items: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Merge new candidates into each query's sorted top-k list in place, and return the affected queries."""
    updated = np.unique(queries)
    k = best_distances.shape[1]
    query_idx = np.append(updated.repeat(k), queries)
    items = np.append(best_items[updated], items)
    distances = np.append(best_distances[updated], distances)
    order = np.lexsort((distances, query_idx))
    top_k = order[np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)]
    best_items[updated], best_distances[updated] = items[top_k], distances[top_k]
    return updated


def search_radius(
    kth_distance: np.ndarray, limit: np.ndarray | float, enough: float
) -> np.ndarray:
    """Return the radius to search for items strictly nearer than the current k-th, or a negative value to stop."""
    return np.where(
        kth_distance <= enough, -1.0, np.minimum(np.nextafter(kth_distance, 0), limit)
    )
