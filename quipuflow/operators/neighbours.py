"""Exact nearest-neighbour and radius searches by Euclidean distance.

Space is partitioned into regions of roughly equal row count, and Spark groups the rows by region. Each row
is local to its home region and is replicated (flagged `is_visitor`) to other regions within its search radius,
so a task only needs its own group. Inputs must have a unique `id` and a `point`, an array of finite doubles,
and are read more than once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode_outer,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quipuflow.functions.vectors import from_matrix, to_matrix
from quipuflow.operators.kdtree import SpatialPartitioner, KDTree, search_radius
from quipuflow.operators.splits import (
    DEFAULT_SEED,
    seeded_hash,
    get_top_n_per_group,
    hash_to_uniform,
)
from quipuflow.staging import BroadcastObject, materialize

MIN_REGION_ROWS = 500
MAX_REGION_ROWS = 200_000
MAX_REGIONS = 2**17
MIN_SAMPLE_POINTS = 2_048
SAMPLE_POINTS_PER_REGION = 16
_BATCHES_PER_TREE = 20

_NEAR = "near array<struct<distance: double, id: bigint>>"

# Takes a region's rows (local rows first, then replicas) and the number of local rows.
RegionTask = Callable[[pa.Table, int], Iterator[pa.Table]]


def fit_regions(points: DataFrame) -> SpatialPartitioner:
    """Fit a partitioner on a bounded sample, with enough regions to use every core and keep each region small."""
    count = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_regions = math.ceil(
        min(
            max(min(cores, count / MIN_REGION_ROWS), count / MAX_REGION_ROWS, 1),
            MAX_REGIONS,
        )
    )
    fraction = max(MIN_SAMPLE_POINTS, SAMPLE_POINTS_PER_REGION * num_regions) / max(
        count, 1
    )
    sample = points.where(hash_to_uniform("id", 1) < fraction).select("point").toArrow()
    return SpatialPartitioner(to_matrix(sample["point"]), num_regions)


def _to_grouped_lists(
    group_ids: np.ndarray, values: np.ndarray, count: int
) -> pa.ListArray:
    """Collect `values` into one list for each of `count` groups. The input must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(count + 1)).astype(np.int32), values
    )


def _apply_per_region(
    rows: DataFrame,
    partitioner: SpatialPartitioner,
    task: RegionTask,
    schema: StructType,
    by: Sequence[str] = (),
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by("is_visitor").combine_chunks()
        num_local = len(group) - pc.sum(group["is_visitor"]).as_py()
        for result in task(group, num_local) if num_local else ():
            yield from result.select(arrow_schema.names).cast(arrow_schema).to_batches()

    partitioned = rows.repartitionById(partitioner.count, "region")
    return partitioned.groupBy("region", *by).applyInArrow(process_group, schema)


def apply_in_neighbourhoods(
    rows: DataFrame,
    partitioner: SpatialPartitioner,
    radius: Column,
    task: RegionTask,
    schema: str,
    extent: tuple[Column, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `task` on groups such that any two rows within `radius` are paired in exactly one group.

    A pair is either two local rows or a local row and a replica. With `extent`, the radius is measured from
    the row's bounding box instead of its point. Rows are paired only if their `by` columns match.
    """
    broadcast = BroadcastObject(rows.sparkSession, partitioner)

    @arrow_udf("array<int>")
    def get_regions(
        point: pa.Array,
        tiebreaker: pa.Array,
        low: pa.Array,
        high: pa.Array,
        radii: pa.Array,
    ) -> pa.Array:
        home = broadcast.value.home(to_matrix(point), tiebreaker.to_numpy())
        row, region = broadcast.value.in_reach(
            to_matrix(low), to_matrix(high), radii.to_numpy()
        )
        # Replicate in only one direction per pair of regions. Alternating it by parity balances the replicas.
        is_target = (region != home[row]) & (
            (region < home[row]) == ((region + home[row]) % 2 == 0)
        )
        row = np.append(np.arange(len(home)), row[is_target])
        region = np.append(home, region[is_target])
        order = np.argsort(row, kind="stable")
        return _to_grouped_lists(row[order], region[order].astype(np.int32), len(home))

    target_regions = get_regions(
        "point",
        seeded_hash("id", 2),
        *(extent or ("point", "point")),
        radius.cast("double"),
    )
    replicated = rows.select(
        "*", posexplode_outer(target_regions).alias("_stop", "region")
    )
    replicated = replicated.withColumn("is_visitor", col("_stop") > 0).drop("_stop")
    return _apply_per_region(
        replicated, partitioner, task, StructType.fromDDL(schema), by
    )


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Return each unordered pair of rows at most `radius` apart exactly once.

    The result has `distance` and structs `a` and `b` of all columns except `point`; `a` has the smaller `id`.
    """
    payload_schema = points.drop("point").schema

    def find_pairs(group: pa.Table, num_local: int) -> Iterator[pa.Table]:
        coords = to_matrix(group["point"])
        ids = group["id"].to_numpy()
        payloads = group.select(payload_schema.names).to_struct_array()
        for row, neighbour, distance in KDTree(coords[:num_local]).within(
            radius, coords
        ):
            row, neighbour, distance = (
                values[row > neighbour] for values in (row, neighbour, distance)
            )
            a, b = np.where(
                ids[row] < ids[neighbour], (row, neighbour), (neighbour, row)
            )
            yield pa.table(
                {"a": payloads.take(a), "b": payloads.take(b), "distance": distance}
            )

    schema = f"a {payload_schema.simpleString()}, b {payload_schema.simpleString()}, distance double"
    return apply_in_neighbourhoods(
        points, fit_regions(points), lit(radius), find_pairs, schema
    )


def _to_neighbour_lists(
    ids: pa.ChunkedArray, items: np.ndarray, distances: np.ndarray
) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [distances.ravel(), ids.to_numpy()[items.ravel()]], ["distance", "id"]
    )
    return pa.ListArray.from_arrays(from_matrix(items).offsets, entries)


def nearest_neighbours(
    points: DataFrame, k: int, limit: float = math.inf, enough: float = 0.0
) -> DataFrame:
    """Add `near`: the `distance` and `id` of each row's `k` nearest neighbours, including itself, nearest first.

    Missing neighbours have infinite distance. Two options prune the search: entries beyond `limit` are not
    guaranteed to be the nearest, and neither are those of a row that has `k` neighbours within `enough`.
    """
    partitioner = fit_regions(points)
    broadcast = BroadcastObject(points.sparkSession, partitioner)

    @arrow_udf("int")
    def assign_region(point: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        return pa.array(
            broadcast.value.home(to_matrix(point), tiebreaker.to_numpy()), pa.int32()
        )

    def search_local(group: pa.Table, _: int) -> Iterator[pa.Table]:
        coords = to_matrix(group["point"])
        items, distances = KDTree(coords).nearest(coords, k, limit, enough)
        radii = search_radius(distances[:, -1], limit, enough)
        row, region = broadcast.value.in_reach(coords, coords, radii)
        is_remote = region != group["region"][0].as_py()
        yield (
            group.append_column(
                "near", _to_neighbour_lists(group["id"], items, distances)
            )
            .append_column("reach", [radii])
            .append_column(
                "visits",
                _to_grouped_lists(row[is_remote], region[is_remote], len(group)),
            )
        )

    def search_remote(group: pa.Table, num_local: int) -> Iterator[pa.Table]:
        replicas = group[num_local:]
        radii = group["reach"][num_local:].to_numpy()
        if len(replicas):
            tree = KDTree(to_matrix(group["point"][:num_local]))
            items, distances = tree.nearest(
                to_matrix(replicas["point"]), k, radii, enough
            )
            candidates = pa.table(
                {
                    "id": replicas["id"],
                    "near": _to_neighbour_lists(group["id"], items, distances),
                }
            )
            yield candidates.filter(distances[:, 0] <= radii)

    assigned = points.withColumns(
        {
            "region": assign_region("point", seeded_hash("id", 2)),
            "is_visitor": lit(False),
        }
    )
    new_fields = StructType.fromDDL(
        f"region int, {_NEAR}, reach double, visits array<int>"
    )
    local_knn = materialize(
        _apply_per_region(
            assigned,
            partitioner,
            search_local,
            StructType([*points.schema.toNullable(), *new_fields]),
        )
    )

    local_rows = local_knn.selectExpr(
        "id", "point", "reach", "region", "false AS is_visitor"
    )
    replicas = local_knn.selectExpr("id", "point", "reach", "explode(visits)", "true")
    matches = _apply_per_region(
        local_rows.union(replicas),
        partitioner,
        search_remote,
        StructType.fromDDL(f"id bigint, {_NEAR}"),
    )
    remote_knn = matches.groupBy("id").agg(
        flatten(collect_list("near")).alias("_abroad")
    )
    top_k = F.slice(sort_array(concat("near", coalesce("_abroad", array()))), 1, k)
    merged_knn = (
        local_knn.where(size("visits") > 0)
        .join(remote_knn, "id", "left")
        .withColumn("near", top_k)
    )
    output_cols = [*points.columns, "near"]
    return (
        local_knn.where(size("visits") == 0)
        .select(output_cols)
        .union(merged_knn.select(output_cols))
    )


def probe_k_distances(
    points: DataFrame, count: int, k: int, probes: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return the exact k-th nearest neighbour distance for a random sample of about `probes` of the `count` rows.

    The sample is broadcast and each partition is scanned once, so no input rows are shuffled.
    """
    sample = to_matrix(
        points.where(hash_to_uniform("id", seed) < probes / count)
        .select("point")
        .toArrow()[0]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(sample), k), np.inf)
        for chunk in batched(
            (batch for batch in batches if batch.num_rows), _BATCHES_PER_TREE
        ):
            tree = KDTree(to_matrix(pa.Table.from_batches(chunk)["point"]))
            top_k = np.sort(
                np.hstack([top_k, tree.nearest(sample, k, top_k[:, -1])[1]]), axis=1
            )[:, :k]
        probe, rank = np.nonzero(np.isfinite(top_k))
        yield pa.record_batch({"probe": probe, "distance": top_k[probe, rank]})

    candidates = points.select("point").mapInArrow(
        scan_partition, "probe bigint, distance double"
    )
    kth_nearest = get_top_n_per_group(
        candidates, ["probe"], ["distance"], k, "rank"
    ).where(col("rank") == k)
    return kth_nearest.select("distance").toArrow()[0].to_numpy()
