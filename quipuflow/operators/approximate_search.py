"""Approximate cosine search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Items are assigned to inverted lists by nearest k-means centroid, and each query probes only its nearest
lists. The number of lists to probe (nprobe) depends on the data, so it is estimated from sampled queries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline_outer,
    lit,
    pmod,
    xxhash64,
)

from quipuflow.functions.vectors import from_matrix, to_matrix
from quipuflow.operators.blocks import BlockComparator, compare_in_blocks
from quipuflow.operators.similarity import (
    SCORE_SCALE,
    VectorColumnAccessor,
    build_candidate_schema,
    with_query_batching,
    argsort_by_key,
    rank_candidates,
    find_top_k_matches,
    normalize_vectors,
)
from quipuflow.operators.splits import DEFAULT_SEED, seeded_hash
from quipuflow.operators.sums import (
    PARTIAL_SUMS,
    merge_partial_sums,
    build_partial_sums_batch,
)
from quipuflow.staging import BROADCAST_BYTES, materialize, materialize_summary

TRAINING_ITEMS_PER_LIST = 16
TRAINING_ITEMS_PER_TASK = 4_096
TRAINING_STEPS = 4
TRIAL_QUERIES = 64
SHELF_ITEMS = 2**18
_SCORES_AT_ONCE = 500_000
_NO_MATCH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class InvertedFile:
    """IVF index of two persistable tables: the `centre` and `size` per `list_no`, and items sorted by `list_no`."""

    centres: DataFrame
    lists: DataFrame

    @classmethod
    def build(
        cls, items: DataFrame, item_key: Sequence[str], seed: int = DEFAULT_SEED
    ) -> "InvertedFile":
        """Index every item that has an `embedding`.

        The number of lists scales with the square root of the item count, capped so the centroids can be broadcast.
        """
        items = items.select(*item_key, "embedding").dropna()
        centroids = _train_centres(items, item_key, seed)
        assigned = materialize(
            items.withColumn("list_no", _assign_inverted_list(centroids))
        )
        sizes = np.zeros(len(centroids), dtype=np.int64)
        for list_no, size in assigned.groupBy("list_no").count().collect():
            sizes[list_no] = size
        metadata = pa.table(
            {
                "list_no": np.arange(len(centroids)),
                "centre": from_matrix(centroids),
                "size": sizes,
            }
        )
        return cls(
            items.sparkSession.createDataFrame(metadata),
            assigned.orderBy("list_no", *item_key),
        )

    def search(
        self,
        queries: DataFrame,
        query_key: str,
        k: int,
        recall: float = 0.95,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Approximate `find_top_k_matches`, targeting the given `recall`.

        Every query still returns `k` distinct items with exact scores.
        """
        queries = queries.select(query_key, "embedding").dropna()
        item_key = self.lists.columns[:-2]
        metadata = self.centres.toArrow().sort_by("list_no")
        centroids = to_matrix(metadata["centre"])
        sizes = metadata["size"].to_numpy()
        if sizes.sum() <= k:
            return find_top_k_matches(queries, self.lists, query_key, item_key, k)

        sample = materialize_summary(
            queries.orderBy(seeded_hash(query_key, seed)).limit(TRIAL_QUERIES)
        )
        exact_matches = find_top_k_matches(
            sample, self.lists, query_key, [*item_key, "list_no"], k
        ).where("score != 0")
        ground_truth = (
            exact_matches.join(sample, query_key)
            .select("embedding", "list_no")
            .toArrow()
        )
        # Replicate a query once per shard of `shard_size` consecutive lists; the task selects which lists to probe.
        shard_size = min(math.ceil(SHELF_ITEMS / sizes.mean()), len(centroids))
        shards = _select_probe_lists(
            centroids,
            _estimate_nprobe(ground_truth, centroids, recall),
            sizes,
            k,
            shard_size,
        )
        routed = queries.select(
            col(query_key).alias("query_id"), "embedding", shards.alias("shelves")
        )
        probes = materialize(
            routed.select("query_id", "embedding", inline_outer("shelves"))
        )
        targets = self.lists.withColumn("scope", expr(f"list_no div {shard_size}"))
        schema = build_candidate_schema(probes, targets, item_key)
        candidates = compare_in_blocks(
            probes, targets, _top_k_in_probed_lists(item_key, k, shard_size), schema
        )
        return rank_candidates(candidates, query_key, item_key, k)


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _top_k_in_probed_lists(
    item_key: list[str], k: int, shard_size: int
) -> BlockComparator:
    def compare(queries: pa.Table, items: pa.Table) -> pa.Table:
        query_vecs = normalize_vectors(queries["embedding"])
        item_vecs = VectorColumnAccessor(items["embedding"])
        order = argsort_by_key(items, item_key)
        probe_bitmaps = np.frombuffer(
            b"".join(queries["lists"].to_pylist()), np.uint8
        ).reshape(len(queries), -1)
        # Pack each match's score and its item's position in `order` into one integer; lower is better.
        top_k = np.full((len(queries), k), _NO_MATCH)
        for list_no, positions in _positions_by_value(
            items["list_no"].to_numpy()[order]
        ).items():
            byte, bit = divmod(list_no % shard_size, 8)
            probe_idx = np.flatnonzero(probe_bitmaps[:, byte] & (1 << bit))
            if not len(probe_idx):
                continue
            probe_vecs = query_vecs[probe_idx]
            step = max(_SCORES_AT_ONCE // max(len(probe_idx), item_vecs.width), 1)
            for batch in np.split(positions, range(step, len(positions), step)):
                scores = np.rint(
                    probe_vecs @ item_vecs.units(order[batch]).T * SCORE_SCALE
                ).astype(np.int64)
                top_k[probe_idx] = np.partition(
                    np.hstack([top_k[probe_idx], batch - scores * len(items)]), k - 1
                )[:, :k]

        def score_matches(matches: np.ndarray) -> pa.Table:
            query_idx = np.flatnonzero(matches != _NO_MATCH)
            item_idx = order[matches[query_idx] % len(items)]
            pairs = (
                items.select(item_key)
                .take(item_idx)
                .add_column(0, "query_id", queries["query_id"].take(query_idx))
            )
            return pairs.append_column(
                "score",
                [
                    np.einsum(
                        "ij,ij->i", query_vecs[query_idx], item_vecs.units(item_idx)
                    )
                ],
            )

        return pa.concat_tables(map(score_matches, top_k.T))

    return with_query_batching(compare)


def _rows_per_batch(centroids: np.ndarray) -> int:
    return math.ceil(_SCORES_AT_ONCE / len(centroids))


def _nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(
        vectors,
        range(_rows_per_batch(centroids), len(vectors), _rows_per_batch(centroids)),
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _train_centres(items: DataFrame, item_key: Sequence[str], seed: int) -> np.ndarray:
    """Train centroids with distributed spherical k-means, sampling `TRAINING_ITEMS_PER_LIST` items per list."""
    count, dim = items.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return np.empty((0, 0))
    n_lists = min(4 * math.isqrt(count), count, BROADCAST_BYTES // (8 * dim))
    n_samples = n_lists * TRAINING_ITEMS_PER_LIST
    bucket = pmod(xxhash64(lit(seed), *item_key), count)
    n_tasks = math.ceil(n_samples / TRAINING_ITEMS_PER_TASK)
    sample = materialize(
        items.where(bucket < n_samples)
        .repartition(n_tasks, *item_key)
        .sortWithinPartitions(*item_key)
    )
    centroids = normalize_vectors(
        sample.orderBy(bucket, *item_key).limit(n_lists).toArrow()["embedding"]
    )

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for vectors in (
            normalize_vectors(batch["embedding"]) for batch in batches if len(batch)
        ):
            np.add.at(sums, _nearest_centre(vectors, centroids), vectors)
        yield build_partial_sums_batch(sums)

    for _ in range(TRAINING_STEPS):
        totals = merge_partial_sums(
            sample.mapInArrow(sum_by_centroid, PARTIAL_SUMS), n_tasks, centroids.size
        ).reshape(centroids.shape)
        norms = np.linalg.norm(totals, axis=1, keepdims=True)
        centroids = np.divide(totals, norms, out=centroids.copy(), where=norms > 0)
    return np.unique(centroids, axis=0)


def _assign_inverted_list(centroids: np.ndarray) -> Column:
    @arrow_udf("int")
    def assign_list(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centre(normalize_vectors(vectors), centroids), pa.int32()
        )

    return assign_list("embedding")


def _select_probe_lists(
    centroids: np.ndarray, count: int, sizes: np.ndarray, items: int, shard_size: int
) -> Column:
    """Select the `count` lists nearest to `embedding`, plus any more needed to cover at least `items` items.

    Returns one struct per probed shard, with the shard number in `scope` and a bitmap of lists to probe in `lists`.
    """
    n_shards = math.ceil(len(centroids) / shard_size)
    step = _rows_per_batch(centroids)

    def route_batch(vectors: pa.Array) -> pa.Array:
        order = np.argsort(
            -normalize_vectors(vectors) @ centroids.T, axis=1, kind="stable"
        )
        selected = (np.arange(len(centroids)) < count) | (
            sizes[order].cumsum(axis=1) - sizes[order] < items
        )
        probe_mask = np.zeros((len(vectors), n_shards * shard_size), bool)
        np.put_along_axis(probe_mask, order, selected, axis=1)
        bits = np.packbits(
            probe_mask.reshape(len(vectors), n_shards, shard_size),
            axis=2,
            bitorder="little",
        )
        query, shard = np.nonzero(bits.any(axis=2))
        probes = pa.StructArray.from_arrays(
            [shard, [row.tobytes() for row in bits[query, shard]]], ["scope", "lists"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query, np.arange(len(vectors) + 1)).astype(np.int32), probes
        )

    @arrow_udf("array<struct<scope: bigint, lists: binary>>")
    def find_nearest_lists(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                route_batch(vectors.slice(start, step))
                for start in range(0, len(vectors), step)
            ]
        )

    return find_nearest_lists("embedding")


def _estimate_nprobe(wanted: pa.Table, centroids: np.ndarray, recall: float) -> int:
    """Estimate how many lists to probe to reach `recall`, given the sampled queries' exact matches in `wanted`."""
    if not len(wanted):
        return 1
    similarities = normalize_vectors(wanted["embedding"]) @ centroids.T
    true_list_similarity = similarities[
        np.arange(len(wanted)), wanted["list_no"].to_numpy()
    ]
    return int(
        np.quantile(
            (similarities >= true_list_similarity[:, None]).sum(axis=1),
            recall,
            method="higher",
        )
    )
