"""Exact top-k vector search by cosine similarity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rint

from quipuflow.functions.vectors import to_matrix
from quipuflow.operators.blocks import BlockComparator, compare_in_blocks
from quipuflow.operators.splits import get_top_n_per_group

# Scores are ranked at this precision so that floating-point summation order cannot break ties.
SCORE_SCALE = 1e9
_SCORES_AT_ONCE = 500_000
# Limit how many vector elements a task copies at a time, regardless of block size.
_QUERY_NUMBERS_AT_ONCE = 2**19
_ITEM_NUMBERS_AT_ONCE = 2**20
_MANY_ITEMS = 1_000
_SPARSE_SHARE = 0.05


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    return _normalize_rows(to_matrix(vectors))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


class VectorColumnAccessor:
    """Indexed access to a vector column without copying the whole column out of its Arrow buffers."""

    def __init__(self, vectors: pa.ChunkedArray):
        self._parts = [
            np.asarray(chunk.flatten()).reshape(len(chunk), -1)
            for chunk in vectors.chunks
            if len(chunk)
        ]
        self._starts = np.cumsum([0, *map(len, self._parts)])
        self.width = self._parts[0].shape[1]

    def units(self, indices: np.ndarray) -> np.ndarray:
        """Return the vectors at `indices`, normalized as in `normalize_vectors`."""
        matrix = np.empty((len(indices), self.width))
        chunk_ids = np.searchsorted(self._starts, indices, "right") - 1
        for chunk in np.unique(chunk_ids):
            matrix[chunk_ids == chunk] = self._parts[chunk][
                indices[chunk_ids == chunk] - self._starts[chunk]
            ]
        return _normalize_rows(matrix)


def with_query_batching(compare: BlockComparator) -> BlockComparator:
    """Wrap `compare` to process queries in batches of bounded size."""

    def compare_batches(queries: pa.Table, items: pa.Table) -> pa.Table:
        batch_size = max(
            _QUERY_NUMBERS_AT_ONCE // max(len(queries["embedding"][0]), 1), 1
        )
        return pa.concat_tables(
            compare(queries.slice(start, batch_size), items)
            for start in range(0, len(queries), batch_size)
        )

    return compare_batches


def argsort_by_key(items: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return the indices that sort items by `columns` ascending, which is the tie-breaking order."""
    return (
        pc.sort_indices(items, [(name, "ascending") for name in columns])
        .to_numpy()
        .astype(np.int64)
    )


def _compute_inner_products(
    queries: np.ndarray, items_transposed: np.ndarray
) -> np.ndarray:
    """Compute dot products, skipping zero dimensions of sparse queries such as token counts of short questions."""
    if (
        items_transposed.shape[1] < _MANY_ITEMS
        or np.count_nonzero(queries) > _SPARSE_SHARE * queries.size
    ):
        return queries @ items_transposed
    return np.stack(
        [query[query != 0] @ items_transposed[query != 0] for query in queries]
    )


def _get_top_k_indices(
    queries: np.ndarray, items: np.ndarray, places: int
) -> np.ndarray:
    """Return the indices of each query's most similar items, breaking ties by lowest index."""
    top_indices = np.empty((len(queries), places), dtype=np.int64)
    items_transposed = np.ascontiguousarray(items.T)
    batch_size = max(_SCORES_AT_ONCE // len(items), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        scores = _compute_inner_products(queries[batch] * SCORE_SCALE, items_transposed)
        np.rint(scores, out=scores)
        for rank in range(places):
            top_indices[batch, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), top_indices[batch, rank]] = -np.inf
    return top_indices


def _make_block_top_k_comparator(
    item_columns: Sequence[str], places: int
) -> BlockComparator:
    def compare(queries: pa.Table, items: pa.Table) -> pa.Table:
        query_vectors = normalize_vectors(queries["embedding"])
        item_vectors = VectorColumnAccessor(items["embedding"])
        batch_size = max(_ITEM_NUMBERS_AT_ONCE // max(item_vectors.width, 1), 1)
        top_indices = np.empty((0, len(query_vectors)), np.int64)
        scores = np.empty((0, len(query_vectors)))
        for batch in np.split(
            argsort_by_key(items, item_columns),
            range(batch_size, len(items), batch_size),
        ):
            batch_vectors = item_vectors.units(batch)
            batch_top_k = _get_top_k_indices(
                query_vectors, batch_vectors, min(places, len(batch))
            ).T
            top_indices = np.vstack([top_indices, batch[batch_top_k]])
            scores = np.vstack(
                [
                    scores,
                    *(
                        np.einsum("ij,ij->i", query_vectors, batch_vectors[idx])
                        for idx in batch_top_k
                    ),
                ]
            )
            order = np.argsort(-np.rint(scores * SCORE_SCALE), axis=0, kind="stable")[
                :places
            ]
            top_indices = np.take_along_axis(top_indices, order, 0)
            scores = np.take_along_axis(scores, order, 0)
        query_ids = queries["query_id"].take(
            np.tile(np.arange(len(query_vectors)), len(top_indices))
        )
        matches = items.select(item_columns).take(top_indices.ravel())
        return matches.add_column(0, "query_id", query_ids).append_column(
            "score", [scores.ravel()]
        )

    return with_query_batching(compare)


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    item_columns: Sequence[str],
    k: int,
    scope: Column | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """Return each query's top `k` items by `embedding` similarity, with `hit_rank` and `score`.

    If `scope` is given (an integer expression evaluated on both sides), only items in the query's scope
    are searched. Their vectors must be finite and match the query's dimension. Ties are broken by
    ascending `item_columns`, which must start with the item key. `skip_self` excludes the item whose key
    equals the query key.
    """
    scope = (lit(0) if scope is None else scope).cast("bigint").alias("scope")
    probes = queries.select(
        col(query_key).alias("query_id"), "embedding", scope
    ).dropna()
    targets = items.select(*item_columns, "embedding", scope).dropna(
        subset=["embedding", "scope"]
    )
    # Fetch one extra candidate with `skip_self`, since the query may match itself.
    compare = _make_block_top_k_comparator(list(item_columns), k + skip_self)
    candidates_df = compare_in_blocks(
        probes, targets, compare, build_candidate_schema(probes, items, item_columns)
    )
    if skip_self:
        candidates_df = candidates_df.where(col("query_id") != col(item_columns[0]))
    return rank_candidates(candidates_df, query_key, item_columns, k)


def build_candidate_schema(
    probes: DataFrame, items: DataFrame, item_columns: Sequence[str]
) -> str:
    """Build the DDL schema for a block's top matches: `query_id`, the item columns and `score`."""
    return f"{probes.select('query_id').schema.toDDL()}, {items.select(*item_columns).schema.toDDL()}, score double"


def rank_candidates(
    candidates_df: DataFrame, query_key: str, item_columns: Sequence[str], k: int
) -> DataFrame:
    """Return each query's top `k` candidates across all blocks."""
    order_by = [rint(col("score") * SCORE_SCALE).desc(), *item_columns]
    return get_top_n_per_group(
        candidates_df, ["query_id"], order_by, k, "hit_rank"
    ).select(col("query_id").alias(query_key), "hit_rank", *item_columns, "score")
