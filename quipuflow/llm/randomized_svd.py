"""Randomized SVD (Halko et al., 2011): top right singular vectors of a sparse matrix A stored as DataFrame rows.

Rows are neither sampled nor shuffled. Only matrices about the size of the result are broadcast and collected.
The algorithm multiplies by the Gram matrix A'A a few times. If A'A fits in a task's memory, it is computed in one
scan and stored as strips (blocks of consecutive rows). Otherwise each multiplication requires its own scan.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quipuflow.llm.ragged import Ragged
from quipuflow.llm.workspace import workspace

OVERSAMPLING = 16
POWER_ITERATIONS = 1
# Per-task memory limit for the upper triangle of A'A.
GRAM_BYTES = 2**27
_ROWS_AT_ONCE = 64
_PAIRS_AT_ONCE = 2**16
_STRIP_ROWS = 32

# Schema for the nonzero entries of `_STRIP_ROWS` matrix rows, starting at row `strip`.
_STRIPS = "strip bigint, places binary, cells binary"

Batches = Iterator[pa.RecordBatch]
# Like `mapInArrow`: applies a function to each partition's matrix rows and returns its output with the given schema.
Scan = Callable[[DataFrame, Callable[[Batches], Batches], str], DataFrame]


def _scan_stored_rows(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return rows.mapInArrow(function, schema)


def _serialize_strip(strip: int, cells: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(cells != 0).astype(np.int32)
    values = cells.take(indices).astype(np.float32)
    return pa.record_batch(
        {"strip": [strip], "places": [indices.tobytes()], "cells": [values.tobytes()]}
    )


def _deserialize_strips(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield row["strip"], np.frombuffer(row["places"], np.int32), np.frombuffer(
            row["cells"], np.float32
        )


def _sum_strips(strips: DataFrame, width: int) -> DataFrame:
    """Sum each strip across all tasks, accumulating the partial results one at a time."""

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_STRIP_ROWS * width)
        for _, indices, cells in _deserialize_strips(batches):
            total[indices] += cells
        yield _serialize_strip(key[0].as_py(), total)

    return strips.groupBy("strip").applyInArrow(sum_partials, _STRIPS)


def _pairs(
    batch: pa.RecordBatch, row_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat upper-triangle indices and the pairwise products of each row's entries, halving diagonal terms."""
    columns = Ragged.from_arrow(batch["columns"])
    values = Ragged.from_arrow(batch["values"]).values
    yield row_offsets[columns.values] + columns.values, values**2 / 2
    sizes = columns.sizes
    for size in np.unique(sizes[sizes > 1]):
        starts, (left, right) = columns.offsets[:-1][sizes == size], np.triu_indices(
            size, 1
        )
        chunk_size = max(_PAIRS_AT_ONCE // len(right), 1)
        for chunk_starts in np.split(
            starts, range(chunk_size, len(starts), chunk_size)
        ):
            entries = chunk_starts + np.argsort(
                columns.values[chunk_starts + np.arange(size)[:, None]], axis=0
            )
            col_ids = columns.values[entries]
            factors = values[entries]
            yield (row_offsets[col_ids][left] + col_ids[right]).ravel(), (
                factors[left] * factors[right]
            ).ravel()


def _gram_upper_triangle(batches: Batches, width: int) -> Batches:
    """Yield strips of the upper triangle U, where U + U' = A'A. A strip omits columns before its first row index."""
    first_columns = np.arange(width) // _STRIP_ROWS * _STRIP_ROWS
    offsets = np.append(0, np.cumsum(width - first_columns))
    cells = np.zeros(offsets[-1])
    for batch in batches:
        for indices, products in _pairs(batch, offsets[:-1] - first_columns):
            np.add.at(cells, indices, products)
    for strip in range(0, width, _STRIP_ROWS):
        yield _serialize_strip(
            strip, cells[offsets[strip] : offsets[min(strip + _STRIP_ROWS, width)]]
        )


def _multiply_upper_triangle(batches: Batches, basis: np.ndarray) -> np.ndarray:
    product = np.zeros(basis.shape)
    for strip, indices, cells in _deserialize_strips(batches):
        row_slice = slice(strip, strip + _STRIP_ROWS)
        dense = np.zeros((len(basis[row_slice]), len(basis) - strip), np.float32)
        dense.put(indices, cells)
        product[row_slice] += dense @ basis[strip:]
        product[strip:] += dense.T @ basis[row_slice]
    return product


def _multiply_rows(batches: Batches, basis: np.ndarray) -> np.ndarray:
    product = np.zeros(basis.shape)
    for chunk in (
        batch[i : i + _ROWS_AT_ONCE]
        for batch in batches
        for i in range(0, len(batch), _ROWS_AT_ONCE)
    ):
        columns = Ragged.from_arrow(chunk["columns"])
        values = Ragged.from_arrow(chunk["values"])
        col_ids, local_indices = np.unique(columns.values, return_inverse=True)
        dense = np.zeros((len(chunk), len(col_ids)), np.float32)
        np.add.at(
            dense, (columns.rows, local_indices), values.values.astype(np.float32)
        )
        product[col_ids] += dense.T @ (dense @ basis[col_ids])
    return product


def _gram_product(
    table: DataFrame,
    scan: Scan,
    multiply: Callable[[Batches, np.ndarray], np.ndarray],
    basis: np.ndarray,
) -> np.ndarray:
    """Multiply A'A by `basis`, computing a partial product per partition and summing the results by strip."""
    broadcast_basis = table.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Batches) -> Batches:
        partial_product = multiply(batches, broadcast_basis.value)
        return (
            _serialize_strip(strip, partial_product[strip : strip + _STRIP_ROWS])
            for strip in range(0, len(partial_product), _STRIP_ROWS)
        )

    sums = _sum_strips(
        scan(table, multiply_partition, _STRIPS), basis.shape[1]
    ).toArrow()
    broadcast_basis.destroy()
    product = np.zeros(basis.shape, np.float32)
    for strip, indices, cells in _deserialize_strips(sums.to_batches()):
        product[strip:].put(indices, cells)
    return product


def right_singular_vectors(
    rows: DataFrame,
    width: int,
    rank: int,
    seed: int = 0,
    scan: Scan = _scan_stored_rows,
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors as the columns of an array.

    Each matrix row holds `values` at the indices in `columns`, which must be less than `width`. A custom `scan` can
    derive these rows from the table within each task, so that the matrix is never materialized.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (width, min(rank + OVERSAMPLING, width)), np.float32
    )
    with workspace(rows.sparkSession) as store:
        if 8 * width * (width + _STRIP_ROWS) // 2 <= GRAM_BYTES:
            upper_triangle = store(
                _sum_strips(
                    scan(rows, partial(_gram_upper_triangle, width=width), _STRIPS),
                    width,
                )
            )
            multiply_by_gram = partial(
                _gram_product,
                upper_triangle,
                _scan_stored_rows,
                _multiply_upper_triangle,
            )
        else:
            multiply_by_gram = partial(_gram_product, rows, scan, _multiply_rows)
        for _ in range(1 + POWER_ITERATIONS):
            basis, _ = np.linalg.qr(multiply_by_gram(basis))
        _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return basis @ eigenvectors[:, ::-1][:, :rank]
