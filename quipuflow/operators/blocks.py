"""Exhaustive comparison of two tables, a block at a time, for work that reduces pairs inside the task.

Pairs never become rows. A task holds one bounded block of each side and passes on only what `compare`
makes of them, such as each probe's best few matches.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quipuflow.operators.joins import lookup_join
from quipuflow.staging import (
    fits_broadcast,
    materialize,
    materialize_summary,
    estimate_row_bytes,
)

# A row is shuffled once per block of the other side, so blocks are as large as still keeps every core busy.
MIN_BLOCK_BYTES = 2**20
MAX_BLOCK_BYTES = 2**27
TILES_PER_CORE = 2
MAX_TASKS = 100_000

BlockComparator = Callable[[pa.Table, pa.Table], pa.Table]


def compare_in_blocks(
    probes: DataFrame, targets: DataFrame, compare: BlockComparator, schema: str
) -> DataFrame:
    """Call `compare(probes, targets)` on blocks such that each pair with the same `scope` meets once.

    Both tables have a whole-number column `scope`, never null, and are read more than once. Probes
    within the broadcast bounds go to the targets, which then need no shuffle. Otherwise large scopes are
    cut into tiles and small ones are bundled, so that no call gets more than about a block of each side.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def compare_scopes(probe_parts: dict[int, pa.Table], block: pa.Table) -> pa.Table:
        parts = _split_by_scope(block).items()
        results = [
            compare(probe_parts[scope], part)
            for scope, part in parts
            if scope in probe_parts
        ]
        return (
            pa.concat_tables(results).combine_chunks().cast(arrow_schema)
            if results
            else arrow_schema.empty_table()
        )

    if not fits_broadcast(probes):

        def compare_tile(probe_block: pa.Table, target_block: pa.Table) -> pa.Table:
            return compare_scopes(_split_by_scope(probe_block), target_block)

        probe_tiles, target_tiles = _group_by_tile(probes, targets)
        return probe_tiles.cogroup(target_tiles).applyInArrow(compare_tile, fields)

    shared = probes.sparkSession.sparkContext.broadcast(probes.toArrow())

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_parts = _split_by_scope(shared.value)
        for batch in batches:
            yield from compare_scopes(probe_parts, pa.table(batch)).to_batches()

    return targets.mapInArrow(compare_partition, fields)


def _split_by_scope(block: pa.Table) -> dict[int, pa.Table]:
    # Sorting copies the block, and the largest blocks have a single scope.
    ordered = block.sort_by("scope") if len(block["scope"].unique()) > 1 else block
    runs = np.unique(ordered["scope"].to_numpy(), return_index=True, return_counts=True)
    return {scope: ordered.slice(start, length) for scope, start, length in zip(*runs)}


def _group_by_tile(
    probes: DataFrame, targets: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Both sides grouped by tile. A row is repeated once per block of the other side of its scope."""
    cores = probes.sparkSession.sparkContext.defaultParallelism
    asking = probes.select(
        "scope", estimate_row_bytes(probes).alias("probe"), lit(0).alias("target")
    )
    sides = asking.union(targets.select("scope", lit(0), estimate_row_bytes(targets)))
    sizes = materialize(
        sides.groupBy("scope").agg(
            F.sum("probe").alias("probe"), F.sum("target").alias("target")
        )
    )
    work = sizes.agg(expr("sum(double(probe) * target)")).first()[0]
    block_bytes = round(
        min(
            max(math.sqrt(work / cores / TILES_PER_CORE), MIN_BLOCK_BYTES),
            MAX_BLOCK_BYTES,
        )
    )
    scopes = sizes.selectExpr(
        "scope",
        "probe + target AS bytes",
        *(
            f"greatest(ceil({side} / {block_bytes}), 1) AS _{side}_blocks"
            for side in ("probe", "target")
        ),
    )
    tile_count = expr("_probe_blocks * _target_blocks")
    large_scopes = materialize_summary(scopes.where(tile_count > 1).drop("bytes"))
    large_tiles, other_bytes = scopes.agg(
        F.sum(when(tile_count > 1, tile_count).otherwise(0)),
        F.sum(when(tile_count == 1, col("bytes")).otherwise(0)),
    ).first()
    bundles = max(other_bytes // block_bytes, cores)
    tasks = min(bundles + large_tiles, MAX_TASKS)

    # A scope's tiles go to consecutive tasks. They are few and slow, so hashing would balance them badly.
    tile_no = f"pmod(xxhash64(bigint(scope)), {tasks}) + _probe_block * _target_blocks + _target_block"
    placement = {
        "_task": expr(
            f"int(coalesce({tile_no}, pmod(xxhash64(bigint(scope)), {bundles})) % {tasks})"
        ),
        "_bundle": expr(
            f"if(_probe_block IS NULL, pmod(xxhash64(bigint(scope)), {bundles}), scope)"
        ),
    }

    def grouped(side: DataFrame, own: str, other: str) -> GroupedData:
        # Fresh column ids let both sides stem from one table.
        return (
            lookup_join(side.toDF(*side.columns), large_scopes, ["scope"], "left")
            .withColumn(own, pmod(xxhash64(*side.columns), col(f"{own}s")))
            .withColumn(other, expr(f"explode_outer(sequence(0, {other}s - 1))"))
            .withColumns(placement)
            .drop("_probe_blocks", "_target_blocks")
            .repartitionById(tasks, "_task")
            .groupBy("_task", "_bundle", "_probe_block", "_target_block")
        )

    return grouped(probes, "_probe_block", "_target_block"), grouped(
        targets, "_target_block", "_probe_block"
    )
