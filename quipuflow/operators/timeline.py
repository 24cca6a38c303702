"""Skew-tolerant window calculations over ordered series, where one series may hold most of the rows.

A window over a whole series would run in a single task. Long series are therefore split into blocks
at quantiles of the order column, so gaps in that column do not affect block sizes. Windows run within
blocks. Each block is also aggregated to one summary row, the same calculation runs over the summaries,
and the resulting carry-in values are joined back to the blocks. Short series just use a plain window.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from quipuflow.functions.aggregates import collect_in_order
from quipuflow.staging import materialize_summary

LONG_SERIES_ROWS = 100_000
# A series outside the longest 10,000 holds under 0.01% of the rows, so it does not need splitting.
MAX_LONG_SERIES = 10_000
BLOCK_ROWS = 2_000_000
MAX_BLOCKS = 100_000

WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """A window calculation over `value` that can be evaluated block by block."""

    value: Column
    # Computes the local result within one block.
    within: WindowFunction
    # Aggregates a block into a summary, given its values, local results and order column.
    summarise: Callable[[Column, Column, Column], Column]
    # Computes a block's carry-in value from the block summaries of its series.
    across: WindowFunction
    # Combines the local result and the carry-in value into the final result.
    merge: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of all preceding rows, or 0 if there are no non-null values."""

    def running_sum(values: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(values).over(_preceding_rows_window(window)), lit(0))

    return Scan(
        value, running_sum, lambda values, *_: F.sum(values), running_sum, operator.add
    )


def series_total(value: Column) -> Scan:
    """Build a scan for the sum over the whole series."""

    def partition_sum(values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        value,
        partition_sum,
        lambda values, *_: F.sum(values),
        partition_sum,
        lambda _, total: total,
    )


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum of all preceding rows."""

    def running_min(values: Column, window: WindowSpec) -> Column:
        return F.min(values).over(_preceding_rows_window(window))

    return Scan(
        value, running_min, lambda values, *_: F.min(values), running_min, least
    )


def last_non_null_before(value: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""

    def running_last(values: Column, window: WindowSpec) -> Column:
        return last(values, ignorenulls=True).over(_preceding_rows_window(window))

    def last_non_null(values: Column, _: Column, order: Column) -> Column:
        return max_by(values, when(values.isNotNull(), order))

    return Scan(value, running_last, last_non_null, running_last, coalesce)


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's value, or null for the last row. `value` must not be null."""

    def lead(values: Column, window: WindowSpec) -> Column:
        return F.lead(values).over(window)

    return Scan(
        value, lead, lambda values, _, order: min_by(values, order), lead, coalesce
    )


def values_before(value: Column, count: int) -> Scan:
    """Build a scan for an array of up to `count` preceding values, oldest first. `value` must not be null."""

    def take_last(values: Column) -> Column:
        return reverse(F.slice(reverse(values), 1, count))

    return Scan(
        value,
        lambda values, window: array_compact(
            array(*(lag(values, n).over(window) for n in range(count, 0, -1)))
        ),
        lambda values, preceding, order: take_last(
            max_by(array_append(preceding, values), order)
        ),
        lambda tails, window: take_last(
            flatten(collect_list(tails).over(window.rowsBetween(-count, -1)))
        ),
        lambda local, carry_in: when(
            size(local) < count, take_last(concat(carry_in, local))
        ).otherwise(local),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped into series by `key` and ordered by the numeric `order`, which is unique within a series."""

    rows: DataFrame
    key: str
    order: Column
    # The keys of the series split into blocks, and the number of `_block` values they use.
    long_series: tuple = ()
    blocks: int = 1

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Column) -> "Timeline":
        """Detect long series with one aggregation, split them into blocks, and deduplicate rows.

        Deduplication reuses the shuffle that the windows need, unless duplicates would make a block too large.
        """
        lengths_df = df.groupBy(key).count().where(col("count") > LONG_SERIES_ROWS)
        long_series = dict(lengths_df.orderBy(desc("count"), key).take(MAX_LONG_SERIES))
        if not long_series:
            return cls(df.repartition(key).distinct(), key, order)

        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = min(
            max(4 * parallelism, sum(long_series.values()) // BLOCK_ROWS), MAX_BLOCKS
        )
        is_long = col(key).isin(*long_series)
        positioned_df = df.withColumn("_position", order.cast("double"))
        splits = positioned_df.where(is_long).approxQuantile(
            "_position",
            [n / num_blocks for n in range(1, num_blocks)],
            0.25 / num_blocks,
        )
        if len(set(splits)) < len(splits):
            positioned_df = positioned_df.distinct()
        edges = [-math.inf, *sorted(set(splits)), math.inf]
        bucketed_df = Bucketizer(
            splits=edges, inputCol="_position", outputCol="_block"
        ).transform(positioned_df)
        block = when(is_long, col("_block").cast("int")).otherwise(0).alias("_block")
        partitioned_df = (
            bucketed_df.select(*df.columns, block).repartition(key, "_block").distinct()
        )
        return cls(partitioned_df, key, order, tuple(long_series), len(edges) - 1)

    @property
    def _partition(self) -> list[str]:
        return [self.key, "_block"] if self.long_series else [self.key]

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace ordinary columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> "Timeline":
        """Filter rows by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def join(self, series_df: DataFrame) -> "Timeline":
        """Inner join one row per series, replicated to each of its blocks. Unmatched series are dropped."""
        if self.long_series:
            last_block = when(
                col(self.key).isin(*self.long_series), self.blocks - 1
            ).otherwise(0)
            series_df = series_df.withColumn(
                "_block", explode(sequence(lit(0), last_block))
            )
        return replace(self, rows=self.rows.join(series_df, self._partition))

    def in_blocks(self, value: Column) -> DataFrame:
        """Collect ordered `values` per series and `block`, for calculations that a window cannot express."""
        block = (col("_block") if self.long_series else lit(0)).alias("block")
        blocks_df = self.rows.groupBy(self._partition).agg(
            collect_in_order(value, self.order).alias("values")
        )
        return blocks_df.select(self.key, block, "values")

    def scan(self, **scans: Scan) -> "Timeline":
        """Add a column for each scan. Successive scans share one shuffle of the rows."""
        partition_cols = self._partition
        window = Window.partitionBy(*partition_cols).orderBy(self.order)
        scanned = self.with_columns(
            **{name: scan.within(scan.value, window) for name, scan in scans.items()}
        )
        if not self.long_series:
            return scanned

        summaries_df = (
            scanned.rows.where(col(self.key).isin(*self.long_series))
            .groupBy(partition_cols)
            .agg(
                *(
                    scan.summarise(scan.value, col(name), self.order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        series_window = Window.partitionBy(self.key).orderBy("_block")
        carry_in = struct(
            *(
                scan.across(col(name), series_window).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_df = materialize_summary(
            summaries_df.select(*partition_cols, carry_in.alias("_carried")),
            costly=True,
        )
        joined_df = scanned.rows.join(
            broadcast(carry_df) if carry_df.isLocal() else carry_df,
            partition_cols,
            "left",
        )
        merged_cols = {
            name: when(isnull("_carried"), col(name)).otherwise(
                scan.merge(col(name), col("_carried")[name])
            )
            for name, scan in scans.items()
        }
        return replace(self, rows=joined_df.withColumns(merged_cols).drop("_carried"))
