"""Global row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from quipuflow.staging import create_local_dataframe, materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as `output_col`. `order_by` must uniquely order the rows.

    Rows are range-partitioned, sorted and materialized, then offset by the row count of all preceding
    partitions. Only one count per partition is collected and broadcast.
    """
    if df.isLocal():
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, monotonically_increasing_id() + 1)
        )
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {2**_ROW_BITS} AS _position",
        )
    )
    partition_sizes = sorted(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=1)
    partition_offsets = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    ]
    offsets_df = broadcast(
        create_local_dataframe(
            df.sparkSession, "_range int, _start bigint", partition_offsets
        )
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, expr("_start + _position").alias(output_col)
    )
