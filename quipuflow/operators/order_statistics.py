"""Exact order statistics without a global sort or collecting a group's values in one task.

Spark's `percentile` keeps all distinct values of a group in one task. Here the first pass builds a
histogram with log-scale buckets, and each later pass splits only the bucket containing a target rank
into 65,536 sub-buckets. Only bucket counts are shuffled. Two passes handle about ten million values per
group and three handle a trillion; duplicate values add no cost. Ranks are zero-based, and nulls and
NaN are ignored.
"""

import operator
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    posexplode,
    sort_array,
    transform,
    when,
)

from quipuflow.functions.aggregates import collect_in_order
from quipuflow.operators.joins import lookup_join
from quipuflow.staging import materialize_summary

BUCKET_PARTS = 65_536

_HAS_VALUE = "value IS NOT NULL AND NOT isnan(value)"
# Fewer than 200,000 buckets cover all doubles. The offset separates positive and negative values.
_MAGNITUDE_BUCKET = "signum(value) * (rint(ln(abs(double(value))) * 64) + 50000)"


def _count_buckets(values: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    agg_exprs = map(
        expr, ["min(value) AS low", "max(value) AS high", "count(*) AS members"]
    )
    return values.groupBy(*by, bucket.alias("bucket")).agg(*agg_exprs).drop("bucket")


def _sub_bucket_index() -> Column:
    """Return a value's sub-bucket between `low` and `high`. Small buckets get one per distinct value."""
    index_sql = f"floor(try_divide(value - low, high - low) * {BUCKET_PARTS})"
    return expr(f"if(members <= {BUCKET_PARTS}, value, {index_sql})")


@dataclass(frozen=True)
class _Bucket:
    group: Hashable
    low: float
    high: float
    members: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within the bucket, or None if the bounds do not determine it."""
        if rank == 0 or self.low == self.high:
            return self.low
        return self.high if rank == self.members - 1 else None


def _collect_buckets(counts: DataFrame) -> list[_Bucket]:
    table = counts.select("group", "low", "high", "members").toArrow().sort_by("low")
    return [_Bucket(*fields) for fields in zip(*table.to_pydict().values())]


def _locate_rank(
    buckets: list[_Bucket], group: Hashable, rank: int, start: float = float("-inf")
) -> tuple[_Bucket, int]:
    """Return the bucket containing the group's `rank`-th value at or above `start`, and the rank within it."""
    for bucket in buckets:
        if bucket.group == group and bucket.low >= start:
            if rank < bucket.members:
                return bucket, rank
            rank -= bucket.members
    raise RuntimeError("The input changed between two passes over it.")


def collect_ranks(
    values: DataFrame,
    choose_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Sequence[int]]],
) -> tuple[dict[Hashable, int], dict[Hashable, list]]:
    """Return the count per `group` and the values at the ranks that `choose_ranks` derives from those counts.

    Intended for a small number of groups. Bucket counts are collected to the driver, so each later pass
    is a simple range filter.
    """
    values = values.select("group", "value").where(_HAS_VALUE)
    buckets = _collect_buckets(
        _count_buckets(values, ["group"], expr(_MAGNITUDE_BUCKET))
    )
    counts = Counter()
    for bucket in buckets:
        counts[bucket.group] += bucket.members
    targets = [
        _locate_rank(buckets, group, rank)
        for group, ranks in choose_ranks(counts).items()
        for rank in ranks
    ]

    while unresolved := dict.fromkeys(
        bucket for bucket, rank in targets if bucket.value_at(rank) is None
    ):
        sub_buckets = _collect_buckets(_count_sub_buckets(values, list(unresolved)))
        targets = [
            (
                _locate_rank(sub_buckets, bucket.group, rank, bucket.low)
                if bucket in unresolved
                else (bucket, rank)
            )
            for bucket, rank in targets
        ]
    results = {
        group: [
            bucket.value_at(rank) for bucket, rank in targets if bucket.group == group
        ]
        for group in counts
    }
    return counts, results


def _count_sub_buckets(values: DataFrame, buckets: list[_Bucket]) -> DataFrame:
    conditions = [
        col("value").between(b.low, b.high) & col("group").eqNullSafe(b.group)
        for b in buckets
    ]
    bounds = {
        name: coalesce(
            *(
                when(condition, getattr(bucket, name))
                for condition, bucket in zip(conditions, buckets)
            )
        )
        for name in ("low", "high", "members")
    }
    filtered_df = values.where(reduce(operator.or_, conditions)).withColumns(
        bounds | {"start": bounds["low"]}
    )
    return _count_buckets(filtered_df, ["group", "start"], _sub_bucket_index())


def select_ranks(values: DataFrame, by: Sequence[str], ranks: Column) -> DataFrame:
    """Return `by`, `value_count` and the array `found` of values at `ranks`, for any number of groups.

    `ranks` is an array expression that may reference `value_count`. Groups are counted first, and those
    with at most `BUCKET_PARTS` values are sorted directly.
    """
    values = values.select(*by, "value").where(_HAS_VALUE)
    large_groups_df = materialize_summary(
        values.groupBy(*by).count().where(col("count") > BUCKET_PARTS)
    )
    if large_groups_df.isEmpty():
        return _select_by_sorting(values, by, ranks)
    small_group_values = lookup_join(values, large_groups_df, by, "left").where(
        isnull("count")
    )
    large_group_values = lookup_join(values, large_groups_df, by)
    return _select_by_sorting(small_group_values, by, ranks).union(
        _select_by_narrowing(large_group_values, by, ranks)
    )


def _select_by_sorting(
    values: DataFrame, by: Sequence[str], ranks: Column
) -> DataFrame:
    sorted_df = values.groupBy(*by).agg(
        count("*").alias("value_count"),
        sort_array(collect_list("value")).alias("ordered"),
    )
    rank_values = transform(ranks, lambda rank: get("ordered", rank.cast("int")))
    return sorted_df.select(*by, "value_count", rank_values.alias("found"))


def _select_by_narrowing(
    values: DataFrame, by: Sequence[str], ranks: Column
) -> DataFrame:
    buckets = (
        _count_buckets(values, by, expr(_MAGNITUDE_BUCKET))
        .withColumn("value_count", F.sum("members").over(Window.partitionBy(*by)))
        .select("*", posexplode(ranks).alias("slot", "rank"))
    )
    targets_df = materialize_summary(_bucket_holding_rank(buckets, by))
    while not targets_df.where(f"low < high AND members > {BUCKET_PARTS}").isEmpty():
        targets_df = materialize_summary(_narrow_buckets(values, targets_df, by))
    rank_values = collect_in_order(col("low"), "slot").alias("found")
    return (
        _narrow_buckets(values, targets_df, by)
        .groupBy(*by, "value_count")
        .agg(rank_values)
    )


def _bucket_holding_rank(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the bucket containing each slot's rank, and make the rank relative to the start of that bucket."""
    cumulative_count = F.sum("members").over(
        Window.partitionBy(*by, "slot").orderBy("low")
    )
    relative_ranks_df = buckets.withColumn(
        "rank", expr("rank + members") - cumulative_count
    )
    return relative_ranks_df.where("rank >= 0 AND rank < members")


def _narrow_buckets(
    values: DataFrame, targets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    in_range_df = lookup_join(values, targets_df, by).where(
        "value BETWEEN low AND high"
    )
    buckets = _count_buckets(
        in_range_df, [*by, "value_count", "slot", "rank"], _sub_bucket_index()
    )
    return _bucket_holding_rank(buckets.repartition(*by), by)
