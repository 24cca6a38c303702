"""Seeded holdout splits and samples of exact size, independent of row order and partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

from quipuflow.operators.order_statistics import collect_ranks

DEFAULT_SEED = 42


def seeded_hash(key: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of `key`. Distinct `bigint` keys never collide."""
    return xxhash64(lit(seed), key)


def hash_to_uniform(key: str, seed: int) -> Column:
    """Map the seeded hash of `key` to a uniform double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed), 11) / float(2**53)


def allocate_proportional_quotas(sizes: Sequence[int], fraction: Fraction) -> list[int]:
    """Allocate `fraction` of all rows, rounded up, across strata using the largest remainder method."""
    total = sum(sizes)
    sample_size = math.ceil(total * fraction)
    exact_quotas = [Fraction(sample_size * size, total) for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(exact_quotas[index] % 1)
    )
    round_up_indices = by_remainder[: sample_size - sum(map(math.floor, exact_quotas))]
    return [
        math.floor(quota) + (index in round_up_indices)
        for index, quota in enumerate(exact_quotas)
    ]


def with_holdout_flag(
    df: DataFrame,
    key: str,
    fraction: Fraction,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `is_test`, true for exactly `fraction` of the rows (rounded up), optionally stratified over a few classes.

    The holdout consists of the rows with the smallest seeded hashes. Only each stratum's cutoff is
    computed, so the rows themselves are neither sorted nor shuffled.
    """
    stratum = col(stratify_by) if stratify_by else lit(0)
    row_hash = seeded_hash(key, seed)

    def get_cutoff_ranks(sizes: dict) -> dict:
        strata = sorted(sizes, key=str)
        quotas = allocate_proportional_quotas(
            [sizes[name] for name in strata], fraction
        )
        return {name: [quota - 1] for name, quota in zip(strata, quotas) if quota}

    _, cutoffs = collect_ranks(
        df.select(stratum.alias("group"), row_hash.alias("value")), get_cutoff_ranks
    )
    flags = (
        when(stratum.eqNullSafe(name), row_hash <= cutoff[0])
        for name, cutoff in cutoffs.items()
        if cutoff
    )
    return df.withColumn("is_test", coalesce(*flags, lit(False)))


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit within each partition before the shuffle, so even a very large group shuffles
    at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample exactly `n` rows per group, or all rows of a smaller group."""
    return get_top_n_per_group(df, by, [seeded_hash(key, seed), key], n, "_drawn").drop(
        "_drawn"
    )
