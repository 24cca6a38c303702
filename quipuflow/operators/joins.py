"""Null-safe equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from quipuflow.staging import materialize_summary

ROWS_PER_SALT = 100_000
MAX_SALTS = 10_000
# A key outside the 10,000 most frequent holds under 0.01% of the rows, so it needs no salting.
MAX_HEAVY_KEYS = 10_000


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of the join key columns."""
    key_aliases = {key: f"_other_{key}" for key in on}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table produced by `staging.materialize_summary`.

    Small lookups are broadcast. Larger ones use a salted join, unless `rows` is streaming.
    """
    if lookup.isLocal():
        return null_safe_join(rows, broadcast(lookup), on, how)
    if rows.isStreaming:
        return null_safe_join(rows, lookup, on, how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting keys that are skewed on either side to spread them across tasks.

    One counting pass finds the skewed keys; all others join as usual. A skewed key's tasks form a grid: each row
    gets one salt for its own side and is replicated across all salts of the other. The salt is derived from the row's
    content and partition ID, so duplicate rows stay at least as spread out as in the input, and task retries are
    deterministic.
    """
    # Align the key types, because equal numbers of different types hash differently.
    other = other.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in on}
    )
    key_hash = xxhash64(*on).alias("_key_hash")
    skewed_keys = materialize_summary(
        rows.select(key_hash, lit(True).alias("ours"))
        .union(other.select(key_hash, lit(False)))
        .groupBy("_key_hash")
        .agg(
            expr(
                f"least(greatest(ceil(count_if(ours) / {ROWS_PER_SALT}), 1), {MAX_SALTS}) AS _our_salts"
            ),
            expr(
                f"least(greatest(ceil(count_if(NOT ours) / {ROWS_PER_SALT}), 1), {MAX_SALTS}) AS _their_salts"
            ),
        )
        .where("_our_salts * _their_salts > 1")
        .orderBy(expr("_our_salts * _their_salts").desc(), "_key_hash")
        .limit(MAX_HEAVY_KEYS)
    )
    if skewed_keys.isEmpty():
        return null_safe_join(rows, other, on, how)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        row_hash = F.hash(*df.columns).cast("bigint") + spark_partition_id()
        with_counts = df.select("*", key_hash, row_hash.alias("_lot")).join(
            broadcast(skewed_keys), "_key_hash", "left"
        )
        return with_counts.select(
            *df.columns,
            expr(f"pmod(_lot, coalesce({salt_col}s, 1)) AS {salt_col}"),
            expr(
                f"explode(sequence(0, coalesce({other_salt_col}s, 1) - 1)) AS {other_salt_col}"
            ),
            expr(f"coalesce({other_salt_col}s, 1) AS {other_salt_col}s"),
        )

    salt_cols = ["_our_salt", "_their_salt"]
    joined = null_safe_join(
        add_salts(rows, *salt_cols),
        add_salts(other, *reversed(salt_cols)),
        [*on, *salt_cols],
        how,
    )
    # A left row replicated across several salts always matches under one of them, so drop its unmatched copies.
    return joined.where("_their_salts = 1 OR _our_salts IS NOT NULL").drop(
        *salt_cols, "_our_salts", "_their_salts"
    )
