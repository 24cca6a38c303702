"""Count the tokens in a corpus, in total and after truncation to any context limit.

A single pass builds a histogram of encoded document lengths, from which all other statistics are derived exactly.
The histogram is small: a corpus of T tokens has at most about sqrt(2 T) distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from quipuflow.llm.byte_pairs import BytePairCodec
from quipuflow.staging import stage

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
# Lengths are summed in blocks of this width. Texts have fewer than 2**31 tokens, which bounds the number of blocks.
BLOCK_LENGTHS = 2**12


def length_histogram(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Build a histogram of encoded `text` lengths, with the cumulative columns from `suffix_sums`.

    Null or empty texts have length 0, duplicate rows are all counted, and an empty input returns no rows.
    """
    lengths = docs.select(codec.count("text").alias("n_tokens"))
    return suffix_sums(
        stage(lengths.groupBy("n_tokens").agg(count("*").alias("documents")))
    )


def suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative totals to the counts of `documents` per length `n_tokens`.

    `longer_documents` and `longer_tokens` sum over all greater lengths; `total_documents` and `total_tokens` sum
    over the corpus. `truncated_tokens` is the corpus token count after truncating every document to `n_tokens`.
    `next_length` is the next greater length, or null if there is none.
    """
    lengths = counts.withColumns(
        {
            "tokens": expr("n_tokens * documents"),
            "block": expr(f"n_tokens div {BLOCK_LENGTHS}"),
        }
    )
    block_totals = lengths.groupBy("block").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.min("n_tokens").alias("shortest"),
    )
    desc_window = Window.orderBy(desc("block"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        lag("shortest").over(desc_window).alias("length_beyond"),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_beyond")
            for name in ("documents", "tokens")
        ),
        *(
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in ("documents", "tokens")
        ),
    )
    block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))

    def sum_over_longer(name: str) -> Column:
        block_sum = F.sum(name).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (coalesce(block_sum, lit(0)) + coalesce(f"{name}_beyond", lit(0))).alias(
            f"longer_{name}"
        )

    cumulative = lengths.join(block_offsets, "block").select(
        "n_tokens",
        "documents",
        coalesce(lag("n_tokens").over(block_window), "length_beyond").alias(
            "next_length"
        ),
        sum_over_longer("documents"),
        sum_over_longer("tokens"),
        "total_documents",
        "total_tokens",
    )
    return cumulative.withColumn(
        "truncated_tokens",
        expr("total_tokens - longer_tokens + n_tokens * longer_documents"),
    )


def quantiles_at_length(levels: Sequence[float] = QUANTILES) -> Column:
    """Return an array of the `levels` whose nearest-rank quantile equals this histogram row's length."""
    last_rank = col("total_documents") - col("longer_documents")

    def match_level(level: float) -> Column:
        rank = greatest(ceil(col("total_documents") * lit(Decimal(str(level)))), lit(1))
        return when(
            (rank > last_rank - col("documents")) & (rank <= last_rank), float(level)
        )

    return array_compact(array(*map(match_level, levels)))


def length_quantiles(
    histogram: DataFrame, levels: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return the exact length `n_tokens` at each `quantile`."""
    return histogram.select(
        explode(quantiles_at_length(levels)).alias("quantile"), "n_tokens"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents (`cut_documents`), `kept_tokens` and `lost_tokens` for each `context_limit`."""
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
    )
    below_min_length = (
        "context_limit < n_tokens AND longer_documents + documents = total_documents"
    )
    in_length_range = "context_limit >= n_tokens AND (next_length IS NULL OR context_limit < next_length)"
    return (
        with_limits.where(f"{below_min_length} OR {in_length_range}")
        .withColumn(
            "cut_documents",
            expr("if(context_limit < n_tokens, total_documents, longer_documents)"),
        )
        .withColumn(
            "kept_tokens",
            expr("truncated_tokens + (context_limit - n_tokens) * cut_documents"),
        )
        .selectExpr(
            "context_limit",
            "cut_documents",
            "kept_tokens",
            "total_tokens - kept_tokens AS lost_tokens",
        )
    )
