"""Feature engineering for awards and suppliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    log1p,
    when,
)

from quipuflow.functions.numbers import non_negative_or_null
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.preparation import fill_nulls, modes, standardize
from quipuflow.operators.splits import DEFAULT_SEED, sample_per_group
from quipuflow.staging import materialize, materialize_summary, ensure_min_partitions

# Supplier sizes in ascending order, and the modality that marks a non-competitive award.
SUPPLIER_SIZES = ["pequeña", "mediana", "grande"]
DIRECT_AWARD = "Trato Directo"

# The six standardised features used to compare awards, mapped to their source columns.
FEATURES = {
    "z_amount": "log_amount",
    "z_bidders": "bidders",
    "z_days": "process_days",
    "z_size": "size_rank",
    "z_share": "award_share",
    "z_direct": "direct_rate",
}
MEASURES = (
    "log_amount",
    "size_rank",
    "is_direct",
    "supplier_awards",
    "award_share",
    "direct_rate",
)


def _is_direct() -> Column:
    return when(col("modality").contains(DIRECT_AWARD), 1).otherwise(0)


def build_award_features(tenders: DataFrame) -> DataFrame:
    """Compute `MEASURES` and standardised `FEATURES` for tenders whose required fields are all valid.

    A supplier's share and direct-award rate cover all of its awards, including incomplete ones. The measures
    are materialized, so the result is cheap to reuse.
    """
    supplier_stats = tenders.groupBy("supplier_code").agg(
        count("*").alias("supplier_awards"),
        (count("*") / max(tenders.count(), 1)).alias("award_share"),
        avg(_is_direct()).alias("direct_rate"),
    )
    valid_tenders = (
        tenders.dropna(subset=["supplier_code", "bidders", "process_days"])
        .where(
            non_negative_or_null(col("amount")).isNotNull()
            & col("supplier_size").isin(SUPPLIER_SIZES)
        )
        .withColumns(
            {
                "log_amount": log1p("amount"),
                "size_rank": array_position(
                    lit(SUPPLIER_SIZES), col("supplier_size")
                ).cast("int"),
                "is_direct": _is_direct(),
            }
        )
    )
    measures = lookup_join(
        valid_tenders,
        materialize_summary(supplier_stats, costly=True),
        ["supplier_code"],
    ).select(
        "tender_id", "supplier_code", "amount", "bidders", "process_days", *MEASURES
    )
    return standardize(materialize(ensure_min_partitions(measures)), FEATURES)


def find_high_direct_rate_suppliers(
    tenders: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return suppliers whose direct-award rate exceeds `threshold`, with no minimum award count."""
    return (
        tenders.dropna(subset="supplier_code")
        .groupBy("supplier_code")
        .agg(
            count("*").alias("awards"),
            F.sum(_is_direct()).alias("direct_awards"),
            avg(_is_direct()).alias("direct_rate"),
            count_if(col("bidders") == 1).alias("single_bidder_awards"),
            coalesce(F.sum(non_negative_or_null(col("amount"))), lit(0.0)).alias(
                "total_amount"
            ),
        )
        .where(col("direct_rate") > threshold)
    )


def impute_categories(tenders: DataFrame) -> DataFrame:
    """Impute null supplier sizes and modalities with the column mode, and flag the imputed values."""
    flags = {"supplier_size": "size_filled", "modality": "modality_filled"}
    mode_values = modes(tenders, list(flags))
    flag_cols = (
        (isnull(name) & lit(mode_values[name] is not None)).alias(flag)
        for name, flag in flags.items()
    )
    return fill_nulls(tenders.select("tender_id", *flags, *flag_cols), mode_values)


def sample_awards_for_audit(
    tenders: DataFrame, per_supplier: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample awards from each supplier and add the supplier's total award count."""
    awards = tenders.dropna(subset="supplier_code").select(
        "tender_id", "supplier_code", "amount"
    )
    counts = awards.groupBy("supplier_code").agg(count("*").alias("supplier_awards"))
    sampled = sample_per_group(
        awards, ["supplier_code"], "tender_id", per_supplier, seed
    )
    return sampled.join(counts, "supplier_code").select(
        *awards.columns, "supplier_awards"
    )
