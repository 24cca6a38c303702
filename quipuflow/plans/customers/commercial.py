"""Commercial segments: tertiles of a recency, frequency and monetary value (RFM) score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    log1p,
    percentile_approx,
    try_divide,
)

from quipuflow.functions.dates import parse_timestamp
from quipuflow.functions.numbers import non_negative_or_null, parse_decimal
from quipuflow.functions.text import strip
from quipuflow.operators.ordering import with_row_number
from quipuflow.operators.quantiles import (
    TERTILES,
    column_quantiles,
    label_by_edges,
    medians,
)
from quipuflow.operators.statistics import compute_box_plot_stats, count_labels
from quipuflow.staging import ensure_min_partitions, stage

# Segment names by ascending score, and the score's weights.
SEGMENTS = ["BAJO", "MEDIO", "ALTO"]
LOG_AMOUNT_WEIGHT = 0.45
PURCHASE_WEIGHT = 0.35
RECENCY_WEIGHT = 0.20

UNKNOWN_CATEGORY = "DESCONOCIDO"
SECONDS_PER_DAY = 86_400


def clean_purchases(purchases_df: DataFrame) -> DataFrame:
    """Trim string columns and fill their nulls; parse numbers and dates, setting unparseable values to null."""

    def trim_or_default(name: str, default: str) -> Column:
        return coalesce(strip(col(name)), lit(default))

    return ensure_min_partitions(purchases_df).withColumns(
        {
            "customer_id": trim_or_default("customer_id", ""),
            "customer_type": trim_or_default("customer_type", UNKNOWN_CATEGORY),
            "zone_name": trim_or_default("zone_name", UNKNOWN_CATEGORY),
            "purchase_count": parse_decimal(strip(col("purchase_count"))),
            "total_amount": parse_decimal(strip(col("total_amount"))),
            "last_purchase": parse_timestamp(strip(col("last_purchase"))),
        }
    )


def score_customers(purchases_df: DataFrame) -> DataFrame:
    """Clean the purchases and add `spending`, `recency_days`, `average_ticket` and `score`.

    `spending` is the total amount, or null if negative. Recency counts whole days up to one day after
    the table's latest purchase. Missing score inputs are imputed with the column median.
    """
    epoch_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', last_purchase)"
    )
    cleaned_df = stage(
        clean_purchases(purchases_df).withColumn("seconds", epoch_seconds)
    )
    latest_seconds = lit(cleaned_df.agg(F.max("seconds")).first()[0])
    features_df = (
        cleaned_df.withColumn("spending", non_negative_or_null(col("total_amount")))
        .withColumn(
            "recency_days",
            ((latest_seconds - col("seconds")) / SECONDS_PER_DAY + 1).cast("int"),
        )
        .withColumn("average_ticket", try_divide("spending", "purchase_count"))
        .drop("seconds")
    )
    fill_values = medians(
        features_df, ["spending", "purchase_count", "recency_days", "average_ticket"]
    )
    spending, purchase_count, recency_days = (
        coalesce(name, lit(fill_values[name] or 0.0))
        for name in ("spending", "purchase_count", "recency_days")
    )
    score = (
        LOG_AMOUNT_WEIGHT * log1p(spending)
        + PURCHASE_WEIGHT * purchase_count
        - RECENCY_WEIGHT * recency_days
    )
    return features_df.withColumns(
        {
            "average_ticket": coalesce(
                "average_ticket", lit(fill_values["average_ticket"])
            ),
            "score": score,
        }
    )


def segment_customers(purchases_df: DataFrame) -> DataFrame:
    """Run `score_customers` and assign each row a `segment` using the exact score tertiles."""
    scored_df = score_customers(purchases_df)
    edges = column_quantiles(scored_df, ["score"], TERTILES)["score"]
    return scored_df.withColumn(
        "segment", label_by_edges(col("score"), edges, SEGMENTS)
    )


def segment_customers_approx(
    purchases_df: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Like `segment_customers`, but use single-pass approximate tertiles, added as `low_edge` and `high_edge`."""
    scored_df = score_customers(purchases_df)
    fractions = [float(fraction) for fraction in TERTILES.values()]
    edges = scored_df.agg(
        percentile_approx("score", fractions, round(1 / relative_error))
    ).first()[0] or [None, None]
    edge_cols = {name: lit(edge).cast("double") for name, edge in zip(TERTILES, edges)}
    return scored_df.withColumns(
        {**edge_cols, "segment": label_by_edges(col("score"), edges, SEGMENTS)}
    )


def count_segments_by_zone(segmented_df: DataFrame) -> DataFrame:
    """Compute each segment's row count and share per zone, including empty segments."""
    counts_df = count_labels(segmented_df, "segment", SEGMENTS, ["zone_name"])
    return counts_df.withColumnsRenamed(
        {"position": "segment_no", "share": "zone_share"}
    )


def compute_spending_box_stats(segmented_df: DataFrame) -> DataFrame:
    """Compute box-plot statistics of amounts and purchase counts per segment, without imputation."""
    measures_df = segmented_df.select(
        "segment", col("spending").alias("total_amount"), "purchase_count"
    )
    stats_df = compute_box_plot_stats(
        measures_df, ["segment"], ["total_amount", "purchase_count"]
    )
    return stats_df.withColumnRenamed("column_name", "measure_name")


def rank_customers(segmented_df: DataFrame) -> DataFrame:
    """Assign each customer a global row number `list_no`, ordered by segment and then descending total amount."""
    sort_keys = [
        array_position(lit(SEGMENTS), col("segment")),
        desc_nulls_last("total_amount"),
        "row_id",
    ]
    customers_df = segmented_df.select(
        "row_id", "segment", "customer_id", "total_amount"
    )
    return with_row_number(customers_df, sort_keys, "list_no").select(
        "row_id", "list_no", *customers_df.columns[1:]
    )
