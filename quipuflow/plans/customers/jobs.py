"""Entry points for customer analytics jobs. Inputs are Parquet tables or `.xlsx` workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quipuflow.operators import cluster_quality
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.operators.statistics import (
    compute_box_plot_stats,
    describe,
    count_labels,
    profile_columns,
)
from quipuflow.plans.customers import classifier, commercial, value_segments
from quipuflow.plans.customers.value_segments import FEATURES, REVENUES
from quipuflow.sources.sheets import read_sheet
from quipuflow.sources.sinks import write_csv, write_table, write_tables, write_text
from quipuflow.sources.tables import CUSTOMER_PURCHASES, CUSTOMER_REVENUE
from quipuflow.staging import run_concurrently

# Maps column names to their headers in the Spanish-language spreadsheets.
SHEET_HEADERS = {
    "vehicle_revenue": "REVENUE_TOTAL_VEHICULOS",
    "workshop_revenue": "REVENUE_TALLER_TOTAL",
    "customer_id": "ID_CLIENTE",
    "customer_type": "TIPO_CLIENTE",
    "zone_name": "ZONA",
    "purchase_count": "N_COMPRAS",
    "total_amount": "MONTO_TOTAL",
    "last_purchase": "FECHA_ULTIMA_COMPRA",
}


def segment_by_value(
    spark: SparkSession,
    revenue_path: str,
    output_dir: str,
    curves: bool = False,
    holdout: bool = False,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Segment customers by value and write `customers`, `profiles`, `revenue_spread` and input profiling reports.

    The profiling reports are `columns` and `statistics`. `curves` adds `elbow` and `silhouette`, and
    `holdout` adds `stability` and `confusion`.
    """
    raw_df = read_sheet(spark, revenue_path, CUSTOMER_REVENUE, SHEET_HEADERS)
    prepared_df = value_segments.prepare_revenues(raw_df)
    segmented_df = value_segments.assign_segments(prepared_df, seed)
    customers_df = segmented_df.select(
        *raw_df.columns, "total_revenue", "cluster_no", "segment"
    )
    outputs = write_tables(
        spark,
        output_dir,
        customers=customers_df.orderBy("cluster_no", desc("total_revenue"), "row_id"),
        profiles=lambda: value_segments.segment_profiles(segmented_df),
        revenue_spread=lambda: compute_box_plot_stats(
            segmented_df, ["segment"], REVENUES
        ),
        columns=lambda: profile_columns(raw_df),
        statistics=lambda: describe(raw_df, REVENUES),
    )
    if curves:
        outputs |= write_tables(
            spark,
            output_dir,
            **cluster_quality.cluster_quality_curves(prepared_df, FEATURES, seed)
        )
    if holdout:
        outputs |= validate_value_segments(segmented_df, output_dir, seed)
    return outputs


def validate_value_segments(
    segmented_df: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Run holdout validation on the value segments and write `stability` and its `confusion` matrix."""
    stability_df = value_segments.segment_stability(segmented_df, seed).drop(*FEATURES)
    confusion_df = cluster_quality.holdout_confusion(
        stability_df, len(value_segments.SEGMENTS)
    )
    return write_tables(
        segmented_df.sparkSession,
        output_dir,
        stability=stability_df,
        confusion=confusion_df,
    )


def deliver_value_segments(
    spark: SparkSession, revenue_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Segment customers by value and write the sorted `customer_list` and the `holdout_list` as CSV files."""
    raw_df = read_sheet(spark, revenue_path, CUSTOMER_REVENUE, SHEET_HEADERS)
    segmented_df = value_segments.assign_segments(
        value_segments.prepare_revenues(raw_df), seed
    )
    customers_df, holdout_df = run_concurrently(
        spark,
        lambda: write_csv(
            value_segments.customer_list(segmented_df), output_dir, "customer_list"
        ),
        lambda: write_csv(
            value_segments.holdout_list(segmented_df, seed), output_dir, "holdout_list"
        ),
    )
    return {"customer_list": customers_df, "holdout_list": holdout_df}


def train_segment_classifier(
    spark: SparkSession,
    purchases_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    as_csv: bool = False,
) -> dict[str, DataFrame]:
    """Train the classifier and write `predictions`, `segment_counts`, `loss`, `report` and a text `summary`.

    If `as_csv` is true, the predictions are written as CSV files for use in a spreadsheet.
    """
    segmented_df = commercial.segment_customers(
        read_sheet(spark, purchases_path, CUSTOMER_PURCHASES, SHEET_HEADERS)
    )
    classified_df, model = classifier.classify_customers(segmented_df, seed)
    predictions_df = (write_csv if as_csv else write_table)(
        classified_df, output_dir, "predictions"
    )
    outputs = write_tables(
        spark,
        output_dir,
        segment_counts=count_labels(predictions_df, "segment", commercial.SEGMENTS),
        loss=model.history(spark),
        report=classifier.evaluate_holdout(predictions_df),
    )
    rows_used = sum(row.row_count for row in outputs["segment_counts"].collect())
    summary_df = write_text(
        spark,
        classifier.summary_text(outputs["report"], rows_used),
        output_dir,
        "summary",
    )
    return {"predictions": predictions_df, **outputs, "summary": summary_df}


def export_ranked_customers(
    spark: SparkSession, purchases_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write `ranked_customers` for review, partitioned by segment and sorted by `list_no`."""
    segmented_df = commercial.segment_customers(
        read_sheet(spark, purchases_path, CUSTOMER_PURCHASES, SHEET_HEADERS)
    )
    ranked_df = commercial.rank_customers(segmented_df).sortWithinPartitions(
        "segment", "list_no"
    )
    return {
        "ranked_customers": write_table(
            ranked_df, output_dir, "ranked_customers", ["segment"]
        )
    }
