"""Customer analytics queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quipuflow.operators.cluster_quality import (
    fit_candidate_models,
    elbow_curve,
    silhouette_curve,
)
from quipuflow.operators.statistics import (
    compute_approx_percentiles,
    compute_box_plot_stats,
    describe,
    profile_columns,
)
from quipuflow.plans.customers import classifier, commercial, jobs
from quipuflow.sources.tables import CUSTOMER_PURCHASES, CUSTOMER_REVENUE
from quipuflow.staging import new_staging_path


def _load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return commercial.segment_customers(CUSTOMER_PURCHASES.load(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value segmentation job and return the labelled customers it writes."""
    output_dir = new_staging_path(spark, "value-segments")
    return jobs.segment_by_value(
        spark, CUSTOMER_REVENUE.location(data_dir), output_dir
    )["customers"]


def value_segment_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value segment CSV export, then read back and left-join the customer and holdout lists."""
    output_dir = new_staging_path(spark, "value-delivery")
    outputs = jobs.deliver_value_segments(
        spark, CUSTOMER_REVENUE.location(data_dir), output_dir
    )
    return outputs["customer_list"].join(outputs["holdout_list"], "row_id", "left")


def customer_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both customer tables: row count, data type and missing values."""
    revenue_profile, purchases_profile = (
        profile_columns(table.load(spark, data_dir)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (CUSTOMER_REVENUE, CUSTOMER_PURCHASES)
    )
    return revenue_profile.unionByName(purchases_profile)


def customer_segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier job and return each customer's actual segment, prediction and class probabilities."""
    output_dir = new_staging_path(spark, "segment-classifier")
    outputs = jobs.train_segment_classifier(
        spark, CUSTOMER_PURCHASES.location(data_dir), output_dir
    )
    return outputs["predictions"].select(
        "row_id",
        "customer_id",
        "segment",
        "is_test",
        "predicted_segment",
        *classifier.PROBABILITIES
    )


def classifier_result_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier job and return metrics computed from its CSV output, plus its text summary."""
    output_dir = new_staging_path(spark, "classifier-delivery")
    outputs = jobs.train_segment_classifier(
        spark, CUSTOMER_PURCHASES.location(data_dir), output_dir, as_csv=True
    )
    summary = lit(outputs["summary"].first().value)
    return classifier.summarize_run(outputs["predictions"]).withColumn(
        "summary_text", summary
    )


def purchases_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases table with strings trimmed and numbers and dates parsed."""
    return commercial.clean_purchases(CUSTOMER_PURCHASES.load(spark, data_dir))


def commercial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, average ticket, commercial score and segment."""
    return _load_segmented_customers(spark, data_dir).select(
        "row_id", "recency_days", "average_ticket", "score", "segment"
    )


def segment_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 75/25 train/test split stratified by commercial segment."""
    return classifier.split_customers(
        _load_segmented_customers(spark, data_dir)
    ).select("row_id", "segment", "is_test")


def classifier_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's classifier features: four z-scores and two one-hot encoded categoricals."""
    encoded, _ = classifier.encode_customers(
        classifier.split_customers(_load_segmented_customers(spark, data_dir))
    )
    return encoded.select(
        "row_id", "is_test", *classifier.NUMERIC_INPUTS, *classifier.CATEGORY_INPUTS
    )


def classifier_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on the holdout set."""
    predictions, _ = classifier.classify_customers(
        _load_segmented_customers(spark, data_dir)
    )
    return classifier.evaluate_holdout(predictions)


def segment_counts_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by zone and commercial segment."""
    return commercial.count_segments_by_zone(_load_segmented_customers(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outliers of spending and purchase counts per commercial segment."""
    return commercial.compute_spending_box_stats(
        _load_segmented_customers(spark, data_dir)
    )


def segment_ranked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the customer review list, ranked by segment and descending spending."""
    output_dir = new_staging_path(spark, "ranked-customers")
    outputs = jobs.export_ranked_customers(
        spark, CUSTOMER_PURCHASES.location(data_dir), output_dir
    )
    return outputs["ranked_customers"]


def commercial_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign commercial segments using approximate tertiles as boundaries."""
    segmented = commercial.segment_customers_approx(
        CUSTOMER_PURCHASES.load(spark, data_dir)
    )
    return segmented.select("row_id", "score", "low_edge", "high_edge", "segment")
