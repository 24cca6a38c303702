"""Streaming jobs for pricing quote requests.

Duplicate requests can arrive arbitrarily late, so deduplication state is kept on disk without a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quipuflow.plans.pricing.monitoring import summarize_daily_activity
from quipuflow.plans.pricing.quotes import assess_requests
from quipuflow.sources.sinks import read_or_empty, write_partitions
from quipuflow.sources.tables import QUOTE_REQUESTS, RATE_FACTORS
from quipuflow.staging import new_staging_path
from quipuflow.streaming.control import Pace, start

OUTCOME_SCHEMA = (
    "quote_id bigint, requested_at timestamp_ntz, status string, error string, adjusted_rate double, "
    "first_payment double, contract_total double"
)
ACTIVITY_SCHEMA = "request_day date, requests bigint, errors bigint, index_alarms bigint, quoted_total double"


def _stream_assessed_requests(
    spark: SparkSession, requests_path: str, factors_path: str, pace: Pace
) -> DataFrame:
    requests_df = QUOTE_REQUESTS.stream(spark, requests_path, pace.files_per_batch)
    return assess_requests(requests_df, RATE_FACTORS.read(spark, factors_path))


def read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the outcomes written by `stream_quotes`."""
    return read_or_empty(spark, f"{output_dir}/outcomes", OUTCOME_SCHEMA)


def read_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily metrics written by `monitor_quotes`."""
    activity_df = read_or_empty(spark, f"{output_dir}/activity", ACTIVITY_SCHEMA)
    return activity_df.select(StructType.fromDDL(ACTIVITY_SCHEMA).names)


def stream_quotes(
    spark: SparkSession,
    requests_path: str,
    factors_path: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each request's price or error to `outcomes` exactly once, using the rate factors as of query start."""
    outcomes_df = _stream_assessed_requests(
        spark, requests_path, factors_path, pace
    ).select(
        "quote_id",
        "requested_at",
        "status",
        "error",
        "adjusted_rate",
        "first_payment",
        "contract_total",
    )
    writer = outcomes_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/outcomes"
    )
    return start(writer, output_dir, pace)


def monitor_quotes(
    spark: SparkSession,
    requests_path: str,
    factors_path: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert one row per day into `activity`. Each micro-batch overwrites only the affected day partitions."""

    def upsert_activity(batch_df: DataFrame, _batch_id: int) -> None:
        write_partitions(batch_df, output_dir, "activity", "request_day")

    activity_df = summarize_daily_activity(
        _stream_assessed_requests(spark, requests_path, factors_path, pace)
    )
    return start(
        activity_df.writeStream.outputMode("update").foreachBatch(upsert_activity),
        output_dir,
        pace,
    )


def quote_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire request table and return the outcome of each request."""
    input_paths = QUOTE_REQUESTS.location(data_dir), RATE_FACTORS.location(data_dir)
    output_dir = new_staging_path(spark, "quote-stream")
    stream_quotes(spark, *input_paths, output_dir).awaitTermination()
    return read_outcomes(spark, output_dir)


def quote_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire request table and return daily request, error and alarm counts and quoted totals."""
    input_paths = QUOTE_REQUESTS.location(data_dir), RATE_FACTORS.location(data_dir)
    output_dir = new_staging_path(spark, "quote-monitor")
    monitor_quotes(spark, *input_paths, output_dir).awaitTermination()
    return read_activity(spark, output_dir)
