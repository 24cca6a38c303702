"""Contract pricing queries over the standard tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quipuflow.plans.pricing import documents, jobs, monitoring, quotes
from quipuflow.sources.tables import QUOTE_REQUESTS, RATE_FACTORS
from quipuflow.staging import new_staging_path


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return QUOTE_REQUESTS.location(data_dir), RATE_FACTORS.location(data_dir)


def _load_assessed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.assess_requests(
        QUOTE_REQUESTS.load(spark, data_dir), RATE_FACTORS.load(spark, data_dir)
    )


def _load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.filter_accepted(_load_assessed_requests(spark, data_dir))


def price_contract_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pricing job and return the stored summary of each accepted contract."""
    return jobs.price_portfolio(
        spark, *_get_input_paths(data_dir), new_staging_path(spark, "portfolio")
    )["contracts"]


def quote_documents(
    spark: SparkSession, data_dir: str, issued_at: datetime | None = None
) -> DataFrame:
    """Write and return printable quotes. `issued_at` defaults to the latest request time for deterministic reruns."""
    if issued_at is None:
        issued_at = (
            QUOTE_REQUESTS.load(spark, data_dir).agg(F.max("requested_at")).first()[0]
        )
    output_dir = new_staging_path(spark, "quote-documents")
    return jobs.issue_documents(
        spark, *_get_input_paths(data_dir), output_dir, issued_at or datetime.now()
    )["documents"]


def quote_number_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value or parse error for each raw numeric field."""
    return quotes.parse_numeric_fields(QUOTE_REQUESTS.load(spark, data_dir))


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and the first validation rule it fails, if any."""
    return _load_assessed_requests(spark, data_dir).select(
        "quote_id", "status", "error"
    )


def quote_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's monthly schedule of index values, rates and payments."""
    return quotes.build_monthly_schedule(_load_contracts(spark, data_dir)).select(
        *quotes.SCHEDULE_COLUMNS
    )


def quote_display_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contract's summary figures as localized strings."""
    return documents.format_display_summary(_load_contracts(spark, data_dir))


def quote_audit_log(
    spark: SparkSession, data_dir: str, second_load_from: str = "2026-01-01"
) -> DataFrame:
    """Build a new audit log in two incremental loads: requests made before `second_load_from`, then the rest."""
    requests = QUOTE_REQUESTS.load(spark, data_dir)
    factors = RATE_FACTORS.load(spark, data_dir)
    log_path = new_staging_path(spark, "audit-log")
    is_first_load = col("requested_at") < lit(second_load_from).cast("timestamp_ntz")
    monitoring.log_outcomes(
        quotes.assess_requests(requests.where(is_first_load), factors), log_path
    )
    return monitoring.log_outcomes(
        quotes.assess_requests(requests.where(~is_first_load), factors), log_path
    )


def quote_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts flagged for review because of an anomalous indexation, total or rate per km."""
    return monitoring.detect_alarms(_load_contracts(spark, data_dir))


def quote_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request errors by day to show which ones recur."""
    return monitoring.summarize_daily_errors(_load_assessed_requests(spark, data_dir))


def quote_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that differ between the current and previous rate factor versions."""
    return monitoring.compare_factor_versions(
        QUOTE_REQUESTS.load(spark, data_dir), RATE_FACTORS.load(spark, data_dir)
    )


def portfolio_monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the portfolio's projected payments by calendar month, zone and operation type."""
    return monitoring.aggregate_monthly_payments(_load_contracts(spark, data_dir))
