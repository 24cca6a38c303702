"""Entry points for contract pricing jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.pricing import quotes
from quipuflow.plans.pricing.documents import render_documents
from quipuflow.plans.pricing.monitoring import log_outcomes
from quipuflow.sources.sinks import write_tables
from quipuflow.sources.tables import QUOTE_REQUESTS, RATE_FACTORS
from quipuflow.staging import run_concurrently, materialize

_REJECTED_COLUMNS = (
    "quote_id requested_at client start_date typed.* usd_weight_pct axles zone_name operation_type error"
).split()


def _load_assessed_requests(
    spark: SparkSession, requests_path: str, factors_path: str
) -> DataFrame:
    requests = QUOTE_REQUESTS.read(spark, requests_path)
    factors = RATE_FACTORS.read(spark, factors_path)
    return materialize(quotes.assess_requests(requests, factors))


def price_portfolio(
    spark: SparkSession, requests_path: str, factors_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Price every request and write `contracts`, `schedule`, `rejected` and the CSV `audit_log`.

    A rerun overwrites the three tables and appends only requests that are not already in the audit log.
    """
    assessed_requests = _load_assessed_requests(spark, requests_path, factors_path)
    contracts = quotes.filter_accepted(assessed_requests)
    tables = {
        "contracts": contracts.select(*quotes.CONTRACT_COLUMNS),
        "schedule": quotes.build_monthly_schedule(contracts).select(
            *quotes.SCHEDULE_COLUMNS
        ),
        "rejected": assessed_requests.where("error IS NOT NULL").select(
            *_REJECTED_COLUMNS
        ),
    }
    outputs, audit_log = run_concurrently(
        spark,
        lambda: write_tables(spark, output_dir, **tables),
        lambda: log_outcomes(assessed_requests, f"{output_dir}/audit_log"),
    )
    return {**outputs, "audit_log": audit_log}


def issue_documents(
    spark: SparkSession,
    requests_path: str,
    factors_path: str,
    output_dir: str,
    issued_at: datetime,
) -> dict[str, DataFrame]:
    """Write a printable quote per contract to `documents`, sorted by `quote_id` for fast point lookups."""
    contracts = quotes.filter_accepted(
        _load_assessed_requests(spark, requests_path, factors_path)
    ).orderBy("quote_id")
    return write_tables(
        spark, output_dir, documents=render_documents(contracts, issued_at)
    )
