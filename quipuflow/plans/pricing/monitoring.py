"""Quote portfolio monitoring: audit logging, alarms, recurring errors, factor changes and cash flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    to_date,
    trunc,
    when,
)

from quipuflow.functions.dates import add_months_with_overflow
from quipuflow.operators.quantiles import QUARTILES, column_quantiles
from quipuflow.operators.statistics import compute_outlier_bounds
from quipuflow.plans.pricing.quotes import (
    apply_factors,
    get_latest_versions,
    build_monthly_schedule,
    parse_requests,
)
from quipuflow.sources.csv_log import CsvLog
from quipuflow.staging import materialize

# A monthly index change above this percentage, in either direction, is considered implausible.
MAX_MONTHLY_PCT = 5
RATE_TOLERANCE = 1e-9
FACTOR_TOLERANCE = 1e-12

AUDIT_SCHEMA = (
    "quote_id bigint, requested_at timestamp_ntz, interval_km string, cycle_cost string, monthly_km string, "
    "term_months string, axles string, zone_name string, operation_type string, adjusted_rate double, "
    "contract_total double, status string, error string"
)
_RAW_LOGGED_FIELDS = ("interval_km", "cycle_cost", "monthly_km", "term_months")


def log_outcomes(assessed_requests: DataFrame, log_path: str) -> DataFrame:
    """Append requests that are not already in the CSV audit log and return the full log."""
    records = assessed_requests.withColumns(
        {name: col(f"typed.{name}") for name in _RAW_LOGGED_FIELDS}
    )
    return CsvLog(log_path, AUDIT_SCHEMA, "quote_id").append(records)


def _has_indexation_alarm() -> Column:
    return greatest(F.abs("usd_pct"), F.abs("uf_pct")) > MAX_MONTHLY_PCT


def _request_day() -> Column:
    return to_date("requested_at").alias("request_day")


def detect_alarms(contracts: DataFrame) -> DataFrame:
    """Return contracts with implausible indexation, a non-positive total, or an outlier rate by the IQR rule."""
    rates = materialize(
        contracts.select(
            "quote_id",
            "adjusted_rate",
            "contract_total",
            _has_indexation_alarm().alias("index_alarm"),
        )
    )
    q1, _, q3 = column_quantiles(rates, ["adjusted_rate"], QUARTILES)["adjusted_rate"]
    lower_bound, upper_bound = compute_outlier_bounds(
        lit(q1).cast("double"), lit(q3).cast("double")
    )
    return rates.withColumns(
        {
            "total_alarm": col("contract_total") <= 0,
            "rate_alarm": ~col("adjusted_rate").between(
                lower_bound - RATE_TOLERANCE, upper_bound + RATE_TOLERANCE
            ),
        }
    ).where("index_alarm OR total_alarm OR rate_alarm")


def summarize_daily_errors(assessed_requests: DataFrame) -> DataFrame:
    """Count failures by day and error, with their share of daily requests and the number of days the error occurs."""
    outcome_counts = assessed_requests.groupBy(_request_day(), "error").agg(
        count("*").alias("failures"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return outcome_counts.withColumns(
        {
            "day_share": col("failures")
            / F.sum("failures").over(Window.partitionBy("request_day")),
            "days_seen": count("*").over(Window.partitionBy("error")),
        }
    ).where("error IS NOT NULL")


def summarize_daily_activity(assessed_requests: DataFrame) -> DataFrame:
    """Aggregate request, error and indexation alarm counts and the total quoted amount by day."""
    return assessed_requests.groupBy(_request_day()).agg(
        count("*").alias("requests"),
        count("error").alias("errors"),
        count_if(col("error").isNull() & _has_indexation_alarm()).alias("index_alarms"),
        coalesce(F.sum("contract_total"), lit(0.0)).alias("quoted_total"),
    )


def compare_factor_versions(requests: DataFrame, factors: DataFrame) -> DataFrame:
    """Return requests whose acceptance or price differs between the current and previous factor versions."""
    new_version, old_version = get_latest_versions(factors, 2)
    priced_requests = parse_requests(requests)
    for prefix, version in (("old", old_version), ("new", new_version)):
        column_mapping = {
            "factor_total": f"{prefix}_factor",
            "contract_total": f"{prefix}_total",
        }
        priced_requests = apply_factors(
            priced_requests, factors, version
        ).withColumnsRenamed(column_mapping)
    change_kind = (
        when(expr("old_factor IS NULL AND new_factor IS NOT NULL"), "added")
        .when(expr("old_factor IS NOT NULL AND new_factor IS NULL"), "dropped")
        .when(expr("abs(new_factor - old_factor)") > FACTOR_TOLERANCE, "changed")
    )
    return priced_requests.select(
        "quote_id",
        change_kind.alias("change_kind"),
        "old_factor",
        "new_factor",
        "old_total",
        "new_total",
        expr("new_total - old_total AS total_change"),
    ).where(lit(old_version is not None) & col("change_kind").isNotNull())


def aggregate_monthly_payments(contracts: DataFrame) -> DataFrame:
    """Aggregate instalment and contract counts, distance and payments by calendar month, zone and operation type."""
    due_month = trunc("due_date", "month")
    # Count each contract only on its first instalment of the month to avoid shuffling contract IDs.
    previous_due_date = add_months_with_overflow(col("start_date"), col("month_no") - 2)
    is_first_in_month = expr("month_no = 1 OR day(start_date) <= 28") | (
        previous_due_date < due_month
    )
    return (
        build_monthly_schedule(contracts)
        .groupBy(due_month.alias("due_month"), "zone_name", "operation_type")
        .agg(
            count("*").alias("instalments"),
            count_if(is_first_in_month).alias("contracts"),
            F.sum("monthly_km").alias("total_km"),
            F.sum("payment").alias("total_payment"),
        )
        .withColumn("mean_rate", expr("total_payment / total_km"))
    )
