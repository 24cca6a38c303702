"""Validate and price quote requests, and build monthly payment schedules for the resulting contracts.

Only deduplication requires a shuffle, and all transformations also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
    zip_with,
)

from quipuflow.functions.dates import add_months_with_overflow
from quipuflow.functions.numbers import number_problem, parse_local_number
from quipuflow.operators.joins import lookup_join
from quipuflow.sources.tables import QUOTE_REQUESTS
from quipuflow.staging import materialize_summary

# Both tuples are in validation order.
NUMERIC_FIELDS = (
    "interval_km",
    "cycle_cost",
    "usd_pct",
    "uf_pct",
    "monthly_km",
    "term_months",
)
FACTOR_DIMENSIONS = ("axles", "zone_name", "operation_type")

INTEGER_FIELDS = ("interval_km", "monthly_km", "term_months")
SERVICES_PER_CYCLE = 4
MAX_KM = 2**31 - 1
MAX_TERM_MONTHS = 1200

CONTRACT_COLUMNS = (
    "quote_id client start_date axles zone_name operation_type interval_km cycle_cost monthly_km term_months "
    "usd_rate uf_rate usd_weight uf_weight factor_total base_rate adjusted_rate first_payment contract_total"
).split()
SCHEDULE_COLUMNS = (
    "quote_id month_no due_date month_rate monthly_km payment usd_index uf_index blend_index"
).split()

# Error codes mapped to failure conditions. Value rules are checked before the factor keys, limit rules after.
# Integer fields are truncated, so any value below 1 counts as not positive.
_VALUE_RULES = {
    "not_positive": "least(interval_km, monthly_km, term_months) < 1 OR cycle_cost <= 0",
    "rate_too_low": "least(usd_pct, uf_pct) <= -100",
}
_LIMIT_RULES = {
    "missing:start_date": "start_date IS NULL",
    "out_of_range": (
        "usd_weight_pct IS NULL OR usd_weight_pct NOT BETWEEN 0 AND 100 "
        f"OR greatest(interval_km, monthly_km) >= {MAX_KM + 1} OR term_months >= {MAX_TERM_MONTHS + 1}"
    ),
}


def parse_numeric_fields(requests: DataFrame) -> DataFrame:
    """Return one row per request and numeric field, with its `parsed_value` or a parse error in `problem`."""
    return (
        QUOTE_REQUESTS.once(requests)
        .unpivot("quote_id", list(NUMERIC_FIELDS), "field_name", "typed")
        .withColumn("parsed_value", parse_local_number(col("typed")))
        .withColumn("problem", number_problem(col("typed"), col("parsed_value")))
        .drop("typed")
    )


def _build_rule_checks(rules: dict[str, str]) -> list[Column]:
    return [when(expr(condition), error) for error, condition in rules.items()]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their numeric fields, keeping the raw text in the `typed` struct.

    `field_error` and `limit_error` hold the validation errors that do not depend on the factor version.
    """
    raw_values = array(*NUMERIC_FIELDS)
    parse_errors = zip_with(raw_values, "numbers", number_problem)
    field_errors = zip_with(
        parse_errors,
        lit([f":{name}" for name in NUMERIC_FIELDS]),
        lambda a, b: concat(a, b),
    )
    return (
        QUOTE_REQUESTS.once(requests)
        .withColumn("numbers", transform(raw_values, parse_local_number))
        .withColumns(
            {
                "typed": struct(*NUMERIC_FIELDS),
                "field_error": get(array_compact(field_errors), 0),
                **{
                    name: col("numbers")[index]
                    for index, name in enumerate(NUMERIC_FIELDS)
                },
            }
        )
        .drop("numbers")
        .withColumns(
            {
                "field_error": coalesce(
                    "field_error", *_build_rule_checks(_VALUE_RULES)
                ),
                "limit_error": coalesce(*_build_rule_checks(_LIMIT_RULES)),
                **{name: col(name).try_cast("int") for name in INTEGER_FIELDS},
                "usd_rate": expr("usd_pct / 100"),
                "uf_rate": expr("uf_pct / 100"),
                "usd_weight": expr("usd_weight_pct / 100"),
                "uf_weight": expr("1 - usd_weight_pct / 100"),
            }
        )
    )


def get_latest_versions(factors: DataFrame, count: int) -> list[int | None]:
    """Return the latest `count` factor versions in descending order, padded with None if there are fewer."""
    rows = (
        factors.select("factor_version")
        .distinct()
        .orderBy(desc("factor_version"))
        .take(count)
    )
    return [row.factor_version for row in rows] + [None] * (count - len(rows))


def _build_index_sum_sql(rate_col: str) -> str:
    """Build SQL for the sum of (1 + rate)^m over the term, using a closed form that is accurate for tiny rates."""
    return f"if({rate_col} = 0, term_months, expm1(term_months * log1p({rate_col})) / {rate_col} * (1 + {rate_col}))"


def apply_factors(
    requests: DataFrame, factors: DataFrame, version: int | None
) -> DataFrame:
    """Add `status` and `error`, and price the accepted requests using the given factor version."""
    factor_lookup = materialize_summary(
        factors.where(col("factor_version") == version)
        .groupBy("factor_key")
        .agg(
            map_from_entries(collect_list(struct("dimension_name", "factor"))).alias(
                "by_dimension"
            )
        )
    )
    for name in FACTOR_DIMENSIONS:
        joined = lookup_join(
            requests.withColumn("factor_key", col(name)),
            factor_lookup,
            ["factor_key"],
            "left",
        )
        requests = joined.withColumn(f"{name}_factor", col("by_dimension")[name]).drop(
            "by_dimension"
        )

    factor_cols = [f"{name}_factor" for name in FACTOR_DIMENSIONS]
    factor_checks = _build_rule_checks(
        {f"unknown:{name}": f"{name}_factor IS NULL" for name in FACTOR_DIMENSIONS}
    )
    return (
        requests.withColumn(
            "error", coalesce("field_error", *factor_checks, "limit_error")
        )
        .withColumns(
            {
                "status": expr("if(error IS NULL, 'OK', 'ERROR')"),
                "factor_total": expr(
                    f"if(error IS NULL, {' * '.join(factor_cols)}, NULL)"
                ),
                "base_rate": expr(
                    f"if(error IS NULL, cycle_cost / ({SERVICES_PER_CYCLE} * double(interval_km)), NULL)"
                ),
            }
        )
        .withColumn("adjusted_rate", expr("base_rate * factor_total"))
        .withColumns(
            {
                "first_payment": expr(
                    "adjusted_rate * (usd_weight * (1 + usd_rate) + uf_weight * (1 + uf_rate)) * monthly_km"
                ),
                "contract_total": expr(
                    "adjusted_rate * monthly_km "
                    f"* (usd_weight * {_build_index_sum_sql('usd_rate')} + uf_weight * {_build_index_sum_sql('uf_rate')})"
                ),
            }
        )
        .drop("factor_key", *factor_cols)
    )


def assess_requests(requests: DataFrame, factors: DataFrame) -> DataFrame:
    """Deduplicate requests, then reject each with its first validation error or price it with the latest factors."""
    (latest_version,) = get_latest_versions(factors, 1)
    return apply_factors(parse_requests(requests), factors, latest_version)


def filter_accepted(assessed: DataFrame) -> DataFrame:
    """Return the assessed requests that passed validation."""
    return assessed.where("error IS NULL")


def compute_month_terms(month_no: Column) -> dict[str, Column]:
    """Return column expressions for a contract's due date, indices, rate and payment in the given month.

    Month 1 is due on the start date and is already indexed. The USD and UF indices compound separately
    and are then combined as a weighted average.
    """
    usd_index = F.pow(expr("1 + usd_rate"), month_no)
    uf_index = F.pow(expr("1 + uf_rate"), month_no)
    blend_index = col("usd_weight") * usd_index + col("uf_weight") * uf_index
    month_rate = col("adjusted_rate") * blend_index
    return {
        "due_date": add_months_with_overflow(col("start_date"), month_no - 1),
        "usd_index": usd_index,
        "uf_index": uf_index,
        "blend_index": blend_index,
        "month_rate": month_rate,
        "payment": month_rate * col("monthly_km"),
    }


def build_monthly_schedule(contracts: DataFrame) -> DataFrame:
    """Explode each contract into one row per month, with `month_no` and the `compute_month_terms` columns."""
    months = contracts.withColumn("month_no", expr("explode(sequence(1, term_months))"))
    return months.withColumns(compute_month_terms(col("month_no")))
