"""Descriptive statistics of returns, by firm and by sector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit, try_divide

from quipuflow.functions.aggregates import population_std, build_struct
from quipuflow.functions.numbers import all_finite
from quipuflow.operators import statistics
from quipuflow.operators.joins import lookup_join
from quipuflow.plans.markets.factor_models import SERIES, get_distinct_valid_days
from quipuflow.staging import materialize, materialize_summary

FIRM_AND_MARKET_COLUMNS = ("ri", "mkt")
HISTOGRAM_BINS = 15
UNKNOWN_SECTOR = "DESCONOCIDO"


def _deduplicate_firm_days(returns: DataFrame, *columns: str) -> DataFrame:
    return (
        returns.select("firm_id", "trade_date", *columns).distinct().drop("trade_date")
    )


def compute_sharpe_ratios(returns: DataFrame) -> DataFrame:
    """Compute the mean return, standard deviation and Sharpe ratio for each firm and the market on the same days.

    Ratios are not annualized or adjusted for a risk-free rate. The ratio is null for a zero-variance series.
    """
    aggregations = [
        build_struct(
            series_name=name,
            days=count("*"),
            mean_return=avg(name),
            std_return=population_std(name),
        )
        for name in FIRM_AND_MARKET_COLUMNS
    ]
    daily_returns = _deduplicate_firm_days(
        returns.where(all_finite(FIRM_AND_MARKET_COLUMNS)), *FIRM_AND_MARKET_COLUMNS
    )
    summary = statistics.aggregate_to_rows(daily_returns, ["firm_id"], aggregations)
    return summary.withColumn("sharpe", try_divide("mean_return", "std_return"))


def compute_factor_covariances(returns: DataFrame) -> DataFrame:
    """Compute pairwise covariances and correlations among each firm's return and the three factors."""
    matrices = statistics.compute_covariance_matrices(
        get_distinct_valid_days(returns), ["firm_id"], SERIES
    )
    return matrices.withColumnRenamed("observations", "days")


def describe_returns(returns: DataFrame) -> DataFrame:
    """Compute exact descriptive statistics for each firm's return and the three factors on its trading days."""
    summary = statistics.describe(
        materialize(_deduplicate_firm_days(returns, *SERIES)), SERIES, ["firm_id"]
    )
    return summary.withColumnRenamed("column_name", "series_name")


def compute_return_histograms(
    returns: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of each firm's returns and of market returns on that firm's trading days."""
    counts = statistics.compute_histograms(
        materialize(_deduplicate_firm_days(returns, *FIRM_AND_MARKET_COLUMNS)),
        ["firm_id"],
        FIRM_AND_MARKET_COLUMNS,
        bins,
    )
    return counts.withColumnsRenamed(
        {"column_name": "series_name", "value_count": "day_count"}
    )


def summarize_sector_returns(returns: DataFrame, firms: DataFrame) -> DataFrame:
    """Compute firm and day counts and mean and median returns per sector, grouping firms not in `firms` separately."""
    group_cols = ["is_listed", "sector"]
    sector_lookup = materialize_summary(
        returns.select("firm_id")
        .distinct()
        .join(
            firms.select("firm_id", "sector", lit(True).alias("is_listed")),
            "firm_id",
            "left",
        )
        .fillna({"is_listed": False, "sector": UNKNOWN_SECTOR}),
        costly=True,
    )
    with_sector = lookup_join(
        returns.select("firm_id", "trade_date", "ri"), sector_lookup, ["firm_id"]
    )
    daily_returns = materialize(with_sector.distinct().select(*group_cols, "ri"))
    firm_counts = sector_lookup.groupBy(group_cols).agg(count("*").alias("firm_count"))
    return firm_counts.join(
        statistics.summarize_groups(daily_returns, group_cols, "ri"), group_cols
    ).toDF(
        *firm_counts.columns,
        "day_count",
        "return_count",
        "mean_return",
        "median_return"
    )
