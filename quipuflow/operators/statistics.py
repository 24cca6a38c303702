"""Descriptive statistics and summary tables for histograms, frequency polygons and box plots."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from quipuflow.functions.aggregates import is_constant, build_struct
from quipuflow.functions.numbers import finite_or_null, is_finite, fast_round
from quipuflow.operators.joins import lookup_join, null_safe_join
from quipuflow.operators.quantiles import MEDIAN, QUARTILES, quantiles, stack_columns
from quipuflow.staging import materialize_summary

# Box-plot fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def compute_outlier_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds using the IQR rule."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def aggregate_to_rows(
    df: DataFrame, group_cols: Sequence[str], agg_structs: Sequence[Column]
) -> DataFrame:
    """Run a single aggregation and return one row per group and struct in `agg_structs`."""
    return (
        df.groupBy(*group_cols)
        .agg(array(*agg_structs).alias("_records"))
        .select(*group_cols, inline("_records"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, type, row count and null or NaN count in a single scan."""

    def build_profile(position: int, field: StructField) -> Column:
        is_missing = df[field.name].isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            is_missing |= isnan(field.name)
        return build_struct(
            column_name=field.name,
            column_no=position,
            data_type=field.dataType.simpleString(),
            row_count=F.count("*"),
            missing_count=count_if(is_missing),
        )

    return aggregate_to_rows(
        df, [], [build_profile(*entry) for entry in enumerate(df.schema, start=1)]
    )


def _select_finite_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *keep_cols,
        *(finite_or_null(col(name).cast("double")).alias(name) for name in columns),
    )


def describe(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of finite values per group and column."""
    values_df = _select_finite_values(df, columns, group_cols)
    agg_structs = [
        build_struct(
            column_name=name,
            value_count=F.count(name),
            mean_value=avg(name),
            std_value=stddev_samp(name),
            min_value=F.min(name),
            max_value=F.max(name),
        )
        for name in columns
    ]
    keys = [*group_cols, "column_name"]
    quartiles_df = quantiles(
        stack_columns(values_df, columns, group_cols), keys, QUARTILES
    ).drop("value_count")
    stats_df = null_safe_join(
        aggregate_to_rows(values_df, group_cols, agg_structs),
        quartiles_df,
        keys,
        "left",
    )
    return stats_df.select(
        *keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each column's finite values in one pass, with rank error up to `relative_error`."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / relative_error)
    sketches = [
        build_struct(
            column_name=name,
            value_count=F.count(name),
            found=percentile_approx(name, fractions, accuracy),
        )
        for name in columns
    ]
    return (
        aggregate_to_rows(_select_finite_values(df, columns), [], sketches)
        .select("*", posexplode(lit(list(percentiles))).alias("slot", "percent_point"))
        .select(
            "column_name",
            "percent_point",
            "value_count",
            get("found", "slot").alias("estimate"),
        )
    )


def summarize_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, skip_missing: bool = True
) -> DataFrame:
    """Compute each group's `row_count`, plus `value_count`, `mean_value` and exact `median_value` of finite values.

    If `skip_missing` is false, any missing value makes the group's mean and median null.
    """
    values_df = df.select(*group_cols, finite_or_null(col(value_col)).alias("value"))
    stats_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
    )
    is_valid = lit(skip_missing) | expr("row_count = value_count")
    return null_safe_join(
        stats_df,
        quantiles(values_df, group_cols, MEDIAN).drop("value_count"),
        group_cols,
        "left",
    ).select(
        *group_cols,
        "row_count",
        "value_count",
        when(is_valid, col("mean")).alias("mean_value"),
        when(is_valid, col("median")).alias("median_value"),
    )


def count_labels(
    df: DataFrame, label_col: str, labels: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `position`, `row_count` and `share` of each of `labels` per group, including zero counts."""

    def build_label_stats(position: int, label: str) -> Column:
        count = count_if(col(label_col) == label)
        share = try_divide(count, F.count("*"))
        return build_struct(
            **{label_col: label}, position=position, row_count=count, share=share
        )

    return aggregate_to_rows(
        df,
        group_cols,
        [build_label_stats(*entry) for entry in enumerate(labels, start=1)],
    )


def compute_box_plot_stats(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group and column with finite values."""
    keys = [*group_cols, "column_name"]
    values_df = stack_columns(df, columns, group_cols).where(is_finite("value"))
    is_inlier = col("value").between(*compute_outlier_bounds(col("q1"), col("q3")))
    return (
        lookup_join(
            values_df, materialize_summary(quantiles(values_df, keys, QUARTILES)), keys
        )
        .groupBy(*keys, "value_count", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def compute_histograms(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Count finite values in equal-width bins from min to max, per group and column.

    Bins are left-closed, and the last includes both edges. Constant values use a range of width 1.
    """
    keys = [*group_cols, "column_name"]
    values_df = stack_columns(df, columns, group_cols).where(is_finite("value"))
    margin = when(is_constant("value"), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(*keys).agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    position = fast_round(
        expr(
            f"coalesce(try_divide({num_bins} * (value - low), high - low), {num_bins} / 2)"
        ),
        9,
    )
    counts_df = (
        lookup_join(values_df, materialize_summary(ranges_df, costly=True), keys)
        .withColumn("bin", least(floor(position), lit(num_bins - 1)))
        .groupBy(*keys, "low", "high")
        .agg(
            array(
                *(expr(f"count_if(bin = {index})") for index in range(num_bins))
            ).alias("counts")
        )
    )
    return counts_df.select(
        "*", posexplode("counts").alias("bin", "value_count")
    ).select(
        *keys,
        expr("bin + 1 AS bin_no"),
        fast_round(expr(f"low + (high - low) * bin / {num_bins}"), 12).alias("bin_low"),
        fast_round(expr(f"low + (high - low) * (bin + 1) / {num_bins}"), 12).alias(
            "bin_high"
        ),
        "value_count",
    )


def compute_frequency_polygon(
    df: DataFrame, column: str, bins_per_unit: int
) -> DataFrame:
    """Count finite values in right-closed bins centred on multiples of the bin width.

    Empty bins are included, plus one extra at each end to close the polygon.
    """
    bin_no = ceil(fast_round(col(column) * bins_per_unit, 9) - 0.5).alias("bin_no")
    counts_df = materialize_summary(df.where(is_finite(column)).groupBy(bin_no).count())
    min_bin, max_bin = counts_df.agg(F.min("bin_no"), F.max("bin_no")).first()
    bins_df = (
        df.sparkSession.range(0)
        if min_bin is None
        else df.sparkSession.range(min_bin - 1, max_bin + 2)
    )
    return lookup_join(bins_df.toDF("bin_no"), counts_df, ["bin_no"], "left").select(
        "bin_no",
        (col("bin_no") / bins_per_unit).alias("bin_centre"),
        coalesce("count", lit(0)).alias("value_count"),
    )


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `observations`, the `means` array and the population `covariances` matrix per group.

    Expects rows without missing values. Covariances involving a constant column are exactly 0.
    """
    indices = range(len(columns))
    agg_exprs = ["count(*) AS observations"]
    for i, name in enumerate(columns):
        agg_exprs += [
            f"avg(`{name}`) AS mean_{i}",
            f"min(`{name}`) = max(`{name}`) AS flat_{i}",
        ]
    for i, j in combinations_with_replacement(indices, 2):
        agg_exprs.append(f"covar_pop(`{columns[i]}`, `{columns[j]}`) AS cov_{i}_{j}")

    def build_covariance_row(i: int) -> Column:
        cells = (
            f"if(flat_{i} OR flat_{j}, 0, cov_{min(i, j)}_{max(i, j)})" for j in indices
        )
        return expr(f"array({', '.join(cells)})")

    return (
        df.groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
        .where("observations > 0")
        .select(
            *group_cols,
            "observations",
            array(*(f"mean_{i}" for i in indices)).alias("means"),
            array(*map(build_covariance_row, indices)).alias("covariances"),
        )
    )


def compute_covariance_matrices(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute pairwise sample covariance and correlation for each group of at least two complete rows."""
    column_pairs = [
        build_struct(i=i, j=j, series_a=a, series_b=b)
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    return (
        compute_moments(df, group_cols, columns)
        .where("observations >= 2")
        .select("*", inline(array(*column_pairs)))
        .selectExpr(
            *group_cols,
            "series_a",
            "series_b",
            "observations",
            "covariances[i][j] * observations / (observations - 1) AS covariance",
            "try_divide(covariances[i][j], sqrt(covariances[i][i] * covariances[j][j])) AS correlation",
        )
    )
