"""Ordinary least squares with an intercept, for any number of groups and models at once.

Spark reduces each group to its means and covariances, with map-side aggregation, so a group may be of any
size. Only that small matrix is solved in Python.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    cbrt,
    col,
    exp,
    expr,
    inline,
    lit,
    ln,
    posexplode,
    sqrt,
    try_divide,
)

from quipuflow.functions.aggregates import build_struct
from quipuflow.functions.distributions import f_p_value, t_critical_value, t_p_value
from quipuflow.functions.numbers import fast_round
from quipuflow.functions.vectors import from_matrix, to_matrix
from quipuflow.operators.statistics import compute_moments

# Maps each model name to its feature columns.
Models = Mapping[str, Sequence[str]]

INTERCEPT = "const"
# Features are considered collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-11
# A fit with a smaller fraction of unexplained variance is treated as exact and has no errors to estimate.
EXACT_FIT_TOLERANCE = 1e-10
P_VALUE_PLACES = 9

_FIT_SCHEMA = "estimates array<double>, std_errors array<double>, sse double, sst double, condition_number double"


def _solve_least_squares(
    count: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> pa.StructArray:
    """Solve OLS for each group from its moments (target first), returning null for unsolvable groups."""
    target_variance = covariances[:, 0, 0]
    cov_xy = covariances[:, 1:, 0]
    cov_xx = covariances[:, 1:, 1:]
    x_means = means[:, 1:]
    identity = np.eye(means.shape[1] - 1)
    with np.errstate(all="ignore"):
        x_stds = np.sqrt(np.diagonal(cov_xx, axis1=1, axis2=2))
        correlations = np.nan_to_num(
            cov_xx / x_stds[:, None] / x_stds[:, :, None], posinf=0, neginf=0
        )
        solvable = np.isfinite(covariances).all(axis=(1, 2)) & (target_variance > 0)
        solvable &= np.linalg.eigvalsh(correlations)[:, 0] > COLLINEARITY_TOLERANCE
        cov_xx = np.where(solvable[:, None, None], cov_xx, identity)
        x_means = np.where(solvable[:, None], x_means, 0)

        inverse = np.linalg.inv(cov_xx)
        slopes = np.einsum("gij,gj->gi", inverse, cov_xy)
        residual_var = np.maximum(target_variance - (slopes * cov_xy).sum(axis=1), 0)
        inv_gram_diag = np.c_[
            1 + np.einsum("gi,gij,gj->g", x_means, inverse, x_means),
            np.einsum("gii->gi", inverse),
        ]
        design_means = np.c_[np.ones(len(count)), x_means]
        gram = (
            np.pad(cov_xx, ((0, 0), (1, 0), (1, 0)))
            + design_means[:, None] * design_means[:, :, None]
        )
        fields = {
            "estimates": from_matrix(
                np.c_[means[:, 0] - (slopes * x_means).sum(axis=1), slopes]
            ),
            "std_errors": from_matrix(
                np.sqrt(
                    inv_gram_diag * (residual_var / (count - means.shape[1]))[:, None]
                )
            ),
            "sse": residual_var * count,
            "sst": target_variance * count,
            "condition_number": np.sqrt(np.linalg.cond(gram)),
        }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(~solvable)
    )


def fit_models(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    models: Models,
    min_observations: int = 1,
) -> DataFrame:
    """Fit each model to each group's complete rows, returning `observations` and a struct named after each model.

    The struct holds `estimates` and `std_errors` (intercept first), `sse`, `sst` and the design matrix's
    `condition_number`. It is null if the target is constant or the model's terms are collinear.
    """
    columns = list(
        dict.fromkeys(
            [target, *(feature for features in models.values() for feature in features)]
        )
    )

    def fit(features: Sequence[str]) -> Column:
        indices = [0, *map(columns.index, features)]

        @arrow_udf(_FIT_SCHEMA)
        def least_squares(
            count: pa.Array, means: pa.Array, covariances: pa.Array
        ) -> pa.Array:
            matrices = to_matrix(pc.list_flatten(covariances)).reshape(
                len(count), len(columns), -1
            )
            return _solve_least_squares(
                count.to_numpy(),
                to_matrix(means)[:, indices],
                matrices[:, indices][:, :, indices],
            )

        return least_squares("observations", "means", "covariances")

    moments_df = compute_moments(df, by, columns).where(
        col("observations") >= min_observations
    )
    return moments_df.select(
        *by,
        "observations",
        *(fit(features).alias(name) for name, features in models.items()),
    )


def predict(estimates: Column, features: Sequence[str]) -> Column:
    """Return the fitted model's prediction for each row."""
    return sum(
        (
            estimates[index] * col(feature)
            for index, feature in enumerate(features, start=1)
        ),
        estimates[0],
    )


def has_residual_error(fit: Column) -> Column:
    """Check that a fit exists and has enough residual variance for statistical inference."""
    return fit["sse"] >= fit["sst"] * EXACT_FIT_TOLERANCE


def explode_models(fits_df: DataFrame, by: Sequence[str], models: Models) -> DataFrame:
    """Explode `fit_models` output into rows of `model_name`, `terms` and `fit`, keeping fits with residual error."""
    model_structs = [
        build_struct(model_name=name, terms=[INTERCEPT, *features], fit=col(name))
        for name, features in models.items()
    ]
    return fits_df.select(*by, "observations", inline(array(*model_structs))).where(
        has_residual_error(col("fit"))
    )


def explode_terms(models_df: DataFrame) -> DataFrame:
    """Expand `explode_models` output to one row per `term`, with its `estimate`, `std_error` and `t_stat`."""
    return (
        models_df.select("*", posexplode("terms").alias("index", "term"))
        .selectExpr(
            "*",
            "fit.estimates[index] AS estimate",
            "fit.std_errors[index] AS std_error",
        )
        .withColumn("t_stat", try_divide("estimate", "std_error"))
    )


def coefficient_table(
    models_df: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return each term's estimate, standard error, t statistic, two-sided p-value and confidence interval."""
    dof = expr("observations - size(terms)")
    margin = t_critical_value(lit(1 - confidence), dof) * col("std_error")
    return explode_terms(models_df).select(
        *by,
        "model_name",
        "term",
        "estimate",
        "std_error",
        "t_stat",
        fast_round(t_p_value(col("t_stat"), dof), P_VALUE_PLACES).alias("p_value"),
        (col("estimate") - margin).alias("ci_low"),
        (col("estimate") + margin).alias("ci_high"),
    )


def fit_table(models_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each fit's R-squared, F test, log-likelihood, information criteria and condition number."""
    metrics_df = models_df.selectExpr(
        *by, "model_name", "observations AS n", "size(terms) AS k", "fit.*"
    ).selectExpr(
        "*",
        "greatest(sst - sse, 0) / (k - 1) / (sse / (n - k)) AS f_stat",
        "-n / 2 * (ln(2 * pi() * sse / n) + 1) AS log_likelihood",
    )
    p_value = f_p_value("f_stat", expr("k - 1"), expr("n - k"))
    return metrics_df.withColumn(
        "f_p_value", fast_round(p_value, P_VALUE_PLACES)
    ).selectExpr(
        *by,
        "model_name",
        "n AS observations",
        "1 - sse / sst AS r_squared",
        "1 - sse / (n - k) / (sst / (n - 1)) AS adj_r_squared",
        "f_stat",
        "f_p_value",
        "log_likelihood",
        "2 * k - 2 * log_likelihood AS aic",
        "k * ln(n) - 2 * log_likelihood AS bic",
        "condition_number",
    )


def _skewness_z(n: Column, skewness: Column) -> Column:
    """Transform sample skewness to a standard normal variable (D'Agostino, 1970)."""
    scaled = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    sampling_kurtosis = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (sampling_kurtosis - 1)) - 1
    return asinh(scaled * sqrt((w_squared - 1) / 2)) / sqrt(ln(w_squared) / 2)


def _kurtosis_shape(n: Column) -> Column:
    """Return the degrees of freedom of the distribution that `_kurtosis_z` fits to sample kurtosis."""
    sampling_skewness = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    return 6 + 8 / sampling_skewness * (
        2 / sampling_skewness + sqrt(1 + 4 / sampling_skewness**2)
    )


def _kurtosis_z(n: Column, kurtosis: Column, shape: Column) -> Column:
    """Transform sample kurtosis to a standard normal variable (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    ratio = try_divide(1 - 2 / shape, 1 + scaled * sqrt(2 / (shape - 4)))
    return (1 - 2 / (9 * shape) - cbrt(ratio)) / sqrt(2 / (9 * shape))


def residual_tests(residuals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run autocorrelation and normality tests per group on the `residual` and `previous` columns.

    Each group needs at least eight rows. The residuals must come from a fit with an intercept, so their mean is 0.
    """
    n = col("n")
    skewness = col("skewness")
    kurtosis = col("kurtosis")
    stats_df = residuals_df.groupBy(*by).agg(
        expr("double(count(*)) AS n"),
        expr(
            "sum((residual - previous) * (residual - previous)) / sum(residual * residual) AS durbin_watson"
        ),
        expr(
            "try_divide(avg(residual * residual * residual), pow(avg(residual * residual), 1.5)) AS skewness"
        ),
        expr(
            "try_divide(avg(pow(residual * residual, 2)), pow(avg(residual * residual), 2)) AS kurtosis"
        ),
    )
    test_stats = {
        "jarque_bera": n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": _skewness_z(n, skewness) ** 2
        + _kurtosis_z(n, kurtosis, col("shape")) ** 2,
    }
    # Both statistics are chi-squared with two degrees of freedom.
    p_values = {
        f"{name}_p": fast_round(exp(-col(name) / 2), P_VALUE_PLACES)
        for name in test_stats
    }
    return (
        stats_df.withColumn("shape", _kurtosis_shape(n))
        .withColumns(test_stats)
        .withColumns(p_values)
        .select(
            *by,
            "durbin_watson",
            "skewness",
            "kurtosis",
            "jarque_bera",
            "jarque_bera_p",
            "omnibus",
            "omnibus_p",
        )
    )
