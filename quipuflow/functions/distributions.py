"""Tail probabilities and quantiles of the F and Student's t distributions, which Spark SQL does not provide."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import DoubleType

_MAX_TERMS = 10_000
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _f_tail(
    statistic: np.ndarray, numerator_dof: np.ndarray, denominator_dof: np.ndarray
) -> np.ndarray:
    """Compute the F survival function via the regularised incomplete beta continued fraction (NIST DLMF 8.17.22)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = numerator_dof * statistic / denominator_dof
        x, one_minus_x, a, b = np.broadcast_arrays(
            1 / (1 + odds), 1 / (1 + 1 / odds), denominator_dof / 2, numerator_dof / 2
        )
        # The continued fraction converges quickly on one side of the mean; use symmetry for the other side.
        use_symmetry = x > (a + 1) / (a + b + 2)
        x, one_minus_x, a, b = np.where(
            use_symmetry, (one_minus_x, x, b, a), (x, one_minus_x, a, b)
        )
        fraction, numerators, denominators = (
            np.ones_like(x),
            np.ones_like(x),
            np.zeros_like(x),
        )
        for m in range(_MAX_TERMS):
            odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
            prev_fraction = fraction
            for term in (odd_term, even_term):
                numerators, denominators = 1 + term / numerators, 1 / (
                    1 + term * denominators
                )
                fraction = fraction * numerators * denominators
            if not (np.abs(fraction / prev_fraction - 1) > 1e-14).any():
                break
        probability = np.exp(
            a * np.log(x) + b * np.log(one_minus_x) - _log_beta(a, b)
        ) / (a * fraction)
    return np.where(use_symmetry, 1 - probability, probability)


def _to_float_arrays(*columns: pa.Array) -> list[np.ndarray]:
    return [
        column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in columns
    ]


@arrow_udf(DoubleType())
def f_p_value(
    statistic: pa.Array, numerator_dof: pa.Array, denominator_dof: pa.Array
) -> pa.Array:
    """Return the probability that an F-distributed variable exceeds `statistic`."""
    return pa.array(
        _f_tail(*_to_float_arrays(statistic, numerator_dof, denominator_dof)),
        from_pandas=True,
    )


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_p_value(statistic * statistic, lit(1), dof)


@arrow_udf(DoubleType())
def t_critical_value(p_value: pa.Array, dof: pa.Array) -> pa.Array:
    """Return the positive critical t value for a two-sided p-value."""
    (target_p, unique_dof), inverse_indices = np.unique(
        _to_float_arrays(p_value, dof), axis=1, return_inverse=True
    )
    peak_density = np.exp(-_log_beta(unique_dof / 2, 0.5)) / np.sqrt(unique_dof)
    # The tail probability is convex, so Newton's method converges from 0 without overshooting.
    t = np.zeros_like(unique_dof)
    for _ in range(100):
        density = peak_density * (1 + t * t / unique_dof) ** (-(unique_dof + 1) / 2)
        step = (_f_tail(t * t, 1.0, unique_dof) - target_p) / (2 * density)
        t += step
        if not (step > 1e-8 * t).any():
            break
    return pa.array(t[inverse_indices.ravel()], from_pandas=True)
