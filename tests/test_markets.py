import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from quipuflow.operators.regression import residual_tests
from quipuflow.plans.markets import factor_models
from quipuflow.sources.tables import ASSET_RETURNS
from tests.support import approx, create_dataframe, collect_tuples

FITTED_FIRM_MODELS = [(1, "1F"), (1, "3F"), (2, "1F"), (2, "3F"), (4, "1F"), (6, "1F")]


@pytest.fixture(scope="module")
def histories() -> dict[int, np.ndarray]:
    """Generate daily returns and factors, keyed by firm ID.

    Firms 1-7 cover, in order: a long history, the minimum length, too few observations,
    collinear factors, constant returns, a perfect fit and a constant market factor.
    """
    rng = np.random.default_rng(12)
    series = {
        firm: rng.normal(0.01, 0.05, (count, 4))
        for firm, count in enumerate([300, 8, 7, 40, 40, 40, 40], 1)
    }
    series[1][:, 0] += series[1][:, 1:] @ [0.8, 0.3, -0.2]
    series[4][:, 3] = 2 * series[4][:, 2] + 0.1
    series[5][:, 0] = 0.1
    series[6][:, 0] = series[6][:, 1:].sum(axis=1)
    series[7][:, 1] = 0.3
    return series


@pytest.fixture
def returns(spark, histories):
    rows = [
        (firm, date(2020, 1, 1) + timedelta(3 * day), None, *values)
        for firm, history in histories.items()
        for day, values in enumerate([*history.tolist(), [0.1, math.inf, 0.1, 0.1]])
    ]
    return create_dataframe(spark, ASSET_RETURNS.schema, rows + rows[::5])


def fit_least_squares(
    history: np.ndarray, model: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    design = np.c_[np.ones(len(history)), history[:, 1 : 1 + int(model[0])]]
    estimates = np.linalg.lstsq(design, history[:, 0])[0]
    return design, estimates, history[:, 0] - design @ estimates


def test_coefficients_match_numpy_and_mllib(returns, histories):
    coefficients = {
        row[:3]: row[3:]
        for row in collect_tuples(factor_models.estimate_coefficients(returns))
    }
    assert sorted({key[:2] for key in coefficients}) == FITTED_FIRM_MODELS
    for firm, model in FITTED_FIRM_MODELS:
        design, estimates, residuals = fit_least_squares(histories[firm], model)
        variance = residuals @ residuals / (len(design) - len(estimates))
        std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)
        for term, estimate, std_error in zip(
            ["const", "mkt", "smb", "hml"], estimates.tolist(), std_errors.tolist()
        ):
            assert coefficients[firm, model, term][:3] == approx(
                (estimate, std_error, estimate / std_error)
            )

    min_history_df = factor_models.get_distinct_valid_days(returns).where("firm_id = 2")
    features_df = VectorAssembler(
        inputCols=["mkt", "smb", "hml"], outputCol="features"
    ).transform(min_history_df)
    p_values = (
        LinearRegression(labelCol="ri", solver="normal")
        .fit(features_df)
        .summary.pValues
    )
    assert [
        coefficients[2, "3F", term][3] for term in ("mkt", "smb", "hml", "const")
    ] == approx(p_values)
    estimate, std_error, _, _, *interval = coefficients[2, "3F", "mkt"]
    assert interval == approx(
        [estimate - 2.776445105198 * std_error, estimate + 2.776445105198 * std_error]
    )


def test_fit_diagnostics_match_numpy(returns, histories):
    slopes = factor_models.estimate_coefficients(returns).where(
        "model_name = '1F' AND term = 'mkt'"
    )
    slope_p_values = dict(slopes.select("firm_id", "p_value").collect())
    rows = collect_tuples(
        factor_models.compute_fit_diagnostics(returns), "firm_id", "model_name"
    )
    assert [row[:2] for row in rows] == FITTED_FIRM_MODELS
    for (
        firm,
        model,
        num_days,
        r_squared,
        adj_r_squared,
        f_stat,
        f_p_value,
        log_likelihood,
        aic,
        bic,
        condition_number,
    ) in rows:
        design, _, residuals = fit_least_squares(histories[firm], model)
        (n, k), variance = design.shape, residuals.var()
        expected_r2 = 1 - variance / histories[firm][:, 0].var()
        densities = np.exp(-(residuals**2) / (2 * variance)) / np.sqrt(
            2 * np.pi * variance
        )
        assert np.allclose(
            [num_days, r_squared, adj_r_squared],
            [n, expected_r2, 1 - (1 - expected_r2) * (n - 1) / (n - k)],
        )
        assert np.isclose(f_stat, expected_r2 / (1 - expected_r2) * (n - k) / (k - 1))
        assert np.isclose(condition_number, np.linalg.cond(design))
        assert np.allclose(
            [log_likelihood, k - aic / 2, k * np.log(n) / 2 - bic / 2],
            np.log(densities).sum(),
        )
        assert model != "1F" or f_p_value == approx(slope_p_values[firm])


def test_residual_diagnostics_match_numpy(returns, histories, scale):
    rows = collect_tuples(
        factor_models.compute_residual_diagnostics(returns), "firm_id", "model_name"
    )
    assert [row[:2] for row in rows] == FITTED_FIRM_MODELS
    for firm, model, *actual in rows:
        residuals = fit_least_squares(histories[firm], model)[2]
        skewness, kurtosis = (
            np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
        )
        jarque_bera = len(residuals) * (skewness**2 / 6 + (kurtosis - 3) ** 2 / 24)
        durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals**2).sum()
        assert np.allclose(
            actual[:5],
            [durbin_watson, skewness, kurtosis, jarque_bera, np.exp(-jarque_bera / 2)],
        )


def test_omnibus_statistic_on_published_sample(spark):
    """Check the omnibus normality test on the weights of eleven men from Shapiro and Wilk (1965)."""
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    residuals = create_dataframe(
        spark,
        "residual double, previous double",
        [(value, None) for value in weights - weights.mean()],
    )
    actual = residual_tests(residuals, []).first()
    assert (actual.omnibus, actual.omnibus_p) == approx(
        (13.034263121, 0.001477902), 1e-8
    )


def test_predictions_use_coefficients_fitted_on_training_split_only(
    returns, histories, scale
):
    split_df = factor_models.split_chronologically(returns)
    rows = collect_tuples(
        factor_models.predict_returns(
            split_df, factor_models.estimate_training_coefficients(split_df)
        ),
        "firm_id",
        "day_no",
    )
    assert sorted({row[0] for row in rows}) == [1, 2, 6]
    assert [row[3] for row in rows[:308]] == [False] * 240 + [True] * 60 + [
        False
    ] * 6 + [True] * 2
    design = fit_least_squares(histories[1], "3F")[0]
    estimates = fit_least_squares(histories[1][:240], "3F")[1]
    assert np.allclose([row[-1] for row in rows[:300]], design @ estimates)
