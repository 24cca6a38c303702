"""One-factor (market) and three-factor (market, size, value) regression models of firm returns."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    least,
    lit,
    min_by,
    unix_date,
    when,
)

from quipuflow.functions.aggregates import build_struct
from quipuflow.functions.numbers import all_finite
from quipuflow.operators import regression
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.timeline import (
    Timeline,
    last_non_null_before,
    series_total,
    sum_before,
)
from quipuflow.staging import materialize, materialize_summary

# Ordered by increasing complexity. Model selection breaks ties in favour of the simpler model.
MODELS = {"1F": ("mkt",), "3F": ("mkt", "smb", "hml")}
RETURN = "ri"
SERIES = (RETURN, *MODELS["3F"])
MIN_DAYS = 8
TRAINING_FRACTION = Fraction(4, 5)

_FIRM_KEY = ["firm_id"]


def _filter_valid_days(returns: DataFrame) -> DataFrame:
    return returns.where(all_finite(SERIES)).select("firm_id", "trade_date", *SERIES)


def get_distinct_valid_days(returns: DataFrame) -> DataFrame:
    """Return the distinct firm-day rows whose return and factors are all finite."""
    return _filter_valid_days(returns).distinct()


def _build_firm_timelines(returns: DataFrame) -> Timeline:
    return Timeline.of(_filter_valid_days(returns), "firm_id", unix_date("trade_date"))


def _fit_models(returns: DataFrame, group_cols: list[str]) -> DataFrame:
    fits = regression.fit_models(
        get_distinct_valid_days(returns), group_cols, RETURN, MODELS, MIN_DAYS
    )
    return regression.explode_models(fits, group_cols, MODELS)


def estimate_coefficients(returns: DataFrame) -> DataFrame:
    """Estimate each firm's alpha and factor loadings under both models, with uncertainty measures."""
    return regression.coefficient_table(_fit_models(returns, _FIRM_KEY), _FIRM_KEY)


def compute_fit_diagnostics(returns: DataFrame) -> DataFrame:
    """Compute goodness-of-fit statistics for each firm and model."""
    return regression.fit_table(
        _fit_models(returns, _FIRM_KEY), _FIRM_KEY
    ).withColumnRenamed("observations", "days")


def estimate_pooled_coefficients(returns: DataFrame) -> DataFrame:
    """Estimate both models' coefficients on the pooled daily observations of all firms."""
    return regression.explode_terms(_fit_models(returns, [])).selectExpr(
        "model_name",
        "term",
        "estimate",
        "std_error",
        "t_stat",
        "observations",
        "1 - fit.sse / fit.sst AS r_squared",
    )


def compute_residual_diagnostics(returns: DataFrame) -> DataFrame:
    """Test the residuals of each firm's fitted models for autocorrelation and normality."""
    timelines = _build_firm_timelines(returns)
    fits = regression.fit_models(timelines.rows, _FIRM_KEY, RETURN, MODELS, MIN_DAYS)
    estimates = (
        when(regression.has_residual_error(col(name)), col(name)["estimates"]).alias(
            name
        )
        for name in MODELS
    )
    residuals = {
        name: col(RETURN) - regression.predict(col(name), factors)
        for name, factors in MODELS.items()
    }
    with_lags = (
        timelines.join(fits.select("firm_id", *estimates))
        .with_columns(**residuals)
        .scan(
            **{f"previous_{name}": last_non_null_before(col(name)) for name in MODELS}
        )
    )
    model_structs = (
        build_struct(
            model_name=name, residual=col(name), previous=col(f"previous_{name}")
        )
        for name in MODELS
    )
    unpivoted = with_lags.rows.select("firm_id", inline(array(*model_structs))).where(
        "residual IS NOT NULL"
    )
    return regression.residual_tests(unpivoted, ["firm_id", "model_name"])


def split_chronologically(returns: DataFrame) -> DataFrame:
    """Add `day_no` to valid days and flag each firm's last 20% as `is_test`, dropping firms below `MIN_DAYS`."""
    with_counts = (
        _build_firm_timelines(returns)
        .scan(earlier=sum_before(lit(1)), days=series_total(lit(1)))
        .rows
    )
    is_test = f"earlier >= days * {TRAINING_FRACTION.numerator} div {TRAINING_FRACTION.denominator}"
    return materialize(
        with_counts.where(col("days") >= MIN_DAYS).selectExpr(
            "firm_id",
            "trade_date",
            "earlier + 1 AS day_no",
            f"{is_test} AS is_test",
            *SERIES,
        )
    )


def estimate_training_coefficients(split_returns: DataFrame) -> DataFrame:
    """Return each model's coefficient array per firm, for firms whose training data identifies both models."""
    fits = regression.fit_models(
        split_returns.where("NOT is_test"), _FIRM_KEY, RETURN, MODELS
    )
    estimates = fits.select(
        "firm_id", *(col(name)["estimates"].alias(name) for name in MODELS)
    )
    return materialize_summary(estimates.dropna(), costly=True)


def explode_estimates(estimates: DataFrame) -> DataFrame:
    """Explode the output of `estimate_training_coefficients` into one row per firm, model and term."""
    terms = (
        build_struct(model_name=name, term=term, estimate=col(name)[index])
        for name, factors in MODELS.items()
        for index, term in enumerate([regression.INTERCEPT, *factors])
    )
    return estimates.select("firm_id", inline(array(*terms)))


def predict_returns(split_returns: DataFrame, estimates: DataFrame) -> DataFrame:
    """Predict returns under both models for every training and test day, using same-day factor values."""
    prediction_cols = (
        regression.predict(col(name), factors).alias(f"predicted_{name.lower()}")
        for name, factors in MODELS.items()
    )
    return lookup_join(split_returns, estimates, _FIRM_KEY).select(
        "firm_id", "trade_date", "day_no", "is_test", RETURN, *prediction_cols
    )


def select_models(predictions: DataFrame) -> DataFrame:
    """Return each firm's test errors, the model with the lower MSE, and its prediction for the first test day."""

    def when_test(value: Column) -> Column:
        return when(col("is_test"), value)

    error_metrics, candidates = [], []
    for name, factors in MODELS.items():
        prediction = col(f"predicted_{name.lower()}")
        test_error = when_test(col(RETURN) - prediction)
        mse = avg(test_error * test_error)
        first_prediction = min_by(prediction, when_test(col("day_no")))
        error_metrics += [
            mse.alias(f"mse_{name.lower()}"),
            avg(F.abs(test_error)).alias(f"mae_{name.lower()}"),
        ]
        candidates.append(
            build_struct(mse=mse, size=len(factors), name=name, first=first_prediction)
        )
    best_model = least(*candidates)
    return predictions.groupBy("firm_id").agg(
        count_if(~col("is_test")).alias("train_days"),
        count_if("is_test").alias("test_days"),
        *error_metrics,
        best_model["name"].alias("best_model"),
        F.min(when_test(col("trade_date"))).alias("forecast_date"),
        (100 * best_model["first"]).alias("forecast_pct"),
    )
