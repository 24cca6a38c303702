"""Extract sliding-window patterns from price histories, train the trend classifier and score patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    size,
    struct,
    unix_date,
)

from quipuflow.functions.numbers import is_finite
from quipuflow.functions.vectors import is_valid_vector
from quipuflow.operators.networks import ConvolutionalNetwork
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.operators.timeline import Timeline, values_before
from quipuflow.operators.training import Classifier, TrainingConfig, train
from quipuflow.staging import ensure_min_partitions

PATTERN_DAYS = 10
# Prices in the training patterns range from 0 to roughly this value.
PRICE_RANGE = 10.0
NETWORK = ConvolutionalNetwork(inputs=PATTERN_DAYS, filters=32, width=3, hidden=10)
# Input prices are clipped at one million.
TRAINING_CONFIG = TrainingConfig(
    max_epochs=10, batch_size=32, learning_rate=0.001, input_bound=1e6
)


def filter_complete_patterns(windows: DataFrame) -> DataFrame:
    """Keep windows of exactly ten finite prices. Labels other than 1 (rising) or 0 (falling) are set to null."""
    complete = ensure_min_partitions(windows).where(
        (size("prices") == PATTERN_DAYS) & is_valid_vector(col("prices"))
    )
    return complete.withColumn(
        "trend_label", expr("if(trend_label IN (0, 1), trend_label, NULL)")
    )


def build_sliding_patterns(returns: DataFrame) -> DataFrame:
    """Build sliding windows of ten finite closing prices per firm.

    `prices` holds the raw values and `scaled_prices` holds them min-max scaled to the training range.
    """
    valid_prices = returns.where(is_finite("close_price")).select(
        "firm_id", "trade_date", "close_price"
    )
    timeline = Timeline.of(valid_prices, "firm_id", unix_date("trade_date"))
    with_lags = timeline.scan(
        earlier=values_before(struct("trade_date", "close_price"), PATTERN_DAYS - 1)
    ).rows
    windows = with_lags.where(size("earlier") == PATTERN_DAYS - 1).selectExpr(
        "firm_id",
        "earlier[0].trade_date AS start_date",
        "trade_date AS end_date",
        "array_append(earlier.close_price, close_price) AS prices",
    )
    scaled_prices = expr(
        f"transform(prices, price -> if(low = high, {PRICE_RANGE / 2}D, {PRICE_RANGE}D * (price - low) / (high - low)))"
    )
    with_min_max = windows.withColumns(
        {"low": array_min("prices"), "high": array_max("prices")}
    )
    return with_min_max.select(*windows.columns, scaled_prices.alias("scaled_prices"))


def _centre_prices(prices_col: str) -> Column:
    """Centre prices on 0. The first layer could learn this offset, but would converge more slowly."""
    return array(
        *(col(prices_col)[day] - PRICE_RANGE / 2 for day in range(PATTERN_DAYS))
    )


def train_trend_network(patterns: DataFrame, seed: int = DEFAULT_SEED) -> Classifier:
    """Train the network on all labelled rows from `filter_complete_patterns`."""
    labelled = patterns.where("trend_label IS NOT NULL")
    examples = labelled.select(
        "window_id",
        _centre_prices("prices").alias("inputs"),
        col("trend_label").alias("label"),
    )
    return train(examples, "window_id", NETWORK, TRAINING_CONFIG, seed)


def score_patterns(
    patterns: DataFrame, model: Classifier, prices_col: str = "prices"
) -> DataFrame:
    """Score each pattern, replacing `prices_col` with `up_probability` and `is_rising`."""
    scored = patterns.withColumn(
        "up_probability", model.probabilities(_centre_prices(prices_col))[1]
    )
    return scored.withColumn("is_rising", col("up_probability") > 0.5).drop(prices_col)


def score_histories(returns: DataFrame, model: Classifier) -> DataFrame:
    """Predict the trend of every ten-day window for each firm."""
    windows = build_sliding_patterns(returns).select(
        "firm_id", "end_date", "scaled_prices"
    )
    return score_patterns(windows, model, "scaled_prices")
