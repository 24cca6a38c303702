"""Trading ledgers built from recorded prices and signals, with a position limit of one share."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, max_by, when

from quipuflow.functions.aggregates import build_struct
from quipuflow.functions.numbers import is_finite, fast_round
from quipuflow.operators.statistics import aggregate_to_rows
from quipuflow.operators.timeline import (
    Timeline,
    last_non_null_before,
    next_value,
    sum_before,
)
from quipuflow.plans.decisions.runs import build_step_timeline, get_initial_state_field

SIGNALS = SELL, HOLD, BUY = 0, 1, 2
MONEY_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class AccountingRules:
    """Rules for converting signals to ledger entries. Orders that cannot be executed are ignored."""

    opening_cash: float = 100.0
    opening_shares: int = 0
    fee: float = 0.05
    sells_at_next_price: bool = False

    def bookings(self, timeline: Timeline) -> dict[str, Column]:
        """Return the position before (`held`) and after each `with_signals` tick, plus its trade and `cash_flow`."""
        prior_shares = coalesce(
            "last_wanted",
            get_initial_state_field(timeline, "held", self.opening_shares),
        )
        shares = coalesce("wanted", prior_shares)
        sell_price = col("next_price" if self.sells_at_next_price else "price")
        cash_flow = when(shares > prior_shares, -(col("price") + self.fee)).when(
            shares < prior_shares, sell_price - self.fee
        )
        return {
            "held": prior_shares,
            "shares": shares,
            "traded": shares - prior_shares,
            "cash_flow": cash_flow.otherwise(0.0),
        }


MARKED_TO_MARKET = AccountingRules()
CASH_ONLY = AccountingRules(opening_shares=1, fee=0.0, sells_at_next_price=True)


def filter_valid_ticks(decision_log: DataFrame) -> DataFrame:
    """Return trading steps with a finite price, without deduplicating."""
    return decision_log.where((col("kind") == "trade") & is_finite("price")).select(
        "run_id", "step", "choice", "price"
    )


def round_money(amount: Column) -> Column:
    """Round a monetary amount to the reporting precision."""
    return fast_round(amount, MONEY_DECIMAL_PLACES)


def with_signals(timeline: Timeline) -> Timeline:
    """Add `next_price`, the signal's target position (`wanted`) and the previous target (`last_wanted`).

    With a one-share limit, the position equals the latest target, so ticks need not be processed sequentially.
    """
    target_position = when(col("choice") == BUY, 1).when(col("choice") == SELL, 0)
    scanned = timeline.scan(
        last_wanted=last_non_null_before(target_position),
        next_price=next_value(col("price")),
    )
    return scanned.with_columns(wanted=target_position)


def with_cash(timeline: Timeline, rules: AccountingRules) -> Timeline:
    """Add the booking columns and running `earlier_cash` and `earlier_trades` totals, excluding the current tick."""
    return (
        with_signals(timeline)
        .with_columns(**rules.bookings(timeline))
        .scan(
            earlier_cash=sum_before(col("cash_flow")),
            earlier_trades=sum_before(F.abs("traded")),
        )
        .with_columns(
            earlier_cash=get_initial_state_field(
                timeline, "earlier_cash", rules.opening_cash
            )
            + col("earlier_cash"),
            earlier_trades=get_initial_state_field(timeline, "earlier_trades", 0)
            + col("earlier_trades"),
        )
    )


def _build_ledger_entries(decision_log: DataFrame, rules: AccountingRules) -> Timeline:
    cash = expr("earlier_cash + cash_flow")
    return (
        with_cash(build_step_timeline(filter_valid_ticks(decision_log)), rules)
        .where("next_price IS NOT NULL")
        .with_columns(
            cash=round_money(cash),
            wealth=round_money(cash + expr("shares * next_price")),
            step_reward=round_money(
                expr("cash_flow + shares * next_price - held * price")
            ),
        )
    )


def build_ledger(
    decision_log: DataFrame, rules: AccountingRules = MARKED_TO_MARKET
) -> DataFrame:
    """Return the trade, position, cash, wealth at the next price and P&L for each tick except a run's last."""
    return _build_ledger_entries(decision_log, rules).rows.select(
        "run_id",
        "step",
        "choice",
        "price",
        "next_price",
        "traded",
        "shares",
        "cash",
        "wealth",
        "step_reward",
    )


def final_wealth(ledger: DataFrame) -> DataFrame:
    """Return the wealth from each run's last ledger row."""
    return ledger.groupBy("run_id").agg(max_by("wealth", "step").alias("final_wealth"))


def _build_outcome_indicators(signal: int) -> dict[str, Column]:
    """Build success and failure indicators for a signal. Zero reward counts as a failure."""
    is_chosen = col("choice") == signal
    is_profitable = col("step_reward") > 0
    return {
        "post_alpha": is_chosen & is_profitable,
        "post_beta": is_chosen & ~is_profitable,
    }


def _with_posterior_mean(posteriors: DataFrame) -> DataFrame:
    return posteriors.withColumn(
        "post_mean", expr("post_alpha / (post_alpha + post_beta)")
    )


def compute_signal_posteriors(ledger: DataFrame) -> DataFrame:
    """Compute the Beta posterior for the probability of a profit per run and signal, using a uniform prior."""
    posteriors = [
        build_struct(
            choice=signal,
            **{
                name: 1 + count_if(indicator)
                for name, indicator in _build_outcome_indicators(signal).items()
            },
        )
        for signal in SIGNALS
    ]
    return _with_posterior_mean(aggregate_to_rows(ledger, ["run_id"], posteriors))


def compute_posterior_history(
    decision_log: DataFrame, rules: AccountingRules = MARKED_TO_MARKET
) -> DataFrame:
    """Return the chosen signal's updated posterior after each ledger row with a valid signal."""
    running_counts = {}
    updates = {"post_alpha": [], "post_beta": []}
    for signal in SIGNALS:
        for name, indicator in _build_outcome_indicators(signal).items():
            running_counts[f"{name}_{signal}"] = sum_before(indicator.cast("int"))
            updates[name].append(
                when(
                    col("choice") == signal,
                    1 + col(f"{name}_{signal}") + indicator.cast("int"),
                )
            )
    ledger_with_counts = (
        _build_ledger_entries(decision_log, rules)
        .scan(**running_counts)
        .rows.where(col("choice").isin(*SIGNALS))
    )
    parameters = (
        coalesce(*by_signal).alias(name) for name, by_signal in updates.items()
    )
    return _with_posterior_mean(
        ledger_with_counts.select("run_id", "step", "choice", *parameters)
    )


def compute_settlements(
    decision_log: DataFrame,
    market_rules: AccountingRules = MARKED_TO_MARKET,
    cash_rules: AccountingRules = CASH_ONLY,
) -> DataFrame:
    """Compute each run's final wealth under `market_rules` and final cash under `cash_rules`."""
    timeline = with_signals(build_step_timeline(filter_valid_ticks(decision_log)))
    market_bookings = market_rules.bookings(timeline)
    cash_bookings = cash_rules.bookings(timeline)
    totals = (
        timeline.rows.where("next_price IS NOT NULL")
        .groupBy("run_id")
        .agg(
            count("*").alias("ledger_rows"),
            count_if(market_bookings["traded"] != 0).alias("trades"),
            (
                F.sum(market_bookings["cash_flow"])
                + max_by(market_bookings["shares"] * col("next_price"), "step")
            ).alias("gain"),
            F.sum(cash_bookings["cash_flow"]).alias("simple_gain"),
            max_by(cash_bookings["shares"], "step").alias("simple_shares"),
        )
    )
    return totals.select(
        "run_id",
        "ledger_rows",
        "trades",
        (market_rules.fee * col("trades")).alias("fees"),
        round_money(market_rules.opening_cash + col("gain")).alias("final_wealth"),
        round_money(cash_rules.opening_cash + col("simple_gain")).alias("simple_cash"),
        "simple_shares",
    )
