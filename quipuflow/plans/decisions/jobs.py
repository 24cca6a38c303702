"""Job entry points for decision log analytics."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.decisions import bandits, matching, trading
from quipuflow.plans.decisions.bets import summarize_scores
from quipuflow.sources.sinks import write_table, write_tables
from quipuflow.sources.tables import DECISION_LOG


def export_bandit_history(
    spark: SparkSession, log_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Reconstruct the per-pull state of each bandit run and write the `history` table."""
    return write_tables(
        spark, output_dir, history=bandits.history(DECISION_LOG.read(spark, log_path))
    )


def book_trades(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    opening_cash: float = trading.MARKED_TO_MARKET.opening_cash,
    fee: float = trading.MARKED_TO_MARKET.fee,
) -> dict[str, DataFrame]:
    """Write the trading `ledger`, per-run `final_wealth` and `wealth_spread` summary statistics."""
    rules = trading.AccountingRules(opening_cash=opening_cash, fee=fee)
    ledger = write_table(
        trading.build_ledger(DECISION_LOG.read(spark, log_path), rules),
        output_dir,
        "ledger",
    )
    final_wealth = trading.final_wealth(ledger)
    reports = write_tables(
        spark,
        output_dir,
        final_wealth=final_wealth,
        wealth_spread=summarize_scores(final_wealth, "final_wealth"),
    )
    return {"ledger": ledger, **reports}


def backtest_bets(
    spark: SparkSession, log_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Compare recorded bets with random and probability matching strategies; write `runs` and `mean_hits`."""
    runs = write_table(
        matching.backtest_probability_matching(DECISION_LOG.read(spark, log_path)),
        output_dir,
        "runs",
    )
    return {
        "runs": runs,
        "mean_hits": write_table(
            matching.compute_mean_hits(runs), output_dir, "mean_hits"
        ),
    }
