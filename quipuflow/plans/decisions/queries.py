"""Decision log queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.decisions import bandits, bets, jobs, trading
from quipuflow.sources.tables import DECISION_LOG
from quipuflow.staging import new_staging_path


def bandit_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the per-pull history of each bandit run."""
    output_dir = new_staging_path(spark, "bandit-history")
    return jobs.export_bandit_history(
        spark, DECISION_LOG.location(data_dir), output_dir
    )["history"]


def best_arm_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final per-arm statistics for each bandit run, with the best arm flagged."""
    return bandits.summarize_arms(DECISION_LOG.load(spark, data_dir))


def arm_streak_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bandit run's early stopping points from the last arm's trailing and leading streaks."""
    return bandits.find_stopping_points(DECISION_LOG.load(spark, data_dir))


def bandit_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean reward and arm selection rates per round across bandit runs."""
    return bandits.compute_learning_curve(DECISION_LOG.load(spark, data_dir))


def trading_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger for all trading runs."""
    return jobs.book_trades(
        spark, DECISION_LOG.location(data_dir), new_staging_path(spark, "ledger")
    )["ledger"]


def action_beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Beta posterior of each signal's success rate per trading run."""
    return trading.compute_signal_posteriors(
        trading.build_ledger(DECISION_LOG.load(spark, data_dir))
    )


def signal_posterior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chosen signal's posterior after each step of each trading run."""
    return trading.compute_posterior_history(DECISION_LOG.load(spark, data_dir))


def trading_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading run's results under mark-to-market and cash-only accounting."""
    return trading.compute_settlements(DECISION_LOG.load(spark, data_dir))


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize correct bet counts and final trading wealth across runs."""
    return bets.summarize_episode_scores(DECISION_LOG.load(spark, data_dir))


def bet_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of actual and predicted moves for each betting run."""
    return bets.compute_bet_confusion_matrix(DECISION_LOG.load(spark, data_dir))


def bet_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics for each betting run."""
    return bets.evaluate_bets(DECISION_LOG.load(spark, data_dir))


def bet_matching_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected hits under probability matching with random and recorded bets for each run."""
    return jobs.backtest_bets(
        spark, DECISION_LOG.location(data_dir), new_staging_path(spark, "bet-backtest")
    )["runs"]
