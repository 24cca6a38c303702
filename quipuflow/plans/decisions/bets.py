"""Evaluation of bets on price direction (down, flat or up), and score summaries across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from quipuflow.functions.aggregates import population_std
from quipuflow.operators.metrics import classification_report, confusion_matrix
from quipuflow.plans.decisions.trading import compute_settlements

MOVES = (-1, 0, 1)


def filter_valid_bets(decision_log: DataFrame) -> DataFrame:
    """Return bets with valid predicted and actual moves, without deduplicating."""
    is_valid = (
        (col("kind") == "bet")
        & col("choice").isin(*MOVES)
        & col("outcome").isin(*MOVES)
    )
    return decision_log.where(is_valid).select("run_id", "step", "choice", "outcome")


def get_distinct_bets(decision_log: DataFrame) -> DataFrame:
    """Return the deduplicated output of `filter_valid_bets`."""
    return filter_valid_bets(decision_log).distinct()


def compute_bet_confusion_matrix(decision_log: DataFrame) -> DataFrame:
    """Count each run's bets by actual and predicted move."""
    return confusion_matrix(
        get_distinct_bets(decision_log), "outcome", "choice", MOVES, ["run_id"]
    ).withColumnRenamed("row_count", "bets")


def evaluate_bets(decision_log: DataFrame) -> DataFrame:
    """Compute each run's accuracy and per-move precision, recall and F1."""
    return classification_report(
        get_distinct_bets(decision_log), "outcome", "choice", MOVES, ["run_id"]
    ).drop("predicted_as")


def summarize_scores(
    runs: DataFrame, score_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the run count and the mean, population standard deviation, minimum and maximum score."""
    return runs.groupBy(*group_columns).agg(
        count("*").alias("runs"),
        avg(score_column).alias("mean_score"),
        population_std(score_column).alias("std_score"),
        F.min(score_column).alias("min_score"),
        F.max(score_column).alias("max_score"),
    )


def summarize_episode_scores(decision_log: DataFrame) -> DataFrame:
    """Summarize correct bet counts and final trading wealth across runs, weighting each run equally."""
    hit_counts = (
        get_distinct_bets(decision_log)
        .groupBy("run_id")
        .agg(expr("double(count_if(choice = outcome)) AS score"))
    )
    scores = hit_counts.selectExpr("'bet' AS kind", "score").union(
        compute_settlements(decision_log).selectExpr("'trade'", "final_wealth")
    )
    return summarize_scores(scores, "score", ["kind"])
