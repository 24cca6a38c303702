"""A neural network that predicts a customer's commercial segment from purchases, type and zone."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    try_divide,
)

from quipuflow.operators.metrics import SCORES, classification_report
from quipuflow.operators.networks import Perceptron
from quipuflow.operators.preparation import (
    Categories,
    ScalerStats,
    fill_nulls,
    fit_scales,
)
from quipuflow.operators.quantiles import column_quantiles
from quipuflow.operators.splits import DEFAULT_SEED, with_holdout_flag
from quipuflow.operators.training import Classifier, TrainingConfig, train
from quipuflow.plans.customers.commercial import SEGMENTS
from quipuflow.staging import run_concurrently

# Maps each model feature to its source column.
NUMERIC_INPUTS = {
    "z_count": "purchase_count",
    "z_amount": "spending",
    "z_recency": "recency_days",
    "z_ticket": "average_ticket",
}
CATEGORY_INPUTS = {"type_flags": "customer_type", "zone_flags": "zone_name"}
# Feature names as shown to spreadsheet users.
INPUT_VARIABLES = [
    "purchase_count",
    "total_amount",
    "recency_days",
    "average_ticket",
    "customer_type",
    "zone_name",
]
PROBABILITIES = [f"prob_{segment.lower()}" for segment in SEGMENTS]
_QUANTILES = {"low": Fraction(1, 10), "median": Fraction(1, 2), "high": Fraction(9, 10)}

HOLDOUT_FRACTION = Fraction(1, 4)
HIDDEN_UNITS = 8
# Rescaled z-scores are clipped to a magnitude of one million.
TRAINING_CONFIG = TrainingConfig(
    max_epochs=2000,
    batch_size=200,
    learning_rate=0.01,
    steps_per_job=500,
    least_gain=0.005,
    input_bound=1e6,
)


def split_customers(segmented_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag a quarter of the rows as `is_test`, stratified by segment."""
    return with_holdout_flag(segmented_df, "row_id", HOLDOUT_FRACTION, "segment", seed)


@dataclass(frozen=True)
class Encoding:
    """Feature encoding parameters for each source column, fitted on the training set."""

    # The 10th, 50th and 90th percentiles.
    landmarks: dict[str, list[float | None]]
    scales: dict[str, ScalerStats]
    categories: list[Categories]

    @classmethod
    def learn(cls, train_df: DataFrame) -> "Encoding":
        """Fit imputation values, scalers and category encoders on `train_df` only."""
        numeric_cols = list(NUMERIC_INPUTS.values())
        quantiles, *encoders = run_concurrently(
            train_df.sparkSession,
            lambda: column_quantiles(train_df, numeric_cols, _QUANTILES),
            *(
                partial(Categories.learn, train_df, name)
                for name in CATEGORY_INPUTS.values()
            ),
        )
        imputed_df = fill_nulls(
            train_df, {name: median for name, (_, median, _) in quantiles.items()}
        )
        return cls(quantiles, fit_scales(imputed_df, numeric_cols), encoders)

    @property
    def network(self) -> Perceptron:
        """A network with one input per numeric feature and per value of each categorical feature."""
        num_indicators = sum(encoder.count for encoder in self.categories)
        return Perceptron(
            len(NUMERIC_INPUTS), HIDDEN_UNITS, len(SEGMENTS), num_indicators
        )

    def apply(self, customers_df: DataFrame) -> DataFrame:
        """Add z-scores for the median-imputed numeric features and indices for the categorical features."""
        z_scores = {}
        for encoder in self.categories:
            customers_df = encoder.with_position(customers_df)
        for z_col, name in NUMERIC_INPUTS.items():
            _, median, _ = self.landmarks[name]
            z_scores[z_col] = self.scales[name].standardize(coalesce(name, lit(median)))
        return customers_df.withColumns(z_scores)

    def flags(self) -> dict[str, Column]:
        """One-hot encode the category indices added by `apply`."""
        return {
            name: encoder.one_hot()
            for name, encoder in zip(CATEGORY_INPUTS, self.categories)
        }

    def vector(self) -> Column:
        """Assemble the columns from `apply` into a feature array, rescaling each z-score to a p10-p90 range of 2.5.

        A single outlier inflates the standard deviation and compresses all other z-scores. The first layer
        could learn to compensate, but only after many training steps.
        """
        rescaled = []
        for z_col, name in NUMERIC_INPUTS.items():
            low, median, high = (
                self.scales[name].standardize(lit(value))
                for value in self.landmarks[name]
            )
            rescaled.append(
                (col(z_col) - median)
                * coalesce(try_divide(lit(2.5), high - low), lit(1))
            )
        offsets = accumulate((encoder.count for encoder in self.categories), initial=0)
        indices = (
            coalesce(offset + encoder.position, lit(-1))
            for offset, encoder in zip(offsets, self.categories)
        )
        return array(*rescaled, *indices)


def encode_customers(split_df: DataFrame) -> tuple[DataFrame, Encoding]:
    """Fit the encoding on the training rows only, and return all encoded rows along with the encoding."""
    encoding = Encoding.learn(split_df.where("NOT is_test"))
    return encoding.apply(split_df).withColumns(encoding.flags()), encoding


def classify_customers(
    segmented_df: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, Classifier]:
    """Train on three quarters of the rows, then add `predicted_segment` and class probabilities to all rows."""
    encoded_df, encoding = encode_customers(split_customers(segmented_df, seed))
    features = encoding.vector()
    label = array_position(lit(SEGMENTS), col("segment")) - 1
    train_df = encoded_df.where("NOT is_test").select(
        "row_id", features.alias("inputs"), label.alias("label")
    )
    model = train(train_df, "row_id", encoding.network, TRAINING_CONFIG, seed)

    probabilities = col("chances")
    argmax_position = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    predictions_df = encoded_df.withColumn(
        "chances", model.probabilities(features)
    ).select(
        *segmented_df.columns,
        "is_test",
        element_at(lit(SEGMENTS), argmax_position).alias("predicted_segment"),
        *(probabilities[index].alias(name) for index, name in enumerate(PROBABILITIES)),
    )
    return predictions_df, model


def evaluate_holdout(predictions_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy on the test set."""
    report_df = classification_report(
        predictions_df.where("is_test"), "segment", "predicted_segment", SEGMENTS
    )
    counts = (
        col("predicted_as")[i].alias(f"as_{segment.lower()}")
        for i, segment in enumerate(SEGMENTS)
    )
    return report_df.select("line_name", "support", *counts, *SCORES, "accuracy")


def summarize_run(predictions_df: DataFrame) -> DataFrame:
    """Summarize a run's row counts, features, labels and test metrics in one row, or no rows for empty input."""

    def count_by_segment(condition: Column, column: str) -> Column:
        return array(
            *(count_if(condition & (col(column) == segment)) for segment in SEGMENTS)
        )

    is_test = col("is_test")
    confusion = (
        count_by_segment(is_test & (col("segment") == name), "predicted_segment")
        for name in SEGMENTS
    )
    summary_df = predictions_df.agg(
        count("*").alias("rows_used"),
        count_if(is_test).alias("test_rows"),
        lit(INPUT_VARIABLES).alias("input_variables"),
        lit(SEGMENTS).alias("label_names"),
        count_by_segment(lit(True), "segment").alias("segment_counts"),
        array(*confusion).alias("confusion"),
        expr(
            "avg(int(segment = predicted_segment)) FILTER (WHERE is_test) AS accuracy"
        ),
    )
    return summary_df.where("rows_used > 0")


def summary_text(report_df: DataFrame, rows_used: int) -> str:
    """Format a run's input details and the five rows from `evaluate_holdout` as a plain-text report."""
    metrics = {row.line_name: row for row in report_df.collect()}

    def format_row(*cells) -> str:
        return "".join(
            f"{cell:>12.4f}" if isinstance(cell, float) else f"{cell:>12}"
            for cell in cells
        )

    return "\n".join(
        [
            f"Rows used: {rows_used}",
            f"Input variables: {', '.join(INPUT_VARIABLES)}",
            f"Labels: {', '.join(SEGMENTS)}",
            f"Test accuracy: {metrics['macro'].accuracy:.4f}",
            "",
            "Confusion matrix (rows are true, columns predicted)",
            format_row("", *SEGMENTS),
            *(
                format_row(
                    name, *(metrics[name][f"as_{pred.lower()}"] for pred in SEGMENTS)
                )
                for name in SEGMENTS
            ),
            "",
            format_row("", "precision", "recall", "F-score", "support"),
            *(
                format_row(
                    name,
                    *(metrics[name][score] for score in SCORES),
                    metrics[name].support,
                )
                for name in [*SEGMENTS, "macro", "weighted"]
            ),
        ]
    )
