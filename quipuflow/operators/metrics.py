"""Classification metrics, computed overall or per group in a single aggregation."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline

from quipuflow.functions.aggregates import build_struct

SCORES = ("precision_score", "recall_score", "f1_score")


def _cell_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    labels: Sequence,
    by: Sequence[str],
) -> DataFrame:
    """Count the rows with true label i and predicted label j in each group, as `cell_i_j`."""
    return df.groupBy(*by).agg(
        *(
            count_if(
                (col(label_col) == actual) & (col(prediction_col) == predicted)
            ).alias(f"cell_{i}_{j}")
            for (i, actual), (j, predicted) in product(enumerate(labels), repeat=2)
        )
    )


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    labels: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `row_count` of every (true, predicted) label pair per group, including zero counts."""
    cells = [
        build_struct(
            **{label_col: actual, prediction_col: predicted},
            row_count=col(f"cell_{i}_{j}"),
        )
        for (i, actual), (j, predicted) in product(enumerate(labels), repeat=2)
    ]
    return _cell_counts(df, label_col, prediction_col, labels, by).select(
        *by, inline(array(*cells))
    )


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")


def classification_report(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    labels: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per label, plus `macro` and `weighted` average rows, for each group.

    Each row has its `support`, that count broken down by predicted label in `predicted_as`, its precision,
    recall and F1 (0 where undefined), and the group's `accuracy`.
    """
    classes = range(len(labels))
    metrics = {}
    for i in classes:
        support = _sum_sql(f"cell_{i}_{j}" for j in classes)
        predicted = _sum_sql(f"cell_{j}_{i}" for j in classes)
        metrics |= {
            f"support_{i}": expr(support),
            f"guesses_{i}": expr(predicted),
            f"precision_score_{i}": _safe_ratio(f"cell_{i}_{i}", predicted),
            f"recall_score_{i}": _safe_ratio(f"cell_{i}_{i}", support),
            f"f1_score_{i}": _safe_ratio(
                f"2 * cell_{i}_{i}", f"{support} + {predicted}"
            ),
        }
    total_support = _sum_sql(f"support_{i}" for i in classes)

    def build_average_row(name: str, weights: list[str]) -> Column:
        means = {
            score: _safe_ratio(
                _sum_sql(f"{score}_{i} * {weights[i]}" for i in classes),
                _sum_sql(weights),
            )
            for score in SCORES
        }
        predicted_counts = array(*(f"guesses_{i}" for i in classes))
        return build_struct(
            line_name=name,
            support=expr(total_support),
            predicted_as=predicted_counts,
            **means,
        )

    report_rows = [
        build_struct(
            line_name=str(label),
            support=col(f"support_{i}"),
            predicted_as=array(*(f"cell_{i}_{j}" for j in classes)),
            **{score: col(f"{score}_{i}") for score in SCORES},
        )
        for i, label in enumerate(labels)
    ]
    report_rows.append(build_average_row("macro", ["1"] * len(labels)))
    report_rows.append(build_average_row("weighted", [f"support_{i}" for i in classes]))
    accuracy = _safe_ratio(_sum_sql(f"cell_{i}_{i}" for i in classes), total_support)
    return (
        _cell_counts(df, label_col, prediction_col, labels, by)
        .withColumns(metrics)
        .select(*by, inline(array(*report_rows)), accuracy.alias("accuracy"))
    )
