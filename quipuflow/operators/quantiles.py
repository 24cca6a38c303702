"""Exact, linearly interpolated quantiles of columns and groups of any size."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit, when

from quipuflow.operators.order_statistics import collect_ranks, select_ranks

MEDIAN = {"median": Fraction(1, 2)}
TERTILES = {"low_edge": Fraction(1, 3), "high_edge": Fraction(2, 3)}
QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}


def quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return `value_count` and the exact, linearly interpolated quantiles of each group with any `value`."""
    ranks, quantile_cols = [], []
    for index, (name, probability) in enumerate(probabilities.items()):
        # Use integer arithmetic so that a quantile falling exactly on a value has no rounding error.
        position = f"(value_count - 1) * {probability.numerator}"
        denom = probability.denominator
        ranks += [f"{position} div {denom}", f"({position} + {denom - 1}) div {denom}"]
        lower, upper = (f"found[{2 * index + offset}]" for offset in (0, 1))
        quantile_cols.append(
            expr(
                f"{lower} + ({upper} - {lower}) * ({position} % {denom} / {denom})"
            ).alias(name)
        )
    rank_values_df = select_ranks(values, by, array(*map(expr, ranks)))
    return rank_values_df.select(*by, "value_count", *quantile_cols)


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `column_name` and `value`."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, Fraction]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of all columns in shared passes. Quantiles are None for a column with no values."""

    def get_positions(count: int) -> list[Fraction]:
        return [(count - 1) * probability for probability in probabilities.values()]

    def get_bounding_ranks(counts: dict[str, int]) -> dict[str, list[int]]:
        return {
            name: [
                round_fn(position)
                for position in get_positions(count)
                for round_fn in (math.floor, math.ceil)
            ]
            for name, count in counts.items()
        }

    counts, rank_values = collect_ranks(
        stack_columns(df, columns).toDF("group", "value"), get_bounding_ranks
    )
    results = {name: [None] * len(probabilities) for name in columns}
    for name, values in rank_values.items():
        bounds = zip(values[0::2], values[1::2], get_positions(counts[name]))
        results[name] = [
            low + (high - low) * float(pos % 1) if low < high else float(low)
            for low, high, pos in bounds
        ]
    return results


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    return {
        column: values[0]
        for column, values in column_quantiles(df, columns, MEDIAN).items()
    }


def label_by_edges(
    value: Column, edges: Sequence[float | Column | None], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing `value`. Bins are right-inclusive, so equal values share a label."""
    bins = [
        when(value <= lit(edge), label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return coalesce(*bins, when(value.isNotNull(), labels[-1]))
