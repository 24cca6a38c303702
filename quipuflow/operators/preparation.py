"""Feature preprocessing. Statistics fitted on one DataFrame can be applied to another."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    coalesce,
    col,
    lit,
    struct,
)

from quipuflow.functions.aggregates import population_std
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.ordering import with_row_number
from quipuflow.operators.quantiles import stack_columns
from quipuflow.staging import materialize_summary


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in each given column with its fill value. A fill value of None leaves them unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode (the smallest value on ties), or None if it has no non-null values."""
    counts_df = (
        stack_columns(df, columns)
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    modes_df = counts_df.groupBy("column_name").agg(
        F.min(struct(-col("count"), "value"))["value"]
    )
    return dict.fromkeys(columns) | dict(modes_df.collect())


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean and population standard deviation. Constant columns use a scale of 1."""

    mean: float | None
    std: float | None

    def standardize(self, value: Column) -> Column:
        """Return the z-score, or 0 if there were no values to fit on."""
        return (
            lit(0.0) if self.mean is None else (value - self.mean) / (self.std or 1.0)
        )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute the scaling statistics of each column in a single scan."""
    agg_exprs = [
        struct(F.min(name), avg(name), population_std(name)) for name in columns
    ]
    return {
        name: ScalerStats(mean if std else min_value, std)
        for name, (min_value, mean, std) in zip(columns, df.agg(*agg_exprs).first())
    }


def standardize(
    df: DataFrame, source_cols: Mapping[str, str], train_df: DataFrame | None = None
) -> DataFrame:
    """Add each key of `source_cols` as the z-score of its source column, fitted on `train_df` (default: `df`)."""
    scalers = fit_scales(
        df if train_df is None else train_df, list(source_cols.values())
    )
    return df.withColumns(
        {
            z_col: scalers[name].standardize(col(name))
            for z_col, name in source_cols.items()
        }
    )


@dataclass(frozen=True)
class Categories:
    """A lookup table of any size that indexes a string column's `count` distinct values in code-point order."""

    column: str
    positions: DataFrame
    count: int

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "Categories":
        """Build the category index from the column's distinct non-null values."""
        index_df = materialize_summary(
            with_row_number(
                materialize_summary(df.select(column).dropna().distinct()),
                [column],
                f"{column}_no",
            )
        )
        return cls(column, index_df, index_df.count())

    @property
    def position(self) -> Column:
        """The zero-based category index, or null for an unseen value. Requires `with_position` first."""
        return col(f"{self.column}_no").cast("int") - 1

    def with_position(self, df: DataFrame) -> DataFrame:
        """Left join the category index onto `df`."""
        return lookup_join(df, self.positions, [self.column], "left")

    def one_hot(self) -> Column:
        """Return the one-hot encoded array, which is all zeros if `position` is null."""
        zeros = array_repeat(lit(0), self.count)
        return coalesce(
            F.slice(array_insert(zeros, self.position + 1, 1), 1, self.count), zeros
        )
