"""Aggregate functions not built into Spark, and a helper for combining them into a struct."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)


def build_struct(**fields: Column | Any) -> Column:
    """Build a struct from named columns and literals. Strings are treated as literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def is_constant(value: Column | str) -> Column:
    """Check whether all values are equal. Unlike testing for zero variance, this is unaffected by rounding error."""
    return F.min(value) == F.max(value)


def population_std(value: Column | str) -> Column:
    """Compute the population standard deviation, returning exactly 0 when all values are equal."""
    return when(is_constant(value), 0.0).otherwise(stddev_pop(value))


def collect_in_order(value: Column, order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by `order_by`. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(order_by, value.alias("item"))))["item"]
