"""Helpers for operators implemented as column expressions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, from_json, lit, size, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for every element of an array."""
    return transform(array(value), func)[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts, such as a small model, to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def total(array_col: Column, data_type: str = "double") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(array_col, lit(0).cast(data_type), lambda acc, x: acc + x)


def drop_first(array_col: Column, count: int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(array_col, count + 1, size(array_col))
