"""Display formatting. All formats are independent of the system locale."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    date_format,
    format_number,
    lit,
    regexp_replace,
    replace,
    rint,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StringType

from quipuflow.functions.numbers import is_finite

MISSING_TEXT = "NA"
CURRENCY_PREFIX = "CLP "
DATE_PATTERN = "dd-MM-yyyy"


def local_number(value: Column, places: int = 2) -> Column:
    """Format a number as `1.234,50` using half-even rounding. Null and non-finite values become `NA`.

    Values are first rounded to six decimal places so floating-point error does not affect ties. This is
    skipped for magnitudes of 2^33 and above, where a double has no precision beyond six places.
    """
    rounded = rint(rint(value * 1e6) / 10.0 ** (6 - places)) / 10.0**places
    formatted = format_number(
        when(F.abs(value) < 2.0**33, rounded).otherwise(value), places
    )
    for separator, replacement in (
        ((",", "_"), (".", ","), ("_", ".")) if places else ((",", "."),)
    ):
        formatted = replace(formatted, lit(separator), lit(replacement))
    return when(is_finite(value), formatted).otherwise(MISSING_TEXT)


def pesos(value: Column) -> Column:
    """Format an amount in Chilean pesos, e.g. `CLP 313.493`. Null and non-finite values become `CLP NA`."""
    return concat(lit(CURRENCY_PREFIX), local_number(value, 0))


def format_local_date(date: Column) -> Column:
    """Format a date as dd-MM-yyyy, e.g. `31-01-2026`."""
    return date_format(date, DATE_PATTERN)


def percentage(value: Column) -> Column:
    """Format a value from 0 to 100 with up to six decimal places and no trailing zeros, e.g. `80` or `62.5`."""
    return regexp_replace(value.cast("decimal(9,6)").cast("string"), r"\.?0+\z", "")


def format_shortest_decimal(value: float) -> str:
    """Return the shortest decimal string that round-trips to `value`, with no exponent or trailing `.0`."""
    return np.format_float_positional(value + 0.0, trim="-")


@arrow_udf(StringType())
def _format_shortest_decimals(values: pa.Array) -> pa.Array:
    """Format floats with Arrow, since Java before version 19 does not always give the shortest round-trip string."""
    text = pc.cast(pc.add(values, pa.scalar(0, values.type)), pa.string())
    has_exponent = pc.fill_null(pc.match_substring(text, "e"), False)
    positional = [
        format_shortest_decimal(value)
        for value in values.filter(has_exponent).to_numpy()
    ]
    return pc.replace_with_mask(text, has_exponent, pa.array(positional, pa.string()))


def format_scalar(value: Column, data_type: DataType) -> Column:
    """Format any scalar as display text, e.g. `25000000`, `1234.5`, `TRUE`, `2026-01-31` or `NA`."""
    if isinstance(data_type, (DoubleType, FloatType)):
        text = (
            when(is_finite(value), _format_shortest_decimals(value))
            .when(value == float("inf"), "Inf")
            .when(value == float("-inf"), "-Inf")
        )
    elif isinstance(data_type, BooleanType):
        text = upper(value.cast("string"))
    else:
        text = value.cast("string")
    return coalesce(text, lit(MISSING_TEXT))
