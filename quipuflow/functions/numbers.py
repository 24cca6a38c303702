"""Numeric parsing, validation and rounding."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    get,
    lit,
    regexp_extract_all,
    replace,
    rint,
    when,
)

_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_WHOLE_NUMBER = r"[+-]?[0-9]++"
# Whitespace characters allowed around a form field value.
FIELD_PADDING = " \t\r\n"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite in each row."""
    return reduce(lambda left, right: left & right, map(is_finite, columns))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def non_negative_or_null(value: Column) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return when((value >= 0) & (value < math.inf), value)


def fast_round(value: Column, places: int) -> Column:
    """Round to remove floating-point noise. Much faster than `round`, which converts to decimal internally."""
    scale = 10.0**places
    return when(
        F.abs(value) < 2**52 / scale, rint(value * scale) / scale + 0.0
    ).otherwise(value)


def _full_match_or_null(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches, otherwise null. Like the parsers below, this evaluates `text` only once."""
    return get(regexp_extract_all(text, lit(rf"\A{pattern}\z"), 0), 0)


def parse_decimal(text: Column, allow_exponent: bool = True) -> Column:
    """Parse an ASCII number with optional sign, decimal point and exponent. Return null if invalid or non-finite."""
    pattern = _DECIMAL_NUMBER + _EXPONENT if allow_exponent else _DECIMAL_NUMBER
    parsed_array = array(_full_match_or_null(text, pattern).cast("double"))
    return get(array_remove(array_remove(parsed_array, math.inf), -math.inf), 0)


def parse_whole(text: Column) -> Column:
    """Parse an ASCII integer, returning null if it is invalid or overflows 32 bits."""
    return _full_match_or_null(text, _WHOLE_NUMBER).try_cast("int")


def parse_local_number(text: Column) -> Column:
    """Parse a number with dots as thousands separators and a decimal comma, returning null if invalid.

    Dots are always removed, so `0.5` parses as 5. A comma before exactly three trailing digits is
    ambiguous (decimal or thousands separator), so `0,125` returns null.
    """
    has_decimal_comma = text.contains(",") & ~text.rlike(
        rf"[0-9],[0-9]{{3}}[{FIELD_PADDING}]*\z"
    )
    without_dots = replace(text, lit("."))
    with_decimal_point = replace(without_dots, lit(","), lit("."))
    normalized = when(has_decimal_comma, with_decimal_point).otherwise(
        replace(without_dots, lit(" "))
    )
    return parse_decimal(btrim(normalized, lit(FIELD_PADDING)))


def number_problem(text: Column, parsed: Column) -> Column:
    """Return the parse failure reason for `text` (`missing` or `not_numeric`), or null if `parsed` is non-null."""
    has_text = btrim(text, lit(FIELD_PADDING)) != ""
    return when(parsed.isNull(), when(has_text, "not_numeric").otherwise("missing"))
