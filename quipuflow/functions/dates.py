"""Date parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    regexp_extract,
    trunc,
)

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return regexp_extract(text, rf"\A{_ISO_DATE}\z", 0).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd, optionally followed by a space or `T` and HH:mm:ss, as a timestamp without time zone."""
    return regexp_extract(text, rf"\A{_ISO_DATE}(?:[ T]{_ISO_TIME})?\z", 0).try_cast(
        "timestamp_ntz"
    )


def add_months_with_overflow(
    start: Column, months: Column, clamp: bool = False
) -> Column:
    """Add `months` to a date, preserving the day of the month.

    Days past the end of the target month overflow into the next (31 January plus one month is 3 March
    in a non-leap year). With `clamp`, the result is the last day of the target month instead.
    """
    if clamp:
        return add_months(start, months)
    return date_add(add_months(trunc(start, "month"), months), dayofmonth(start) - 1)
