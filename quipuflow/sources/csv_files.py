"""Parse CSV files with headers from binary content into numbered records using Spark SQL.

Spark's CSV source only reads from paths and does not provide the record numbers needed to quarantine bad records.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quipuflow.functions.dates import parse_date, parse_timestamp
from quipuflow.functions.numbers import parse_decimal, parse_whole
from quipuflow.sources.files import decode_utf8
from quipuflow.staging import ensure_min_partitions

MISSING_VALUES = ("", "NA")

# A field is an optional quoted section followed by any text up to a comma or the end of the record. All
# repetition uses possessive quantifiers to avoid stack overflows and backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

_PARSERS = {
    "string": lambda text: text,
    "int": parse_whole,
    "double": partial(parse_decimal, allow_exponent=False),
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse each `.csv` file into records with `fields` and a 1-based `record_no`, skipping the header.

    Empty lines are ignored. Quoted fields may contain commas, line breaks and escaped (doubled) quotes.
    """
    records = regexp_extract_all(decode_utf8("file_bytes"), lit(_RECORD_PATTERN), 1)
    fields = regexp_extract_all(
        concat(lit(","), "record"), lit(rf"\G,({_FIELD_PATTERN})"), 1
    )
    return (
        ensure_min_partitions(files.where(col("file_path").endswith(".csv")))
        .select(
            "file_id", "file_path", posexplode(records).alias("record_no", "record")
        )
        .where("record_no > 0")
        .withColumn("fields", transform(fields, _unquote))
    )


def cast_records(records: DataFrame, schema: str) -> DataFrame:
    """Cast records with the expected field count to `schema` by position. Missing or invalid values become null."""
    target_schema = StructType.fromDDL(schema)

    def cast_field(index: int) -> Column:
        text = get("fields", index)
        parse = _PARSERS[target_schema[index].dataType.simpleString()]
        return parse(when(~text.isin(*MISSING_VALUES), text)).alias(
            target_schema[index].name
        )

    valid_records = records.where(size("fields") == len(target_schema))
    return valid_records.select(
        "file_id", "record_no", *map(cast_field, range(len(target_schema)))
    )


def malformed_records(records: DataFrame, schema: str) -> DataFrame:
    """Return the raw records that `cast_records` drops, with the reason in `problem`."""
    field_count_diff = size("fields") - len(StructType.fromDDL(schema))
    reason = when(field_count_diff < 0, "too_few_fields").otherwise("too_many_fields")
    return (
        records.where(field_count_diff != 0)
        .withColumn("problem", reason)
        .drop("fields")
    )


def find_empty_uploads(files: DataFrame) -> DataFrame:
    """Return the `.csv` files whose `file_bytes` is null."""
    empty_uploads = files.where(
        col("file_path").endswith(".csv") & isnull("file_bytes")
    )
    return empty_uploads.select(
        "file_id", "file_path", lit("no_content").alias("problem")
    )
