"""JSON response parsing for hosted embedding and chat APIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    lit,
    md5,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON paths to the embedding, answer and error in a response body.
EMBEDDING_PATH = "$.data[0].embedding"
ANSWER_PATH = "$.choices[0].message.content"
ERROR_PATH = "$.error"
ERROR_MESSAGE_PATH = "$.error.message"

# Allow duplicate object keys, as the JSON grammar does. The last value is used.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_json_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an array
    ending with its own digest as a sentinel, which input that closes the array early cannot forge.
    Evaluate this expression with `ALLOW_DUPLICATE_KEYS_CONF` applied.
    """
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap_object(items: Column) -> Column:
        has_valid_wrapper = (size(items) == 2) & (
            get(items, 1).try_cast("string") == sentinel
        )
        return when(has_valid_wrapper & text.rlike(r"\A[ \t\r\n]*+\{"), get(items, 0))

    return transform(array(wrapped.try_cast("array<variant>")), unwrap_object)[0]


def _get_variant(body: Column, path: str) -> Column:
    return try_variant_get(body, path, "variant")


def has_value(body: Column, path: str) -> Column:
    """Check whether `path` exists and its value is not JSON null."""
    return _get_variant(body, path).isNotNull() & ~is_variant_null(
        _get_variant(body, path)
    )


def get_json_string(body: Column, path: str) -> Column:
    """Return the string at `path`, or null if the value is missing or not a string."""
    return when(
        schema_of_variant(_get_variant(body, path)) == "STRING",
        try_variant_get(body, path, "string"),
    )


def get_json_number_array(body: Column, path: str) -> Column:
    """Return the array at `path` if it is non-empty and contains only numbers, otherwise null."""
    is_numeric_array = to_json(_get_variant(body, path)).rlike(r"\A\[[-+0-9.eE,]++\]\z")
    return when(is_numeric_array, try_variant_get(body, path, "array<double>"))
