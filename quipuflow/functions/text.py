"""Text trimming, cleaning and chunking."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

# All characters with the Unicode White_Space property. Spark's built-in `trim` only removes U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(page: Column) -> Column:
    """Rejoin words hyphenated across line breaks, collapse whitespace to single spaces, and trim."""
    dehyphenated = replace(page, lit("-\n"))
    return trim(regexp_replace(dehyphenated, r"(?U)\s{2,}+|[\s&&[^ ]]", " "))


def split_into_word_chunks(cleaned_text: Column, chunk_size: int) -> Column:
    """Split cleaned text into chunks of `chunk_size` words. The last chunk may be shorter."""
    return regexp_extract_all(
        cleaned_text, lit(f"[^ ]++(?: [^ ]++){{0,{chunk_size - 1}}}+"), 0
    )


def word_count(cleaned_text: Column) -> Column:
    """Count the words in cleaned text, which must be non-empty."""
    return (
        octet_length(cleaned_text) - octet_length(replace(cleaned_text, lit(" "))) + 1
    )


def normalize_header(header: Column, position: Column) -> Column:
    """Trim and uppercase a header, falling back to `V<position>` if it is blank."""
    name = upper(strip(header))
    return when(name != "", name).otherwise(concat(lit("V"), position))
