import math
import struct
import sys
from datetime import date, datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType

from quipuflow.functions import dates, display, distributions, numbers, text, vectors
from tests.support import approx, create_dataframe, collect_tuples


def assert_function_outputs(
    spark, input_type: str, column_fn, cases: list[tuple]
) -> None:
    """Assert that `column_fn` returns the expected value for each (input, expected) pair."""
    df = create_dataframe(
        spark,
        f"no int, value {input_type}",
        [(i, value) for i, (value, _) in enumerate(cases)],
    )
    results = [
        result
        for _, result in collect_tuples(
            df.select("no", column_fn(col("value")).alias("result"))
        )
    ]
    assert results == approx([expected for _, expected in cases])


def test_parses_locale_formatted_numbers(spark):
    valid_cases = {
        "3.600.000": 3.6e6,
        "-0,5": -0.5,
        "1.234,56": 1234.56,
        "1 000": 1e3,
        "0.5": 5.0,
        ",4": 0.4,
    }
    valid_cases |= {
        "4,": 4.0,
        " +0,16\t\r\n": 0.16,
        "1e3": 1e3,
        ",125": 0.125,
        "0,1250": 0.125,
        ". 1,5": 1.5,
    }
    invalid_inputs = [
        "0,125",
        "0,125\n",
        "1 000,5",
        "1,2,3",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "5d",
        "٣",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        "string",
        numbers.parse_local_number,
        [*valid_cases.items(), *((value, None) for value in invalid_inputs)],
    )


def test_parses_decimals_and_integers(spark):
    cases = {
        "12.0": 12.0,
        "-5": -5.0,
        ".5": 0.5,
        "1.5E+05": 1.5e5,
        "2,0": None,
        "inf": None,
        "1\n": None,
    }
    assert_function_outputs(spark, "string", numbers.parse_decimal, list(cases.items()))
    assert_function_outputs(
        spark,
        "string",
        numbers.parse_whole,
        [("+07", 7), ("7.0", None), (" 7", None), ("2147483648", None)],
    )


def test_parse_timestamp_accepts_only_iso_formats(spark):
    dst_gap_timestamp = datetime(2025, 9, 7)
    valid_cases = [
        ("2025-09-07", dst_gap_timestamp),
        ("2024-02-29T23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
    ]
    invalid_inputs = [
        "2025-02-29",
        "2025-1-1",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "2025-01-01T10:00:00Z",
        "0000-01-01",
    ]
    assert_function_outputs(
        spark,
        "string",
        dates.parse_timestamp,
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_add_months_overflows_unless_clamped(spark):
    start = lit(date(2026, 1, 31))
    overflow_dates = [
        date(2026, 1, 31),
        date(2026, 3, 3),
        date(2026, 3, 31),
        date(2026, 5, 1),
    ]
    assert_function_outputs(
        spark,
        "int",
        lambda months: dates.add_months_with_overflow(start, months),
        list(enumerate(overflow_dates)),
    )
    assert_function_outputs(
        spark,
        "int",
        lambda months: dates.add_months_with_overflow(start, months, clamp=True),
        [(1, date(2026, 2, 28))],
    )


def test_display_rounds_half_to_even_after_removing_float_error(spark):
    rates = [
        (45.625, "45,62"),
        (45.635, "45,64"),
        (2.6749999999, "2,68"),
        (0.5, "0,50"),
        (1234.5, "1.234,50"),
    ]
    assert_function_outputs(
        spark, "double", display.local_number, rates + [(math.nan, "NA"), (None, "NA")]
    )
    amounts = [
        (1234.5, "CLP 1.234"),
        (1e21, "CLP 1.000.000.000.000.000.000.000"),
        (math.inf, "CLP NA"),
    ]
    assert_function_outputs(spark, "double", display.pesos, amounts)
    assert_function_outputs(
        spark,
        "double",
        display.percentage,
        [(100.0, "100"), (0.0, "0"), (62.5, "62.5"), (1 / 3, "0.333333")],
    )


def test_format_scalar_uses_shortest_round_trip_decimal(spark):
    rng = Random(1)
    doubles = [
        value
        for value in struct.unpack("500d", rng.randbytes(4000))
        if math.isfinite(value)
    ]
    doubles += [
        2e23,
        25_000_000.0,
        1e-7,
        0.1 + 0.2,
        *(rng.uniform(0, 1e9) for _ in range(500)),
    ]
    cases = [
        (value, format(Decimal(repr(value)).normalize(), "f")) for value in doubles
    ]
    cases += [
        (-0.0, "0"),
        (math.inf, "Inf"),
        (-math.inf, "-Inf"),
        (math.nan, "NA"),
        (None, "NA"),
    ]
    assert_function_outputs(
        spark, "double", lambda value: display.format_scalar(value, DoubleType()), cases
    )
    assert_function_outputs(
        spark,
        "boolean",
        lambda value: display.format_scalar(value, BooleanType()),
        [(True, "TRUE"), (None, "NA")],
    )


def test_whitespace_matches_unicode_definition():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - python_only_separators


def test_cleans_and_chunks_text(spark):
    cases = [
        ("inter-\nnational  fleet\n plan ", "international fleet plan"),
        ("a-\r\nb", "a- b"),
        ("a--\n\nb", "a- b"),
    ]
    cases += [(f"{space}a{space}b{space}{space}", "a b") for space in text.WHITE_SPACE]
    assert_function_outputs(
        spark,
        "string",
        text.clean_text,
        cases + [("a\x1fb", "a\x1fb"), ("\n", ""), (None, None)],
    )
    assert_function_outputs(
        spark,
        "string",
        lambda value: text.split_into_word_chunks(value, 2),
        [("a b c d e", ["a b", "c d", "e"]), ("", [])],
    )


def test_cosine_similarity(spark):
    cases = [
        ([1.0, 1.0], math.sqrt(0.5)),
        ([0.0, 0.0], 0.0),
        ([1.0, 0.0, 0.0], None),
        ([-3e38, 0.0], -1.0),
    ]
    assert_function_outputs(
        spark,
        "array<float>",
        lambda value: vectors.cosine(value, lit([1.0, 0.0])),
        cases,
    )


def test_distributions_match_closed_forms_and_published_values(spark):
    cauchy = [
        (t, 1 - 2 * math.atan(abs(t)) / math.pi) for t in (0.0, 1e-7, -0.5, 3.0, 1e6)
    ]
    assert_function_outputs(
        spark,
        "double",
        lambda t: distributions.t_p_value(t, lit(1)),
        cauchy + [(None, None)],
    )
    two_numerator_dof = [(f, (1 + 2 * f / 5000) ** -2500) for f in (0.0, 0.9, 1.1, 8.0)]
    assert_function_outputs(
        spark,
        "double",
        lambda f: distributions.f_p_value(f, lit(2), lit(5000)),
        two_numerator_dof,
    )
    critical_values = [
        (1, 12.706204736175),
        (4, 2.776445105198),
        (30, 2.042272456301),
        (1000, 1.962339080826),
    ]
    assert_function_outputs(
        spark,
        "int",
        lambda dof: distributions.t_critical_value(lit(0.05), dof),
        critical_values,
    )
