"""Tests for byte-level BPE tokenization and token counts."""

import hashlib
import math
from random import Random

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from quipuflow.llm import token_counts
from quipuflow.llm.__main__ import main
from quipuflow.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    encode_documents,
    split_into_segments,
)
from quipuflow.llm.tables import CORPUS
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_dataframe, read_rows, collect_tuples


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark, segment_chars=16)


def reference_token_ids(codec: BytePairCodec, text: str | None) -> list[int]:
    return codec.splitting.value.encode_ordinary(text or "")


@given(st.text("as't1²é漢。.!_ \n\t\x1c\x85\xa0", max_size=80), st.integers(1, 8))
def test_segmentation_preserves_regex_matches(text, size):
    matches = [
        match
        for segment in split_into_segments(text, size)
        for match in regex.findall(SPLIT_PATTERN, segment)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_token_ids_match_unsegmented_encoding_and_round_trip(spark, codec):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(1), 2000)]),
        (99, "Hello world"),
        (99, "Hello world"),
        (None, "x"),
    ]
    encoded_df = encode_documents(documents(spark, rows), codec).withColumn(
        "decoded", codec.decode("token_ids")
    )
    assert reference_token_ids(codec, "Hello world") == [15496, 995]
    assert collect_tuples(encoded_df) == [
        (
            doc_id,
            reference_token_ids(codec, text),
            len(reference_token_ids(codec, text)),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]


def test_whitespace_run_exceeding_library_regex_limit_round_trips(spark, codec):
    docs_df = documents(spark, [(1, "\n" * 1_200_000 + "end")])
    assert docs_df.select(
        codec.decode(codec.encode("text")) == docs_df.text.cast("binary")
    ).first()[0]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, codec):
    df = create_dataframe(
        spark,
        "no int, ids array<int>",
        enumerate(
            [reference_token_ids(codec, "🙂")[:1], None, [1, None], [-1], [10**6]]
        ),
    )
    assert [row[1] for row in collect_tuples(df.select("no", codec.decode("ids")))] == [
        "🙂".encode()[:2],
        *[None] * 4,
    ]


def test_cli_round_trip_writes_expected_digests(spark, small_dir, codec, tmp_path):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], row["text"], reference_token_ids(codec, row["text"]))
        for row in read_rows(small_dir, CORPUS)
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    main(["byte_pair_round_trip", small_dir, str(tmp_path)], spark)
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/byte_pair_round_trip")
    ) == sorted(expected)


def test_histogram_totals_quantiles_and_truncation_match_reference(
    spark, codec, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCK_LENGTHS", 16)
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(59)),
        *["the same"] * 30,
    ]
    lengths = sorted(len(reference_token_ids(codec, text)) for text in texts)
    histogram_df = token_counts.length_histogram(
        documents(spark, [(1, text) for text in texts]), codec
    )

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert collect_tuples(
        histogram_df.select("n_tokens", "documents", "total_tokens", "truncated_tokens")
    ) == [
        (length, lengths.count(length), sum(lengths), count_retained_tokens(length))
        for length in sorted(set(lengths))
    ]
    assert collect_tuples(
        token_counts.length_quantiles(histogram_df, [0, 0.07, 0.5, 0.995, 1])
    ) == [
        (percent / 100, lengths[max(math.ceil(percent), 1) - 1])
        for percent in (0, 7, 50, 99.5, 100)
    ]
    limits = [0, 1, 17, 64, 2048, 10**7]
    assert collect_tuples(token_counts.truncated_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]


def test_handles_limit_below_min_length_and_empty_corpus(spark, codec):
    histogram_df = token_counts.suffix_sums(
        create_dataframe(spark, "n_tokens bigint, documents bigint", [(10, 2), (30, 1)])
    )
    assert collect_tuples(token_counts.truncated_totals(histogram_df, [4])) == [
        (4, 3, 12, 38)
    ]
    assert token_counts.length_histogram(documents(spark, []), codec).isEmpty()
