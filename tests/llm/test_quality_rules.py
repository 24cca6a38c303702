import math
import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col, lit

from quipuflow.llm import quality_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import approx, create_dataframe, get_physical_plan, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def base_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_base_measures_match_reference_implementation(spark):
    rng = Random(1)
    tokens = ["a ", "a ", "B# ", "a\n", " \n", "é\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 9)),
        *("".join(rng.choices(tokens, k=n)) for n in range(120)),
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, DOCS_SCHEMA, [(i, text, "xx") for i, text in enumerate(texts)]
        )
    )
    result = quality_rules.apply_quality_rules(docs, quality_rules.fit_references(docs))
    assert [row[1:7] for row in collect_tuples(result)] == list(
        map(base_measures, texts)
    )


def test_jensen_shannon_distance_of_known_histograms(spark):
    histograms = create_dataframe(
        spark,
        "no int, counts array<int>",
        enumerate([[4, 4, 0], [0, 0, 9], [5, 0, 0], [0, 0, 0]]),
    )
    distance = quality_rules.jensen_shannon_distance(
        col("counts"), lit([0.5, 0.5, 0.0])
    )
    expected_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [
        row[1] for row in collect_tuples(histograms.select("no", distance))
    ] == approx([0.0, 1.0, expected_distance, None])


def test_rejects_junk_and_keeps_prose_regardless_of_language_label(spark):
    rng = Random(2)

    def generate_reversed_text(word_count: int) -> str:
        return generate_text(rng, word_count)[::-1]

    corpus = [(0, generate_text(rng, 200), "aa") for _ in range(40)] + [
        (0, generate_reversed_text(200), "bb") for _ in range(20)
    ]
    prose_rows = [
        (generate_text(rng, 25), "aa"),
        (generate_text(rng, 5000), "aa"),
        (generate_reversed_text(900), "aa"),
        (generate_reversed_text(900), None),
    ]
    unknown_language_rows = [(generate_text(rng, 90).upper(), "zz")]
    keywords = " ".join(
        word for word in generate_text(rng, 900).split() if len(word) > 3
    )
    junk_rows = [
        (generate_text(rng, 90).upper(), None),
        (generate_text(rng, 90).replace(" ", "$$$ "), "aa"),
        (keywords, "aa"),
        ("a b", "aa"),
    ]
    references = quality_rules.fit_references(
        create_dataframe(
            spark, DOCS_SCHEMA, corpus + [(0, "too little", "zz"), (0, None, None)]
        )
    )
    assert [(reference.lang, reference.words[0]) for reference in references] == [
        ("aa", "the"),
        ("bb", "eht"),
    ]

    docs = spark.createDataFrame(
        [
            (i, *row)
            for i, row in enumerate(prose_rows + unknown_language_rows + junk_rows)
        ],
        DOCS_SCHEMA,
    )
    result = quality_rules.apply_quality_rules(docs, references)
    assert [kept for _, kept in collect_tuples(result.select("doc_id", "kept"))] == [
        True
    ] * 5 + [False] * 4
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_empty_input_yields_no_references_or_results(spark):
    docs = create_dataframe(spark, DOCS_SCHEMA, [])
    assert (
        quality_rules.fit_references(docs) == []
        and quality_rules.apply_quality_rules(docs, []).isEmpty()
    )


def test_rules_apply_to_rare_language_in_large_corpus(spark):
    rng = Random(3)
    # The junk text is synthetic test data.
    junk = [generate_text(rng, 90).upper(), generate_text(rng, 90).replace(" ", "$$$ ")]
    texts = [*(generate_text(rng, 200) for _ in range(5)), *junk]
    rare_lang_docs = create_dataframe(
        spark, DOCS_SCHEMA, [(i, text, "rare") for i, text in enumerate(texts)]
    )
    dominant_lang_docs = spark.range(1_300).selectExpr(
        "id", "repeat('a ', 10000)", "'vast'"
    )
    result = quality_rules.apply_quality_rules(
        rare_lang_docs,
        quality_rules.fit_references(rare_lang_docs.union(dominant_lang_docs)),
    )
    assert [kept for _, kept in collect_tuples(result.select("doc_id", "kept"))] == [
        True
    ] * 5 + [False] * 2


def test_dataframe_and_list_references_yield_same_results(spark, scale, monkeypatch):
    rng = Random(4)

    def generate_language_text(vowel_shift: int, word_count: int) -> str:
        return generate_text(rng, word_count).translate(
            str.maketrans("aeiou", "aeiou"[vowel_shift:] + "aeiou"[:vowel_shift])
        )

    corpus = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [
            *((0, generate_language_text(i, 2000), f"l{i}") for i in range(5)),
            (0, "1 " * 1000, "digits"),
        ],
    )
    rows = [
        (generate_language_text(i, 400), lang)
        for i in range(5)
        for lang in ("l0", None, "unknown")
    ]
    # The junk text is synthetic test data.
    rows += [
        (generate_language_text(1, 90).upper(), "l1"),
        (None, None),
        (None, "l2"),
        (generate_language_text(2, 400), "digits"),
    ]
    docs = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [*((i, *row) for i, row in enumerate(rows)), *[(None, *rows[3])] * 2],
    )
    expected = collect_tuples(
        quality_rules.apply_quality_rules(docs, quality_rules.fit_references(corpus))
    )
    monkeypatch.setattr(quality_rules, "REFERENCES_AT_ONCE", 2)
    references_df = quality_rules.fit_references(corpus)
    assert references_df.count() == 6 and {row[8] for row in expected} >= {
        f"l{i}" for i in range(5)
    }
    assert (
        collect_tuples(
            quality_rules.apply_quality_rules(
                with_conflicting_columns(docs), references_df
            )
        )
        == expected
    )


def test_common_words_have_no_length_limit(spark):
    rng = Random(5)
    common_words = ["kuitenkin", "Kuitenkin", "myöskään", "esimerkiksikin"]

    def generate_text_with_long_words(word_count: int) -> str:
        return " ".join(
            f"{word} {rng.choice(common_words)}"
            for word in generate_text(rng, word_count // 2).split()
        )

    corpus = {
        "aa": generate_text_with_long_words(4000),
        "bb": " ".join(rng.choices(common_words, k=1000)),
    }
    references = quality_rules.fit_references(
        create_dataframe(
            spark, DOCS_SCHEMA, [(0, text, lang) for lang, text in corpus.items()]
        )
    )
    for reference, text in zip(references, corpus.values(), strict=True):
        counts = Counter(text.lower().split())
        assert (
            reference.words
            == sorted(counts, key=lambda word: (-counts[word], word))[:24]
        )
        assert reference.word_shares[:-1] == approx(
            [counts[word] / counts.total() for word in reference.words]
        )
    docs = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [
            (0, generate_text_with_long_words(600), "aa"),
            (1, generate_text(rng, 600), "aa"),
        ],
    )
    assert collect_tuples(
        quality_rules.apply_quality_rules(docs, references).select("doc_id", "kept")
    ) == [(0, True), (1, False)]
