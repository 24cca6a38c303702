"""Synthetic test texts and naive reference implementations of the text operators."""

import re
import string
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE\n",
    "one\x00",
    "two words",
    "ÉCLAIR éclair\N{NO-BREAK SPACE}x \x85 \x1c y 漢字かな 🙂",
    "<|endoftext|> it's  we'll\n\n  done ",
    "x" * 70_000,
    "la " * 30_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "doc",
    "cut",
    "score",
    "kept",
    "leaks",
    "lines",
    "copy",
    "label",
    "word",
    "n_tokens",
    "host",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_COMMON_WORDS = [
    "the",
    "the",
    "the",
    "of",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "it",
    "on",
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: Random, num_words: int) -> list[str]:
    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.choice([2, 3, 5])))
        )

    return [generate_word() for _ in range(num_words)]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(text: str | None, width: int) -> list[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None) -> set[tuple]:
    return set(word_ngrams(text, min(len(split_words(text)), 5))) - {()}


def connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def cluster_near_duplicates(texts: dict) -> dict:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    return connected_components(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 7 * len(shingles[a] & shingles[b])
            >= 3 * (len(shingles[a]) + len(shingles[b]))
        ],
    )
