from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quipuflow.llm import decontamination, randomized_svd
from quipuflow.llm.decontamination import (
    SearchConfig,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from quipuflow.llm.randomized_svd import right_singular_vectors
from quipuflow.llm.tables import BENCHMARK, CORPUS
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import create_dataframe, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def find_leaked_item_ids(
    docs, benchmark, config=SearchConfig()
) -> dict[int, list[int]]:
    return {
        doc_id: [leak["item_id"] for leak in leaks]
        for doc_id, _, leaks in collect_tuples(
            find_contamination(docs, benchmark, config)
        )
    }


def embed_in_random_text(rng: Random, passage: str) -> str:
    return f"{generate_text(rng, rng.choice([0, 7, 30, 400]))} {passage} {generate_text(rng, rng.choice([0, 11, 90]))}"


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row[:]
        for i, right_word in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_word == right_word
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomized_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(90, 4)) * [9, 7, 5, 3] @ rng.normal(
        size=(4, 600)
    ) + rng.normal(size=(90, 600))
    matrix_df = create_dataframe(
        spark,
        "columns array<int>, values array<double>",
        [(list(range(600)), row) for row in matrix.tolist()],
    )
    cosines = np.linalg.svd(matrix, full_matrices=False).Vh[
        :4
    ] @ right_singular_vectors(matrix_df, 600, 4)
    assert np.allclose(np.abs(cosines), np.eye(4), atol=1e-3)


@pytest.mark.parametrize("gram_bytes", [2**27, 0])
def test_randomized_svd_handles_ragged_rows_at_any_width(
    spark, monkeypatch, gram_bytes
):
    monkeypatch.setattr(randomized_svd, "GRAM_BYTES", gram_bytes)
    rng = np.random.default_rng(1)
    matrix = np.zeros((400, 70))
    sparse_rows = []
    for dense_row, size in zip(matrix, rng.integers(0, 12, len(matrix))):
        columns = rng.integers(0, 70, size)
        values = rng.normal(size=size)
        np.add.at(dense_row, columns, values)
        sparse_rows.append((columns.tolist(), values.tolist()))
    vectors = right_singular_vectors(
        create_dataframe(
            spark, "columns array<int>, values array<double>", sparse_rows
        ),
        70,
        60,
    )
    assert np.allclose(
        np.linalg.norm(matrix @ vectors, axis=0),
        np.linalg.svdvals(matrix)[:60],
        rtol=1e-5,
    )


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    latent_bases = []

    def svd_spy(*args, **kwargs):
        latent_bases.append(right_singular_vectors(*args, **kwargs))
        return latent_bases[-1]

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    # Eight documents in a large corpus each contain two of the item's words. With the item, they span nine dimensions.
    words = [f"asked{i}" for i in range(40)]
    overlapping_texts = [
        " ".join(words[start : start + 2]) for start in range(0, 16, 2)
    ]
    docs = documents(
        spark, enumerate([*overlapping_texts, *(f"filler{i}" for i in range(20_000))])
    )
    find_contamination(
        docs,
        create_dataframe(spark, BENCHMARK_SCHEMA, [(1, " ".join(words), None)]),
        SearchConfig(rank=9),
    )
    fingerprints = decontamination._word_fingerprints(pa.array(words)).values
    for pair in fingerprints[:16].reshape(-1, 2):
        direction = np.isin(np.sort(fingerprints), pair) / np.sqrt(2)
        assert np.linalg.norm(direction @ latent_bases[0]) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 5_000])
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", 2)
    rng = Random(8)
    items = [generate_text(rng, rng.choice([12, 25, 48, 130])) for _ in range(40)]
    transforms = [
        str,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: apply_random_edits(rng, item, item.count(" ") // 4),
    ]
    contaminated = [
        (i, embed_in_random_text(rng, transforms[i // 40](items[i % 40])))
        for i in range(120)
    ]
    reordered = [" ".join(reversed(item.split())) for item in items]
    clean = list(
        enumerate(
            [
                *(generate_text(rng, 300) for _ in range(80)),
                *reordered,
                *EDGE_CASE_TEXTS,
            ],
            start=120,
        )
    )
    benchmark = [(i, item, None) for i, item in enumerate(items)] * 2 + [
        (None, None, None),
        (99, "two words", ""),
    ]
    leaks = find_leaked_item_ids(
        documents(spark, contaminated + clean),
        create_dataframe(spark, BENCHMARK_SCHEMA, benchmark),
    )
    assert leaks == {i: [i % 40] for i, _ in contaminated} | {i: [] for i, _ in clean}


def test_recall_stays_high_with_far_more_items_than_dimensions(spark):
    rng = Random(9)
    items = [generate_text(rng, rng.randint(14, 60)) for _ in range(600)]
    docs = [
        (
            i,
            embed_in_random_text(
                rng, apply_random_edits(rng, item, item.count(" ") // 6)
            ),
        )
        for i, item in enumerate(items)
    ]
    leaks = find_leaked_item_ids(
        documents(spark, docs),
        create_dataframe(spark, "item_id int, text string", enumerate(items)),
        SearchConfig(rank=96),
    )
    assert np.mean([leaks[i] == [i] for i in range(600)]) >= 0.95


def test_detects_short_items_in_full_block(spark):
    rng = Random(10)
    items = [generate_text(rng, rng.randint(8, 14)) for _ in range(4_700)]
    copies = [(i, embed_in_random_text(rng, items[i])) for i in range(300)]
    paraphrases = [
        (i, embed_in_random_text(rng, apply_random_edits(rng, items[i], 1)))
        for i in range(300, 600)
    ]
    leaks = find_leaked_item_ids(
        documents(spark, copies + paraphrases),
        create_dataframe(spark, "item_id int, text string", enumerate(items)),
    )
    missed_copies, missed_paraphrases = (
        sum(i not in leaks[i] for i, _ in docs) for docs in (copies, paraphrases)
    )
    assert missed_copies == 0 and missed_paraphrases <= 3


def test_detects_exact_copies_regardless_of_latent_similarity(spark):
    rng = Random(11)
    prefix = generate_text(rng, 8)
    items = [
        generate_text(rng, 8),
        f"{prefix} {generate_text(rng, 15)}",
        f"{prefix} {generate_text(rng, 20)}",
        generate_text(rng, 130),
    ]
    halves = [" ".join(items[0].split()[start : start + 4]) for start in (0, 4)]
    texts = [
        items[0],
        *(embed_in_random_text(rng, item) for item in items[1:]),
        *halves,
        prefix,
        None,
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    leaks = find_leaked_item_ids(
        docs,
        create_dataframe(spark, "item_id int, text string", enumerate(items)),
        SearchConfig(min_cosine=2),
    )
    assert leaks == {i: [i] if i < len(items) else [] for i in range(len(texts))}


def test_loose_paraphrase_is_dropped_only_with_answer(spark):
    question = [f"asked{i}" for i in range(30)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    clean = [
        (2, f"{paraphrase} It is hard to say."),
        (3, "It is forty two."),
        (3, "It is forty two."),
        (None, None),
    ]
    docs = documents(spark, [(1, f"{paraphrase} It is Forty-two."), *clean])
    filtered = drop_contaminated(
        docs,
        create_dataframe(
            spark, BENCHMARK_SCHEMA, [(7, " ".join(question), "forty two")]
        ),
    )
    assert filtered.columns == docs.columns and collect_tuples(
        filtered
    ) == collect_tuples(documents(spark, clean))


def test_detects_short_question_only_with_nearby_answer(spark):
    rng = Random(12)
    # The questions and answers are synthetic test data.
    items = [
        (1, "Which river runs through old Zarnovia town?", "The Velm"),
        (2, "Velm or Orsa?", "Orsa"),
        (3, "", "x"),
    ]
    cases = [
        ("which river runs through old Zarnovia town? Answer: the Velm.", [1]),
        ("The Velm! Which river runs through old Zarnovia town?", [1]),
        ("Velm or Orsa? Orsa.", [2]),
        ("Velm or Orsa?", []),
        ("Which river runs through old Zarnovia town?", []),
        ("Which road runs through old Zarnovia town? The Velm", []),
        (
            f"Which river runs through old Zarnovia town? {generate_text(rng, 200)} The Velm",
            [],
        ),
    ]
    docs = documents(
        spark,
        [(i, embed_in_random_text(rng, text)) for i, (text, _) in enumerate(cases)],
    )
    assert find_leaked_item_ids(
        docs, create_dataframe(spark, BENCHMARK_SCHEMA, items)
    ) == {i: expected_ids for i, (_, expected_ids) in enumerate(cases)}


def test_empty_benchmark_yields_no_contamination(spark):
    assert find_leaked_item_ids(
        documents(spark, [(1, "some text")]),
        create_dataframe(spark, BENCHMARK_SCHEMA, []),
    ) == {1: []}


def test_latent_search_matches_brute_force(spark, small_dir):
    docs = CORPUS.load(spark, small_dir).repartition(4)
    benchmark = BENCHMARK.load(spark, small_dir)
    expected = find_leaked_item_ids(
        docs, benchmark, SearchConfig(min_cosine=-2, min_reach=-1e9)
    )
    assert any(expected.values()) and find_leaked_item_ids(docs, benchmark) == expected
