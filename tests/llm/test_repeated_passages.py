from random import Random

from quipuflow.llm import similar_texts
from quipuflow.llm.repeated_passages import (
    drop_repeated_passages,
    find_repeated_passages,
    find_similar_paragraphs,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    word_ngrams,
    shingle_set,
    cluster_near_duplicates,
    split_words,
)
from tests.support import collect_tuples


def find_first_occurrences(paragraphs: dict) -> dict:
    shingles = {position: shingle_set(text) for position, text in paragraphs.items()}
    first_occurrences = cluster_near_duplicates(paragraphs)
    for position, text in paragraphs.items():
        if any(
            shingles[first_occurrences[position]].isdisjoint(
                shingle_set(" ".join(ngram))
            )
            for ngram in word_ngrams(text, 50)
        ):
            first_occurrences[position] = min(
                other for other in shingles if shingles[other] == shingles[position]
            )
    return first_occurrences


def get_words_after_dedup(texts: dict[int, str | None]) -> dict[int, list[str]]:
    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
    }
    first_occurrences = find_first_occurrences(
        {
            position: line
            for position, line in lines.items()
            if len(split_words(line)) >= 50
        }
    )
    seen_ngrams, remaining_words = set(), {}
    for doc_id in sorted(texts):
        ngrams = word_ngrams(texts[doc_id], 50)
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(50)
        }
        words_with_source = [
            (word, first_occurrences.get(position, position)[0])
            for position in lines
            if position[0] == doc_id
            for word in split_words(lines[position])
        ]
        remaining_words[doc_id] = [
            word
            for i, (word, source_doc_id) in enumerate(words_with_source)
            if i not in duplicate_indices and source_doc_id == doc_id
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def test_removed_spans_match_brute_force(spark):
    rng = Random(5)
    passages = [generate_text(rng, size) for size in (49, 50, 51, 70, 120, 300)]

    def generate_segment() -> str:
        passage = rng.choice(passages)
        multiline_passage = passage.replace(" the ", " the\n")
        return rng.choice(
            [
                passage,
                multiline_passage,
                apply_random_edits(rng, passage, 2),
                *(generate_text(rng, size) for size in (3, 20, 90)),
            ]
        )

    texts = [
        "".join(
            generate_segment() + rng.choice([" ", "\n", "\r\n\n"]) for _ in range(3)
        )
        for _ in range(120)
    ]
    texts = dict(
        zip(rng.sample(range(-(2**61), 2**61), 200), texts + EDGE_CASE_TEXTS * 2)
    )
    expected = get_words_after_dedup(texts)
    actual = collect_tuples(find_repeated_passages(documents(spark, texts.items())))
    assert {doc_id: split_words(text) for doc_id, *_, text in actual} == expected
    for doc_id, has_repeats, removed_word_count, removed_spans, text in actual:
        assert removed_word_count == len(split_words(texts[doc_id])) - len(
            expected[doc_id]
        )
        assert removed_word_count == sum(
            len(split_words(texts[doc_id][span["start"] : span["end"]]))
            for span in removed_spans
        )
        assert has_repeats == (removed_word_count > 0) == (text != texts[doc_id])


def test_passage_first_seen_in_near_duplicate_is_kept_once(spark):
    rng = Random(7)
    paragraph = generate_text(rng, 400)
    passage = generate_text(rng, 50)
    extended = f"{paragraph} {passage}"
    texts = [
        paragraph,
        extended,
        f"before {passage} after",
        extended,
        f"{paragraph} {generate_text(rng, 20)}",
    ]
    deduplicated = drop_repeated_passages(documents(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert collect_tuples(deduplicated) == [
        (0, paragraph),
        (1, passage),
        (2, "before after"),
    ]


def test_all_blocks_of_large_cluster_are_compared_to_its_first_paragraph(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_texts, "BLOCK_LOAD", 8)
    rng = Random(8)
    paragraph = generate_text(rng, 400)
    # The last four original words plus 46 new ones form a 50-gram that shares no shingle with the original.
    texts = [
        paragraph,
        *(
            f"{paragraph} {generate_text(rng, 45 if i % 2 else 46)}"
            for i in range(1, 60)
        ),
    ]
    assert collect_tuples(
        find_similar_paragraphs(documents(spark, enumerate(texts)))
    ) == [(i, 0) for i in range(1, 60, 2)]


def test_preserves_columns_and_line_breaks(spark):
    rng = Random(6)
    passage = generate_text(rng, 60)
    self_repeating_text = "\n".join([generate_text(rng, 60)] * 2)
    first, second, third = (f"{generate_text(rng, 30)} end{i}" for i in range(3))
    unchanged_rows = [
        (1, f"{first} {passage}"),
        (6, self_repeating_text),
        (7, ""),
        (8, None),
        (None, passage),
    ]
    rows_with_repeats = [(2, f"{second} {passage} b")] * 2 + [
        (3, f"{third} {passage}\nd"),
        (4, f"{passage}\ne "),
        (5, f" {passage} "),
    ]
    expected = documents(
        spark,
        unchanged_rows + [(2, f"{second} b")] * 2 + [(3, f"{third}\nd"), (4, "e ")],
    )
    deduplicated = drop_repeated_passages(
        documents(spark, unchanged_rows + rows_with_repeats)
    )
    assert deduplicated.columns == expected.columns and collect_tuples(
        deduplicated
    ) == collect_tuples(expected)
