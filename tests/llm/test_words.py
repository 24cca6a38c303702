import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quipuflow.llm import words
from tests.llm.texts import shingle_set, split_words

TEXTS = st.lists(st.text("aAbé \n\x0b\x00\xa0", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_fingerprints_match_iff_words_match(texts):
    fingerprints = words.Words.of(
        pa.array(texts, pa.string()), words.AS_WRITTEN
    ).fingerprints()
    assert fingerprints.sizes.tolist() == [len(split_words(text)) for text in texts]
    all_words = [word for text in texts for word in split_words(text)]
    hashes = fingerprints.values.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts):
    shingle_sets = words.shingles(
        words.Words.of(pa.array(texts, pa.string()), words.LOWER_CASE).fingerprints(), 5
    ).distinct()
    assert shingle_sets.sizes.tolist() == [len(shingle_set(text)) for text in texts]
    assert len(set(shingle_sets.values.tolist())) == len(
        set().union(*map(shingle_set, texts))
    )


def test_slices_cover_all_texts_and_split_after_oversized_text(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = pa.array(["abc", None, "x" * 50, "abcd", "abcd", "a"])
    assert list(words.iter_text_slices(texts)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
