import hashlib
from random import Random

from pyspark.sql.functions import xxhash64

import corpus_pipeline
from quipuflow.llm.tables import BENCHMARK, CORPUS, LABELS
from quipuflow.staging import stage
from tests.llm.texts import apply_random_edits, generate_text, with_conflicting_columns
from tests.support import collect_tuples, write_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_item = generate_text(rng, 30)
    passage = generate_text(rng, 60)
    clean = {doc_id: generate_text(rng, 100) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: generate_text(rng, 40_000),
    }
    clean[63] = f"{generate_text(rng, 50)} {passage}"
    # The insult is synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 40)} wretchling" for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0], 201: apply_random_edits(rng, clean[1], 1)}
    quoting = {300: f"Quote: {passage} Unquote."}
    contaminated = {
        400: f"{generate_text(rng, 70)} {benchmark_item} {generate_text(rng, 9)}"
    }
    texts = clean | toxic | duplicates | quoting | contaminated
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    write_rows(tmp_path, CORPUS, rows + rows[:3])
    write_rows(
        tmp_path,
        LABELS,
        [
            (doc_id, None, int(doc_id in toxic))
            for doc_id in [*range(50), *range(100, 116)]
        ],
    )
    write_rows(tmp_path, BENCHMARK, [(1, benchmark_item, None)])

    docs = with_conflicting_columns(CORPUS.load(spark, str(tmp_path)))
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, apply_filter), removed in zip(
        filters, [toxic, duplicates, {}, contaminated], strict=True
    ):
        docs, remaining_ids = stage(
            apply_filter(spark, docs, str(tmp_path))
        ), remaining_ids - set(removed)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        )
    assert docs.where("NOT n_chars <=> length(text)").isEmpty()
    expected_texts = clean | {300: "Quote: Unquote."}
    assert collect_tuples(
        encode(spark, docs, str(tmp_path)).select("doc_id", "decoded_sha256")
    ) == [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]


def test_toxicity_model_trains_on_all_labelled_documents(spark, tmp_path):
    # The toxic IDs are the last that hash-based sampling would select. The insult is synthetic test data.
    doc_ids = range(27_500)
    toxic_ids = {
        row.id
        for row in spark.range(len(doc_ids)).orderBy(xxhash64("id").desc()).take(300)
    }
    texts = {
        doc_id: "you wretchling" if doc_id in toxic_ids else "good morning to you"
        for doc_id in doc_ids
    }
    write_rows(
        tmp_path,
        CORPUS,
        [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()],
    )
    write_rows(
        tmp_path,
        LABELS,
        [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in doc_ids],
    )
    filtered = corpus_pipeline.remove_toxic(
        spark, CORPUS.load(spark, str(tmp_path)), str(tmp_path)
    )
    assert (
        set(doc_ids) - {row.doc_id for row in filtered.select("doc_id").collect()}
        == toxic_ids
    )


def test_empty_corpus_yields_no_tokens(spark, tmp_path):
    write_rows(tmp_path, CORPUS, [])
    write_rows(tmp_path, LABELS, [])
    write_rows(tmp_path, BENCHMARK, [(1, generate_text(Random(2), 20), None)])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
