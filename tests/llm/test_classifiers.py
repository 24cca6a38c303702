"""Tests for the toxicity and quality classifiers, evaluated on held-out data."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import split

from quipuflow.llm import quality_classifier, queries, toxicity
from quipuflow.llm.labelled import (
    TrainingLimits,
    collect_examples,
    select_labelled_texts,
)
from quipuflow.llm.ragged import Ragged
from quipuflow.llm.tables import LABELS
from quipuflow.staging import stage
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import approx, create_dataframe, to_sorted_pandas, collect_tuples


@pytest.mark.parametrize(
    "query, label, holdout",
    [
        (queries.toxicity_scores, "toxic", (4, 2)),
        (queries.quality_scores, "quality", (5, 0)),
    ],
)
def test_held_out_accuracy(spark, large_dir, query, label, holdout):
    scored = to_sorted_pandas(query(spark, large_dir))
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % holdout[0] == holdout[1]
        for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        to_sorted_pandas(LABELS.load(spark, large_dir))
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.97
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.88


def test_toxicity_filter_detects_unseen_misspellings(spark):
    # The insults are synthetic test data.
    rng = Random(1)
    insults = ["wretchling", "scumbucket"]
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(insults) * (i % 4 == 0)} {generate_text(rng, 20)}"
        for i in range(300)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, enumerate(texts)),
        create_dataframe(spark, "doc_id bigint, toxic int", labels),
    )

    misspelt = [
        f"{generate_text(rng, 25)} {word}"
        for word in ("wretchlingg", "SCUMBUCKETS!", "wrretchling", "scumbuket")
    ]
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(30))]),
        (0, None),
        (None, "plain"),
    ]
    filtered = toxicity.drop_toxic(
        documents(spark, [*clean, *enumerate(misspelt, start=100)]), model
    )
    assert collect_tuples(filtered) == collect_tuples(documents(spark, clean))


@pytest.mark.parametrize(
    "module, fit, usual",
    [
        (toxicity, toxicity.fit_toxicity, 0.1),
        (quality_classifier, quality_classifier.fit_quality, 0.5),
    ],
)
def test_empty_labels_yield_default_score(spark, module, fit, usual):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "x")])
    model = fit(docs, create_dataframe(spark, LABELS.schema, []))
    assert [
        row[1] for row in collect_tuples(module.score_documents(docs, model))
    ] == approx([usual] * (len(EDGE_CASE_TEXTS) + 2))
    assert module.score_documents(docs.limit(0), model).isEmpty()


def test_distributed_training_matches_training_on_collected_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_ENTRIES_PER_TASK", 1_000)
    rng = Random(2)
    # The insult is synthetic test data.
    docs = documents(
        spark,
        [
            (i, f"{generate_text(rng, 30)} {'wretchling' * (i % 4 == 0)}")
            for i in range(80)
        ]
        * 2,
    )
    labels = create_dataframe(
        spark, "doc_id bigint, toxic int", [(i, int(i % 4 == 0)) for i in range(80)]
    )
    local_model = toxicity.fit_toxicity(docs, labels, toxicity.Training(epochs=5))
    distributed_model = toxicity.fit_toxicity(
        docs,
        labels,
        toxicity.Training(epochs=5, bound=TrainingLimits(9), every_row=True),
    )
    for name in ("buckets", "vectors", "weights", "biases"):
        assert np.allclose(
            getattr(distributed_model, name), getattr(local_model, name), rtol=1e-9
        )


def test_dual_coordinate_descent_finds_maximum_margin():
    ngrams = Ragged.of_sizes(np.array([0, 1, 0, 2]), np.array([1, 1, 1, 1]))
    signs = np.array([1, -1, 1, 0])
    config = quality_classifier.TrainingConfig(cost=10, tolerance=1e-7, max_epochs=200)
    weights, bias = quality_classifier.dual_coordinate_descent(
        ngrams, signs, np.array([2.0, -3.0, 1.0]), config
    )
    assert [*weights.tolist(), bias] == approx([1.0, 1.0, 0.0, 0.0], 1e-5)


def test_training_rows_are_deduplicated_and_respect_limits(spark):
    docs = documents(spark, [(i, f"{i} b c") for i in range(50)] * 2)
    labels = create_dataframe(
        spark, "doc_id bigint, toxic int", [(i, i % 2) for i in range(50)]
    )
    limits = TrainingLimits(documents=20, features=31)
    texts = select_labelled_texts(docs, labels, "toxic", limits)
    features, targets = collect_examples(
        texts, lambda text: split(text, " "), limits, stage
    )
    assert texts.count() == 20 and len(targets) == 10
    assert [int(words[0]) % 2 for words in features.to_pylist()] == targets.tolist()
