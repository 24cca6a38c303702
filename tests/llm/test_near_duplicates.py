from random import Random

import pytest
from pyspark.sql.functions import lit

from quipuflow.llm import similar_texts, words
from quipuflow.llm.minhash import MinHash
from quipuflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quipuflow.llm.stars import star_components
from quipuflow.llm.workspace import workspace
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
    cluster_near_duplicates,
)
from tests.support import create_dataframe, collect_tuples


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus with chain and star clusters, exact duplicates, a quoted passage and near-threshold pairs."""
    rng = Random(1)
    edit_chain = [generate_text(rng, 120)]
    hub_text = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    while len(edit_chain) < 40:
        edit_chain.append(
            apply_random_edits(rng, rng.choice(edit_chain[-3:]), rng.randint(1, 4))
        )
    hub_variants = [
        apply_random_edits(rng, hub_text, rng.randint(2, 4)) for _ in range(60)
    ]
    quoting_texts = [
        f"{passage} {generate_text(rng, rng.randint(8, 25))}" for _ in range(40)
    ]
    borderline_texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, sizes in (("p", (79, 104)), ("q", (78, 104)))
        for size in sizes
    ]
    texts = [
        *edit_chain,
        hub_text,
        hub_text.upper(),
        *hub_variants,
        *quoting_texts,
        *borderline_texts,
        *[generate_text(rng, 30)] * 90,
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("block_load", [similar_texts.BLOCK_LOAD, 4])
def test_clusters_match_brute_force(spark, monkeypatch, block_load):
    monkeypatch.setattr(similar_texts, "BLOCK_LOAD", block_load)
    monkeypatch.setattr(words, "SLICE_BYTES", 500 * block_load)
    texts = make_edge_case_corpus()
    canonical_ids = cluster_near_duplicates(texts)
    expected = [
        (
            doc_id,
            len(shingle_set(texts[doc_id])),
            canonical_ids[doc_id],
            canonical_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]
    assert (
        collect_tuples(find_near_duplicates(documents(spark, texts.items())))
        == expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(Random(2), 80)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (6, None),
        (7, None),
        (None, text),
    ]
    expected = documents(spark, [(3, text), (6, None), (7, None), (None, text)])
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert deduplicated.columns == expected.columns and collect_tuples(
        deduplicated
    ) == collect_tuples(expected)


def test_band_count_is_derived_from_false_negative_rate():
    minhash = MinHash(band_rows=4, miss_chance=1e-3)
    assert (1 - 0.75**4) ** minhash.bands <= 1e-3 < (1 - 0.75**4) ** (minhash.bands - 1)
    assert 0.55 < minhash.least_agreement / minhash.hashes < 0.65


def test_tile_of_near_duplicates_yields_fewer_edges_than_rows(spark):
    rng, minhash = Random(3), MinHash()
    text = generate_text(rng, 200)
    near_duplicates = create_dataframe(
        spark,
        "tile int, component bigint, text string",
        [(0, i, apply_random_edits(rng, text, 1)) for i in range(50)],
    )
    edges = minhash.links(
        near_duplicates.withColumn("signature", minhash.sketch("text")["signature"])
    )
    assert collect_tuples(edges) == [(i, 0) for i in range(1, 50)]


def test_signature_collisions_do_not_create_edges(spark):
    minhash = MinHash()
    df = create_dataframe(
        spark,
        "tile int, component bigint, text string",
        [(0, 1, "a b"), (0, 2, None), (0, 3, "c d"), (0, 4, "")],
    )
    assert minhash.links(
        df.withColumn("signature", lit(bytes(2 * minhash.hashes)))
    ).isEmpty()


def test_star_components_handles_path_and_hub_graphs(spark):
    path = Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (100, 999),
        (7, 7),
        (500, 500),
    ]
    roots = connected_components({node for edge in edges for node in edge}, edges)
    with workspace(spark) as store:
        actual = collect_tuples(
            star_components(
                create_dataframe(spark, "a bigint, b bigint", [*edges, (None, 1)]),
                store,
            )
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
