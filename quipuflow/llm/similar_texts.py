"""Group similar texts with MinHash LSH banding, without enumerating all pairs in a bucket.

1. Deduplicate texts with identical shingle sets.
2. Select a hub for each shared bucket: the member with the most collisions. Buckets with the same hub are merged
   into one neighbourhood, so a group of near-duplicates is compared roughly once instead of once per band.
3. Split each neighbourhood into bounded-size blocks that all include the hub. Link similar texts within each block
   and compute connected components. This is linear in the number of texts and connects most of a very large group.
4. Texts in a split neighbourhood that remain in different components may still be similar. Prune them with an
   exact bound and compare the rest block against block, so that every collision is covered.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    struct,
)

from quipuflow.llm.minhash import MinHash
from quipuflow.llm.stars import star_components
from quipuflow.llm.workspace import (
    Store,
    join_texts,
    aggregate_for_skew_join,
    workspace,
)
from quipuflow.staging import stage

# Target number of texts per block. A long text counts as one extra text for every `LOAD_SHINGLES` shingles.
BLOCK_LOAD = 256
LOAD_SHINGLES = 4_096

# Takes the column names of a text and of its component's first text, and returns whether to keep them separate.
ExemptionPredicate = Callable[[str, str], Column]


def group_similar(
    texts: DataFrame, minhash: MinHash, is_exempt: ExemptionPredicate | None = None
) -> DataFrame:
    """Cluster rows by `text` similarity, returning `n_shingles` and `component` for each distinct numeric `id`.

    The component is the minimum id reachable through similar texts. A text without words matches nothing. Rows
    sharing an id are treated as duplicates, and rows with a null id are dropped. A text matching `is_exempt` moves
    to a separate component with its own duplicates; texts transitively linked through it stay connected.
    """
    texts = texts.select("id", "text").where("id IS NOT NULL")
    with workspace(texts.sparkSession) as store:
        sketches = store(
            texts.select("id", minhash.sketch("text").alias("sketch")).select(
                "id", "sketch.*"
            )
        )
        grouped_sketches = sketches.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "signature"
        )
        distinct_sets = store(grouped_sketches.agg(F.min("id").alias("id")))
        members = _neighbourhoods(distinct_sets, minhash, store)
        colliding = distinct_sets.select("id", "signature").join(
            members, "id", "left_semi"
        )
        candidates = store(join_texts(texts, colliding, "id").dropDuplicates(["id"]))

        blocks = _blocks(members).withColumn("component", col("id"))
        components = star_components(
            minhash.links(blocks.join(candidates, "id")), store
        )
        if (
            tiles := _remaining_tiles(members, components, candidates, minhash, store)
        ) is not None:
            merged = star_components(minhash.links(tiles.join(candidates, "id")), store)
            relabelled = _with_component(
                components.toDF("member", "old"), "old", merged
            ).select("member", "component")
            components = merged.union(relabelled)
        if is_exempt:
            components = store(_drop_exempt_members(components, candidates, is_exempt))

        digest_components = _with_component(distinct_sets, "id", components).select(
            "digest", "component"
        )
        return stage(
            sketches.join(digest_components, "digest", "left")
            .groupBy("id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(coalesce("component", "id")).alias("component"),
            )
        )


def _with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF(node, "component"), node, "left")
    return joined.withColumn("component", coalesce("component", node))


def _drop_exempt_members(
    components: DataFrame, candidates: DataFrame, is_exempt: ExemptionPredicate
) -> DataFrame:
    """Return the non-exempt members. The join is salted by replicating a component's first text to each block."""
    texts = candidates.select("id", "text")
    block_counts = aggregate_for_skew_join(
        components, "component", blocks=ceil(count("*") / BLOCK_LOAD)
    )
    with_counts = components.toDF("id", "component").join(block_counts, "component")
    members = join_texts(
        texts,
        with_counts.selectExpr(
            "id", "component", "pmod(xxhash64(id), blocks) AS block"
        ),
        "id",
    )
    first_texts = join_texts(
        texts.toDF("component", "first_text"), block_counts, "component"
    )
    replicated = first_texts.selectExpr(
        "component", "first_text", "explode(sequence(0, blocks - 1)) AS block"
    )
    pairs = members.join(replicated, ["component", "block"])
    return pairs.where(~is_exempt("text", "first_text")).select("id", "component")


def _neighbourhoods(
    distinct_sets: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Map each colliding `id` to the `hub` of each of its buckets, with its `load` and the hub's number of `blocks`."""
    entries = minhash.buckets(
        distinct_sets.selectExpr(
            "id", "signature", f"1 + n_shingles div {LOAD_SHINGLES} AS load"
        )
    )
    shared_buckets = aggregate_for_skew_join(entries, "bucket", size=count("*")).where(
        "size > 1"
    )
    n_collisions = F.sum("size").over(Window.partitionBy("id"))
    collisions = store(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "id", "load", n_collisions.alias("reach")
        )
    )
    hubs = aggregate_for_skew_join(
        collisions, "bucket", hub=F.min(struct(-col("reach"), "id"))["id"]
    )
    members = store(
        collisions.join(hubs, "bucket").select("hub", "id", "load").distinct()
    )
    return store(
        members.join(
            aggregate_for_skew_join(
                members, "hub", blocks=ceil(F.sum("load") / BLOCK_LOAD)
            ),
            "hub",
        )
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Assign each member to a block, keyed by `tile`. A hub is replicated to every block of its neighbourhood."""
    block_ids_expr = (
        "if(id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, id), blocks)))"
    )
    assignments = members.selectExpr("hub", "id", f"explode({block_ids_expr}) AS block")
    return assignments.selectExpr("xxhash64(hub, block) AS tile", "id")


def _remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    store: Store,
) -> DataFrame | None:
    """Build tiles covering every pair of texts in a split neighbourhood that could still merge two components.

    Blocks of a neighbourhood's largest component are not paired together. Return None if no neighbourhood was split.
    """
    split_members = members.where("blocks > 1").drop("blocks")
    if split_members.isEmpty():
        return None
    labelled = store(_with_component(split_members, "id", components))
    eligible = store(
        labelled.join(
            _cross_component_candidates(labelled, candidates, minhash),
            "id",
            "left_semi",
        )
    )
    component_loads = eligible.groupBy("hub", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = aggregate_for_skew_join(
        component_loads,
        "hub",
        main=F.max(struct("load", "component"))["component"],
        main_blocks=ceil(F.max("load") / BLOCK_LOAD),
        stray_blocks=ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD),
    )
    block_expr = "if(component = main, stray_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), stray_blocks))"
    paired_blocks_expr = (
        "sequence(0, stray_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    return (
        eligible.join(layouts.where("stray_blocks > 0"), "hub")
        .selectExpr(
            "hub",
            "id",
            "component",
            f"{block_expr} AS own",
            f"explode({paired_blocks_expr}) AS met",
        )
        .selectExpr(
            "xxhash64(hub, least(own, met), greatest(own, met)) AS tile",
            "id",
            "component",
        )
    )


def _cross_component_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ids whose fraction of shingles shared with other components meets the similarity threshold.

    Any cross-component link requires this. The check prunes, in linear time, the many texts that share a bucket
    only because they quote the same passage.
    """
    texts = candidates.join(members.select("id", "component").distinct(), "id")
    shingle_sets = texts.select(
        "id", "component", minhash.shingle_set("text").alias("shingles")
    )
    shingles = shingle_sets.select(
        "id", "component", explode_outer("shingles").alias("shingle")
    )
    shared_flags = aggregate_for_skew_join(
        shingles, "shingle", is_shared=F.min("component") != F.max("component")
    )
    threshold = minhash.threshold
    meets_threshold = (
        count_if("is_shared") * threshold.denominator
        >= count("*") * threshold.numerator
    )
    return (
        shingles.join(shared_flags, "shingle")
        .groupBy("id")
        .agg(meets_threshold.alias("enough"))
        .where("enough")
    )
