"""Retrieval-augmented question answering over a passage index, with citations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    expr,
    format_string,
    get,
    isnull,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from quipuflow.functions.aggregates import collect_in_order
from quipuflow.operators.joins import lookup_join, salted_join
from quipuflow.operators.language_models import (
    TOKEN_COUNTS,
    Embedder,
    Generator,
    generate,
    with_embeddings,
)
from quipuflow.operators.similarity import find_top_k_matches
from quipuflow.staging import materialize, materialize_summary, ensure_min_partitions

PASSAGE_SEPARATOR = "\n---\n"
_PROMPT = "%s\n\nCONTEXT\n%s\n\nQUESTION\n%s"


@dataclass(frozen=True)
class CorpusConfig:
    """Settings for identifying, searching and citing indexed passages, and formatting them in prompts."""

    key: tuple[str, ...]
    # Column that restricts a question to a single file, or None to search the whole corpus.
    scope: str | None
    # SQL expression for a passage's citation, then `format_string` templates taking the citation and passage text.
    citation: str
    context_entry: str
    quotation: str
    instruction: str


def embed_questions(
    questions: DataFrame, embedder: Embedder = TOKEN_COUNTS
) -> DataFrame:
    """Add embeddings to the questions and materialize the result to avoid recomputing them."""
    return materialize(
        with_embeddings(ensure_min_partitions(questions), "question", embedder)
    )


def retrieve(
    questions: DataFrame,
    index: DataFrame,
    corpus: CorpusConfig,
    k: int,
    *extra_cols: str
) -> DataFrame:
    """Return the top `k` passages for each embedded question, with their key and any `extra_cols` from the index.

    Searching the whole corpus is expensive, so questions are deduplicated by text before an unscoped search.
    """
    columns = [*corpus.key, *extra_cols]
    if corpus.scope:
        return find_top_k_matches(
            questions, index, "question_id", columns, k, col(corpus.scope)
        )
    hashed = questions.select(
        "question_id", sha2("question", 256).alias("wording"), "embedding"
    ).dropna()
    deduplicated = materialize(hashed.drop("question_id").dropDuplicates(["wording"]))
    hits = materialize_summary(
        find_top_k_matches(deduplicated, index, "wording", columns, k), costly=True
    )
    return lookup_join(hashed.drop("embedding"), hits, ["wording"]).drop("wording")


def with_unsearched_passages(
    questions: DataFrame, index: DataFrame, corpus: CorpusConfig
) -> DataFrame:
    """Add `unsearched_passages`, the number of passages in each question's scope whose embedding call failed."""
    scope = (col(corpus.scope) if corpus.scope else lit(0)).alias("_scope")
    failed = index.where("embedding_error IS NOT NULL").select(scope)
    error_counts = materialize_summary(
        failed.groupBy("_scope").agg(count("*").alias("unsearched_passages"))
    )
    return lookup_join(
        questions.select("*", scope), error_counts, ["_scope"], "left"
    ).fillna(0, "unsearched_passages")


def answer_questions(
    questions: DataFrame,
    hits: DataFrame,
    passages: DataFrame,
    corpus: CorpusConfig,
    generator: Generator | None = None,
) -> DataFrame:
    """Return one row per question with its `hits`, the resulting `context_text` and `prompt`, `answer` and `error`.

    `questions` comes from `with_unsearched_passages`, whose count is passed through to flag answers based on an
    incomplete index. `passages` must have the corpus key, the columns used in citations and `chunk_text`. Without
    a generator, the answer quotes the top-ranked passage.
    """
    texts = passages.select(
        *corpus.key, expr(corpus.citation).alias("citation"), "chunk_text"
    )
    hits = materialize_summary(hits, costly=True)
    # Broadcast the hits if they are small. Otherwise salt the join, since a popular passage can cause skew.
    hit_texts = (
        lookup_join(texts, hits, corpus.key)
        if hits.isLocal()
        else salted_join(hits, texts, corpus.key)
    )
    hit_struct = struct(*corpus.key, "citation", "score", "chunk_text")
    hits_by_question = hit_texts.groupBy("question_id").agg(
        collect_in_order(hit_struct, "hit_rank").alias("hits")
    )

    def format_hit(template: str, hit: Column) -> Column:
        return format_string(template, hit["citation"], hit["chunk_text"])

    context = array_join(
        transform("hits", lambda hit: format_hit(corpus.context_entry, hit)),
        PASSAGE_SEPARATOR,
    )
    error = coalesce(
        when(isnull("question"), "no_question"),
        "embedding_error",
        when(size("hits") == 0, "no_context"),
    )
    # Use a sort-merge join: broadcasting the passages would run all model calls in the questions' few partitions.
    prompts = (
        questions.join(hits_by_question.hint("merge"), "question_id", "left")
        .withColumn("hits", coalesce("hits", array()))
        .withColumns({"context_text": context, "error": error})
        .withColumn(
            "prompt",
            format_string(_PROMPT, lit(corpus.instruction), "context_text", "question"),
        )
    )
    answerable = isnull("error")
    if generator is None:
        reply = struct(
            when(answerable, format_hit(corpus.quotation, get("hits", 0))).alias(
                "answer"
            ),
            "error",
        )
    else:
        reply = generate(when(answerable, col("prompt")), generator)
    return prompts.withColumn("reply", reply).select(
        "question_id",
        transform("hits", lambda hit: hit.dropFields("chunk_text")).alias("hits"),
        "context_text",
        "prompt",
        "reply.answer",
        coalesce("error", "reply.error").alias("error"),
        "unsearched_passages",
    )


def with_citations(answers: DataFrame, citations_col: str) -> DataFrame:
    """Replace each answer's hits with its distinct citations. Questions without hits report only the error."""
    output_exprs = {
        "context_text": col("context_text"),
        citations_col: array_distinct("hits.citation"),
        "prompt": col("prompt"),
    }
    output_cols = (
        when(size("hits") > 0, value).alias(name)
        for name, value in output_exprs.items()
    )
    return answers.select("question_id", *output_cols, "answer", "error")
