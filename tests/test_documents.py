"""Tests for report ingestion, retrieval and question answering. All texts, files and model responses are synthetic."""

import json
import re
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from quipuflow.operators.language_models import Embedder, count_hashed_tokens
from quipuflow.plain_sql import build_standalone_sql
from quipuflow.plans.documents import hosted, jobs, queries, reports, vectors
from quipuflow.sources.pages import read_reports
from quipuflow.sources.tables import (
    DOCUMENTS,
    QUESTION_LIST,
    QUESTIONS,
    REPORT_FILES,
    SHEET_FILES,
)
from quipuflow.staging import settings
from tests import brute_force
from tests.support import (
    approx,
    create_dataframe,
    get_physical_plan,
    read_rows,
    run_sql,
    collect_tuples,
    write_rows,
)
from tests.workbook_builder import build_rows_xml, build_workbook

FIXED_TIMESTAMP = datetime(2026, 1, 1)


def make_report_rows(*texts: str | None) -> list[tuple]:
    return [
        (i, f"report-{i}.txt", FIXED_TIMESTAMP, text) for i, text in enumerate(texts)
    ]


@given(
    st.lists(
        st.text("aAñÑΣσİ漢٣7²½_-¿ \n\x00\xa0\N{COMBINING ACUTE ACCENT}🚚"), min_size=1
    )
)
def test_default_embedder_counts_hashed_tokens(texts):
    assert np.array_equal(
        count_hashed_tokens(texts), [brute_force.token_counts(text) for text in texts]
    )


def test_chunks_are_numbered_per_report_and_do_not_span_pages(spark):
    chunks = reports.chunk_reports(
        create_dataframe(
            spark,
            REPORT_FILES.schema,
            make_report_rows("a b c\f \n\fd-\ne f\f", None, ""),
        ),
        2,
    )
    assert collect_tuples(chunks, "chunk_no") == [
        (0, 1, 1, 2, "a b"),
        (0, 2, 1, 1, "c"),
        (0, 3, 3, 2, "de f"),
    ]


def test_tables_are_extracted_between_first_markers(spark):
    pages = [
        "x\n\tSan José  12\r\n\na  b   c  d\nFin\nFin  2",
        "Fin\nSan José\nFin",
        "San José",
        "San José  Fin",
    ]
    reports_df = create_dataframe(
        spark, REPORT_FILES.schema, make_report_rows("\f".join(pages))
    )
    lines = reports.report_tables(
        reports_df, "San José", "Fin", ["name", "first", "rest"]
    )
    assert [line[1:] for line in collect_tuples(lines, "page_no", "line_no")] == [
        (1, 1, "San José", "12", ""),
        (1, 2, "", "", ""),
        (1, 3, "a", "b", "c  d"),
        (1, 4, "Fin", "", ""),
        (4, 1, "San José", "Fin", ""),
    ]


def test_ingests_pages_from_text_file_directory(spark, tmp_path):
    (tmp_path / "in" / "nested").mkdir(parents=True)
    (tmp_path / "in" / "nested" / "a.txt").write_bytes("añ\r\no\fdos\f".encode())
    pages = jobs.ingest_pages(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), from_folder=True
    )["pages"]
    assert collect_tuples(pages.select("page_no", "page_text")) == [
        (1, "añ\r\no"),
        (2, "dos"),
        (3, ""),
    ]


def test_pdf_ingestion_uses_supplied_extractor(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in {
        "a.pdf": b"uno|d\fos",
        "b.PDF": b"\xff",
        "c.txt": b"other",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    outputs = jobs.ingest_pdfs(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        lambda data: data.decode().split("|"),
    )
    assert collect_tuples(outputs["pages"].select("page_no", "page_text")) == [
        (1, "uno"),
        (2, "d\nos"),
    ]
    (rejected,) = outputs["rejected"].collect()
    assert (
        rejected.file_path.endswith("b.PDF")
        and "UnicodeDecodeError" in rejected.problem
    )


def test_each_text_is_embedded_once_per_embedder(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"
    store_dir = str(tmp_path / "out")

    def embed(texts: list[str]) -> list[list[float]]:
        with call_log_path.open("a") as log:
            log.write("".join(texts))
        return [[1.0]] * len(texts)

    for load_no, (name, text) in enumerate(
        [("m", "a\fa\fb"), ("m", "b\fc"), ("m", "a\fc"), ("other", "a")], start=1
    ):
        path = write_rows(tmp_path, REPORT_FILES, make_report_rows(text, text))
        jobs.refresh_vector_store(
            spark, path, store_dir, load_no, Embedder(name, embed, 1)
        )
    assert sorted(call_log_path.read_text()) == ["a", "a", "b", "c"]
    vectors_df = spark.read.parquet(f"{store_dir}/vectors").select(
        "first_load", "chunk_text", "embedder"
    )
    expected = [(1, "a", "m"), (1, "b", "m"), (2, "c", "m"), (4, "a", "other")]
    assert collect_tuples(vectors_df, "first_load", "chunk_text") == expected


def test_failed_chunks_are_reported_and_retried_on_next_load(spark, tmp_path):
    path = write_rows(tmp_path, REPORT_FILES, make_report_rows("1\fx", "x"))
    store_dir = str(tmp_path / "out")
    numeric_embedder = Embedder("m", lambda texts: [[float(text)] for text in texts], 1)
    first_run = jobs.refresh_vector_store(spark, path, store_dir, 1, numeric_embedder)
    assert collect_tuples(
        first_run["failed_chunks"].select("report_id", "chunk_no")
    ) == [(0, 2), (1, 1)]
    second_run = jobs.refresh_vector_store(
        spark, path, store_dir, 2, Embedder("m", lambda texts: [[0.0]] * len(texts), 1)
    )
    assert collect_tuples(second_run["vectors"].select("chunk_text", "first_load")) == [
        ("1", 1),
        ("x", 2),
    ]
    assert second_run["failed_chunks"].isEmpty()


def test_querying_index_with_mismatched_embedder_raises(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    other_embedder = Embedder("other", count_hashed_tokens, 256)
    jobs.build_report_index(spark, REPORT_FILES.location(small_dir), output_dir)
    with pytest.raises(ValueError, match="not other"):
        jobs.answer_report_questions(
            spark,
            QUESTIONS.location(small_dir),
            output_dir,
            output_dir,
            embedder=other_embedder,
        )


def test_document_answers_match_brute_force(spark, tmp_path):
    texts = [
        "el perro ladra",
        "El  perro\nladra",
        None,
        "",
        "100% gato",
        "un gato y un perro",
    ]
    write_rows(tmp_path, DOCUMENTS, enumerate(texts))
    write_rows(
        tmp_path,
        QUESTION_LIST,
        enumerate(questions := ["¿ladra el perro?", "%s gato", "?"]),
    )
    doc_vectors = {
        doc_id: brute_force.token_counts(text)
        for doc_id, text in enumerate(texts)
        if text is not None
    }
    answers = collect_tuples(queries.document_question_answers(spark, str(tmp_path)))
    assert len(answers) == len(questions)
    for item_id, doc_ids, scores, context, prompt, answer in answers:
        expected_matches = brute_force.top_k_matches(
            brute_force.token_counts(questions[item_id]), doc_vectors, 3
        )
        assert list(zip(doc_ids, scores)) == approx(expected_matches)
        assert (
            context == "\n---\n".join(texts[doc_id] for doc_id in doc_ids)
            and answer == texts[doc_ids[0]]
        )
        assert context in prompt and prompt.endswith(questions[item_id])


def test_failed_model_calls_are_recorded_without_failing_job(spark, scale, tmp_path):
    def embed(texts: list[str]) -> list[list[float]]:
        if any("veneno" in text for text in texts):
            raise TimeoutError("no reply")
        return [
            [text.count("uno"), text.count("dos")][: 1 if text == "corto" else 2]
            for text in texts
        ]

    def generate(prompt: str) -> str:
        return {"uno": "primera", "dos": "segunda"}[prompt.split()[-1]]

    questions = [
        (0, None, "dos"),
        (0, None, "veneno"),
        (0, None, "tres"),
        (0, None, "corto"),
        (None, 7, "uno"),
    ]
    workbook = build_workbook({"Plan de Operaciones": build_rows_xml(["a"], ["uno"])})
    paths = (
        write_rows(
            tmp_path,
            QUESTIONS,
            [
                (i, FIXED_TIMESTAMP, *question, None, None, None)
                for i, question in enumerate(questions)
            ],
        ),
        write_rows(tmp_path, REPORT_FILES, make_report_rows("uno\fveneno\fdos")),
        write_rows(tmp_path, SHEET_FILES, [(7, "a.xlsx", FIXED_TIMESTAMP, workbook)]),
    )
    outputs = hosted.answer_with_hosted_models(
        spark, *paths, str(tmp_path / "out"), Embedder("test", embed, 2), generate
    )
    assert collect_tuples(
        outputs["answers"].select("question_id", "citations", "answer")
    ) == [
        (0, ["3", "1"], "segunda"),
        (1, [], None),
        (2, ["1", "3"], None),
        (3, [], None),
        (4, ["1-1"], "primera"),
    ]
    assert collect_tuples(
        outputs["failed_calls"].select("question_id", "chunk_no", "call")
    ) == [
        (1, None, "embed_question"),
        (2, None, "generate"),
        (3, None, "embed_question"),
        (None, 2, "embed_chunk"),
    ]


def test_model_responses_are_classified_strictly(spark):
    def make_chat_body(content) -> str:
        return json.dumps(
            {"error": None, "choices": [{"message": {"content": content}}, 5]}
        )

    def make_embedding_body(values: str) -> str:
        return f' {{"data": [{{"embedding": {values}}}]}}\n'

    not_single_object = [None, "", "null", "[{}]", "{} {}", "{},{}", '{},"x"]', "{}]"]
    nonstandard_json = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
    ]
    error_bodies = [
        f'{{"error": {value}}}' for value in ("false", '"null"', '{"message": 5}')
    ]
    cases = [
        ("chat", 200, make_chat_body(' "ñ"\n'), ("ok", None, ' "ñ"\n', None)),
        (
            "chat",
            200,
            make_chat_body("hi")[:-1] + ', "usage": {"a": 1, "a": 2}}',
            ("ok", None, "hi", None),
        ),
        ("chat", 399, make_chat_body(""), ("ok", None, "", None)),
        (
            "embedding",
            200,
            make_embedding_body("[1, -0.25, 1e-3]"),
            ("ok", [1.0, -0.25, 0.001], None, None),
        ),
        ("chat", None, make_chat_body("a"), ("http_error", None, None, None)),
        ("chat", 400, '{"error": {"message": "no"}}', ("http_error", None, None, "no")),
        *(
            ("chat", 200, body, ("bad_json", None, None, None))
            for body in not_single_object + nonstandard_json
        ),
        *(
            ("chat", 200, body, ("api_error", None, None, None))
            for body in error_bodies
        ),
        *(
            ("chat", 200, body, ("bad_format", None, None, None))
            for body in (
                make_chat_body(5),
                make_chat_body(None),
                make_embedding_body("[1]"),
            )
        ),
        *(
            (
                "embedding",
                200,
                make_embedding_body(values),
                ("bad_format", None, None, None),
            )
            for values in ("[]", '["1"]', "[1, null]", "[true]", "[[1]]", '"[1]"', "1")
        ),
    ]
    rows = [
        (i, FIXED_TIMESTAMP, None, None, None, *case[:3])
        for i, case in enumerate(cases)
    ]
    unknown_kind_row = (99, FIXED_TIMESTAMP, None, None, None, "Chat", 200, "{}")
    parsed_df = vectors.parse_replies(
        create_dataframe(spark, QUESTIONS.schema, [*rows, unknown_kind_row])
    )
    assert [row[1:] for row in collect_tuples(parsed_df)] == [case[3] for case in cases]


def parse_response(kind: str, http_status: int | None, raw_body: str | None) -> tuple:
    """Parse a model response into (status, vector, answer), assuming its JSON fields have the expected types."""
    if http_status is None or http_status >= 400:
        return "http_error", None, None
    try:
        body = dict(json.loads(raw_body).items())
    except (TypeError, ValueError, AttributeError):
        return "bad_json", None, None
    if body.get("error") is not None:
        return "api_error", None, None
    try:
        vector = body["data"][0]["embedding"] or None if kind == "embedding" else None
        answer = body["choices"][0]["message"]["content"] if kind == "chat" else None
    except LookupError:
        vector = answer = None
    return "bad_format" if vector is None and answer is None else "ok", vector, answer


def test_recorded_response_parsing_matches_stdlib_json(spark, rough_dir):
    expected = sorted(
        (
            row["question_id"],
            *parse_response(row["reply_kind"], row["http_status"], row["reply_body"]),
        )
        for row in read_rows(rough_dir, QUESTIONS)
        if row["reply_kind"] in ("embedding", "chat")
    )
    assert (
        collect_tuples(
            queries.model_reply_extraction(spark, rough_dir).drop("error_message")
        )
        == expected
    )


def test_approximate_library_search_has_high_recall(spark, rough_dir):
    exact = run_sql(build_standalone_sql("library_search"), rough_dir).to_pandas()
    actual = queries.library_search_approx(spark, rough_dir).toArrow().to_pandas()
    min_exact_scores = (
        exact.groupby("question_id").score.min()[actual.question_id].to_numpy()
    )
    assert (
        len(actual) == len(exact)
        and (actual.score >= min_exact_scores - 1e-9).mean() >= 0.9
    )


def test_only_duplicate_reports_are_shuffled(spark, tmp_path):
    rows = make_report_rows(*(f"texto {i}" for i in range(200)))
    deduplicated_df = read_reports(
        spark, write_rows(tmp_path, REPORT_FILES, rows + rows[190:] * 2)
    )
    assert collect_tuples(deduplicated_df) == rows
    # Rows that remain in the scan's single partition, in file order, have not been shuffled.
    report_partitions = deduplicated_df.select(
        "report_id", spark_partition_id()
    ).collect()
    assert [
        report_id for report_id, partition in report_partitions if partition == 0
    ] == list(range(190))


def test_table_marker_filter_is_pushed_down_to_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(
            reports.report_tables(read_reports(spark, REPORT_FILES.location(small_dir)))
        )
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema: \S*report_text", plan
    )
    assert pushed_filters and all(
        f"StringContains(report_text,{reports.TABLE_END})" in filters
        for filters in pushed_filters
    )


def test_answers_report_unsearched_passages_when_index_is_incomplete(spark, tmp_path):
    def embed(texts: list[str]) -> list[list[float]]:
        return [[1 / (len(text) < 10)] for text in texts]

    embedder = Embedder("short texts only", embed, 1)
    output_dir = str(tmp_path)
    report_rows = make_report_rows("uno\fdemasiado largo\fy este también", "dos")
    jobs.build_report_index(
        spark,
        write_rows(tmp_path, REPORT_FILES, report_rows),
        output_dir,
        embedder=embedder,
    )
    questions_path = write_rows(
        tmp_path,
        QUESTIONS,
        [(i, FIXED_TIMESTAMP, i, None, "¿qué?", None, None, None) for i in (0, 1)],
    )
    answers = jobs.answer_report_questions(
        spark, questions_path, output_dir, output_dir, embedder=embedder
    )["answers"]
    assert collect_tuples(answers.select("unsearched_passages", "answer")) == [
        (0, "dos (Page 1)"),
        (2, "uno (Page 1)"),
    ]
