"""Tests for workbook and CSV ingestion. All file contents, including the corrupt files, are synthetic."""

import csv
import html
import io
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import batched
from random import Random
from zipfile import ZipFile

import pytest

from quipuflow.operators.answering import with_citations
from quipuflow.plans.workbooks import jobs, operations, queries
from quipuflow.sources import csv_files, workbooks
from quipuflow.sources.sheets import read_sheet
from quipuflow.sources.tables import CUSTOMER_REVENUE, QUESTIONS, SHEET_FILES
from tests import brute_force
from tests.support import (
    create_dataframe,
    to_sorted_pandas,
    read_rows,
    collect_tuples,
    write_rows,
)
from tests.workbook_builder import build_rows_xml, build_workbook

PLAN_SHEET = operations.PLAN_SHEET
CSV_HEADER = "workshop_id,workshop_name,district,bays,hourly_rate,opened_on\n"


def create_uploads_df(spark, suffix: str, *contents: bytes | None):
    rows = [
        (file_id, f"upload-{file_id}{suffix}", datetime(2026, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return create_dataframe(spark, SHEET_FILES.schema, rows)


def test_parses_all_cell_types(spark):
    cells = {
        '<c t="s"><v>0</v></c>': ("text", " rich text\r"),
        '<c t="str"><f>A1</f><v>12</v></c>': ("text", "12"),
        "<c><f>1+2</f><v>3.0</v></c>": ("number", "3"),
        "<c><v>1.5E-7</v></c>": ("number", "0.00000015"),
        '<c s="3"><v>0.10000000000000001</v></c>': ("number", "0.1"),
        '<c t="b"><v>0</v></c>': ("boolean", "FALSE"),
        '<c s="1"><v>46023.75</v></c>': ("date", "2026-01-01"),
        '<c s="2"><v>59</v></c>': ("date", "1900-02-28"),
        '<c s="1"><v>1e20</v></c>': ("number", "100000000000000000000"),
        '<c t="d"><v>2026-03-04T05:06:07</v></c>': ("date", "2026-03-04"),
        '<c s="1"/>': ("empty", None),
        '<c t="e"><v>#N/A</v></c>': ("empty", None),
    }
    rows_xml = (
        build_rows_xml([" value\t"])
        + "".join(f"<row>{cell}</row>" for cell in cells)
        + '<row><c r="Z99" s="1"/></row>'
    )
    shared_strings_xml = (
        "<si><r><t> rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    blocks_df = workbooks.extract_sheet_blocks(
        create_uploads_df(
            spark,
            ".xlsx",
            build_workbook({"Notas": "", PLAN_SHEET: rows_xml}, shared_strings_xml),
        ),
        PLAN_SHEET,
    )
    expected = [
        (0, row_no, 1, "VALUE", *cell)
        for row_no, cell in enumerate(cells.values(), start=1)
    ]
    assert (
        collect_tuples(workbooks.explode_sheet_cells(blocks_df), "row_no") == expected
    )


def test_cell_grid_starts_at_a1_and_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "CELLS_PER_BLOCK", 4)
    single_cell_xml = '<row r="6"><c r="B6" s="1"><v>1</v></c></row>'
    content = build_workbook(
        {"a": "", "b": single_cell_xml}, settings='<workbookPr date1904="1"/>'
    )
    cells_df = workbooks.explode_sheet_cells(
        workbooks.extract_sheet_blocks(create_uploads_df(spark, ".xlsx", content), 2)
    )
    empty_cells = [
        (0, row_no, column_no, f"V{column_no}", "empty", None)
        for row_no in range(1, 6)
        for column_no in (1, 2)
    ]
    assert collect_tuples(cells_df, "row_no", "column_no") == empty_cells[:-1] + [
        (0, 5, 2, "V2", "date", "1904-01-02")
    ]


def test_invalid_workbooks_are_rejected_with_a_reason(spark):
    cases = [
        (None, "no_content"),
        (build_workbook({PLAN_SHEET: build_rows_xml(["a"], [1])})[:-40], "unreadable"),
        (
            build_workbook({PLAN_SHEET: build_rows_xml(["a"], [1]) + "<row>"}),
            "unreadable",
        ),
        (build_workbook({"Otra": build_rows_xml(["a"], [1])}), "missing_sheet"),
        (build_workbook({PLAN_SHEET: build_rows_xml(["a"])}), "empty_sheet"),
        (
            build_workbook({PLAN_SHEET: build_rows_xml(["item ", "ITEM"], [1, 2])}),
            "duplicate_headers",
        ),
        (
            build_workbook({PLAN_SHEET: build_rows_xml(["v2", None], [1, 2])}),
            "duplicate_headers",
        ),
    ]
    blocks_df = workbooks.extract_sheet_blocks(
        create_uploads_df(spark, ".xlsx", *(content for content, _ in cases)),
        PLAN_SHEET,
    )
    assert [
        problem
        for *_, problem in collect_tuples(workbooks.get_rejected_workbooks(blocks_df))
    ] == [reason for _, reason in cases]
    assert workbooks.explode_sheet_cells(blocks_df).isEmpty()


def parse_csv_with_stdlib(content: bytes) -> list[list[str]]:
    return [
        fields
        for fields in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if fields
    ][1:]


def test_csv_parsing_matches_stdlib(spark):
    rng = Random(11)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "a", "ñ ", "\\"]
    contents = [
        "".join(rng.choices(tokens, k=rng.randrange(30))).encode("utf-8-sig")
        for _ in range(500)
    ]
    contents.append(b'h\n"' + b'x""' * 30_000 + b'"' + b"," * 30_000)
    records_df = csv_files.parse_csv_records(
        create_uploads_df(spark, ".csv", *contents, None)
    ).select("file_id", "record_no", "fields")
    expected = [
        (file_id, *entry)
        for file_id, content in enumerate(contents)
        for entry in enumerate(parse_csv_with_stdlib(content), 1)
    ]
    assert collect_tuples(records_df, "file_id", "record_no") == expected


def test_workshop_csv_scan_matches_stdlib(spark, rough_dir):
    expected = sorted(
        (
            upload["file_id"],
            record_no,
            *(None if text in ("", "NA") else text for text in fields[:3]),
        )
        for upload in read_rows(rough_dir, SHEET_FILES)
        if upload["file_path"].endswith(".csv") and upload["file_bytes"]
        for record_no, fields in enumerate(
            parse_csv_with_stdlib(upload["file_bytes"]), start=1
        )
        if len(fields) == 6
    )
    assert [
        row[:5]
        for row in collect_tuples(
            queries.workshop_csv_scan(spark, rough_dir), "file_id", "record_no"
        )
    ] == expected


def test_plans_join_to_workshops_from_a_folder(spark, scale, tmp_path):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    plan_xml = build_rows_xml(
        ["workshop_id", "Item"], ["T1", "a"], ["t1", "b"], [None, None], [7, "d"]
    )
    (uploads_dir / "plan.xlsx").write_bytes(build_workbook({PLAN_SHEET: plan_xml}))
    (uploads_dir / "broken.xlsx").write_bytes(b"PK")
    records = "T1,Uno, Sur,3,4.5,2020-02-29\nT1,Uno,NA,3.0,x,2021-02-29\n"
    records += '\nshort,record\nNA,"Sin, id",,,,\n7,Siete,,,,,\n'
    (uploads_dir / "directory.csv").write_text(CSV_HEADER + records)
    outputs = jobs.join_plans_to_workshops(
        spark,
        str(uploads_dir),
        str(uploads_dir),
        str(tmp_path / "out"),
        from_folder=True,
    )

    assert collect_tuples(
        outputs["plan_rows"].drop("file_id", "directory_id"), "row_no", "record_no"
    ) == [
        (1, "a", "T1", 1, "Uno", " Sur"),
        (1, "a", "T1", 2, "Uno", None),
        (2, "b", "t1", None, None, None),
        (3, None, None, 4, "Sin, id", None),
        (4, "d", "7", None, None, None),
    ]
    typed_df = outputs["records"].select(
        "record_no", "bays", "hourly_rate", "opened_on"
    )
    assert collect_tuples(typed_df)[:2] == [
        (1, 3, 4.5, date(2020, 2, 29)),
        (2, None, None, None),
    ]
    malformed_df = outputs["malformed_records"].select("record_no", "problem")
    assert collect_tuples(malformed_df) == [
        (3, "too_few_fields"),
        (5, "too_many_fields"),
    ]
    assert collect_tuples(outputs["rejected_files"].select("problem")) == [
        ("unreadable",)
    ]


def test_category_summary_aggregates_only_numeric_cells(spark):
    values = [
        ["a", 1],
        ["a", 2],
        ["a", 9],
        ["a", 10],
        ["a", "99"],
        ["NA", 4],
        ["b", None],
    ]
    rows_xml = build_rows_xml(["CATEGORY", "UNIT_VALUE"], *values)
    uploads_df = create_uploads_df(
        spark,
        ".xlsx",
        build_workbook({PLAN_SHEET: rows_xml}),
        build_workbook({PLAN_SHEET: build_rows_xml(["OTHER"], [None], [5])}),
    )
    summary_df = operations.summarize_categories(
        workbooks.explode_sheet_rows(
            workbooks.extract_sheet_blocks(uploads_df, PLAN_SHEET)
        )
    )
    assert collect_tuples(summary_df) == [
        ("NA", 3, 1, 4.0, 4.0),
        ("a", 5, 4, 5.5, 5.5),
        ("b", 1, 0, None, None),
    ]


def test_questions_are_answered_from_row_chunks(spark, tmp_path):
    rows_xml = build_rows_xml(
        ["item", "n"], *([f"pieza{i}", i or None] for i in range(85))
    )
    timestamp = datetime(2026, 1, 1)
    output_dir = str(tmp_path / "out")
    files_path = write_rows(
        tmp_path,
        SHEET_FILES,
        [(5, "plan.xlsx", timestamp, build_workbook({PLAN_SHEET: rows_xml}))],
    )
    outputs = jobs.build_sheet_index(spark, files_path, output_dir)
    chunks = collect_tuples(
        outputs["index"].select("chunk_no", "row_start", "row_end", "chunk_text")
    )
    assert [chunk[:3] for chunk in chunks] == [(1, 1, 40), (2, 41, 80), (3, 81, 85)]
    assert chunks[0][3].startswith(
        "Rows 1-40:\nITEM=pieza0 | N=NA\nITEM=pieza1 | N=1\n"
    )
    assert collect_tuples(outputs["counts"]) == [(85, 3, 0)]

    cases = [(1, 5, "¿Pieza83?"), (2, 6, "¿Pieza83?"), (3, 5, None), (4, None, "otra")]
    questions = [
        (question_id, timestamp, None, file_id, text, None, None, None)
        for question_id, file_id, text in cases
    ]
    answers_df = jobs.answer_sheet_questions(
        spark, write_rows(tmp_path, QUESTIONS, questions), output_dir, output_dir
    )["answers"]
    (_, context, citations, _, answer, error), *failed_rows = collect_tuples(
        with_citations(answers_df, "cited_rows")
    )
    assert (citations[0], len(citations), answer, error) == (
        "81-85",
        3,
        f"{chunks[2][3]} (Rows 81-85)",
        None,
    )
    assert context.startswith(f"[Rows 81-85]\n{chunks[2][3]}\n---\n[Rows ")
    assert failed_rows == [
        (2, *[None] * 4, "no_context"),
        (3, *[None] * 4, "no_question"),
    ]


def test_read_sheet_normalizes_headers_from_workbook_or_parquet(spark, tmp_path):
    header = [" key_id", "Customer_ID", "VENTAS", "workshop_revenue "]
    aliases = {"vehicle_revenue": "ventas"}
    rows_xml = build_rows_xml(header, ["k", 7, 1.5, "s/i"], [None, "c", 2, 3])
    (tmp_path / "clientes.xlsx").write_bytes(build_workbook({"Hoja": rows_xml}))
    expected = [(1, "7", "k", 1.5, None), (2, "c", None, 2.0, 3.0)]
    assert (
        collect_tuples(
            read_sheet(
                spark, str(tmp_path / "clientes.xlsx"), CUSTOMER_REVENUE, aliases
            )
        )
        == expected
    )

    raw_df = create_dataframe(spark, CUSTOMER_REVENUE.schema, expected).toDF(
        "Row_Id ", header[1], header[0], *header[2:]
    )
    raw_df.write.parquet(str(tmp_path / "table"))
    assert (
        collect_tuples(
            read_sheet(spark, str(tmp_path / "table"), CUSTOMER_REVENUE, aliases)
        )
        == expected
    )
    for source in ("clientes.xlsx", "table"):
        with pytest.raises(ValueError, match="vehicle_revenue"):
            read_sheet(spark, str(tmp_path / source), CUSTOMER_REVENUE, {})


def extract_cells_with_regex(content: bytes) -> dict[tuple[int, int], str | None]:
    """Return plan sheet cell text by zero-based (row, column). Uses no XML parser, so only handles simple markup."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(
        f'name="{PLAN_SHEET}"[^>]*r:id="(\\w+)"', parts["xl/workbook.xml"]
    )[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{relationship_id}"[^>]*Target="(.*?)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
    ]
    shared_strings = re.findall(
        "<t[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    cell_texts = {}
    for column_letter, row, attributes, text in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>.*?([^>]*)</[vt]>', sheet_xml, re.DOTALL
    ):
        if 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif 't="b"' in attributes:
            text = ["FALSE", "TRUE"][int(text)]
        elif 's="1"' in attributes:
            text = str(date(1899, 12, 30) + timedelta(float(text)))
        elif "t=" not in attributes:
            text = format(Decimal(repr(float(text))).normalize(), "f")
        cell_texts[int(row) - 1, ord(column_letter) - ord("A")] = (
            None if 't="e"' in attributes else html.unescape(text)
        )
    return cell_texts


def test_ingested_cells_and_chunks_match_reference_parser(spark, rough_dir):
    cells = to_sorted_pandas(
        queries.workbook_cell_ingest(spark, rough_dir), "file_id", "row_no", "column_no"
    )
    contents = {
        upload["file_id"]: upload["file_bytes"]
        for upload in read_rows(rough_dir, SHEET_FILES)
    }
    expected_chunks = []
    for file_id, file_cells in cells.groupby("file_id"):
        cell_texts = extract_cells_with_regex(contents[file_id])
        rows, columns = (range(max(positions) + 1) for positions in zip(*cell_texts))
        assert file_cells.cell_text.tolist() == [
            cell_texts.get((row, column)) for row in rows[1:] for column in columns
        ]
        row_texts = (
            (file_cells.column_name + "=" + file_cells.cell_text.fillna("NA"))
            .groupby(file_cells.row_no)
            .agg(" | ".join)
        )
        for chunk_no, chunk_rows in enumerate(batched(rows[1:], 40), start=1):
            text = "\n".join(
                [
                    f"Rows {chunk_rows[0]}-{chunk_rows[-1]}:",
                    *row_texts[list(chunk_rows)],
                ]
            )
            expected_chunks.append(
                (
                    file_id,
                    chunk_no,
                    chunk_rows[0],
                    chunk_rows[-1],
                    text,
                    brute_force.token_counts(text).tolist(),
                )
            )
    assert cells.file_id.nunique() > 40
    assert (
        collect_tuples(
            queries.sheet_index_build(spark, rough_dir), "file_id", "chunk_no"
        )
        == expected_chunks
    )
