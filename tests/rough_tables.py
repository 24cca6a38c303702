"""Generate copies of the standard tables with synthetic data quality issues."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quipuflow.sources import tables
from tests.support import read_rows

STANDARD_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]
FEED_TABLES = (
    tables.QUOTE_REQUESTS,
    tables.ASSET_RETURNS,
    tables.DECISION_LOG,
    tables.REPORT_FILES,
    tables.QUESTIONS,
)
CLEAN_TABLES = (tables.RATE_FACTORS, tables.QUESTION_LIST)
NON_NULL_COLUMNS = {
    "requested_at",
    "kind",
    "logged_at",
    "file_path",
    "received_at",
    "asked_at",
}
CORRUPTION_RATE = 0.02


def _edge_case_values(data_type: pa.DataType) -> list:
    if pa.types.is_floating(data_type):
        return [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
    if pa.types.is_string(data_type):
        return [None, "", " \t", "NA", 'a,"b"\r\nc\\', "1e999", "ñ\N{NO-BREAK SPACE}"]
    if pa.types.is_list(data_type):
        return [
            None,
            [],
            [1.0, None],
            [math.nan] * 10,
            [0.0] * 10,
            [0.0] * 64,
            [1.0, 2.0],
        ]
    return [None, 0, -7] if pa.types.is_integer(data_type) else [None]


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, corrupting random values, adding exact duplicates to feed tables and randomizing row order."""
    rng = random.Random(7)
    for table in STANDARD_TABLES:
        schema, rows = pq.read_schema(table.location(source_dir)), read_rows(
            source_dir, table
        )
        corruptible_fields = [
            field
            for field in schema
            if field.name not in {*table.key, *NON_NULL_COLUMNS}
        ]
        for row in rows if table not in CLEAN_TABLES else ():
            for field in corruptible_fields:
                if rng.random() < CORRUPTION_RATE:
                    row[field.name] = rng.choice(_edge_case_values(field.type))
        if table in FEED_TABLES:
            rows += rng.sample(rows, len(rows) // 20) + rows[-1:] * 25
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), table.location(target_dir))
