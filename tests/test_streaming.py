"""Check that streaming results match batch results regardless of arrival order, batching, duplicates and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from quipuflow.plain_sql import build_standalone_sql
from quipuflow.sources.tables import (
    DECISION_LOG,
    QUOTE_REQUESTS,
    RATE_FACTORS,
    REPORT_FILES,
)
from quipuflow.streaming import decisions, quotes, replay, reports
from quipuflow.streaming.control import Pace
from tests.support import assert_same_rows, read_rows, run_sql, write_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_with_late_and_duplicate_rows(
    rows: list[tuple], num_files: int
) -> list[list[tuple]]:
    """Split ordered rows across `num_files` files, delaying some rows and duplicating some."""
    rng = Random(14)
    files = [[] for _ in range(num_files)]
    for index, row in enumerate(rows):
        on_time_file_no = index * num_files // len(rows)
        files[
            (
                rng.randrange(on_time_file_no, num_files)
                if rng.random() < 0.03
                else on_time_file_no
            )
        ].append(row)
        if rng.random() < 0.03 or index == 0:
            files[-1] += [row, row]
    return files


def run_with_restart(
    start_stream, table, files: list[list[tuple]], base_dir: Path
) -> str:
    """Stream two files, delete the second batch's commit to simulate a crash, then restart and stream the rest."""
    source = Path(table.location(base_dir))
    output = base_dir / "out"
    for file_no, rows in enumerate(files):
        write_rows(source, table, rows, f"part-{file_no}.parquet")
        if file_no == 1:
            start_stream(str(source), str(output)).awaitTermination()
            for commit_file in ("1", ".1.crc"):
                (output / "progress" / "commits" / commit_file).unlink()
    start_stream(str(source), str(output)).awaitTermination()
    return str(output)


@pytest.mark.parametrize(
    "name, job, read",
    [
        ("quote_request_stream", quotes.stream_quotes, quotes.read_outcomes),
        ("quote_monitor_stream", quotes.monitor_quotes, quotes.read_activity),
    ],
)
def test_quote_streams_match_batch_results(spark, small_dir, tmp_path, name, job, read):
    def start_stream(source: str, output: str):
        return job(
            spark, source, RATE_FACTORS.location(small_dir), output, ONE_FILE_PER_BATCH
        )

    files = split_with_late_and_duplicate_rows(
        [tuple(row.values()) for row in read_rows(small_dir, QUOTE_REQUESTS)], 3
    )
    output = run_with_restart(start_stream, QUOTE_REQUESTS, files, tmp_path)
    assert_same_rows(
        read(spark, output), run_sql(build_standalone_sql(name), small_dir)
    )


def test_report_stream_matches_batch_results(spark, small_dir, tmp_path):
    def start_stream(source: str, output: str):
        return reports.index_reports(spark, source, output, pace=ONE_FILE_PER_BATCH)

    files = split_with_late_and_duplicate_rows(
        [tuple(row.values()) for row in read_rows(small_dir, REPORT_FILES)], 3
    )
    output = run_with_restart(start_stream, REPORT_FILES, files, tmp_path)
    assert_same_rows(
        reports.read_manifest(spark, output),
        run_sql(build_standalone_sql("report_index_stream"), small_dir),
    )
    expected = run_sql(build_standalone_sql("report_index_build"), small_dir)
    assert_same_rows(
        spark.read.parquet(f"{output}/index").select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "name, job, kind, choices",
    [
        ("arm_state_stream", decisions.track_arms, "bandit", [1, 2, 3, 4]),
        (
            "trading_position_stream",
            decisions.track_positions,
            "trade",
            [0, 1, 1, 1, 2, None],
        ),
    ],
)
def test_decision_streams_match_batch_results(
    spark, tmp_path, monkeypatch, name, job, kind, choices
):
    monkeypatch.setattr(replay, "STEPS_PER_WAYPOINT", 16)
    rng = Random(15)

    def make_event(run_id: int, step_no: int) -> tuple:
        choice = rng.choice(choices)
        reward = rng.gauss(0.8 if choice == 4 else 1, 1)
        price = round(rng.uniform(90, 110), 2)
        return (
            run_id,
            step_no * 1000 - 5000,
            kind,
            choice,
            reward,
            price,
            None,
            datetime(2026, 1, 1),
        )

    files = split_with_late_and_duplicate_rows(
        [make_event(run_id, step_no) for step_no in range(400) for run_id in range(6)],
        3,
    )
    for file_no, rows in enumerate(files):
        on_time_events = [make_event(10, 70 * file_no + offset) for offset in range(70)]
        rows += [*on_time_events, make_event(11, -file_no), make_event(12 + file_no, 0)]
    unrelated_events = [(99, 1, "bet", 1, None, None, 1, datetime(2026, 1, 1))]
    files.insert(2, unrelated_events)
    output = run_with_restart(
        lambda *paths: job(spark, *paths, ONE_FILE_PER_BATCH),
        DECISION_LOG,
        files,
        tmp_path,
    )
    current_state_df = spark.read.parquet(f"{output}/current").drop("bucket")
    assert_same_rows(
        current_state_df, run_sql(build_standalone_sql(name), str(tmp_path))
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_request_batch_overwrites_only_affected_date_partition(
    spark, small_dir, tmp_path
):
    source = tmp_path / "requests"
    output = tmp_path / "out"
    rows = [tuple(row.values()) for row in read_rows(small_dir, QUOTE_REQUESTS)][::40]

    def ingest_batch(file_name: str, requests: list[tuple]) -> set[Path]:
        write_rows(source, QUOTE_REQUESTS, requests, file_name)
        stream = quotes.monitor_quotes(
            spark, str(source), RATE_FACTORS.location(small_dir), str(output)
        )
        stream.awaitTermination()
        assert (
            "rocksdbGetCount"
            in stream.lastProgress["stateOperators"][0]["customMetrics"]
        )
        return list_parquet_files(output / "activity")

    files_before = ingest_batch("backlog.parquet", rows)
    files_after = ingest_batch("late.parquet", [(-1, *rows[0][1:])])
    assert (
        len(files_before) == len(files_after) > 5
        and len(files_after - files_before) == 1
    )


def test_on_time_events_skip_history_reads_and_rewrite_one_bucket(
    spark, tmp_path, monkeypatch
):
    def fail_on_history_read(*_):
        raise AssertionError("The history was read.")

    monkeypatch.setattr(replay, "read_batches", fail_on_history_read)
    source = Path(DECISION_LOG.location(tmp_path))
    output = tmp_path / "out"

    def ingest_batch(step: int, run_ids: range) -> set[Path]:
        ticks = [
            (
                run_id,
                step,
                "trade",
                2 * (step % 2),
                None,
                9.0 + step,
                None,
                datetime(2026, 1, 1),
            )
            for run_id in run_ids
        ]
        write_rows(source, DECISION_LOG, ticks, f"part-{step}.parquet")
        decisions.track_positions(
            spark, str(source), str(output), buckets=8
        ).awaitTermination()
        return list_parquet_files(output / "current")

    initial_files = ingest_batch(0, range(100))
    for step in range(1, 4):
        assert len(ingest_batch(step, range(1)) - initial_files) == 1
    assert len(initial_files) == 8 and len(list_parquet_files(output / "heads")) == 9
    expected = run_sql(build_standalone_sql("trading_position_stream"), str(tmp_path))
    assert_same_rows(
        replay.read_current_state(spark, str(output), decisions.POSITION_SCHEMA),
        expected,
    )
