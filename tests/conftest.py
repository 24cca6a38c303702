"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from quipuflow import staging
from quipuflow.operators import blocks, joins, neighbours, timeline
from quipuflow.session import build_session
from tests.rough_tables import write_dirty_tables


def _get_data_dir(scale_name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(_get_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(_get_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Return a directory of sf0.01 tables with edge-case values, duplicates and shuffled rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(_get_data_dir("sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(params=["fits_broadcast", "beyond_broadcast"])
def scale(request, monkeypatch) -> str:
    """Run a test twice: with default thresholds, and with low ones that force the large-table code paths."""
    if request.param == "beyond_broadcast":
        monkeypatch.setattr(staging, "BROADCAST_ROWS", 2)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
        monkeypatch.setattr(blocks, "MAX_BLOCK_BYTES", 3_000)
        monkeypatch.setattr(neighbours, "MAX_REGION_ROWS", 40)
        monkeypatch.setattr(timeline, "LONG_SERIES_ROWS", 16)
    return request.param
