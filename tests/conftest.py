from __future__ import annotations

import os
from pathlib import Path

import pytest

from linkfield.session import (
    MAX_BROADCAST_ROWS,
    HOT_KEY_THRESHOLD,
    build_session,
    configured,
)
from tests.tables import generate_edge_case_tables, write_tables

# Force small inputs through the large-data code paths: no broadcast joins and many hot keys.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_ROWS.key: 0,
    HOT_KEY_THRESHOLD.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": 10,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.log.level": "OFF",
    }
    session = build_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which only the manually maintained lookup tables have rows."""
    lookup_tables = ("start_centers", "k_lines", "watched_accounts")
    tables = {
        name: rows if name in lookup_tables else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
