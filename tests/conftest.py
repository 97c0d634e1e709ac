"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from meterflow.operators.groups import BLOCK_ROWS_OPTION
from meterflow.session import build_session
from tests.support.fleet import make_edge_case_fleet, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST transitions, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Vienna",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def supplied_tables():
    """Return a function that maps a scale factor to its directory under ``TEST_DATA_DIR``."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return lambda scale: os.path.join(data_dir, scale)


@pytest.fixture(scope="session")
def fleet(tmp_path_factory):
    """Write a small synthetic fleet dataset of edge cases and return its directory."""
    return write_tables(tmp_path_factory.mktemp("fleet"), make_edge_case_fleet())


@pytest.fixture
def block_rows(spark):
    """Yield a setter for the row count above which groups are split; reset it after the test."""
    yield lambda n_rows: spark.conf.set(BLOCK_ROWS_OPTION, str(n_rows))
    spark.conf.unset(BLOCK_ROWS_OPTION)


@pytest.fixture(params=["whole groups", "split groups"])
def both_routes(request, block_rows):
    """Run a test twice: with each group in one task, and with groups of over five rows split."""
    if request.param == "split groups":
        block_rows(5)


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists the shuffle files on disk created since the test started."""
    disk_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    return lambda: list_shuffle_files() - initial_files
