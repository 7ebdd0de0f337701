from __future__ import annotations

import os
from pathlib import Path

import pytest

from hourledger.session import build_session
from hourledger.sources.store import Store
from tests.awkward_firm import make_edge_case_tables
from tests.helpers import write_snapshot


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny queries, so favor startup time over peak throughput.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the smallest sample snapshot."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot of edge cases and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> str:
    """Write a snapshot with empty tables and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("blank"))


@pytest.fixture(params=["sample", "awkward"])
def snapshot(request) -> str:
    """Parametrize a test over the non-empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an empty store."""
    return Store.create(spark, str(tmp_path / "store"))
