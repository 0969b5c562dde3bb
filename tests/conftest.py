"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.folders import write_data_folder
from tests.support.settings import LARGE_CLUSTER_CONF, SINGLE_NODE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", SINGLE_NODE_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic ledger dataset of about 1,000 blocks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small ledger dataset consisting mostly of edge cases and return its path."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def large_cluster(spark):
    """Simulate query planning on a large cluster with non-default session settings."""
    with settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample dataset (default settings) and the edge-case dataset (`large_cluster` settings)."""
    if request.param == "awkward":
        request.getfixturevalue("large_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes a data directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: write_data_folder(tmp_path_factory.mktemp("data"), **tables)
