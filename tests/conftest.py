"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the example data (sub-folders sf0.001, sf0.01, sf0.1 and
odd) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from callgrid.session import build_session
from rowcompare import assert_same_rows, duck


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    ckpt = session.sparkContext.getCheckpointDir()
    if not ckpt:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callgrid-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")

__all__ = ["assert_same_rows", "duck"]
