"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 data
folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from txnscore.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    os.environ.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    session = build_session("local[4]", 4, checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            warehouse_dir=os.path.join(scratch, "warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
