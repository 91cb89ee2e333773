"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tagtrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="tagtrail-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
