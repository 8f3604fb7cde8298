"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os

import pytest

from parcelpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="parcelpulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
