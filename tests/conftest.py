"""Shared fixtures: one local Spark session and DuckDB views of the test exports."""

from __future__ import annotations

import pytest

from support import duck_views, data_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_views(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(data_dir("odd"))
