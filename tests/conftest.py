"""Shared pytest fixtures."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from formcast.session import build_session, settings_changed
from tests.league import write_league


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_changed(spark, settings))


@pytest.fixture
def many_slices(configure):
    """Keep small test data spread across many partitions to mimic a large dataset."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture(scope="session")
def league(tmp_path_factory) -> str:
    """Return a data folder of small synthetic leagues that include every kind of invalid row."""
    folder = tmp_path_factory.mktemp("league")
    write_league(folder)
    return str(folder)
