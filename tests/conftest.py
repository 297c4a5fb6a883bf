"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from duebook import start_session
from duebook.storage.files import HadoopPath
from tests.odd_books import generate_edge_case_tables
from tests.small_books import SourceTablesBuilder
from tests.support import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "duebook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST skips midnight here on 8 September 2024. Results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small tables through the code paths used for large tables."""
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a directory of edge-case tables with nulls, duplicates, ties and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def books(request):
    """Parametrize over both datasets, using the large-table code paths for the edge cases."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def small(tmp_path):
    """Return a builder seeded with master data, to which a test adds its own documents."""
    return SourceTablesBuilder(tmp_path)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure just before or after the n-th subsequent commit takes effect."""

    def inject_failure(commit_number, after=False):
        original_create_json = HadoopPath.create_json
        commit_counter = count(1)

        def create_json_or_fail(path, content):
            should_fail = next(commit_counter) == commit_number
            if after or not should_fail:
                original_create_json(path, content)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(HadoopPath, "create_json", create_json_or_fail)

    return inject_failure
