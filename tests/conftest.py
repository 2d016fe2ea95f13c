"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests.building import write_input_tables
from tests.odd_shop import EdgeCaseShopGenerator
from tillhouse.session import build_session
from tillhouse.sources.stores import ParquetStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillhouse-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configured):
    """Disable partition coalescing and automatic broadcast joins so small tables execute like large ones."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the edge-case shop dataset with three files per table and return its directory."""
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseShopGenerator(seed=1).tables(), files=3
    )


@pytest.fixture
def new_store(spark, tmp_path):
    """Return a factory for Parquet stores with no tables, or with the given rows and all other input tables empty."""

    def make_store(name: str, tables: dict | None = None) -> ParquetStore:
        if tables is not None:
            write_input_tables(tmp_path / name, tables)
        return ParquetStore(spark, str(tmp_path / name))

    return make_store
