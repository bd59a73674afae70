"""Fixtures for the shared Spark session and the two test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from salescurve.forecaster import Forecaster
from salescurve.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "salescurve tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            # A time zone with DST exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # On tables this small, the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the generated tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, duplicates and edge cases, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def built_forecasters() -> dict:
    return {}


@pytest.fixture(scope="module")
def shared_forecasters(built_forecasters: dict) -> Iterator[None]:
    """Cache forecasters across jobs with identical inputs and settings, which saves minutes."""
    original_from_feeds = Forecaster.from_feeds

    def cached_from_feeds(lines, catalog, requests, runs, **settings) -> Forecaster:
        input_hashes = tuple(df.semanticHash() for df in (lines, catalog, requests))
        cache_key = (input_hashes, tuple(runs), frozenset(settings.items()))
        if cache_key not in built_forecasters:
            built_forecasters[cache_key] = original_from_feeds(
                lines, catalog, requests, runs, **settings
            )
        return built_forecasters[cache_key]

    with patch.object(Forecaster, "from_feeds", cached_from_feeds):
        yield
