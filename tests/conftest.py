"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heliotrip.session import start_session
from heliotrip.sources.inputs import Inputs
from tests import small_fleet
from tests.awkward_fleet import write_with_edge_cases
from tests.rows import write_inputs
from tests.sql_check import SqlStatementRunner


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """Yield a local session whose time zone has a half-hour offset and DST, neither of which may affect results."""
    options = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead on small test tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn256m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sf0.01 sample tables plus edge-case rows."""
    sample_dir = tmp_path_factory.mktemp("sample")
    write_with_edge_cases(data_root / "sf0.01", sample_dir)
    return str(sample_dir)


@pytest.fixture(scope="session")
def sample_sql(sample: str) -> SqlStatementRunner:
    """Return a SQL statement runner for the `sample` tables."""
    return SqlStatementRunner(sample)


@pytest.fixture(scope="session")
def small(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Inputs:
    """Return the input tables for the small fleet."""
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("small"), small_fleet.tables())
    )
