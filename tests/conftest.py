"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
from pathlib import Path

import pytest

from tests import samples
from tremorlake.operators import joins
from tremorlake.session import build_session
from tremorlake.sources import keyed_table
from tremorlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # A zone far from UTC with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run a lot of code on few rows, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "ERROR",
    }
    # Use four cores and retry each failed task once to mimic a cluster.
    return build_session("tremorlake tests", "local[4, 2]", settings)


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a data directory of synthetic rows covering data quality edge cases."""
    directory = tmp_path_factory.mktemp("odd")
    for table, rows in samples.odd_tables().items():
        samples.append_input_rows(directory, table, rows)
    return str(directory)


@pytest.fixture(scope="session")
def mixed_dir(odd_dir, sample_root, tmp_path_factory):
    """Create a data directory combining the edge-case rows with the smallest sample tables."""
    directory = shutil.copytree(
        odd_dir, tmp_path_factory.mktemp("mixed"), dirs_exist_ok=True
    )
    for table in samples.APPEND_ONLY_TABLES:
        shutil.copyfile(
            table.path(sample_root / "sf0.001"),
            f"{table.path(directory)}/sample.parquet",
        )
    return str(directory)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a per-test directory path for writing input rows."""
    return str(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_lookups(monkeypatch):
    """Report every lookup table as too large to broadcast, as can happen on a cluster."""
    for module in (joins, keyed_table):
        monkeypatch.setattr(module, "measure_bytes", lambda _: 2**40)
