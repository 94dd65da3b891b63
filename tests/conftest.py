import os
from pathlib import Path

import pytest

from tallyhouse.catalog import discover_jobs
from tallyhouse.session import build_session
from tallyhouse.sources import parquet
from tallyhouse.sources.versioned import VersionedTable
from tests.shop import write_edge_case_shop, write_shop
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST, to expose code that fails to use UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # The optimising JIT compiler isn't worth its overhead for thousands of tiny query plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on a shop dataset built from the given tables, and assert that it returns the expected rows."""

    def assert_job_output(job, expected, *columns, where="true", **tables):
        result = discover_jobs()[job](spark, write_shop(tmp_path / "shop", **tables))
        assert_same_rows(rows_of(result.filter(where), *columns), expected)

    return assert_job_output


@pytest.fixture
def frequent_compaction(monkeypatch):
    """Compact a partition's folders after every other write, to simulate a long-running deployment."""
    monkeypatch.setattr(VersionedTable, "max_folders", 2)


@pytest.fixture
def large_plans(monkeypatch):
    """Force the large-table query plans for every table."""
    monkeypatch.setattr(parquet, "LARGE_BYTES", 0)


@pytest.fixture(scope="session")
def tables():
    """Return the directory that holds the generated shop dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    """Create a data directory of edge cases: ties, nulls, boundary timestamps and hot keys."""
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=7)
