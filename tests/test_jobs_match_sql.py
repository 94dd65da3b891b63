"""Test that jobs with exact results match their reference SQL and that all jobs handle empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import discover_jobs
from tallyhouse.operators.ordered import MAX_UNSPLIT_ROWS_SETTING
from tallyhouse.statements import has_statement
from tests.shop import write_shop
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
EXACT_JOBS = [name for name in JOBS if has_statement(name)]
# These jobs take the longest, so they are submitted first.
SLOW_JOBS = {
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(("schedule", "ingest"))
}


@pytest.fixture(scope="class")
def outcomes(request):
    """Run the class's ``check`` on its selected jobs concurrently, since one small job leaves most cores idle."""
    check = request.getfixturevalue("check")
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check, name)
        for name in sorted(job_names, key=lambda name: name not in SLOW_JOBS)
    }
    pool.shutdown(cancel_futures=True)


def run_and_check_job(spark, data_dir, job_name):
    result_df = JOBS[job_name](spark, data_dir)
    return (
        assert_matches_sql(result_df, data_dir, job_name)
        if has_statement(job_name)
        else result_df.count()
    )


class TestGeneratedShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, tables):
        return lambda name: run_and_check_job(spark, str(tables / "sf0.001"), name)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, awkward_shop):
        """Yield a job check that also fails any staging or final write using a Cartesian or nested loop join."""
        original_write = DataFrameWriter.parquet

        def write_with_plan_check(writer, *args, **kwargs):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(writer._df)
            )
            return original_write(writer, *args, **kwargs)

        spark.conf.set(MAX_UNSPLIT_ROWS_SETTING, "10")
        with patch.object(DataFrameWriter, "parquet", write_with_plan_check):
            yield lambda name: run_and_check_job(spark, awkward_shop, name)
        spark.conf.unset(MAX_UNSPLIT_ROWS_SETTING)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_matches_sql_when_large_groups_are_split(self, outcomes, name):
        assert outcomes[name].result(), "no rows were compared"


class TestEmptyShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, tmp_path_factory):
        data_dir = write_shop(tmp_path_factory.mktemp("empty"))
        return lambda name: run_and_check_job(spark, data_dir, name)

    @pytest.mark.parametrize("name", JOBS)
    def test_handles_empty_input(self, outcomes, name):
        outcomes[name].result()
