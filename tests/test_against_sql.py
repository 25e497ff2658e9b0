"""Test that every job with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests import samples
from tests.compare import assert_matches_sql
from tremorlake.cli import find_jobs
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.jobs.catalog import catalog_merge
from tremorlake.plans.anomalies import network_anomalies

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in find_jobs().items()
    if get_query_sql(job)
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table, rows in samples.odd_tables().items():
        samples.append_input_rows(
            input_dir, table, [] if table in samples.APPEND_ONLY_TABLES else rows
        )
    return str(input_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_and_edge_case_rows(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), get_query_sql(job), mixed_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), get_query_sql(job), empty_dir)


@pytest.mark.usefixtures("large_lookups")
@pytest.mark.parametrize("job", [network_anomalies, catalog_merge])
def test_matches_sql_with_lookups_too_large_to_broadcast(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), get_query_sql(job), mixed_dir)
