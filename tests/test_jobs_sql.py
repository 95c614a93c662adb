"""Test that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tagtide.jobs.plain_sql import load_job_sql, list_sql_jobs
from tagtide.jobs.registry import discover_jobs
from tests.compare import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, name):
    result = discover_jobs()[name](spark, data_dir).toArrow()
    assert_same_rows(
        result, connect_duckdb(data_dir).sql(load_job_sql(name)).to_arrow_table()
    )
    assert result.num_rows > 0


@pytest.mark.parametrize(
    "name", ["put_deliver", "store_reload_days", "stream_baseline_scoring"]
)
def test_job_rerun_in_same_directory_is_idempotent(spark, made_up_dir, tmp_path, name):
    for _ in range(2):
        result = discover_jobs()[name](spark, made_up_dir, str(tmp_path))
    assert_same_rows(
        result.toArrow(),
        connect_duckdb(made_up_dir).sql(load_job_sql(name)).to_arrow_table(),
    )
