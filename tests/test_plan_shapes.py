"""Test the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tagtide.analytics import thinning
from tagtide.jobs.common import read_finite_points
from tagtide.jobs.registry import discover_jobs


@pytest.fixture
def final_plan(spark, made_up_dir, capsys):
    def run_and_explain(job: str | DataFrame) -> str:
        result = (
            discover_jobs()[job](spark, made_up_dir) if isinstance(job, str) else job
        )
        result.collect()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*)", plan)


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        ("rate", 3),
        ("series_gaps", 3),
        ("moving_average", 2),
        ("collect_series", 5),
        ("aggregate_interpolated", 5),
        ("asof_align", 6),
        ("downsample_fill", 3),
        ("expression_query", 4),
        ("group_by_tags", 3),
        ("autocorrelation", 3),
        ("level_shifts", 3),
    ],
)
def test_plan_has_single_scan_and_bounded_shuffles(final_plan, job, most_shuffles):
    plan = final_plan(job)
    assert plan.count("FileScan") == 1
    assert len(find_shuffles(plan)) <= most_shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, made_up_dir, capsys):
    discover_jobs()["expression_query"](spark, made_up_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*EqualTo\(metric,http.errors", plan
    )
    assert "received_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(final_plan):
    assert re.search("WindowGroupLimit.*Partial", final_plan("top_hosts"))
    assert "TakeOrderedAndProject" in final_plan("suggest_tag_values")


def test_thinning_scans_once_passes_only_values_to_udf_and_reshuffles_only_chunk_boundaries(
    spark, made_up_dir, final_plan
):
    chunk_plan = final_plan(
        thinning._build_chunk_runs(read_finite_points(spark, made_up_dir), 0.05)
    )
    job_plan = final_plan("series_thinning")
    assert (
        chunk_plan.count("FileScan") == 1
        and len(find_shuffles(chunk_plan + job_plan)) <= 5
    )
    assert len(re.findall(r"ArrowEvalPython \[grow\([^,]*, width", chunk_plan)) == 1
    assert len(find_shuffles(job_plan)) == job_plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", chunk_plan + job_plan
    )


def test_median_skips_percentile_approx_for_small_groups(final_plan):
    assert "percentile_approx" not in final_plan("downsample")


def test_saved_queries_join_on_series_key_and_push_down_time_range_per_metric(
    spark, made_up_dir, capsys
):
    discover_jobs()["saved_queries_run"](spark, made_up_dir).explain("formatted")
    plan = capsys.readouterr().out
    join_keys = re.findall(r"Left keys .*", plan)
    assert join_keys and all("series_key" in keys for keys in join_keys)
    assert re.search(
        r"PushedFilters: .*Or\(And\(.*metric.*\(ts,.*And\(.*metric.*\(ts,", plan
    )
