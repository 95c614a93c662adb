"""Tests for job shuffle volume and the memory usage of scan tasks."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, timestamp_add

from tagtide.jobs.registry import discover_jobs
from tagtide.operators import runs
from tagtide.operators.settle import deduplicate_writes
from tagtide.store.points import PointStore
from tests.rows import DAY, HOUR, at, make_df, series, writes


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("log")
    values = {n * 12 * HOUR: 90 + n for n in range(12)}
    rows = series("cpu.user", values, rack="r", dc="Alder") * 2
    received_at = timestamp_add("HOUR", col("write_id"), "ts")
    log_df = writes(spark, rows).withColumn("received_at", received_at)
    log_df.coalesce(1).write.parquet(f"{data_dir}/points.parquet")
    calls_df = make_df(spark, "put_calls", [(1, at(DAY), "cpu.user", {}, [], ["1"])])
    calls_df.write.parquet(f"{data_dir}/put_calls.parquet")
    return str(data_dir)


@pytest.fixture
def plans(spark, log_dir, tmp_path, monkeypatch, capsys):
    """Provide a job runner that returns the physical plan of each write, with the result last."""
    original_parquet = DataFrameWriter.parquet
    captured_plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        captured_plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    def run_job(job_name: str) -> list[str]:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        discover_jobs()[job_name](spark, log_dir).write.parquet(
            str(tmp_path / "result")
        )
        return captured_plans

    return run_job


@pytest.fixture
def shuffle_sizes(plans, monkeypatch):
    """Provide a job runner that returns the partition count of each shuffle in the first write.

    The input size is patched to fill seven tasks.
    """
    monkeypatch.setattr(runs, "input_bytes", lambda df: 7 * runs.TASK_BYTES)
    pattern = r"Exchange hashpartitioning\(.*, (\d+)\)"
    return lambda job_name: [
        int(count) for count in re.findall(pattern, plans(job_name)[0])
    ]


def get_shuffle_keys(*plans: str) -> list[str]:
    """Return the first partition key of each shuffle, in reverse execution order per plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans))


def test_partition_count_scales_with_input_size(spark, log_dir, monkeypatch):
    log_df = spark.read.parquet(f"{log_dir}/points.parquet")
    monkeypatch.setattr(runs, "TASK_BYTES", runs.input_bytes(log_df) / 8)
    assert deduplicate_writes(log_df).rdd.getNumPartitions() == 8
    assert deduplicate_writes(log_df.union(log_df)).rdd.getNumPartitions() == 16
    assert deduplicate_writes(log_df.union(log_df)).count() == 12


def test_short_bucket_medians_use_single_scan(plans):
    (plan,) = plans("downsample")
    assert plan.count("FileScan") == 1 and len(get_shuffle_keys(plan)) == 2


def test_upsert_merge_and_comparison_shuffle_by_run(plans):
    assert get_shuffle_keys(plans("store_upsert")[-1]) == [runs.RUN_COLUMN] * 2


def test_compaction_shuffles_points_once(plans):
    (rewrite_plan,) = [
        plan
        for plan in plans("store_compact")
        if "_files#" in plan and "max_by" in plan
    ]
    assert get_shuffle_keys(rewrite_plan) == [runs.RUN_COLUMN]


def test_relabel_merge_shuffles_by_run(plans):
    assert set(get_shuffle_keys(*plans("store_relabel"))) == {
        runs.RUN_COLUMN,
        "metric_folder",
    }


def test_percentiles_avoid_sort_merge_join(spark, plans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "SortMergeJoin" not in plans("aggregate_percentiles")[-1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_short_series_trend_fit_uses_single_shuffle(plans):
    dedup_plan, _, fit_plan, _ = plans("robust_trend")
    assert "write_id" in dedup_plan and "write_id" not in fit_plan
    assert get_shuffle_keys(fit_plan.partition("FileScan")[0]) == ["metric"]


def test_rollup_refresh_avoids_shuffle_joins(plans):
    joins = re.findall(r"(\w*Join) \[(\w+)", "".join(plans("rollup_refresh")))
    # The broadcast join with the bitmask of affected runs does not shuffle any points.
    assert joins == [("BroadcastHashJoin", "_word")]


def test_stream_downsample_recomputes_hours_within_runs(plans):
    bitmask_word_key = "_groupingexpression"
    assert set(get_shuffle_keys(*plans("stream_downsample"))) == {
        runs.RUN_COLUMN,
        "span_no",
        "day",
        bitmask_word_key,
    }


def test_segments_are_shuffled_before_explode(plans):
    (plan,) = plans("aggregate_interpolated")
    assert not get_shuffle_keys(plan.partition("Generate")[0])


def test_baseline_scoring_shuffles_writes_by_run(plans):
    keys = get_shuffle_keys(*plans("stream_baseline_scoring"))
    assert "write_id" not in keys and keys.count("metric") == 1


def test_value_sketches_avoid_map_side_aggregation(plans):
    assert (
        "Aggregate"
        not in plans("approx_percentile_rollup")[0].rpartition("Exchange")[2]
    )


def test_stream_rate_deduplicates_within_runs(plans):
    dedup_plans = [plan for plan in plans("stream_rate") if "is_new" in plan]
    assert dedup_plans and all(
        runs.RUN_COLUMN in get_shuffle_keys(plan) for plan in dedup_plans
    )


def test_replay_does_not_partition_log_by_wave(plans, monkeypatch):
    original_partition_by = DataFrameWriter.partitionBy
    partition_cols = []
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda writer, *cols: partition_cols.extend(cols)
        or original_partition_by(writer, *cols),
    )
    plans("stream_threshold_alerts")
    assert partition_cols and "wave" not in partition_cols


def test_time_block_partitions_scale_with_input_size(plans, monkeypatch):
    monkeypatch.setattr(runs, "input_bytes", lambda df: 7 * runs.TASK_BYTES)
    assert re.search(r"hashpartitioning\(block.*, 7\)", plans("time_weighted_mean")[0])


def test_resampling_avoids_map_side_aggregation(plans):
    assert "Aggregate" not in plans("resample_linear")[0].rpartition("Exchange")[2]


def test_catalog_avoids_map_side_aggregation(plans):
    assert "Aggregate" not in plans("series_catalog")[0].rpartition("Exchange")[2]


def test_aggregate_series_avoids_map_side_aggregation(plans):
    assert "Aggregate" not in plans("aggregate_series")[0].rpartition("Exchange")[2]


def test_reload_days_avoids_map_side_aggregation(plans):
    for load_plan in plans("store_reload_days")[:2]:
        assert "Aggregate" not in load_plan.rpartition("Exchange")[2]


def test_value_sketches_do_not_sort_tag_maps(plans):
    sort_nodes = [
        line
        for line in plans("approx_percentile_rollup")[0].splitlines()
        if "Sort" in line
    ]
    assert sort_nodes and all(
        "series_key" in line and "tags" not in line for line in sort_nodes
    )


def test_block_summary_partitions_scale_with_input_size(shuffle_sizes):
    assert set(shuffle_sizes("resample_linear")) == {7}


def test_catalog_uses_three_shuffles_scaled_to_input_size(shuffle_sizes):
    assert shuffle_sizes("series_catalog") == [7] * 3


def test_aggregate_series_partitions_scale_with_input_size(shuffle_sizes):
    assert shuffle_sizes("aggregate_series") == [7] * 2


def test_reload_days_partitions_scale_with_input_size(shuffle_sizes):
    assert shuffle_sizes("store_reload_days") == [7] * 2


def test_large_day_partition_is_sorted_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "SORTED_BYTES", 2**16, raising=False)
    large_day_df = spark.range(40_000, numPartitions=8).selectExpr(
        "'m' AS metric",
        "cast(map() AS map<string,string>) AS tags",
        "'{}' AS series_key",
        "timestamp_millis(id) AS ts",
        "double(id) AS value",
    )
    store = PointStore(spark, str(tmp_path / "store"))
    store.replace_days(large_day_df)
    assert store.files_per_day().first().n_files >= 4
    assert store.read().count() == 40_000


@pytest.mark.parametrize(
    "given, during", [(None, "16777216"), ("1g", "16777216"), ("8m", "8m")]
)
def test_small_sorts_restores_session_config(spark, given, during):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if given:
        spark.conf.set(conf_key, given)
    try:
        with pytest.raises(OSError), runs.small_sorts(spark):
            assert spark.conf.get(conf_key) == during
            raise OSError
        assert spark.conf.get(conf_key, None) == given
    finally:
        spark.conf.unset(conf_key)
