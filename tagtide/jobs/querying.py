"""Jobs that filter and aggregate series for dashboard-style queries."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.times import TimeLike, TimeRange
from tagtide.jobs.common import (
    NOW,
    POINT_COLUMNS,
    WEEK_START,
    read_all_points,
    read_finite_points,
    read_raw_writes,
    tag_column,
)
from tagtide.operators import aggregate
from tagtide.operators.downsample import downsample
from tagtide.operators.interpolate import sum_interpolated
from tagtide.operators.select import select_points
from tagtide.operators.shape import style_times
from tagtide.plans.exports import read_json, write_json
from tagtide.plans.saved_queries import run_saved_queries, validate_saved_queries
from tagtide.plans.series_query import (
    DEFAULT_START,
    SubQuery,
    as_series,
    merge_results,
    query,
)
from tagtide.runtime import new_shared_path
from tagtide.sources.quarantine import set_aside
from tagtide.sources.tables import read_table


def query_series(spark: SparkSession, data_dir: str, now: TimeLike = NOW) -> DataFrame:
    """Query a day of CPU per data centre, peak traffic per role and mean memory, for plotting."""
    sub_queries = [
        SubQuery("cpu.user", {"dc": "alder|birch"}, "sum"),
        SubQuery("net.in", {"role": "web|db"}, "max", rate=True),
        SubQuery("mem.used", {}, "avg"),
    ]
    return as_series(
        query(read_finite_points(spark, data_dir), sub_queries, "1d-ago", now=now)
    )


def multi_query(spark: SparkSession, data_dir: str, now: TimeLike = NOW) -> DataFrame:
    """Query a week of p95 CPU per role, inlet temperature standard deviation and median traffic.

    Results are returned in long format.
    """
    sub_queries = [
        SubQuery("cpu.user", {"role": "web|db|cache|batch"}, "p95"),
        SubQuery("inlet.temp", {"dc": "alder|birch"}, "dev", group=False),
        SubQuery("net.out", {}, "median", rate=True),
    ]
    results = query(read_finite_points(spark, data_dir), sub_queries, "1w-ago", now=now)
    return results.select("query_index", *POINT_COLUMNS)


def query_merged(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = WEEK_START,
    now: TimeLike = NOW,
) -> DataFrame:
    """Sum each data centre's mean user CPU and the peak system CPU into one series for the week."""
    sub_queries = [
        SubQuery("cpu.user", {"dc": "alder|birch|cedar"}, "avg"),
        SubQuery("cpu.system", {}, "max"),
    ]
    return merge_results(
        query(read_finite_points(spark, data_dir), sub_queries, start, now=now)
    )


def query_aligned_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: TimeLike = WEEK_START,
    now: TimeLike = NOW,
) -> DataFrame:
    """Export CPU, traffic and memory series as JSON, interpolating to align host timestamps."""
    out_dir = out_dir or new_shared_path(spark, "query-aligned-export")
    sub_queries = [
        SubQuery("cpu.user", {}, "avg", by=["dc"], align="linear"),
        SubQuery("net.in", {}, "sum", rate=True, by=["role"], align="linear"),
        SubQuery("mem.used", {}, "max", by=["rack"], align="linear"),
    ]
    results = query(read_finite_points(spark, data_dir), sub_queries, start, now=now)
    write_json(results, f"{out_dir}/documents")
    return read_json(spark, f"{out_dir}/documents").select(
        "query_index", *POINT_COLUMNS
    )


def query_last_hour(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """Sum each metric across series for the hour ending at ``now``, with epoch timestamps."""
    last_hour = TimeRange.of(DEFAULT_START, "now", now)
    totals = aggregate.aggregate_series(
        read_finite_points(spark, data_dir).filter(last_hour.contains())
    )
    return style_times(totals.select("metric", "ts", "value"), "epoch")


def saved_queries_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: TimeLike = NOW
) -> DataFrame:
    """Run all saved dashboard queries in one batch and quarantine the invalid ones."""
    out_dir = out_dir or new_shared_path(spark, "saved-queries-run")
    validated = validate_saved_queries(
        read_table(spark, data_dir, "saved_queries"), now
    )
    valid_queries = set_aside(validated, f"{out_dir}/skipped")
    points = read_finite_points(spark, data_dir)
    raw_writes = read_raw_writes(spark, data_dir)
    results = run_saved_queries(points, valid_queries, series=raw_writes)
    return results.select("query_id", "series_key", "ts", "value")


def filter_literal_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the web and cache hosts in three data centres."""
    tags = {"dc": "alder|birch|fjärd", "role": "web|cache"}
    return select_points(read_all_points(spark, data_dir), tags=tags).select(
        *POINT_COLUMNS
    )


def aggregate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max, mean and stddev across series, per metric and timestamp."""
    aggregators = ("sum", "min", "max", "avg", "dev")
    columns = {"n": "count"} | {f"{name}_value": name for name in aggregators}
    points = read_all_points(spark, data_dir, packed=True)
    aggregated = aggregate.aggregate_series(points, columns, scattered=True)
    return aggregated.select("metric", "ts", *columns)


def aggregate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of per-series hourly means, so dense series get no extra weight."""
    columns = {"n_series": "count"} | {
        name: name for name in ("p50", "p75", "p90", "p95", "p99")
    }
    hourly_means = downsample(read_finite_points(spark, data_dir), "1h", "avg")
    return aggregate.aggregate_series(hourly_means, columns).select(
        "metric", "ts", *columns
    )


def aggregate_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum series per rack, interpolating to avoid dips when hosts report at different times."""
    totals = sum_interpolated(read_finite_points(spark, data_dir), ["rack"])
    return totals.select("metric", tag_column("rack"), "ts", "n_series", "value")


def group_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means for web and database hosts, both per data centre and role, and overall."""
    tags = {"dc": "alder|birch|cedar", "role": "web|db"}
    selected = select_points(read_finite_points(spark, data_dir), tags=tags)
    means = aggregate.grouped_and_merged_means(selected, list(tags))
    return means.select("metric", "grouped", "series_key", "ts", "value")
