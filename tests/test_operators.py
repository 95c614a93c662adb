"""Test core operators with edge cases and input sizes that trigger their distributed code paths."""

import random

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, to_json

from tagtide.functions.times import TimeRange
from tagtide.operators import ordered
from tagtide.operators.aggregate import aggregate, aggregate_series
from tagtide.operators.catalog import series_index, suggest
from tagtide.operators.components import connected_components
from tagtide.operators.downsample import downsample, fill_buckets
from tagtide.operators.interpolate import resample, sum_interpolated
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.ordered import with_preceding_max, with_position, with_previous
from tagtide.operators.percentiles import LARGE_GROUP_THRESHOLD
from tagtide.operators.settle import deduplicate_writes, usable_points
from tests.rows import (
    DAY,
    HOUR,
    INF,
    NAN,
    at,
    collect_series,
    make_df,
    make_points,
    series,
    collect_tuples,
    writes,
)


def test_deduplication_keeps_latest_write_regardless_of_value_and_tag_order(spark):
    writes_df = writes(
        spark,
        series("m", {0: 1, 1: 1, 2: 1}, a="x", b="y")
        + series("m", {0: 2, 1: None}, b="y", a="x"),
    )
    assert collect_series(deduplicate_writes(writes_df.union(writes_df))) == {
        0: 2,
        1: None,
        2: 1,
    }
    assert collect_series(usable_points(writes_df)) == {0: 2, 2: 1}


def test_packed_deduplication_matches_unpacked(spark):
    tag_sets = [
        {"a": "x", "b": "y"},
        {"b": "y", "a": "x"},
        {'ö"\n': None},
        {"a": "NaN"},
        {},
        None,
    ]
    writes_df = writes(spark, [("m", tags, 0, n) for n, tags in enumerate(tag_sets)])
    packed_rows, unpacked_rows = (
        collect_tuples(
            deduplicate_writes(writes_df.union(writes_df), packed=packed).withColumn(
                "tags", to_json("tags")
            )
        )
        for packed in (True, False)
    )
    assert packed_rows == unpacked_rows and sorted(row[-1] for row in packed_rows) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_deduplication_rejects_invalid_schema(spark):
    with pytest.raises(ValueError, match="value must be double but is string"):
        deduplicate_writes(writes(spark, []).withColumn("value", lit("1")))


def test_lag_and_position_span_block_boundaries(spark):
    times = [-0.001, 0, 1, 3 * HOUR - 0.001, 3 * HOUR, DAY, 400 * DAY]
    points_df = make_points(
        spark,
        series("m", dict(zip(times, [5, None, 3, 2, 1, 0, 9])))
        + series("other", {2: 7}),
    )
    lagged_df = with_previous(points_df).filter("metric = 'm'")
    assert collect_tuples(lagged_df, "ts", "prev_ts", "prev_value") == list(
        zip(times, [None, *times], [None, 5, None, 3, 2, 1, 0])
    )
    for daily, expected in [(False, range(7)), (True, [0, 0, 1, 2, 3, 0, 0])]:
        numbered_df = with_position(points_df, daily).filter("metric = 'm'")
        assert collect_tuples(numbered_df, "ts", "position") == list(
            zip(times, expected)
        )


def test_running_max_spans_block_boundaries(spark):
    values = random.Random(1).sample(range(1000), 200)
    df = make_df(
        spark,
        "metric string, series_key string, id bigint, v int",
        [("m", "{}", 3 * i - 50, v) for i, v in enumerate(values)],
    )
    result = collect_tuples(
        with_preceding_max(df, col("v"), "id", "before", block_size=16), "id", "before"
    )
    assert [prev_max for _, prev_max in result] == [
        max(values[:i], default=None) for i in range(200)
    ]


def test_running_max_block_sizes_are_independent_of_id_spacing(spark, monkeypatch):
    ids = [*range(100), *range(10**9, 101 * 10**9, 10**9)]
    df = make_df(
        spark,
        "metric string, series_key string, id bigint",
        [("m", "{}", n) for n in ids],
    )
    original_in_blocks = ordered._in_blocks
    captured = []
    monkeypatch.setattr(
        ordered,
        "_in_blocks",
        lambda *args: captured.append(original_in_blocks(*args)) or captured[0],
    )
    result = with_preceding_max(df, col("id"), "id", "before", block_size=20)
    assert collect_tuples(result, "id", "before") == list(zip(ids, [None, *ids]))
    block_sizes = collect_tuples(captured[0].groupBy("block").count(), "count")
    assert len(block_sizes) <= 11 and max(block_sizes) <= (21,)


def test_aggregation_skips_missing_values_unless_all_are_missing(spark):
    points_df = make_points(
        spark,
        series("m", {0: 4, 1: NAN, 2: INF}, host="a")
        + series("m", {0: NAN, 1: None, 2: None}, host="b"),
    )
    aggregated_df = aggregate_series(
        points_df, {"n": "count", "top": "max", "middle": "median"}
    )
    assert collect_tuples(aggregated_df, "ts", "n", "top", "middle") == [
        (0, 1, 4, 4),
        (1, 0, "NaN", "NaN"),
        (2, 0, None, None),
    ]


def test_rejects_unknown_aggregators(spark):
    points_df = make_points(spark, [])
    for invalid_call in (
        lambda: aggregate_series(points_df, "first"),
        lambda: downsample(points_df, "1h", "SUM"),
        lambda: downsample(points_df, None),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_percentiles_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(1)
    size = 3 * LARGE_GROUP_THRESHOLD
    groups = {
        "ascending": np.arange(size, dtype=float),
        "constant": np.full(size, 2.5),
        "heavy tail": rng.standard_cauchy(size + 1),
        "just crowded": rng.random(LARGE_GROUP_THRESHOLD + 1),
        "narrow": 1e9 + rng.random(size),
        "small": rng.random(6),
        "two halves": np.repeat([0.0, 1.0], size // 2),
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    partitioned_df = make_df(
        spark, "name string, id int, value double", rows
    ).repartition(7)
    result = collect_tuples(
        aggregate(
            partitioned_df,
            ["name"],
            {name: name for name in ("p50", "p90", "p99")},
            "id",
        )
    )
    assert_allclose(
        [row[1:] for row in result],
        [np.quantile(values, [0.5, 0.9, 0.99]) for values in groups.values()],
        rtol=1e-13,
    )


def test_fill_covers_long_ranges_and_calendar_periods(spark):
    points_df = make_points(spark, series("m", {61: 1, 2 * DAY: 2, 70 * DAY: 3}))
    minute_df = fill_buckets(
        downsample(points_df, "1m"), "1m", TimeRange.of(at(30), at(3 * DAY)), 0
    )
    assert collect_series(minute_df) == dict.fromkeys(range(0, 3 * DAY + 1, 60), 0) | {
        60: 1,
        2 * DAY: 2,
    }
    month_df = fill_buckets(
        downsample(points_df, "month"),
        "month",
        TimeRange.of(at(0), at(70 * DAY)),
        "nan",
    )
    assert collect_series(month_df) == {-3 * DAY: 2, 28 * DAY: "NaN", 58 * DAY: 3}


def test_interpolated_sums_retain_precision_after_steep_segments(spark):
    rng = random.Random(2)
    curves = [
        {rng.randrange(DAY * 1000) / 1000: rng.uniform(-5, 5) for _ in range(size)}
        for size in (1, 3, 40, 400)
    ]
    curves.append({HOUR + 0.003 * i: 1e11 / 3 * (i % 2) for i in range(51)})
    points_df = make_points(
        spark,
        [
            row
            for i, curve in enumerate(curves)
            for row in series("m", curve, host=str(i))
        ],
    )
    times, counts, totals = zip(
        *collect_tuples(sum_interpolated(points_df), "ts", "n_series", "value")
    )

    interpolated = [
        np.interp(times, *zip(*sorted(curve.items())), left=NAN, right=NAN)
        for curve in curves
    ]
    assert list(counts) == list(np.isfinite(interpolated).sum(axis=0))
    non_steep = np.nanmax(np.abs(interpolated), axis=0) <= 5
    non_steep &= ~np.isfinite(interpolated[-1])
    assert_allclose(
        np.array(totals)[non_steep],
        np.nansum(interpolated, axis=0)[non_steep],
        rtol=0,
        atol=1e-9,
    )


def test_resampling_does_not_interpolate_across_long_gaps(spark):
    points_df = make_points(spark, series("m", {5: 0, 25: 4, 100: 9, 110: 1}))
    assert collect_series(resample(points_df, "10s", longest_gap="20s")) == {
        10: 1,
        20: 3,
        100: 9,
        110: 1,
    }


@pytest.mark.parametrize("limit_bytes", [0, 1000])
def test_broadcast_and_salted_joins_return_same_rows(spark, limit_bytes):
    skewed_df = make_df(
        spark, "key string, id int", [("hot", i) for i in range(50)] + [("lone", 50)]
    )
    lookup = LookupTable(
        make_df(spark, "key string, extra int", [("hot", 1), ("unused", 2)]),
        ["key"],
        limit_bytes,
    )
    assert lookup.is_small == bool(limit_bytes)
    joined_df = lookup.attach(skewed_df, deterministic_salt("id", 8), "left")
    assert collect_tuples(joined_df, "id", "extra") == [(i, 1) for i in range(50)] + [
        (50, None)
    ]


def test_connected_components_resolve_long_chains_per_group(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [("a", max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        ("b", 9, 7),
        ("b", 9, 8),
    ]
    result = collect_tuples(
        connected_components(
            make_df(spark, "group string, node int, parent int", edges)
        )
    )
    assert result == [("a", node, 0) for node in range(1, 40)] + [
        ("b", 8, 7),
        ("b", 9, 7),
    ]


def test_suggest_returns_sorted_literal_prefix_matches_up_to_limit(spark):
    writes_df = writes(
        spark,
        [
            (name, {}, 0, None)
            for name in ("a.😀", "a.ｚ", "a.B", "a.b", "a.b", "aXb", "A.a")
        ],
    )
    assert collect_tuples(suggest(writes_df, "metrics", "a.", 3)) == [
        (1, "a.B"),
        (2, "a.b"),
        (3, "a.ｚ"),
    ]
    for invalid_kwargs in ({"limit": 0}, {"kind": "hosts"}):
        with pytest.raises(ValueError):
            suggest(writes_df, **invalid_kwargs)


def test_median_interval_spans_block_boundaries(spark, scattered):
    rng = random.Random(1)
    gaps = [1, 1, 60, HOUR, 3 * HOUR, 2 * DAY]
    times = {
        f"m{n:02}": (np.cumsum(rng.choices(gaps, k=n)) - DAY).tolist()
        for n in range(1, 30)
    }
    rows = [(metric, {}, time, -time) for metric, ts in times.items() for time in ts]
    expected = [
        (
            metric,
            len(ts),
            ts[0],
            ts[-1],
            -ts[-1],
            np.median(np.diff(ts)) if ts[1:] else None,
        )
        for metric, ts in times.items()
    ]
    assert (
        collect_tuples(series_index(make_points(spark, rows)).drop("series_key"))
        == expected
    )
