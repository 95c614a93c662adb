"""Test series and expression queries on a ten-point dataset against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from tagtide.functions.tags import tag
from tagtide.operators.interpolate import sum_interpolated
from tagtide.operators.select import Selector, select_points
from tagtide.operators.shape import as_matrix
from tagtide.plans import saved_expressions
from tagtide.plans.expression_query import query_expressions, query_sum
from tagtide.plans.saved_expressions import MetricDefinition, derive_metrics
from tagtide.plans.saved_queries import run_saved_queries, validate_saved_queries
from tagtide.plans.series_query import SubQuery, as_series, merge_results, query
from tagtide.sources.quarantine import valid_rows
from tagtide.store.points import PointStore
from tests.rows import at, collect_series, make_df, make_points, series, collect_tuples

TIME_RANGE = {"start": at(0), "end": at(239)}


@pytest.fixture(scope="module")
def ten(spark):
    rows = series("cpu", {0: 1, 30: 3, 60: 9, 180: 3}, host="a", dc="x")
    rows += series("cpu", {0: 10, 60: 40}, host="b", dc="x")
    rows += series("cpu", {60: 100}, host="c", dc="y")
    rows += series("mem", {0: 2, 120: 4}, host="a", dc="x")
    rows += series("mem", {60: 0}, host="b", dc="x")
    return make_points(spark, rows)


def make_cpu_and_mem_selectors(host_filter: str) -> list[Selector]:
    return [
        Selector("cpu", {"host": host_filter}),
        Selector("mem", {"host": host_filter}),
    ]


@pytest.mark.parametrize(
    ("sub_query", "expected"),
    [
        (SubQuery("cpu", {}, "sum"), {0: 11, 30: 3, 60: 149, 180: 3}),
        (SubQuery("cpu", {"dc": "x"}, "sum"), {0: 11, 30: 3, 60: 49, 180: 3}),
        (SubQuery("cpu", {"host": ["b", "c"]}, "count", group=False), {0: 1, 60: 2}),
        (
            SubQuery("cpu", {"host": "a"}, "max", rate=True),
            {30: 2 / 30, 60: 0.2, 180: -0.05},
        ),
        ({"metric": "cpu", "tags": {"rack": "r"}, "aggregator": "sum"}, {}),
    ],
)
def test_sub_queries(ten, sub_query, expected):
    assert collect_series(query(ten, [sub_query], **TIME_RANGE)) == expected


def test_time_range_is_inclusive_and_rates_use_only_points_in_range(ten):
    value_query, rate_query = (
        SubQuery("cpu", {"host": "a"}, "sum", rate) for rate in (False, True)
    )
    result = query(ten, [value_query, value_query, rate_query], "30s-ago", now=at(60))
    assert collect_tuples(result, "query_index", "ts") == [
        (0, 30),
        (0, 60),
        (1, 30),
        (1, 60),
        (2, 60),
    ]


def test_result_formats(ten):
    result = query(
        ten, [SubQuery("cpu", {}, "sum"), SubQuery("mem", {}, "sum")], **TIME_RANGE
    )
    assert [tuple(row) for row in merge_results(result, "none").collect()] == [
        (13,),
        (3,),
        (149,),
        (4,),
        (3,),
    ]
    assert merge_results(result, "epoch").first().epoch_ms == at(0).timestamp() * 1000
    assert collect_tuples(as_series(result), "metric", "timestamps", "vals")[1] == (
        "mem",
        [0, 60, 120],
        [2, 0, 4],
    )
    assert "timestamps" not in as_series(result, "none").columns


def test_linear_alignment(ten):
    assert collect_series(sum_interpolated(select_points(ten, "cpu"))) == {
        0: 11,
        30: pytest.approx(28),
        60: 149,
        180: 3,
    }


@pytest.mark.parametrize(
    "sub_queries",
    [
        [],
        ["cpu"],
        [{"metric": "cpu", "tags": {}}],
        [{"metric": "cpu", "aggregator": "sum"}],
        [{"metric": None, "tags": {}, "aggregator": "sum"}],
        [{"metric": "cpu", "tags": {"dc": 1}, "aggregator": "sum"}],
        [{"metric": "cpu", "tags": {}, "aggregator": "total"}],
        [{"metric": "cpu", "tags": {}, "aggregator": "sum", "rate": "yes"}],
    ],
)
def test_rejects_invalid_sub_queries(ten, sub_queries):
    with pytest.raises(ValueError):
        query(ten, sub_queries)


@pytest.mark.parametrize(
    ("host", "text", "fill", "expected"),
    [
        ("a", "m1 + m2", 0, {0: 3, 30: 3, 60: 9, 120: 4, 180: 3}),
        ("b", "m1 + m2", "nan", {0: "NaN", 60: 40}),
        ("b", "m1 + m2", "null", {0: None, 60: 40}),
        ("b", "m1 / m2", 5, {0: 2, 60: None}),
    ],
)
def test_fill_policies(ten, host, text, fill, expected):
    assert (
        collect_series(
            query_expressions(
                ten,
                make_cpu_and_mem_selectors(host),
                {"e": text},
                fill=fill,
                **TIME_RANGE,
            )
        )
        == expected
    )


def test_downsampler_fills_gaps_only_with_fill_policy(ten):
    def query_downsampled(*downsampler):
        operands = [Selector("cpu", {"host": "a"})]
        return collect_series(
            query_expressions(
                ten, operands, {"e": col("m1")}, downsampler=downsampler, **TIME_RANGE
            )
        )

    assert query_downsampled("1m", "max") == {0: 3, 60: 9, 180: 3}
    assert query_downsampled("1m", "max", 0) == {0: 3, 60: 9, 120: 0, 180: 3}


def test_operands_join_only_on_tags_with_identical_filters(ten):
    operands = [
        Selector("cpu", {"dc": "x", "host": "b"}),
        {"metric": "cpu", "tags": {"dc": "x"}},
    ]
    result = query_expressions(
        ten, operands, {"share": "m1 / m2"}, fill=0, **TIME_RANGE
    )
    assert collect_series(result) == {0: 10 / 11, 30: 0, 60: 40 / 49, 180: 0}
    assert set(collect_tuples(result, "alias", "series_key")) == {
        ("Expression share", '{"dc":"x"}')
    }


def test_query_sum_handles_single_and_multiple_series(ten):
    assert collect_series(
        query_sum(ten, make_cpu_and_mem_selectors("a|b"), fill=0, **TIME_RANGE)
    ) == {
        0: 13,
        30: 3,
        60: 49,
        120: 4,
        180: 3,
    }
    assert collect_series(
        query_sum(ten, make_cpu_and_mem_selectors("b"), fill=0, **TIME_RANGE)
    ) == {0: 10, 60: 40}
    assert (
        collect_series(
            query_sum(ten, [Selector("cpu", {})], aggregator="max", **TIME_RANGE)
        )[60]
        == 100
    )


def test_matrix_preserves_positions_and_distinguishes_null_from_missing(ten):
    result = query_expressions(
        ten,
        make_cpu_and_mem_selectors("a|b"),
        {"e": "m1 + m2"},
        fill="null",
        **TIME_RANGE,
    )
    rows = collect_tuples(as_matrix(result, tag("host")), "ts", "labels", "vals")
    assert rows[:2] == [(0, ["a", "b"], [3, None]), (30, ["a", "b"], [None, "NaN"])]


@pytest.mark.parametrize(
    "fault",
    [
        {"operands": []},
        {"operands": [{"metric": "cpu"}]},
        {"expressions": {}},
        {"expressions": {1: "m1"}},
        {"expressions": {"e": "m3"}},
        {"aggregator": "total"},
        {"fill": "previous"},
        {"downsampler": "1h"},
        {"downsampler": ("1h",)},
        {"downsampler": ("hourly", "max")},
        {"downsampler": ("1h", "total")},
        {"downsampler": ("1h", "max", "previous")},
    ],
)
def test_rejects_invalid_expression_queries(ten, fault):
    with pytest.raises(ValueError):
        query_expressions(
            ten,
            **{"operands": make_cpu_and_mem_selectors("a"), "expressions": {"e": "m1"}}
            | fault,
        )


def test_saved_queries_report_rejection_reasons_and_handle_extreme_bounds(spark, ten):
    query_rows = [
        (1, "9" * 40 + "w-ago", "9" * 400, "mem", "sum", {}, None),
        (2, "soon", None, "mem", "sum", {}, None),
        (3, None, "1h-ago\n", "mem", "sum", {}, None),
        (4, None, None, "mem", None, {}, None),
        (5, None, None, None, "sum", None, None),
    ]
    validated_df = validate_saved_queries(
        make_df(spark, "saved_queries", query_rows), at(0)
    )
    reasons = [
        None,
        "unreadable_start",
        "unreadable_end",
        "unknown_aggregator",
        "no_metric",
    ]
    assert collect_tuples(validated_df, "query_id", "reason") == list(
        enumerate(reasons, start=1)
    )
    assert collect_series(run_saved_queries(ten, valid_rows(validated_df))) == {
        0: 2,
        60: 0,
        120: 4,
    }


def test_saved_queries_handle_metric_count_above_pushdown_limit(spark, ten):
    metrics = ["mem", *[f"unused.{i}" for i in range(1500)]]
    queries_df = make_df(
        spark,
        "saved_queries",
        [(i, None, None, metric, "max", {}, False) for i, metric in enumerate(metrics)],
    )
    assert collect_series(
        run_saved_queries(ten, valid_rows(validate_saved_queries(queries_df, at(60))))
    ) == {0: 2, 60: 0}


def test_derived_metrics_distinguish_null_from_nan(ten):
    definitions = [
        MetricDefinition(fill, ["cpu", "mem"], "m1 / m2", fill)
        for fill in ("4", "nan", "null")
    ]
    result = collect_tuples(
        derive_metrics(ten, definitions), "metric", "series_key", "value"
    )
    assert [value for *_, value in result] == [
        4 / 3,
        None,
        25,
        4 / 3,
        None,
        "NaN",
        4 / 3,
        None,
        None,
    ]


def test_paginated_definitions_scan_points_once(spark, ten, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(saved_expressions, "PAGE_SIZE", 1)
    definitions = [
        ("double", ["mem"], "2 * m1", None),
        ("next", ["mem", None], "m1 + m2", "1"),
    ]
    store = PointStore(spark, f"{tmp_path}/store")
    saved_expressions.save_derived_metrics(
        ten.mapInArrow(count_rows, ten.schema),
        make_df(spark, "saved_expressions", definitions),
        store,
        f"{tmp_path}/skipped",
    )
    expected = [("double", 0), ("double", 6), ("next", 1), ("next", 4)]
    assert collect_tuples(store.read(), "metric", "value") == expected
    assert rows_read.value == 10


def test_linear_alignment_supports_any_aggregator(ten):
    expected = {
        "sum": {0: 11, 30: 28, 60: 49, 180: 3},
        "avg": {0: 5.5, 30: 14, 60: 24.5, 180: 3},
        "count": {0: 2, 30: 2, 60: 2, 180: 1},
        "max": {0: 10, 30: 25, 60: 40, 180: 3},
        "p75": {0: 7.75, 30: 19.5, 60: 32.25, 180: 3},
    }
    aligned_queries = [
        SubQuery("cpu", {}, name, by=["dc"], align="linear") for name in expected
    ]
    result = query(
        ten, [*aligned_queries, SubQuery("cpu", {}, "max", by=["dc"])], **TIME_RANGE
    )
    rows = collect_tuples(result.filter(tag("dc") == "x"), "query_index", "ts", "value")
    for index, values in enumerate(
        [*expected.values(), {0: 10, 30: 3, 60: 40, 180: 3}]
    ):
        assert {
            ts: value for query_index, ts, value in rows if query_index == index
        } == pytest.approx(values)


@pytest.mark.parametrize("setting", [{"align": "cubic"}, {"by": "dc"}])
def test_rejects_invalid_alignment_and_grouping(setting):
    with pytest.raises(ValueError):
        SubQuery("cpu", {}, "sum", **setting)
