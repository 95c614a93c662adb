"""Run a table of saved sub-queries as a single batch.

The saved queries remain in a DataFrame throughout. They are validated with column expressions and
matched against the distinct series, so each point is joined only to queries that select its series.
Adding queries increases neither the plan size nor the number of scans.
"""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    forall,
    isnull,
    lit,
    map_entries,
    map_filter,
    regexp_extract,
    signum,
    split,
    struct,
    transform,
    unix_millis,
    when,
)

from tagtide.functions.times import (
    MAX_ABS_EPOCH_MS,
    SECOND,
    UNIT_MILLIS,
    TimeLike,
    TimeRange,
    epoch_ms,
)
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.ordered import consecutive_pairs
from tagtide.operators.rates import change_per_second
from tagtide.operators.select import select_points
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.plans.series_query import DEFAULT_START, aggregate_labelled
from tagtide.runtime import materialize

# Aggregators and relative time units supported in saved dashboard queries.
SAVED_AGGREGATORS = ("sum", "min", "max", "avg", "count")
SAVED_UNITS = "smhdw"

_MAX_PUSHDOWN_METRICS = 1000
_MAX_PUSHDOWN_RANGES = 50
_SALTS = 4096


def validate_saved_queries(queries: DataFrame, now: TimeLike = "now") -> DataFrame:
    """Add each query's resolved ``start_ms`` and ``end_ms``, and a ``reason`` if it is invalid."""
    now_ms = epoch_ms(now)
    resolved = queries.withColumns(
        {
            "start_ms": _parse_bound_ms(
                coalesce("range_start", lit(DEFAULT_START)), now_ms
            ),
            "end_ms": _parse_bound_ms(coalesce("range_end", lit("now")), now_ms),
            "rate": coalesce("rate", lit(False)),
        }
    )
    reason = (
        when(isnull("metric"), "no_metric")
        .when(isnull("tags"), "no_tags")
        .when(
            isnull("aggr") | ~col("aggr").isin(*SAVED_AGGREGATORS), "unknown_aggregator"
        )
        .when(isnull("start_ms"), "unreadable_start")
        .when(isnull("end_ms"), "unreadable_end")
    )
    return resolved.withColumn("reason", reason)


def run_saved_queries(
    points: DataFrame, queries: DataFrame, series: DataFrame | None = None
) -> DataFrame:
    """Run queries that passed validation (null ``reason``), returning points with a ``query_id``.

    ``series`` must include the ``metric`` and ``tags`` of every series in ``points``. Pass it when
    it is cheaper to read than the points, such as an index or a write log before deduplication.
    """
    series = push_down_filters(points, queries) if series is None else series
    query_series = materialize(_match_series(series, queries), "queried-series")
    values = _join_to_queries(points, query_series.filter(~col("rate")), as_rates=False)
    rates = _join_to_queries(points, query_series.filter(col("rate")), as_rates=True)
    return aggregate_labelled(values.unionByName(rates), "query_id", SAVED_AGGREGATORS)


def metric_time_ranges(queries: DataFrame) -> DataFrame:
    """Return the ``start_ms`` and ``end_ms`` that cover all validated queries for each metric."""
    return queries.groupBy("metric").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )


def _match_series(series: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per query and matching series, with the ``grouping`` tags of that series."""
    tag_filters = transform(
        map_entries("tags"),
        lambda entry: struct(
            entry["key"].alias("key"), split(entry["value"], r"\|").alias("any")
        ),
    )
    query_specs = queries.select(
        "query_id",
        "metric",
        "start_ms",
        "end_ms",
        "rate",
        col("aggr").alias("aggregator"),
        tag_filters.alias("wanted"),
    )
    distinct_series = with_series_key(
        series.groupBy("metric", "tags").count().drop("count")
    )
    joined = LookupTable(query_specs, ["metric"]).attach(
        distinct_series, deterministic_salt("series_key", _SALTS)
    )
    tags = col("tags")
    matches = forall(
        "wanted", lambda entry: array_contains(entry["any"], tags[entry["key"]])
    )
    grouping = map_filter(tags, lambda key, _: array_contains("wanted.key", key))
    return (
        joined.filter(matches).withColumn("grouping", grouping).drop("tags", "wanted")
    )


def _join_to_queries(
    points: DataFrame, query_series: DataFrame, as_rates: bool
) -> DataFrame:
    """Join each point, or each rate between consecutive points, to the queries that select it."""
    df = push_down_filters(points, query_series).select(*SERIES_COLUMNS, "ts", "value")
    start_col = "ts"
    if as_rates:
        # The previous point within a range is the previous point overall, provided it is also
        # in range. Rates can therefore be computed once rather than once per query.
        df = consecutive_pairs(df).withColumn("value", change_per_second())
        start_col = "prev_ts"
    return (
        LookupTable(query_series, SERIES_COLUMNS)
        .attach(df, deterministic_salt("ts", _SALTS))
        .filter(unix_millis(start_col) >= col("start_ms"))
        .filter(unix_millis("ts") <= col("end_ms"))
        .select(
            "query_id",
            "aggregator",
            *SERIES_COLUMNS,
            col("grouping").alias("tags"),
            "ts",
            "value",
        )
    )


def push_down_filters(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Restrict the scan to the queried metrics and the time range of each.

    With many metrics or ranges, an exact filter costs more than it saves, so a coarser one is used.
    """
    ranges_df = metric_time_ranges(queries)
    range_rows = ranges_df.take(_MAX_PUSHDOWN_METRICS + 1)
    by_range = defaultdict(list)
    for metric, start_ms, end_ms in range_rows:
        by_range[TimeRange(start_ms, end_ms)].append(metric)
    if (
        len(range_rows) <= _MAX_PUSHDOWN_METRICS
        and len(by_range) <= _MAX_PUSHDOWN_RANGES
    ):
        predicates = (
            col("metric").isin(names) & time_range.contains()
            for time_range, names in by_range.items()
        )
        return points.filter(reduce(or_, predicates, lit(False)))
    metrics = (
        [row.metric for row in range_rows]
        if len(range_rows) <= _MAX_PUSHDOWN_METRICS
        else None
    )
    overall_range = TimeRange(
        *ranges_df.agg(F.min("start_ms"), F.max("end_ms")).first()
    )
    return select_points(points, metrics, None, overall_range)


def _parse_bound_ms(text: Column, now_ms: int) -> Column:
    """Parse ``now``, ``<n><unit>-ago`` or epoch seconds to epoch milliseconds; null if invalid."""
    relative_re = rf"\A([0-9]+)([{SAVED_UNITS}])-ago\z"
    units = create_map(
        *[lit(part) for unit in SAVED_UNITS for part in (unit, UNIT_MILLIS[unit])]
    )
    offset_ms = (
        regexp_extract(text, relative_re, 1).try_cast("double")
        * units[regexp_extract(text, relative_re, 2)]
    )
    millis = (
        when(text == "now", float(now_ms))
        .when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("double") * SECOND)
        .otherwise(now_ms - offset_ms)
    )
    clamped = when(
        F.abs(millis) > MAX_ABS_EPOCH_MS, signum(millis) * MAX_ABS_EPOCH_MS
    ).otherwise(millis)
    return clamped.cast("bigint")
