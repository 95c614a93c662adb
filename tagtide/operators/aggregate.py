"""Named aggregators and cross-series aggregation at matching timestamps."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnan,
    lit,
    map_filter,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import has_tags, tag, tag_map
from tagtide.operators.percentiles import with_gathered_percentiles, with_percentiles
from tagtide.operators.runs import repartition_by_size
from tagtide.operators.settle import with_series_key

_SIMPLE_AGGREGATORS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": avg,
    "count": count,
    "dev": stddev_pop,
}
_PERCENTILES = {
    "median": 0.5,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}
_TIME_ORDERED_AGGREGATORS = {"first": min_by, "last": max_by}

AGGREGATORS = (*_SIMPLE_AGGREGATORS, *_PERCENTILES)
DOWNSAMPLING_AGGREGATORS = (*AGGREGATORS, *_TIME_ORDERED_AGGREGATORS)

# A single name produces a double column ``value``; a mapping produces one column per entry.
Aggregators = str | Mapping[str, str]


def check_aggregator(name: str, supported: Sequence[str] = AGGREGATORS) -> None:
    """Raise ValueError unless ``name`` is one of the ``supported`` aggregators."""
    if name not in supported:
        raise ValueError(
            f"unknown aggregator {name!r}; choose from {', '.join(supported)}"
        )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregators: Aggregators,
    id_col: str,
    supported: Sequence[str] = AGGREGATORS,
    bounded: bool = False,
) -> DataFrame:
    """Aggregate ``value`` grouped by ``keys``.

    Null, NaN and infinite values are ignored. A group with no finite values has count 0, and every
    other aggregator returns NaN if the group contains a NaN and null otherwise.

    ``id_col`` uniquely identifies rows within a group and is the sort key for ``first`` and
    ``last``. Set ``bounded`` if the values of any one group fit in a single task.
    """
    agg_specs = (
        dict(aggregators)
        if isinstance(aggregators, Mapping)
        else {"value": aggregators}
    )
    if not agg_specs:
        raise ValueError("at least one aggregator is required")
    for name in agg_specs.values():
        check_aggregator(name, supported)

    finite_value = when(is_finite(), col("value"))
    percentiles = {
        alias: _PERCENTILES[name]
        for alias, name in agg_specs.items()
        if name in _PERCENTILES
    }
    agg_exprs = {
        alias: _aggregate_expr(name, finite_value, id_col)
        for alias, name in agg_specs.items()
        if alias not in percentiles
    }
    agg_exprs["_saw_nan"] = bool_or(isnan("value"))
    if percentiles:
        percentile_fn = with_gathered_percentiles if bounded else with_percentiles
        aggregated_df = percentile_fn(df, keys, finite_value, percentiles, agg_exprs)
    else:
        aggregated_df = df.groupBy(*keys).agg(
            *[expr.alias(alias) for alias, expr in agg_exprs.items()]
        )

    fallback = when(col("_saw_nan"), math.nan)
    output_columns = [
        (
            col(alias)
            if name == "count" and alias != "value"
            else coalesce(alias, fallback).alias(alias)
        )
        for alias, name in agg_specs.items()
    ]
    return aggregated_df.select(*keys, *output_columns)


def _aggregate_expr(name: str, finite_value: Column, id_col: str) -> Column:
    if name in _TIME_ORDERED_AGGREGATORS:
        return _TIME_ORDERED_AGGREGATORS[name](
            finite_value, when(finite_value.isNotNull(), col(id_col))
        )
    return _SIMPLE_AGGREGATORS[name](finite_value)


def aggregate_series(
    points: DataFrame,
    aggregators: Aggregators = "sum",
    by: Sequence[str] = (),
    keys: Sequence[str] = ("metric",),
    scattered: bool = False,
) -> DataFrame:
    """Aggregate across series, grouping by ``keys`` columns, ``by`` tags and exact timestamp.

    The result retains only the ``by`` tags. Series missing any of them are excluded.

    Set ``scattered`` when many timestamps occur in only a few series, as in raw data. There are
    then about as many groups as points, so rows are repartitioned based on input size instead of
    being pre-aggregated before the shuffle. A task receives at most one point per series for each
    timestamp.
    """
    tag_columns = {key: f"_tag{i}" for i, key in enumerate(by)}
    tagged_df = points.filter(has_tags(by)).withColumns(
        {tag_columns[key]: tag(key) for key in by}
    )
    group_keys = [*keys, *tag_columns.values(), "ts"]
    input_df = repartition_by_size(tagged_df, *group_keys) if scattered else tagged_df
    aggregated_df = aggregate(input_df, group_keys, aggregators, "series_key")
    tags = tag_map({key: col(column) for key, column in tag_columns.items()})
    return with_series_key(aggregated_df.withColumn("tags", tags)).drop(
        *tag_columns.values()
    )


def grouped_and_merged_means(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cross-series means for each combination of the ``by`` tags and over all groups.

    ``grouped`` distinguishes the two levels. The merged level is rolled up from per-group sums
    and counts, which scans the points once and avoids taking a mean of means.
    """
    totals_df = aggregate_series(points, {"total": "sum", "n": "count"}, by)
    levels_df = totals_df.withColumn("grouped", explode(array(lit(True), lit(False))))
    tags = when(col("grouped"), col("tags")).otherwise(tag_map({}))
    means_df = levels_df.groupBy("metric", "grouped", tags.alias("tags"), "ts").agg(
        try_divide(F.sum(when(col("n") > 0, col("total"))), F.sum("n")).alias("value")
    )
    return with_series_key(means_df)


def sum_series(series_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum all series by ``keys`` and timestamp. Nulls are ignored, while NaN propagates."""
    return series_df.groupBy(*keys, "ts").agg(F.sum("value").alias("value"))


def without_tags(
    points: DataFrame, tag_keys: Sequence[str], aggregator: str = "sum"
) -> DataFrame:
    """Drop ``tag_keys`` and aggregate points with the same metric, remaining tags and timestamp."""
    tags = map_filter("tags", lambda key, _: ~key.isin(list(tag_keys)))
    retagged_df = points.withColumn("tags", tags)
    keys = ["metric", "tags", "ts"]
    return with_series_key(aggregate(retagged_df, keys, aggregator, "series_key"))
