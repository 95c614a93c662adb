"""Align multiple metrics by pivoting them into columns for arithmetic expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    struct,
    unix_millis,
    when,
)

from tagtide.functions.numbers import FillPolicy, fill_value
from tagtide.functions.tags import parse_filter_values, has_tags, tag, tags_from_key
from tagtide.functions.times import duration_ms, floor_time
from tagtide.operators.aggregate import aggregate_series
from tagtide.operators.ordered import preceding_rows, with_block_context
from tagtide.operators.select import Selector, matches_any, select_points
from tagtide.operators.settle import with_series_key


def operand_names(count: int) -> list[str]:
    """Return the operand names ``m1``, ``m2``, ... used in expressions and aligned columns."""
    return [f"m{i}" for i in range(1, count + 1)]


def shared_tags(operands: Sequence[Selector]) -> list[str]:
    """Return the tag keys that have the same filter in every operand."""
    filters = [
        {
            (key, *parse_filter_values(tag_filter))
            for key, tag_filter in operand.tags.items()
        }
        for operand in operands
    ]
    return sorted(key for key, *_ in set.intersection(*filters))


def align(
    points: DataFrame,
    operands: Sequence[Selector],
    on: Sequence[str] | None = None,
    aggregator: str = "sum",
) -> DataFrame:
    """Pivot operands into columns, with one row per combination of ``on`` tags and timestamp.

    Other tags are aggregated away first to prevent row fan-out. An operand with no matching
    point is null. ``on`` defaults to :func:`shared_tags`.

    This is equivalent to a full outer join, but needs a single scan for any number of operands.
    """
    if not operands:
        raise ValueError("at least one operand is required")
    names = operand_names(len(operands))
    labels = array(
        *[when(operand.matches(), name) for operand, name in zip(operands, names)]
    )
    labelled_df = (
        points.filter(matches_any(operands))
        .withColumn("operand", explode(labels))
        .filter(isnotnull("operand"))
    )
    join_tags = shared_tags(operands) if on is None else on
    aggregated_df = aggregate_series(
        labelled_df, aggregator, join_tags, keys=["operand"]
    )
    pivot_columns = [
        F.max(when(col("operand") == name, col("value"))).alias(name) for name in names
    ]
    return with_series_key(aggregated_df.groupBy("tags", "ts").agg(*pivot_columns))


def fill_operands(
    aligned_df: DataFrame, names: Sequence[str], policy: FillPolicy
) -> DataFrame:
    """Replace null operands with the fill policy's value."""
    return aligned_df.withColumns(
        {name: coalesce(name, fill_value(policy)) for name in names}
    )


def forward_fill(
    aligned_df: DataFrame, names: Sequence[str], tolerance: str
) -> DataFrame:
    """Forward-fill null operands with their latest value, if it is no older than ``tolerance``.

    This is an as-of join of all operands at once, for metrics with unaligned timestamps.
    """
    readings = {
        f"last_{name}": when(isnotnull(name), struct("ts", col(name).alias("value")))
        for name in names
    }
    preceding_window = preceding_rows(Window.partitionBy("series_key").orderBy("block"))
    blocks_df = with_block_context(
        aligned_df.select("series_key", "ts", *names),
        summary={last_col: F.max(reading) for last_col, reading in readings.items()},
        context={
            last_col: F.max(last_col).over(preceding_window) for last_col in readings
        },
        series=["series_key"],
    )

    block_window = Window.partitionBy("block", "series_key").orderBy("ts")
    cutoff_ms = unix_millis("ts") - duration_ms(tolerance)
    filled_columns = []
    for name, (last_col, reading) in zip(names, readings.items()):
        latest = coalesce(F.max(reading).over(block_window), last_col)
        filled_columns.append(
            when(unix_millis(latest["ts"]) >= cutoff_ms, latest["value"]).alias(name)
        )
    return blocks_df.select(
        tags_from_key().alias("tags"), "series_key", "ts", *filled_columns
    )


def hourly_host_means(points: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return a ``means`` array per host and UTC hour, with one entry per metric (null if absent)."""
    means = [avg(when(col("metric") == metric, col("value"))) for metric in metrics]
    return (
        select_points(points, metrics)
        .filter(has_tags(["host"]))
        .groupBy(tag("host").alias("host"), floor_time("ts", "1h").alias("ts"))
        .agg(array(*means).alias("means"))
    )
