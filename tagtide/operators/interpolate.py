"""Linear interpolation for resampling series and summing series with unaligned timestamps.

Summing by evaluating every series at every timestamp in its group would cost O(series *
timestamps). Series are piecewise linear and a sum of linear functions is linear, so a sweep-line
algorithm is used instead. Each segment emits an *open* event that adds its slope and intercept to
the group and a *close* event that subtracts them. A running sum over these events gives the
group's coefficients at any timestamp. The cost is linear in the number of points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)

from tagtide.functions.columns import count_up_to
from tagtide.functions.tags import has_tags, tag, tag_map
from tagtide.functions.times import HOUR, duration_ms
from tagtide.operators.aggregate import aggregate
from tagtide.operators.joins import deterministic_salt, salted_join
from tagtide.operators.ordered import BLOCK_MS, with_previous
from tagtide.operators.runs import repartition_by_size
from tagtide.operators.settle import with_series_key
from tagtide.runtime import materialize

# A segment's open and close events must cancel, but (a + b) - b can differ from a in floating
# point. Each coefficient is therefore split into multiples of these powers of two, which sum
# exactly, and a negligible remainder.
_PRECISION_SCALES = (2.0**20, 2.0**-10)
_SLOPE = [f"slope{i}" for i in range(len(_PRECISION_SCALES) + 1)]
_INTERCEPT = [f"intercept{i}" for i in range(len(_PRECISION_SCALES) + 1)]
_LINE_COLUMNS = ["n_open", *_SLOPE, *_INTERCEPT]
_RUNNING_SUM_EXPRS = {
    "sum": "value",
    "avg": "value / n_series",
    "count": "double(n_series)",
}


def resample(points: DataFrame, interval: str, longest_gap: str) -> DataFrame:
    """Interpolate each series at every multiple of ``interval`` between its first and last point.

    Timestamps between two points more than ``longest_gap`` apart are omitted.
    """
    step_ms = duration_ms(interval)
    end_ms = unix_millis("ts")
    can_interpolate = end_ms - unix_millis("prev_ts") <= duration_ms(longest_gap)
    start_ms = when(can_interpolate, unix_millis("prev_ts")).otherwise(end_ms - 1)
    first_tick = floor(start_ms / step_ms) + 1
    last_tick = floor(end_ms / step_ms)
    tick_ms = col("tick") * step_ms
    delta = (
        (col("value") - col("prev_value")) * (tick_ms - start_ms) / (end_ms - start_ms)
    )
    value = when(tick_ms == end_ms, col("value")).otherwise(col("prev_value") + delta)
    return (
        with_previous(points)
        .filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumns({"ts": timestamp_millis(tick_ms), "value": value})
        .select(points.columns)
    )


def sum_interpolated(
    points: DataFrame, by: Sequence[str] = (), block_ms: int = BLOCK_MS
) -> DataFrame:
    """Sum series, grouped by metric and ``by`` tags, at every timestamp present in the group.

    A series contributes its observed value or the interpolation between its neighbouring points,
    and is never extrapolated. ``n_series`` counts the contributing series.

    The running sum restarts every ``block_ms``, which bounds the rows per task. A segment is
    replicated to every block it spans, so use longer blocks for very sparse series.
    """
    events_df = (
        _segment_events(_with_group_and_previous(points, by), block_ms)
        .groupBy("group", "block", "offset")
        .agg(*[F.sum(name).alias(name) for name in ["n_own", "own", *_LINE_COLUMNS]])
    )

    running_window = (
        Window.partitionBy("block", "group")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = events_df.withColumns(
        {name: F.sum(name).over(running_window) for name in _LINE_COLUMNS}
    )
    interpolated_sum = sum(map(col, _INTERCEPT)) + sum(map(col, _SLOPE)) * col("offset")
    totals_df = cumulative_df.filter(col("n_own") > 0).select(
        *_group_columns(by),
        timestamp_millis(col("block") * block_ms + col("offset")).alias("ts"),
        (col("n_own") + col("n_open")).alias("n_series"),
        (col("own") + when(col("n_open") > 0, interpolated_sum).otherwise(0.0)).alias(
            "value"
        ),
    )
    return with_series_key(totals_df)


def aggregate_aligned(
    points: DataFrame, aggregator: str, by: Sequence[str] = (), block_ms: int = HOUR
) -> DataFrame:
    """Interpolate as in :func:`sum_interpolated`, apply any aggregator and return points.

    Sums, means and counts use the running sum. Other aggregators need every series evaluated at
    every timestamp in its group. Those timestamps are found by binary search in the group's sorted
    list for each ``block_ms`` block, so the work is proportional to the number of contributed
    values and is distributed by series.
    """
    if aggregator in _RUNNING_SUM_EXPRS:
        totals_df = sum_interpolated(points, by)
        return totals_df.withColumn("value", expr(_RUNNING_SUM_EXPRS[aggregator])).drop(
            "n_series"
        )

    end_ms = unix_millis("ts")
    start_ms = coalesce(unix_millis("prev_ts"), end_ms - 1)
    block_indices = sequence(floor((start_ms + 1) / block_ms), floor(end_ms / block_ms))
    segment_struct = struct(
        start_ms.alias("begin"), end_ms.alias("end"), "prev_value", "value"
    )
    segments_df = materialize(
        _with_group_and_previous(points, by)
        .withColumn("block", explode(block_indices))
        .groupBy("group", "block", "series_key")
        .agg(collect_list(segment_struct).alias("segments")),
        "segments",
    )
    timestamps_df = (
        segments_df.select("group", "block", explode("segments.end").alias("ms"))
        .filter(floor(col("ms") / block_ms) == col("block"))
        .groupBy("group", "block")
        .agg(sort_array(collect_set("ms")).alias("times"))
    )

    def interpolate_segment(segment: Column) -> Column:
        def interpolate_at(ts_ms: Column) -> Column:
            fraction = (ts_ms - segment["begin"]) / (segment["end"] - segment["begin"])
            interpolated = (
                segment["prev_value"]
                + (segment["value"] - segment["prev_value"]) * fraction
            )
            value = when(ts_ms == segment["end"], segment["value"]).otherwise(
                interpolated
            )
            return struct(timestamp_millis(ts_ms).alias("ts"), value.alias("value"))

        start_index, end_index = (
            count_up_to(col("times"), segment[bound], block_ms.bit_length())
            for bound in ("begin", "end")
        )
        return transform(
            F.slice("times", start_index + 1, end_index - start_index), interpolate_at
        )

    interpolated_df = salted_join(
        segments_df, timestamps_df, ["group", "block"], deterministic_salt("series_key")
    ).select(
        "group",
        "series_key",
        inline(flatten(transform("segments", interpolate_segment))),
    )
    aggregated_df = aggregate(
        interpolated_df, ["group", "ts"], aggregator, "series_key"
    )
    return with_series_key(aggregated_df.select(*_group_columns(by), "ts", "value"))


def _with_group_and_previous(points: DataFrame, by: Sequence[str]) -> DataFrame:
    group_key = struct(
        "metric", *[tag(key).alias(f"tag{i}") for i, key in enumerate(by)]
    )
    return with_previous(points.filter(has_tags(by)).withColumn("group", group_key))


def _group_columns(by: Sequence[str]) -> list[Column]:
    tags = tag_map({key: col(f"group.tag{i}") for i, key in enumerate(by)})
    return [col("group.metric"), tags.alias("tags")]


def _segment_events(lagged_df: DataFrame, block_ms: int) -> DataFrame:
    """Emit each point's observed value and the open and close events of the segment ending at it.

    A segment is open strictly between its endpoints. No segment ends at a series' first point.
    Segments are repartitioned by block and group before being exploded, because the events are
    several times larger.
    """
    end_ms = unix_millis("ts")
    start_ms = coalesce(unix_millis("prev_ts"), end_ms - 1)
    block_indices = sequence(floor((start_ms + 1) / block_ms), floor(end_ms / block_ms))
    block_start_ms = col("block") * block_ms
    open_offset = greatest(start_ms + 1 - block_start_ms, lit(0))
    close_offset = end_ms - block_start_ms
    is_open = open_offset < close_offset
    slope = (col("value") - col("prev_value")) / (end_ms - start_ms)
    partitioned_df = repartition_by_size(
        lagged_df.withColumn("block", explode(block_indices)), "block", "group"
    )
    events_df = partitioned_df.select(
        "group",
        "block",
        "value",
        open_offset.alias("opens"),
        close_offset.alias("closes"),
        is_open.alias("is_open"),
        when(is_open, slope).otherwise(0.0).alias("slope"),
        when(is_open, col("prev_value") + slope * (block_start_ms - start_ms))
        .otherwise(0.0)
        .alias("intercept"),
        explode(array(lit(1), lit(-1))).alias("sign"),
    )

    is_close_event = col("sign") < 0
    components = [
        col("is_open").cast("int"),
        *_split_by_precision("slope"),
        *_split_by_precision("intercept"),
    ]
    should_emit = when(is_close_event, col("closes") < block_ms).otherwise(
        col("is_open")
    )
    return events_df.filter(should_emit).select(
        "group",
        "block",
        when(is_close_event, col("closes")).otherwise(col("opens")).alias("offset"),
        is_close_event.cast("int").alias("n_own"),
        when(is_close_event, col("value")).alias("own"),
        *[
            (col("sign") * component).alias(name)
            for name, component in zip(_LINE_COLUMNS, components)
        ],
    )


def _split_by_precision(col_name: str) -> list[Column]:
    components, remainder = [], col(col_name)
    for scale in _PRECISION_SCALES:
        components.append(rint(remainder / scale) * scale)
        remainder = remainder - components[-1]
    return [*components, remainder]
