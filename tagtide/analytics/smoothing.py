"""Smoothing for raw series of any density, with runtime linear in the number of points."""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    unix_millis,
    when,
)

from tagtide.functions.times import duration_ms
from tagtide.operators.ordered import BLOCK_MS, with_position
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series

# Exponential weights decay by at most this factor within a chunk, to avoid underflow. After
# _LOOKBACK_CHUNKS chunks they fall below the smallest double and are exactly zero.
_CHUNK_DECAY = 1e-100
_LOOKBACK_CHUNKS = 5


def moving_average(points: DataFrame, window: str) -> DataFrame:
    """Add ``n`` and ``moving_avg`` over the series' points in ``(ts - window, ts]``.

    Spark's sliding frame re-aggregates the whole window for every row, which is quadratic for a
    dense series. Instead, time is split into blocks that evenly divide the window. Each window
    consists of the head of the current block, some full blocks, and the tail of the block one
    window earlier: two running sums and a constant. Nothing is subtracted, so an outlier leaves
    no residual rounding error.
    """
    window_ms = duration_ms(window)
    if window_ms == 0:
        raise ValueError("the window must be longer than zero")
    n_blocks = next(
        n for n in count(math.ceil(window_ms / BLOCK_MS)) if window_ms % n == 0
    )
    block_ms = window_ms // n_blocks

    # Emit each point twice: at its own timestamp and at the time it leaves the window.
    part = explode(array(lit("head"), lit("tail")))
    event_ms = unix_millis("ts") + when(col("part") == "tail", window_ms).otherwise(0)
    events = points.select(
        *SERIES_COLUMNS, "ts", "value", lit(1).alias("weight"), part.alias("part")
    )
    events = events.withColumns({"at": event_ms, "block": floor(event_ms / block_ms)})
    if n_blocks > 1:
        events = events.unionByName(
            _full_block_totals(points, block_ms, n_blocks), allowMissingColumns=True
        )

    block_window = Window.partitionBy("block", *SERIES_COLUMNS)
    head_window = block_window.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    tail_window = block_window.orderBy(desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_tail = col("part") == "tail"
    total, n = (
        F.sum(when(~is_tail, col(name))).over(head_window)
        + coalesce(F.sum(when(is_tail, col(name))).over(tail_window), lit(0))
        for name in ("value", "weight")
    )
    averaged = events.withColumns({"n": n, "moving_avg": total / n}).filter(
        col("part") == "head"
    )
    return averaged.select(*SERIES_COLUMNS, "ts", "value", "n", "moving_avg")


def _full_block_totals(points: DataFrame, block_ms: int, n_blocks: int) -> DataFrame:
    """Replicate each block's total to the start of every later block whose windows cover it."""
    totals = aggregate_per_series(
        points,
        [floor(unix_millis("ts") / block_ms).alias("source")],
        F.sum("value").alias("value"),
        F.count("*").alias("weight"),
    )
    target_block = explode(sequence(col("source") + 1, col("source") + n_blocks - 1))
    replicated = totals.select(
        *SERIES_COLUMNS, "value", "weight", target_block.alias("block")
    )
    return replicated.withColumns({"part": lit("whole"), "at": col("block") * block_ms})


def exponential_smoothing(points: DataFrame, alpha: float) -> DataFrame:
    """Add ``smoothed``: the first value, then ``alpha * value + (1 - alpha) * previous smoothed``.

    The recurrence unrolls to a geometrically weighted sum. Each series is split into chunks by
    position. Weighting the terms relative to the end of their chunk reduces this to a running
    sum, with the totals of preceding chunks included as carry rows.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, got {alpha}")
    decay_factor = 1 - alpha
    chunk_size = max(1, int(math.log(_CHUNK_DECAY) / math.log(decay_factor)))

    position = col("position")
    weight = F.pow(decay_factor, chunk_size - 1 - col("offset"))
    terms = (
        with_position(points.select("metric", "tags", "series_key", "ts", "value"))
        .withColumns(
            {"chunk": floor(position / chunk_size), "offset": position % chunk_size}
        )
        .withColumn(
            "term", col("value") * when(position == 0, 1.0).otherwise(alpha) * weight
        )
        .select(*SERIES_COLUMNS, "ts", "value", "chunk", "offset", "term")
    )
    carry_term = (
        col("total")
        * F.pow(decay_factor, (col("ahead") - 1) * chunk_size)
        * decay_factor**chunk_size
    )
    carry_rows = (
        terms.groupBy("chunk", *SERIES_COLUMNS)
        .agg(F.sum("term").alias("total"), F.count("*").alias("size"))
        .filter(col("size") == chunk_size)
        .withColumn("ahead", explode(sequence(lit(1), lit(_LOOKBACK_CHUNKS))))
        .select(
            *SERIES_COLUMNS,
            (col("chunk") + col("ahead")).alias("chunk"),
            carry_term.alias("term"),
        )
    )
    running_window = (
        Window.partitionBy("chunk", *SERIES_COLUMNS)
        .orderBy(asc_nulls_first("offset"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        terms.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn("smoothed", F.sum("term").over(running_window) / weight)
        .filter(isnotnull("offset"))
        .select(*SERIES_COLUMNS, "ts", "value", "smoothed")
    )
