"""Skew-resistant window operations over ordered series.

A window partitioned by series would send the largest series to a single task. Here points are
partitioned by series and *time block* instead. Timestamps have millisecond precision, so a
three-hour block holds at most 10.8 million points, regardless of table size.

Cross-block context is computed from one summary row per block. The summaries reuse the same
shuffle, so the points are shuffled only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    unix_millis,
)

from tagtide.functions.columns import count_up_to
from tagtide.functions.times import HOUR, Interval, utc_day
from tagtide.operators.runs import repartition_by_size
from tagtide.operators.settle import SERIES_COLUMNS

BLOCK_MS = 3 * HOUR
BLOCK_KEY = ("block", *SERIES_COLUMNS)

_QUANTILE_BITS = 12


def time_block(ts: Column | str = "ts") -> Column:
    """Return the index of the time block containing ``ts``. Blocks never cross midnight UTC."""
    return Interval(BLOCK_MS).index(ts)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_previous(points: DataFrame) -> DataFrame:
    """Add ``prev_ts`` and ``prev_value`` from the series' previous point, with no lookback limit."""
    blocks_df = _in_blocks(points, time_block(), SERIES_COLUMNS)
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("ts")
    lagged_df = blocks_df.select(
        *points.columns,
        lag("ts").over(block_window).alias("prev_ts"),
        lag("value").over(block_window).alias("prev_value"),
    )

    boundaries_df = blocks_df.groupBy(*BLOCK_KEY).agg(
        *[
            min_by(name, "ts").alias(name)
            for name in points.columns
            if name not in SERIES_COLUMNS
        ],
        F.max("ts").alias("last_ts"),
        max_by("value", "ts").alias("last_value"),
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("block")
    # Sparse series have nearly as many blocks as points.
    first_points_df = repartition_by_size(boundaries_df, *SERIES_COLUMNS).select(
        *points.columns,
        lag("last_ts").over(series_window).alias("prev_ts"),
        lag("last_value").over(series_window).alias("prev_value"),
    )
    return lagged_df.filter(isnotnull("prev_ts")).unionByName(first_points_df)


def consecutive_pairs(points: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive points, with the earlier point in ``prev_*``."""
    return with_previous(points).filter(isnotnull("prev_ts"))


def step_counts(points: DataFrame) -> DataFrame:
    """Count points (``n``) by series, block and time since the previous point (``step_ms``).

    Each row also has ``first_ts``, ``last_ts`` and ``last_value``. A series' first point has a null
    step. The output is partitioned by series, so grouping by series needs no further shuffle.
    """
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("ts")
    counts_df = (
        _in_blocks(points, time_block(), SERIES_COLUMNS)
        .withColumn(
            "step_ms", unix_millis("ts") - unix_millis(lag("ts").over(block_window))
        )
        .groupBy(*BLOCK_KEY, "step_ms")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("value", "ts").alias("last_value"),
        )
    )
    # Only a block's first point still has a null step, and all rows before it are in earlier blocks.
    preceding_window = preceding_rows(
        Window.partitionBy(*SERIES_COLUMNS).orderBy("block", "step_ms")
    )
    boundary_step_ms = unix_millis("first_ts") - unix_millis(
        F.max("last_ts").over(preceding_window)
    )
    return repartition_by_size(counts_df, *SERIES_COLUMNS).withColumn(
        "step_ms", coalesce("step_ms", boundary_step_ms)
    )


def with_block_context(
    rows: DataFrame,
    summary: Mapping[str, Column],
    context: Mapping[str, Column],
    block: Column | None = None,
    series: Sequence[str] = SERIES_COLUMNS,
) -> DataFrame:
    """Add ``block`` and the ``context`` columns, computed across the blocks of each ``series``.

    ``summary`` holds per-block aggregates. ``context`` holds window expressions over those
    summary rows. Pass only the columns needed downstream.
    """
    blocks_df = _in_blocks(rows, time_block() if block is None else block, series)
    # Exchange reuse requires both branches to read the same columns. This always-true predicate
    # prevents Catalyst's column pruning from giving the summary branch a separate shuffle.
    pruning_guard = F.max(
        F.hash(*[name for name in rows.columns if name not in series])
    ).isNotNull()
    context_df = (
        blocks_df.groupBy("block", *series)
        .agg(
            pruning_guard.alias("reads_all"),
            *[expr.alias(name) for name, expr in summary.items()],
        )
        .filter("reads_all")
        .select("block", *series, *[expr.alias(name) for name, expr in context.items()])
    )
    # The summaries grow with the data, so they must never be broadcast.
    return blocks_df.join(context_df.hint("merge"), ["block", *series])


def with_position(
    points: DataFrame, daily: bool = False, series: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Number each series' points in time order from 0, restarting each UTC day if ``daily``.

    Returns the ``series`` columns, ``ts``, ``value``, ``position`` and ``n_positions``.
    """
    series_window = Window.partitionBy(*series, *[utc_day("start")] * daily)
    block_offset = F.sum("size").over(preceding_rows(series_window.orderBy("block")))
    blocks_df = with_block_context(
        points.select(*series, "ts", "value"),
        summary={"size": count("*"), "start": F.min("ts")},
        context={
            "before": coalesce(block_offset, lit(0)),
            "n_positions": F.sum("size").over(series_window),
        },
        series=series,
    )
    row_number = F.row_number().over(Window.partitionBy("block", *series).orderBy("ts"))
    position = (col("before") + row_number - 1).alias("position")
    return blocks_df.select(*series, "ts", "value", position, "n_positions")


def with_preceding_max(
    rows: DataFrame, column: Column, order: str, name: str, block_size: int = 1_000_000
) -> DataFrame:
    """Add ``name``, the maximum of ``column`` over the series' rows with a lower ``order``.

    ``order`` is an integer column that is unique within a series. An initial job computes its
    quantiles, which split the rows into blocks of about ``block_size`` for any distribution.
    """
    n_quantiles = 2**_QUANTILE_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_quantiles}D' for n in range(1, n_quantiles))})"
    )
    n_rows, quantiles = rows.agg(
        count("*"), percentile_approx(order, probabilities)
    ).first()
    stride = max(1, block_size * n_quantiles // max(n_rows, 1))
    boundaries = lit((quantiles or [])[stride - 1 :: stride]).cast("array<bigint>")
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("block")
    blocks_df = with_block_context(
        rows,
        summary={"peak": F.max(column)},
        context={"earlier_peak": F.max("peak").over(preceding_rows(series_window))},
        block=count_up_to(boundaries, col(order), _QUANTILE_BITS),
    )
    max_in_block = F.max(column).over(
        preceding_rows(Window.partitionBy(*BLOCK_KEY).orderBy(order))
    )
    return blocks_df.select(
        *rows.columns, greatest("earlier_peak", max_in_block).alias(name)
    )


def _in_blocks(rows: DataFrame, block: Column, series: Sequence[str]) -> DataFrame:
    # A non-nullable join key avoids an inferred null filter, which would make the branches differ
    # below the shuffle and prevent exchange reuse.
    return repartition_by_size(
        rows.withColumn("block", coalesce(block, lit(0))), "block", *series
    )
