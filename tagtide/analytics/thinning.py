"""Piecewise-constant compression of series with a guaranteed error bound."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    get,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tagtide.functions.times import utc_day
from tagtide.operators.ordered import BLOCK_KEY, with_block_context
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.operators.shape import collect_sorted_points
from tagtide.runtime import new_shared_path, save

CHUNK_POINTS = 1024

# Floating-point error must not split decimal values that differ by exactly the allowed width.
_TOLERANCE = 1e-8
_RUNS_TYPE = "array<struct<first: int, last: int, low: double, high: double>>"


def compress_to_runs(points: DataFrame, error_share: float = 0.05) -> DataFrame:
    """Split each series and UTC day into runs, each approximated by a constant ``level``.

    The error is at most ``error_share`` of the day's value range. No two adjacent runs can be
    merged, so there are fewer than twice as many as in the optimal segmentation.

    Building runs is sequential, so it is done in short chunks and vectorized across thousands of
    them. Only runs at chunk boundaries are shuffled again, to be merged where the bound allows.
    """
    runs_path = new_shared_path(points.sparkSession, "runs")
    runs = save(
        _build_chunk_runs(points, error_share), runs_path, partition_by="at_chunk_end"
    )
    merged = _merge_boundary_runs(runs.filter("at_chunk_end"))
    return merged.unionByName(
        runs.filter("NOT at_chunk_end").select(merged.columns)
    ).select(
        *SERIES_COLUMNS,
        "first_ts",
        "last_ts",
        "n_points",
        (col("low") / 2 + col("high") / 2).alias("level"),
    )


def _build_chunk_runs(points: DataFrame, error_share: float) -> DataFrame:
    day_window = Window.partitionBy(*SERIES_COLUMNS, utc_day("start"))
    day_range = F.max("high").over(day_window) - F.min("low").over(day_window)
    blocks = with_block_context(
        points.select(*SERIES_COLUMNS, "ts", "value"),
        summary={"start": F.min("ts"), "low": F.min("value"), "high": F.max("value")},
        context={"width": 2 * error_share * day_range + _TOLERANCE},
    )
    row_number = F.row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("ts"))
    chunks = (
        blocks.withColumn("chunk", ceil(row_number / CHUNK_POINTS))
        .groupBy(*BLOCK_KEY, "chunk")
        .agg(collect_sorted_points().alias("points"), F.max("width").alias("width"))
    )

    @arrow_udf(_RUNS_TYPE)
    def build_runs(values: pa.Array, widths: pa.Array) -> pa.Array:
        return _merge_greedily(values, values, None, widths)

    first, last = col("first"), col("last")
    return chunks.select("*", inline_outer(build_runs("points.value", "width"))).select(
        *SERIES_COLUMNS,
        "width",
        get("points", first)["ts"].alias("first_ts"),
        get("points", last)["ts"].alias("last_ts"),
        (last - first + 1).cast("bigint").alias("n_points"),
        "low",
        "high",
        (first == 0).alias("opens_chunk"),
        ((first == 0) | (last == size("points") - 1)).alias("at_chunk_end"),
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Merge runs across chunk boundaries.

    Only a chunk's first run is eligible, as it directly follows the previous boundary run.
    """
    run_struct = struct("first_ts", "last_ts", "n_points", "low", "high", "opens_chunk")
    daily_runs = boundary_runs.groupBy(*SERIES_COLUMNS, utc_day("first_ts")).agg(
        sort_array(collect_list(run_struct)).alias("ends"),
        F.max("width").alias("width"),
    )

    @arrow_udf(_RUNS_TYPE)
    def merge_runs(
        lows: pa.Array, highs: pa.Array, can_merge: pa.Array, widths: pa.Array
    ) -> pa.Array:
        return _merge_greedily(lows, highs, can_merge, widths)

    def add_point_count(acc: Column, index: Column) -> Column:
        return acc + get("ends", index)["n_points"]

    merged = inline_outer(
        merge_runs("ends.low", "ends.high", "ends.opens_chunk", "width")
    )
    zero = lit(0).cast("bigint")
    return daily_runs.select(*SERIES_COLUMNS, "ends", merged).select(
        *SERIES_COLUMNS,
        get("ends", "first")["first_ts"].alias("first_ts"),
        get("ends", "last")["last_ts"].alias("last_ts"),
        aggregate(sequence("first", "last"), zero, add_point_count).alias("n_points"),
        "low",
        "high",
    )


def _merge_greedily(
    lows: pa.Array, highs: pa.Array, can_merge: pa.Array | None, widths: pa.Array
) -> pa.Array:
    """Greedily merge consecutive entries of each list while their range is at most its width.

    Vectorized across lists: iteration n processes the n-th entry of every list.
    """
    low, high, width = (
        lows.flatten().to_numpy(),
        highs.flatten().to_numpy(),
        widths.to_numpy(),
    )
    bounds = np.concatenate([[0], np.cumsum(lows.value_lengths().to_numpy())])
    is_run_start = (
        np.zeros(len(low), bool)
        if can_merge is None
        else ~np.asarray(can_merge.flatten())
    )
    cursor, stop = bounds[:-1], bounds[1:]
    is_run_start[cursor] = True
    run_min, run_max = low[cursor], high[cursor]
    while len(cursor):
        run_min, run_max = np.minimum(run_min, low[cursor]), np.maximum(
            run_max, high[cursor]
        )
        is_run_start[cursor] = reset = is_run_start[cursor] | (
            run_max - run_min > width
        )
        run_min, run_max = np.where(reset, low[cursor], run_min), np.where(
            reset, high[cursor], run_max
        )
        has_next = cursor + 1 < stop
        cursor, stop, width, run_min, run_max = (
            array[has_next] for array in (cursor + 1, stop, width, run_min, run_max)
        )

    starts = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(starts, bounds).astype(np.int32)
    indices = np.stack([starts, np.append(starts[1:], len(low)) - 1])
    indices = (indices - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32)
    columns = [
        *indices,
        np.minimum.reduceat(low, starts),
        np.maximum.reduceat(high, starts),
    ]
    runs = pa.StructArray.from_arrays(columns, ["first", "last", "low", "high"])
    return pa.ListArray.from_arrays(offsets, runs)
