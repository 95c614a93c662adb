"""Reshape long-format rows into the array formats that clients expect."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
)

from tagtide.functions.tags import series_key
from tagtide.functions.times import utc_day
from tagtide.operators.joins import deterministic_salt, salted_join
from tagtide.operators.ordered import with_position
from tagtide.operators.settle import SERIES_COLUMNS

TIME_STYLES = ("datetime", "epoch", "none")


def _check_time_style(times: str) -> None:
    if times not in TIME_STYLES:
        raise ValueError(
            f"times must be one of {', '.join(TIME_STYLES)}, not {times!r}"
        )


def collect_sorted_points() -> Column:
    """Return an aggregate that collects a group into an ascending array of (ts, value) structs."""
    return sort_array(collect_list(struct("ts", "value")))


def style_times(rows: DataFrame, times: str) -> DataFrame:
    """Keep ``ts`` ("datetime"), convert it to ``epoch_ms`` ("epoch") or drop it ("none")."""
    _check_time_style(times)
    if times == "epoch":
        return rows.withColumn("ts", unix_millis("ts")).withColumnRenamed(
            "ts", "epoch_ms"
        )
    return rows.drop("ts") if times == "none" else rows


def chunk_series(
    points: DataFrame,
    chunk_size: int,
    daily: bool = False,
    series: Sequence[str] = SERIES_COLUMNS,
) -> DataFrame:
    """Split each series into time-ordered chunks of ``chunk_size`` points; the last may be shorter.

    Returns one row per chunk, with its (ts, value) pairs in ``points`` and a zero-based
    ``chunk_no``. With ``daily``, each UTC ``day`` is chunked separately.
    """
    if chunk_size < 1:
        raise ValueError("a chunk holds at least one point")
    day_cols = [utc_day().alias("day")] if daily else []
    chunks = (
        with_position(points, daily, series)
        .groupBy(
            floor(col("position") / chunk_size).alias("chunk_no"), *series, *day_cols
        )
        .agg(collect_sorted_points().alias("points"))
    )
    return with_chunk_stats(chunks)


def with_chunk_stats(chunks: DataFrame) -> DataFrame:
    """Add each chunk's point count and time range. ``points`` must be sorted by timestamp."""
    return chunks.withColumns(
        {
            "n_points": size("points"),
            "first_ts": element_at("points", 1)["ts"],
            "last_ts": element_at("points", -1)["ts"],
        }
    )


def collect_series(
    series: DataFrame, keys: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Return one row per series, with all its ``points`` sorted by timestamp.

    Each series must fit in one row, so this is intended for results over a limited range. Use
    :func:`chunk_series` for series of any length.
    """
    return series.groupBy(*keys).agg(collect_sorted_points().alias("points"))


def to_parallel_arrays(df: DataFrame, times: str = "datetime") -> DataFrame:
    """Split ``points`` into ``timestamps`` (in one of the :data:`TIME_STYLES`) and ``vals``."""
    _check_time_style(times)
    if times == "datetime":
        df = df.withColumn("timestamps", col("points.ts"))
    elif times == "epoch":
        df = df.withColumn("timestamps", transform("points.ts", unix_millis))
    return df.withColumn("vals", col("points.value")).drop("points")


def as_matrix(outputs: DataFrame, label: Column | None = None) -> DataFrame:
    """Pivot to one row per expression output and timestamp, with a stable index for each series.

    ``labels`` lists every series of the output in ascending order, by default as series keys.
    ``vals`` holds their values at the same indices, or NaN where a series has no row at that time.
    """
    labelled = outputs.select(
        "id", "ts", (series_key() if label is None else label).alias("label"), "value"
    )
    rows = labelled.groupBy("id", "ts").agg(
        collect_list(struct("label", "value")).alias("cells")
    )
    headers = (
        rows.select("id", inline("cells"))
        .groupBy("id")
        .agg(sort_array(collect_set("label")).alias("labels"))
    )
    missing_cells = transform(
        array_except("labels", "cells.label"),
        lambda name: struct(name.alias("label"), lit(math.nan).alias("value")),
    )
    return salted_join(rows, headers, ["id"], deterministic_salt("ts")).select(
        "id",
        "ts",
        size("labels").alias("n_series"),
        "labels",
        sort_array(concat("cells", missing_cells))["value"].alias("vals"),
    )
