"""Write calls: one series per row, with parallel arrays of timestamps and values.

Timestamps are epochs or datetimes, and values are numbers or strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    forall,
    get,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    unix_millis,
    when,
)
from pyspark.sql.types import IntegralType

from tagtide.functions.numbers import is_number_text, parse_number
from tagtide.functions.tags import tags_or_empty, tags_from_key
from tagtide.functions.times import as_point_time
from tagtide.operators.settle import deduplicate_writes
from tagtide.operators.shape import chunk_series, to_parallel_arrays
from tagtide.runtime import materialize

CALL_POINTS = 1000


def validate_calls(calls: DataFrame) -> DataFrame:
    """Return one validated row per call, with string values. Any error rejects the whole call."""
    n_times = size("timestamps")
    time_type = calls.schema["timestamps"].dataType.elementType
    times_valid = forall(
        "timestamps", lambda time: as_point_time(time, time_type).isNotNull()
    )
    reason = (
        when(isnull("metric"), "no_metric")
        .when(isnull("vals"), "no_values")
        .when(isnull("timestamps"), "no_timestamps")
        .when((n_times > 0) & (n_times != size("vals")), "length_mismatch")
        .when(~times_valid, "bad_timestamp")
        .when(~forall("vals", is_number_text), "bad_value")
    )
    normalized = calls.withColumn("vals", col("vals").cast("array<string>"))
    return normalized.dropDuplicates(["call_id"]).withColumn("reason", reason)


def epoch_at(calls: DataFrame, position: Column) -> Column:
    """Return the epoch at an array index.

    Datetimes and the ``called_at`` fallback are converted to epoch milliseconds.
    """
    has_epochs = isinstance(
        calls.schema["timestamps"].dataType.elementType, IntegralType
    )
    raw_epochs = [get("timestamps", position)] if has_epochs else []
    return coalesce(*raw_epochs, unix_millis(_time_at(calls, position)))


def calls_to_writes(valid_calls: DataFrame) -> DataFrame:
    """Explode calls into one write per value, with its ``call_id`` and array ``position``."""
    return valid_calls.select("*", posexplode("vals").alias("position", "text")).select(
        "call_id",
        "position",
        "metric",
        tags_or_empty(col("tags")).alias("tags"),
        _time_at(valid_calls, col("position")).alias("ts"),
        parse_number(col("text")).alias("value"),
    )


def calls_to_points(valid_calls: DataFrame) -> DataFrame:
    """Convert calls to points, deduplicating by latest call, then by highest array position."""
    return deduplicate_writes(calls_to_writes(valid_calls), ["call_id", "position"])


def points_to_calls(points: DataFrame, batch_size: int = CALL_POINTS) -> DataFrame:
    """Batch ``points`` into write calls of up to ``batch_size`` datetimes and values each."""
    calls = to_parallel_arrays(chunk_series(points, batch_size)).select(
        monotonically_increasing_id().alias("call_id"),
        current_timestamp().alias("called_at"),
        "metric",
        tags_from_key().alias("tags"),
        "timestamps",
        "vals",
    )
    return materialize(calls, "calls")


def _time_at(calls: DataFrame, position: Column) -> Column:
    time_type = calls.schema["timestamps"].dataType.elementType
    return coalesce(as_point_time(get("timestamps", position), time_type), "called_at")
