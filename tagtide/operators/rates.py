"""Calculations over consecutive points: rates, counter increases, gaps and time-weighted means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    sequence,
    unix_millis,
    when,
)

from tagtide.functions.times import DAY, SECOND, duration_ms, seconds_between, utc_day
from tagtide.operators.ordered import consecutive_pairs
from tagtide.operators.settle import SERIES_COLUMNS


def change_per_second() -> Column:
    """Return the per-second rate of change. Requires ``prev_ts`` and ``prev_value`` columns."""
    return (col("value") - col("prev_value")) / seconds_between("prev_ts", "ts")


def rate(points: DataFrame) -> DataFrame:
    """Replace each value with its change per second since the previous point in the series.

    The first point of a series has no rate and is dropped. Negative rates are kept.
    """
    return (
        consecutive_pairs(points)
        .withColumn("value", change_per_second())
        .drop("prev_ts", "prev_value")
    )


def daily_increase(counters: DataFrame) -> DataFrame:
    """Compute the increase and reset count per counter series and UTC day.

    A decrease is treated as a reset to zero, so the entire new value counts as the increase.
    Each delta is attributed to the day of its later point.
    """
    value = col("value")
    prev_value = col("prev_value")
    increase = when(value < prev_value, value).otherwise(value - prev_value)
    return (
        consecutive_pairs(counters)
        .groupBy(*SERIES_COLUMNS, utc_day().alias("day"))
        .agg(
            F.sum(increase).alias("increase"),
            count_if(value < prev_value).alias("n_resets"),
        )
    )


def find_gaps(points: DataFrame, longer_than: str) -> DataFrame:
    """Return the gaps between consecutive points of a series that exceed ``longer_than``."""
    elapsed_ms = unix_millis("ts") - unix_millis("prev_ts")
    return (
        consecutive_pairs(points)
        .filter(elapsed_ms > duration_ms(longer_than))
        .select(
            *SERIES_COLUMNS,
            col("prev_ts").alias("gap_start"),
            col("ts").alias("gap_end"),
            (elapsed_ms / SECOND).alias("gap_s"),
        )
    )


def daily_time_weighted_mean(points: DataFrame, longest_hold: str) -> DataFrame:
    """Compute the time-weighted mean per series and UTC day.

    Each value is carried forward to the next point, for at most ``longest_hold``. Intervals that
    cross midnight UTC are split between days. ``covered_s`` is the seconds covered in the day.
    """
    start = unix_millis("prev_ts")
    end = least(unix_millis("ts"), start + duration_ms(longest_hold))
    days = sequence(floor(start / DAY), floor((end - 1) / DAY))
    day_start = col("day_no") * DAY
    overlap_ms = least(end, day_start + DAY) - greatest(start, day_start)
    return (
        consecutive_pairs(points)
        .filter(end > start)
        .withColumn("day_no", explode(days))
        .groupBy(
            *SERIES_COLUMNS, date_from_unix_date(col("day_no").cast("int")).alias("day")
        )
        .agg(
            (F.sum(overlap_ms) / SECOND).alias("covered_s"),
            (F.sum(col("prev_value") * overlap_ms) / F.sum(overlap_ms)).alias("value"),
        )
    )
