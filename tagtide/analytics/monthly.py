"""Analytics for monthly series.

Inputs are points with one row per series and month. A century of data is only 1,200 rows, so an
entire series fits safely in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    left,
    length,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tagtide.functions.times import floor_time, month_index
from tagtide.operators.aggregate import Aggregators, aggregate
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key

_TIE_TOLERANCE = 1e-9


def _month_ordered_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_COLUMNS).orderBy("month")


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_COLUMNS)


def calendar_rollup(
    points: DataFrame, units: Sequence[str], aggregators: Aggregators
) -> DataFrame:
    """Downsample to several calendar ``units`` in one pass; ``unit`` is each row's granularity."""
    periods = [
        struct(lit(unit).alias("unit"), floor_time("ts", unit).alias("ts"))
        for unit in units
    ]
    exploded = points.select(
        "metric", "tags", col("ts").alias("at"), "value", inline(array(*periods))
    )
    return with_series_key(
        aggregate(exploded, ["metric", "tags", "unit", "ts"], aggregators, "at")
    )


def high_low_spread(points: DataFrame, name_tag: str = "name") -> DataFrame:
    """Subtract each ``<place>Min`` series from ``<place>Max``. The suffix is case-insensitive."""
    name = col("tags")[name_tag]
    is_high = name.rlike(r"(?i)max\z")
    is_low = name.rlike(r"(?i)min\z")
    pivoted = (
        points.filter(is_high | is_low)
        .groupBy(left(name, length(name) - 3).alias("place"), "ts")
        .agg(
            F.max(when(is_high, col("value"))).alias("high"),
            F.max(when(is_low, col("value"))).alias("low"),
        )
    )
    return pivoted.withColumn("spread", col("high") - col("low"))


def year_over_year(points: DataFrame) -> DataFrame:
    """Add the value from twelve calendar months earlier and the absolute and percentage change."""
    prior = col("prior_value")
    delta = col("value") - prior
    return (
        points.withColumn("month", month_index())
        .withColumn(
            "prior_value",
            F.max("value").over(_month_ordered_window().rangeBetween(-12, -12)),
        )
        .withColumns(
            {"delta": delta, "delta_pct": try_divide(100 * delta, F.abs(prior))}
        )
        .drop("month")
    )


def decompose(points: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder`` using classical additive decomposition.

    The trend is a centered twelve-month moving average and requires all 13 months in its window.
    The seasonal component requires a trend value for each of the twelve calendar months.
    """
    outer_window = _month_ordered_window().rangeBetween(-6, 6)
    inner_window = _month_ordered_window().rangeBetween(-5, 5)
    moving_avg = (
        F.sum("value").over(outer_window) + F.sum("value").over(inner_window)
    ) / 24
    calendar_month_window = Window.partitionBy(*SERIES_COLUMNS, col("month") % 12)
    deduplicated_effect = when(col("month") == col("first_such_month"), col("effect"))
    seasonal = when(
        count(deduplicated_effect).over(_series_window()) == 12,
        col("effect") - avg(deduplicated_effect).over(_series_window()),
    )
    return (
        points.withColumn("month", month_index())
        .withColumn("trend", when(count("value").over(outer_window) == 13, moving_avg))
        .withColumns(
            {
                "effect": avg(col("value") - col("trend")).over(calendar_month_window),
                "first_such_month": F.min("month").over(calendar_month_window),
            }
        )
        .withColumn("seasonal", seasonal)
        .withColumn("remainder", col("value") - col("trend") - col("seasonal"))
        .drop("month", "effect", "first_such_month")
    )


def detect_level_shift(points: DataFrame, min_segment_size: int = 12) -> DataFrame:
    """Find the change point in each series that minimizes the squared error of a two-level fit.

    Each segment has at least ``min_segment_size`` values, and ties go to the earliest split.
    Cumulative sums give the cost of every split in one pass.
    """
    preceding_window = _month_ordered_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Center on the series mean; summing raw values would lose far more precision.
    deviation = col("value") - col("mean")
    n_before = col("n_before")
    sum_before = col("sum_before")
    n_after = col("n") - n_before
    sum_after = col("sum_all") - sum_before
    splits = (
        points.withColumns(
            {"month": month_index(), "mean": avg("value").over(_series_window())}
        )
        .withColumns(
            {
                "n": count("*").over(_series_window()),
                "sum_all": F.sum(deviation).over(_series_window()),
                "squares": F.sum(deviation * deviation).over(_series_window()),
                "n_before": count("*").over(preceding_window),
                "sum_before": F.sum(deviation).over(preceding_window),
            }
        )
        .filter((n_before >= min_segment_size) & (n_after >= min_segment_size))
        .withColumn(
            "cost", col("squares") - sum_before**2 / n_before - sum_after**2 / n_after
        )
        .withColumn("least", F.min("cost").over(_series_window()))
    )
    is_optimal = col("cost") - col("least") <= _TIE_TOLERANCE * greatest(
        col("least"), lit(1.0)
    )
    return (
        splits.filter(is_optimal)
        .withColumn("place", row_number().over(_month_ordered_window()))
        .filter(col("place") == 1)
        .select(
            *SERIES_COLUMNS,
            "tags",
            col("ts").alias("shift_ts"),
            (col("mean") + sum_before / n_before).alias("mean_before"),
            (col("mean") + sum_after / n_after).alias("mean_after"),
        )
    )
