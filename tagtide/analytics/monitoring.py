"""Host monitoring reports: peaks, rankings, traffic and hourly anomalies.

Window functions run over *hourly* rows, so even a dense series has only 8,760 rows per year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    inline_outer,
    isnotnull,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tagtide.functions.tags import has_tags, tag
from tagtide.functions.times import hour_index, utc_day
from tagtide.operators.aggregate import aggregate_series
from tagtide.operators.align import align, fill_operands
from tagtide.operators.downsample import downsample
from tagtide.operators.rates import change_per_second
from tagtide.operators.select import Selector, select_points
from tagtide.operators.settle import SERIES_COLUMNS


def sum_daily_peaks(points: DataFrame, by: str) -> DataFrame:
    """Sum the daily maxima of all series per metric, ``by`` tag value and UTC day."""
    peaks = downsample(points.filter(has_tags([by])), "1d", "max")
    totals = aggregate_series(peaks, {"n_series": "count", "value": "sum"}, [by])
    return totals.select(
        "metric", tag(by).alias(by), utc_day().alias("day"), "n_series", "value"
    )


def get_top_daily_peaks(points: DataFrame, by: str, top: int) -> DataFrame:
    """Return the ``top`` values of the tag ``by`` with the highest peaks per metric and UTC day.

    ``peak_ts`` is the earliest timestamp of the peak. Spark applies the top-N limit within each
    partition before the ranking shuffle, so no single task receives all of a metric's hosts.
    """
    peak_sort_key = struct("value", (-unix_micros("ts")).alias("earliness"), "ts")
    peaks = (
        points.filter(has_tags([by]))
        .groupBy("metric", utc_day().alias("day"), tag(by).alias(by))
        .agg(F.max(peak_sort_key).alias("best"))
        .withColumns({"peak": col("best.value"), "peak_ts": col("best.ts")})
    )
    rank_window = Window.partitionBy("metric", "day").orderBy(desc("peak"), by)
    top_peaks = peaks.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top
    )
    return top_peaks.select("metric", "day", "place", by, "peak", "peak_ts")


def hourly_traffic(
    points: DataFrame, inbound: str, outbound: str, by: str
) -> DataFrame:
    """Sum the per-second rates of the inbound and outbound counters per ``by`` tag and hour."""
    counters = select_points(points, [inbound, outbound]).filter(has_tags([by]))
    window = Window.partitionBy(*SERIES_COLUMNS).orderBy("ts")
    rates = (
        downsample(counters, "1h", "last")
        .withColumns(
            {
                "prev_ts": F.lag("ts").over(window),
                "prev_value": F.lag("value").over(window),
            }
        )
        .filter(isnotnull("prev_ts"))
        .withColumn("value", change_per_second())
    )
    aligned = align(rates, [Selector(inbound, {}), Selector(outbound, {})], [by])
    return fill_operands(aligned, ["m1", "m2"], 0).select(
        tag(by).alias(by),
        "ts",
        col("m1").alias("rate_in"),
        col("m2").alias("rate_out"),
        (col("m1") + col("m2")).alias("rate_total"),
    )


def hourly_anomaly_scores(
    points: DataFrame, baseline_hours: int = 24, min_baseline: int = 6
) -> DataFrame:
    """Compute each hourly maximum's z-score against the preceding ``baseline_hours`` clock hours.

    The score is null if the baseline has fewer than ``min_baseline`` values or is constant.
    """
    baseline_window = (
        Window.partitionBy(*SERIES_COLUMNS)
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    n_baseline = count("value").over(baseline_window)
    score = try_divide(
        col("value") - avg("value").over(baseline_window),
        stddev_pop("value").over(baseline_window),
    )
    return (
        downsample(points, "1h", "max")
        .withColumn("hour", hour_index())
        .select(
            *SERIES_COLUMNS,
            "ts",
            "value",
            n_baseline.cast("int").alias("n_baseline"),
            when(n_baseline >= min_baseline, score).alias("score"),
        )
    )


def hourly_autocorrelation(
    points: DataFrame, lags: Sequence[int], min_pairs: int = 12
) -> DataFrame:
    """Compute the autocorrelation of each series' hourly maxima at the given ``lags``, in hours.

    Pairs with a missing hour are skipped. ``r`` is null if either side is constant.
    """
    window = Window.partitionBy(*SERIES_COLUMNS).orderBy("hour")
    lagged = [
        struct(
            lit(lag).alias("lag_hours"),
            F.max("value").over(window.rangeBetween(-lag, -lag)).alias("earlier"),
        )
        for lag in lags
    ]
    stddev_product = stddev_pop("earlier") * stddev_pop("value")
    return (
        downsample(points, "1h", "max")
        .withColumn("hour", hour_index())
        .withColumn("lagged", array(*lagged))
        .select(*SERIES_COLUMNS, "value", inline_outer("lagged"))
        .filter(isnotnull("earlier"))
        .groupBy(*SERIES_COLUMNS, "lag_hours")
        .agg(
            count("*").alias("n_pairs"),
            try_divide(covar_pop("earlier", "value"), stddev_product).alias("r"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def find_constant_periods(points: DataFrame, min_hours: int) -> DataFrame:
    """Find periods in which a series reported a constant value for at least ``min_hours`` hours.

    Hours without data neither end a period nor count towards its length.
    """
    window = Window.partitionBy(*SERIES_COLUMNS).orderBy("ts")
    is_unchanged = coalesce(col("level") == F.lag("level").over(window), lit(False))
    return (
        downsample(points, "1h", {"low": "min", "high": "max", "n": "count"})
        .withColumn("level", when(col("low") == col("high"), col("low")))
        .withColumn("starts", ~is_unchanged)
        .withColumn("spell", count_if("starts").over(window))
        .filter(isnotnull("level"))
        .groupBy(*SERIES_COLUMNS, "spell")
        .agg(
            F.min("ts").alias("first_hour"),
            F.max("ts").alias("last_hour"),
            count("*").alias("n_hours"),
            F.sum("n").alias("n_points"),
            F.max("level").alias("value"),
        )
        .filter(col("n_hours") >= min_hours)
        .drop("spell")
    )
