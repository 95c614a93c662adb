"""Per-series transformation jobs: downsampling, rates, smoothing and compression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tagtide.analytics import smoothing
from tagtide.analytics.thinning import compress_to_runs
from tagtide.functions.numbers import fill_value
from tagtide.functions.times import TimeLike, TimeRange
from tagtide.jobs.common import NOW, POINT_COLUMNS, WEEK_START, read_finite_points
from tagtide.operators import downsample as buckets
from tagtide.operators import rates
from tagtide.operators.interpolate import resample
from tagtide.operators.select import select_points
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.operators.shape import chunk_series, to_parallel_arrays


def downsample(spark: SparkSession, data_dir: str, interval: str = "6h") -> DataFrame:
    """Downsample each series into ``interval`` buckets, with one column per aggregator."""
    aggregators = ("sum", "min", "max", "avg", "dev", "median", "first", "last")
    aggregations = {"n": "count"} | {f"{name}_value": name for name in aggregators}
    downsampled_df = buckets.downsample(
        read_finite_points(spark, data_dir), interval, aggregations
    )
    return downsampled_df.select(*SERIES_COLUMNS, "ts", *aggregations)


def downsample_fill(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = WEEK_START,
    now: TimeLike = NOW,
) -> DataFrame:
    """Downsample each series hourly and fill gaps, with one value column per fill policy."""
    time_range = TimeRange.of(start, "now", now)
    hourly_df = buckets.downsample(
        read_finite_points(spark, data_dir).filter(time_range.contains()), "1h"
    )
    fill_policies = {
        "with_zero": 0,
        "with_scalar": -1.5,
        "with_nan": "nan",
        "with_null": "null",
    }
    filled_cols = [
        coalesce("value", fill_value(policy)).alias(name)
        for name, policy in fill_policies.items()
    ]
    return buckets.fill_buckets(hourly_df, "1h", time_range).select(
        *SERIES_COLUMNS, "ts", "filled", *filled_cols
    )


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each series onto a 15-minute grid, skipping gaps over two hours."""
    points_df = read_finite_points(spark, data_dir, packed=True)
    return resample(points_df, "15m", longest_gap="2h").select(*POINT_COLUMNS)


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each series into write-call-style parallel arrays of up to 1,000 epochs and values."""
    chunks_df = to_parallel_arrays(
        chunk_series(read_finite_points(spark, data_dir), 1000), "epoch"
    )
    return chunks_df.select(
        *SERIES_COLUMNS, col("chunk_no").cast("int"), "timestamps", "vals"
    )


def rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second rate of change of each series."""
    return rates.rate(read_finite_points(spark, data_dir)).select(*POINT_COLUMNS)


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily increase of each network counter, accounting for counter resets."""
    counters_df = select_points(
        read_finite_points(spark, data_dir), ["net.in", "net.out"]
    )
    return rates.daily_increase(counters_df)


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted means, so bursts of samples do not bias the result.

    Each value is carried forward for at most two hours.
    """
    return rates.daily_time_weighted_mean(
        read_finite_points(spark, data_dir), longest_hold="2h"
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three-hour moving average at each point of each series."""
    return smoothing.moving_average(read_finite_points(spark, data_dir), "3h")


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed value at each point of each series, with alpha 0.1."""
    return smoothing.exponential_smoothing(
        read_finite_points(spark, data_dir), alpha=0.1
    )


def series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each series into constant-value runs for charting and archiving.

    The error is bounded by 5% of the day's value range.
    """
    return compress_to_runs(read_finite_points(spark, data_dir), error_share=0.05)
