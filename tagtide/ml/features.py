"""Feature vectors per host and hour, and daily profiles per host."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    forall,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tagtide.functions.tags import has_tags, tag
from tagtide.functions.times import hour_of_day
from tagtide.operators.align import hourly_host_means
from tagtide.operators.downsample import downsample
from tagtide.operators.select import select_points

HOURS_PER_DAY = 24


def filled_features(
    points: DataFrame, metrics: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Build ``features`` per host and hour, imputing missing metrics with ``fill_value``.

    Only hours with at least one of the metrics are returned. Each series is averaged first, so a
    host's dense and sparse series have equal weight. ``n_filled`` counts the imputed features, and
    ``vector`` holds ``features`` as a Spark ML vector.
    """
    means = hourly_host_means(
        downsample(select_points(points, metrics), "1h", "avg"), metrics
    )
    metric_means = [col("means")[i] for i in range(len(metrics))]
    features = array(*[coalesce(mean, lit(float(fill_value))) for mean in metric_means])
    return means.select(
        "host",
        "ts",
        features.alias("features"),
        sum(mean.isNull().cast("int") for mean in metric_means).alias("n_filled"),
        array_to_vector(features).alias("vector"),
    )


def complete_features(points: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Average points into ``features`` per host and hour, dropping rows with missing metrics."""
    means = hourly_host_means(points, metrics)
    return means.filter(forall("means", isnotnull)).withColumnRenamed(
        "means", "features"
    )


def daily_profiles(points: DataFrame, metric: str) -> DataFrame:
    """Build a ``profile`` of means by UTC hour of day for each host with data for all 24 hours."""
    hourly_means = (
        select_points(points, metric)
        .filter(has_tags(["host"]))
        .groupBy(tag("host").alias("host"), hour_of_day().alias("hour"))
        .agg(avg("value").alias("mean"))
    )
    profile = sort_array(collect_list(struct("hour", "mean")))["mean"]
    profiles = hourly_means.groupBy("host").agg(profile.alias("profile"))
    return profiles.filter(size("profile") == HOURS_PER_DAY)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
