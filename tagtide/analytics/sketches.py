"""Mergeable daily sketches for querying any date range without rescanning the points."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tagtide.functions.tags import sorted_entries
from tagtide.functions.times import utc_day

# 2^14 hashes: exact up to 16,384 series, with a 0.8% standard error above that. At most 128 KB.
SERIES_SKETCH_BITS = 14
# Gives a rank error of about 0.15% and uses roughly 50 KB.
VALUE_SKETCH_SIZE = 2000


def build_daily_series_sketches(df: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct series per metric and UTC day from points or raw writes.

    The sketch depends only on the set of series, not on row order or row count.
    """
    sketch = theta_sketch_agg(xxhash64(sorted_entries("tags")), SERIES_SKETCH_BITS)
    return df.groupBy("metric", utc_day().alias("day")).agg(sketch.alias("sketch"))


def estimate_active_series(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct series counts per metric and day."""
    cumulative_window = (
        Window.partitionBy("metric")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = theta_union_agg("sketch", SERIES_SKETCH_BITS).over(cumulative_window)
    return sketches.select(
        "metric",
        "day",
        theta_sketch_estimate("sketch").alias("day_series"),
        theta_sketch_estimate(merged).alias("series_so_far"),
    )


def build_daily_value_sketches(points: DataFrame) -> DataFrame:
    """Build a KLL sketch of values per metric and UTC day, with the exact count, min and max."""
    return points.groupBy("metric", utc_day().alias("day")).agg(
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_double("value", VALUE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_percentiles(
    sketches: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge daily sketches per metric and return the count, range and estimated ``quantiles``."""
    merged = sketches.groupBy("metric").agg(
        F.sum("n_points").alias("n_points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        kll_merge_agg_double("sketch", VALUE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(quantile))
        for name, quantile in quantiles.items()
    }
    return merged.withColumns(estimates).drop("sketch")


def find_frequent_tags(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return row counts for the tag pairs that make up at least ``min_share`` of all tag entries.

    No sketch is needed: partial aggregation combines frequent pairs before the shuffle, so exact
    counts also take only one scan.
    """
    counts = (
        df.select(explode("tags").alias("tag_key", "tag_value"))
        .groupBy("tag_key", "tag_value")
        .agg(count("*").alias("n_rows"))
    )
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.filter(col("n_rows") / total >= min_share)
