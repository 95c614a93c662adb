"""Jobs that profile the store's contents, either exactly or from compact daily sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import sketches
from tagtide.jobs.common import read_finite_points, read_raw_writes
from tagtide.operators import catalog
from tagtide.operators.catalog import SUGGESTION_LIMIT
from tagtide.operators.rates import find_gaps
from tagtide.runtime import new_shared_path, save


def suggest_metrics(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "app.",
    limit: int = SUGGESTION_LIMIT,
) -> DataFrame:
    """Return metric names that start with ``prefix``, for autocomplete."""
    return catalog.suggest(read_raw_writes(spark, data_dir), "metrics", prefix, limit)


def suggest_tag_keys(
    spark: SparkSession, data_dir: str, prefix: str = "", limit: int = SUGGESTION_LIMIT
) -> DataFrame:
    """Return existing tag keys that start with ``prefix``."""
    return catalog.suggest(read_raw_writes(spark, data_dir), "tag_keys", prefix, limit)


def suggest_tag_values(
    spark: SparkSession, data_dir: str, prefix: str = "", limit: int = SUGGESTION_LIMIT
) -> DataFrame:
    """Return tag values that start with ``prefix``, across all tag keys."""
    return catalog.suggest(
        read_raw_writes(spark, data_dir), "tag_values", prefix, limit
    )


def metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric's size, time range, value range and missing values."""
    return catalog.metric_profile(read_raw_writes(spark, data_dir))


def series_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save an index of all series with time range, latest value and typical reporting interval."""
    out_dir = out_dir or new_shared_path(spark, "series-catalog")
    points = read_finite_points(spark, data_dir, packed=True)
    return save(catalog.series_index(points), f"{out_dir}/catalog")


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which tag keys drive each metric's series cardinality."""
    return catalog.tag_profile(read_raw_writes(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of more than two hours in which a series has no finite value."""
    return find_gaps(read_finite_points(spark, data_dir), longer_than="2h")


def write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate writes and overwrites per metric and day, to identify faulty producers."""
    return catalog.write_conflicts(read_raw_writes(spark, data_dir))


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily series churn per metric; short-lived series bloat an index."""
    return catalog.series_churn(read_raw_writes(spark, data_dir))


def approx_series_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily series sketches per metric and use them to estimate cardinality growth."""
    out_dir = out_dir or new_shared_path(spark, "approx-series-count")
    daily_sketches = sketches.build_daily_series_sketches(
        read_raw_writes(spark, data_dir)
    )
    return sketches.estimate_active_series(save(daily_sketches, f"{out_dir}/sketches"))


def approx_percentile_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily value sketches per metric and use them to estimate percentiles."""
    out_dir = out_dir or new_shared_path(spark, "approx-percentile-rollup")
    daily_sketches = sketches.build_daily_value_sketches(
        read_finite_points(spark, data_dir, packed=True)
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    return sketches.estimate_percentiles(
        save(daily_sketches, f"{out_dir}/sketches"), quantiles
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag key-value pairs that account for at least 1% of the write volume."""
    heavy_hitters = sketches.find_frequent_tags(
        read_raw_writes(spark, data_dir), min_share=0.01
    )
    return heavy_hitters.withColumnRenamed("n_rows", "est_rows")
