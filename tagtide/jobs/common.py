"""The default reporting period and input readers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tagtide.functions.tags import tag
from tagtide.operators.settle import deduplicate_writes, usable_points
from tagtide.sources.period_tables import monthly_points
from tagtide.sources.tables import read_table
from tagtide.store.points import Layout

# Jobs report on a fixed week by default so that results are reproducible. Times are UTC.
WEEK_START = "2024-03-04 00:00"
NOW = "2024-03-10 12:00"

HOST_METRICS = ("cpu.user", "cpu.system", "mem.used", "power.draw")

POINT_COLUMNS = ("metric", "series_key", "ts", "value")

# Bucket by metric to avoid small files when the input has a long tail of rare metrics.
BUCKETED_LAYOUT = Layout(metric_buckets=4)


def read_raw_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store's append-only log, including duplicates, overwrites and missing values."""
    return read_table(spark, data_dir, "points")


def read_all_points(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Read the latest write per series and timestamp."""
    return deduplicate_writes(read_raw_writes(spark, data_dir), packed=packed)


def read_finite_points(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Read the latest write per series and timestamp, keeping it only if its value is finite."""
    return usable_points(read_raw_writes(spark, data_dir), packed=packed)


def read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly period tables as points."""
    return monthly_points(read_table(spark, data_dir, "period_files"))


def tag_column(key: str) -> Column:
    """Return a tag's value as a column aliased to the tag key."""
    return tag(key).alias(key)
