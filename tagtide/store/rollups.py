"""Hourly and daily rollup tables, updated incrementally for new, late and corrected writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tagtide.functions.numbers import is_finite
from tagtide.functions.times import day_start
from tagtide.operators.runs import RUN_COLUMN, repartition_by_size
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.store.table import Commit, Table, upsert_by
from tagtide.store.write_log import WriteLog

_SCHEMA = (
    "metric string, series_key string, ts timestamp, n bigint, sum_value double,"
    " min_value double, max_value double, day date"
)


class Rollups:
    """Count, sum, minimum and maximum of each series' finite points per hour and, optionally, day.

    A refresh recomputes and writes only the affected buckets. A bucket that becomes empty is
    written with a count of zero, which acts as a tombstone for its previous version.
    """

    def __init__(self, spark: SparkSession, path: str, daily: bool = True):
        self.log = WriteLog(spark, f"{path}/log")
        self.tiers = {
            tier: Table(
                spark,
                f"{path}/{tier}",
                _SCHEMA,
                partition_by=["day"],
                fold=upsert_by(*SERIES_COLUMNS, "ts", "day"),
                series=SERIES_COLUMNS,
            )
            for tier in (["1h", "1d"] if daily else ["1h"])
        }

    def refresh(self, writes: DataFrame, label: str | None = None) -> None:
        """Update the rollups from a batch of raw writes. If interrupted, retry the same batch."""
        change = self.log.add(writes, label)
        finite_value = when(is_finite(), col("value"))
        hourly_rollups = (
            change.affected_points(*SERIES_COLUMNS, "hour")
            .groupBy(RUN_COLUMN, *SERIES_COLUMNS, "day", col("hour").alias("ts"))
            .agg(
                count(finite_value).alias("n"),
                F.sum(finite_value).alias("sum_value"),
                F.min(finite_value).alias("min_value"),
                F.max(finite_value).alias("max_value"),
            )
        )
        hourly_commit = self.tiers["1h"].append(hourly_rollups, label)
        if "1d" in self.tiers:
            self.tiers["1d"].append(self._days_around(hourly_commit), label)

    def read(self, tier: str) -> DataFrame:
        """Read the non-empty buckets of tier ``"1h"`` or ``"1d"``."""
        df = self.tiers[tier].read().filter(col("n") > 0).drop("day")
        return df.select(lit(tier).alias("tier"), "*")

    def _days_around(self, hourly_commit: Commit) -> DataFrame:
        hourly = self.tiers["1h"]
        is_new = col("commit_no") == hourly_commit.number
        added = hourly.rows_of(hourly_commit).withColumn(
            "commit_no", lit(hourly_commit.number)
        )
        existing = (
            hourly.versions(hourly.partitions_of(hourly_commit))
            .filter(~is_new)
            .drop("file")
        )
        version = struct("commit_no", "n", "sum_value", "min_value", "max_value")
        return (
            repartition_by_size(added.unionByName(existing), *SERIES_COLUMNS, "day")
            .groupBy("series_key", "metric", "day", "ts")
            .agg(F.max(version).alias("hour"), bool_or(is_new).alias("is_new"))
            .groupBy(*SERIES_COLUMNS, "day")
            .agg(
                F.sum("hour.n").alias("n"),
                F.sum("hour.sum_value").alias("sum_value"),
                F.min("hour.min_value").alias("min_value"),
                F.max("hour.max_value").alias("max_value"),
                bool_or("is_new").alias("is_touched"),
            )
            .filter("is_touched")
            .withColumn("ts", day_start("day"))
        )
