"""A persistent write log used to update derived tables incrementally.

A correction can arrive days late and retract a value, which a running minimum or maximum cannot
handle. Derived tables therefore recompute the affected keys from this log. Storing the log in
Parquet rather than in streaming state means that entries never have to expire.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, struct

from tagtide.functions.times import floor_time, hour_index, utc_day
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run, prefilter_by_runs
from tagtide.operators.settle import SERIES_COLUMNS, latest_writes
from tagtide.store.table import Commit, Table, upsert_by

_SCHEMA = (
    "metric string, series_key string, hour timestamp, ts timestamp, value double,"
    " write_id bigint, day date, hour_no bigint, span_no bigint"
)


@dataclass(frozen=True)
class BatchChange:
    """The writes that one batch committed to a :class:`WriteLog`."""

    table: Table
    commit: Commit

    def affected_points(self, *keys: str) -> DataFrame:
        """Return current points that share ``keys`` with a new write, including missing values.

        Keys must include the timestamp or hour. Group by :data:`RUN_COLUMN` too to avoid a shuffle.
        """
        added = self.table.rows_of(self.commit)
        series_cols = [key for key in keys if key in SERIES_COLUMNS]
        writes = added.withColumn("is_new", lit(True))
        if self.commit.number > 1 or self.table.commits() != [self.commit]:
            (hours,) = added.agg(collect_set("hour_no")).first()
            existing = self.table.versions(
                self.table.partitions_of(self.commit)
            ).filter(
                col("hour_no").isin(hours) & (col("commit_no") != self.commit.number)
            )
            candidates = prefilter_by_runs(
                existing.select(added.columns), added, series_cols
            )
            writes = writes.unionByName(candidates, allowMissingColumns=True)
        points = (
            repartition_by_run(writes, series_cols)
            .groupBy(RUN_COLUMN, "ts", *SERIES_COLUMNS, "hour_no", "span_no")
            .agg(
                F.max(struct("write_id", "value")).alias("won"),
                F.max("is_new").alias("is_new"),
            )
            .select("*", "won.*")
            .withColumns(self.table.derived)
        )
        is_affected = F.max("is_new").over(Window.partitionBy(RUN_COLUMN, *keys))
        return (
            points.withColumn("is_new", is_affected)
            .filter("is_new")
            .drop("is_new", "won")
        )


class WriteLog:
    """A log that keeps the latest write for each series and timestamp.

    Each partition covers ``span_hours``, sorted by hour and series. A late write rereads only its
    own partition, skipping the other hours. Do not change ``span_hours`` once the log exists.
    """

    def __init__(self, spark: SparkSession, path: str, span_hours: int = 6):
        self.span_hours = span_hours
        self.table = Table(
            spark,
            path,
            _SCHEMA,
            partition_by=["span_no"],
            sort_by=["hour_no", *SERIES_COLUMNS, "ts"],
            fold=upsert_by(
                "ts",
                *SERIES_COLUMNS,
                "hour",
                "day",
                "hour_no",
                "span_no",
                precedence=["write_id"]
            ),
            series=SERIES_COLUMNS,
            derived={"hour": floor_time("ts", "1h"), "day": utc_day()},
        )

    def add(self, writes: DataFrame, label: str | None = None) -> BatchChange:
        """Append a batch of raw writes. Batches may be replayed or arrive out of order."""
        with_hour = latest_writes(writes).withColumn("hour_no", hour_index())
        with_span = with_hour.withColumn(
            "span_no", floor(col("hour_no") / self.span_hours)
        )
        return BatchChange(
            self.table,
            self.table.append(with_span.withColumns(self.table.derived), label),
        )
