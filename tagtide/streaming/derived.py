"""Incrementally maintained tables that stay exact under arbitrarily late writes and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tagtide.functions.arithmetic import parse_arithmetic
from tagtide.functions.numbers import FillPolicy, fill_value, is_finite
from tagtide.functions.times import TimeLike, timestamp_literal
from tagtide.operators.align import operand_names
from tagtide.operators.runs import RUN_COLUMN
from tagtide.operators.select import select_points
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.store.rollups import Rollups
from tagtide.store.table import Table, upsert_by
from tagtide.store.write_log import WriteLog
from tagtide.streaming.base import TableStreamJob


class LatestValues(TableStreamJob):
    """Tracks the latest write for each series. Streaming state is one small row per series."""

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        super().__init__(spark, path, state_partitions)
        self.table = Table(
            spark,
            f"{path}/latest",
            "metric string, series_key string, ts timestamp, value double, write_id bigint",
            fold=upsert_by(*SERIES_COLUMNS, precedence=["ts", "write_id"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_write = F.max(struct("ts", "write_id", "value")).alias("newest")
        return (
            with_series_key(stream)
            .groupBy(*SERIES_COLUMNS)
            .agg(latest_write)
            .select(*SERIES_COLUMNS, "newest.*")
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        # Omit the label: Spark only commits its state if a retried batch is actually recomputed,
        # and the upsert is idempotent anyway.
        self.table.append(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def mark_stale(latest_df: DataFrame, quiet_since: TimeLike) -> DataFrame:
    """Add a ``stale`` flag for series whose latest point is older than ``quiet_since``."""
    return latest_df.withColumn("stale", col("ts") < timestamp_literal(quiet_since))


class HourlyAggregates(TableStreamJob):
    """Maintains the count, mean, minimum and maximum of each series per UTC hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.rollups = Rollups(spark, f"{path}/rollups", daily=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("write_id", "metric", "tags", "ts", "value")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.rollups.refresh(batch_df, label)

    def read(self) -> DataFrame:
        mean = (col("sum_value") / col("n")).alias("avg_value")
        return self.rollups.read("1h").select(
            *SERIES_COLUMNS, "ts", "n", mean, "min_value", "max_value"
        )


class LiveExpression(TableStreamJob):
    """Evaluates arithmetic over ``metrics`` (``m1``, ``m2``, ...), aligned on all tags and ``ts``.

    A result is emitted as soon as one operand arrives, using ``fill`` for the missing ones, and is
    updated when another operand or a correction arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metrics: Sequence[str],
        expression: str,
        fill: FillPolicy = "nan",
    ):
        super().__init__(spark, path)
        self.operands = dict(zip(operand_names(len(metrics)), metrics))
        self.value = parse_arithmetic(
            expression,
            {name: coalesce(name, fill_value(fill)) for name in self.operands},
        )
        self.log = WriteLog(spark, f"{path}/operands")
        self.results = Table(
            spark,
            f"{path}/results",
            "series_key string, ts timestamp, value double, present boolean, day date",
            partition_by=["day"],
            fold=upsert_by("series_key", "ts", "day"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_points(stream, list(self.operands.values()))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        operand_aggs = [
            F.max(when((col("metric") == metric) & is_finite(), col("value"))).alias(
                name
            )
            for name, metric in self.operands.items()
        ]
        points_df = self.log.add(batch_df, label).affected_points("series_key", "ts")
        aligned_df = points_df.groupBy(RUN_COLUMN, "series_key", "ts", "day").agg(
            *operand_aggs
        )
        has_operand = coalesce(*self.operands).isNotNull()
        self.results.append(
            aligned_df.withColumns({"value": self.value, "present": has_operand}), label
        )

    def read(self) -> DataFrame:
        return self.results.read().filter("present").select("series_key", "ts", "value")
