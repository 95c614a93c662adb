"""Streaming rates of change with append-only output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tagtide.functions.numbers import is_finite
from tagtide.operators.ordered import with_preceding_max
from tagtide.operators.rates import change_per_second
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.store.journal import Journal
from tagtide.store.table import Table, upsert_by
from tagtide.streaming.base import TableStreamJob

_WRITE_SCHEMA = (
    "metric string, series_key string, ts timestamp, value double, write_id bigint"
)


class LiveRates(TableStreamJob):
    """Computes rates over a stream of writes whose batches arrive in ascending ``write_id`` order.

    A write is accepted if its timestamp is later than all previously accepted ones in its series,
    and is flagged as out of order otherwise. The last accepted write always has the maximum
    timestamp so far, so it can be found with a running maximum computed in parallel blocks. This
    avoids confining a hot series to a single task, as keyed streaming state would.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.screened = Journal(
            spark, f"{path}/screened", f"{_WRITE_SCHEMA}, rate double, in_order boolean"
        )
        self.last_accepted = Table(
            spark,
            f"{path}/last_accepted",
            _WRITE_SCHEMA,
            fold=upsert_by(*SERIES_COLUMNS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_series_key(stream.filter(is_finite())).select(
            *SERIES_COLUMNS, "ts", "value", "write_id"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        accepted_df = self.screened.append(self._screen(batch_df), label).filter(
            "in_order"
        )
        # Update the state last: a retried batch must be checked against the pre-batch state.
        latest_aggs = [
            max_by(name, "ts").alias(name) for name in ("ts", "value", "write_id")
        ]
        self.last_accepted.append(
            accepted_df.groupBy(*SERIES_COLUMNS).agg(*latest_aggs), label
        )

    def read(self) -> DataFrame:
        rates_df = self.screened.read().filter(col("in_order") & isnotnull("rate"))
        return rates_df.select(*SERIES_COLUMNS, "ts", col("rate").alias("value"))

    def set_aside(self) -> DataFrame:
        """Return the distinct out-of-order writes."""
        return (
            self.screened.read()
            .filter(~col("in_order"))
            .drop("rate", "in_order")
            .distinct()
        )

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        state_df = self.last_accepted.read().withColumn("is_new", lit(False))
        combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(state_df)
        deduplicated_df = (
            repartition_by_run(combined_df, SERIES_COLUMNS)
            .groupBy(RUN_COLUMN, *batch_df.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .drop(RUN_COLUMN)
        )
        # The first write wins timestamp ties, so invert write_id to rank lower ids higher.
        rank_key = struct("ts", bitwise_not("write_id").alias("earliness"), "value")
        with_prev_df = with_preceding_max(deduplicated_df, rank_key, "write_id", "prev")
        is_in_order = isnull("prev_ts") | (col("ts") > col("prev_ts"))
        return (
            with_prev_df.filter("is_new")
            .withColumns({"prev_ts": col("prev.ts"), "prev_value": col("prev.value")})
            .withColumn("rate", when(is_in_order, change_per_second()))
            .withColumn("in_order", is_in_order)
        )
