"""Resumable delivery to a remote store, checkpointed with per-batch receipts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.remote.payloads import BATCH_POINTS, call_batches, series_batches
from tagtide.remote.sending import NUM_CHUNKS, RetryPolicy, Sender, iter_chunks, send
from tagtide.store.table import Table, upsert_by

_OUTCOME_SCHEMA = (
    "digest bigint, attempts int, status int, accepted boolean, payload string"
)


class Receipts:
    """A table that records the delivery outcome of each batch.

    A batch is identified by its ``key`` and a hash of its payload, so it is resent if its content
    has changed since an earlier run. Payloads are retained only for failed batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: Sequence[str]
    ):
        self.key = list(key)
        self.table = Table(
            spark, path, f"{columns}, {_OUTCOME_SCHEMA}", fold=upsert_by(*key)
        )

    @classmethod
    def of_series(cls, spark: SparkSession, path: str) -> "Receipts":
        """Return the receipts table for :func:`deliver_points`."""
        columns = (
            "metric string, series_key string, batch_no bigint, n_points int,"
            " first_ts timestamp, last_ts timestamp"
        )
        return cls(spark, path, columns, [*SERIES_COLUMNS, "batch_no"])

    @classmethod
    def of_calls(cls, spark: SparkSession, path: str) -> "Receipts":
        """Return the receipts table for :func:`deliver_calls`."""
        return cls(
            spark,
            path,
            "call_id bigint, batch_no int, n_points int",
            ["call_id", "batch_no"],
        )

    def read(self) -> DataFrame:
        """Return the latest receipt for each batch without triggering any sends."""
        return self.table.read()

    def deliver(
        self,
        batches: DataFrame,
        sender: Sender,
        retry: RetryPolicy = RetryPolicy(),
        instalments: int = NUM_CHUNKS,
    ) -> None:
        """Send the batches not yet recorded as accepted and save their receipts.

        Batches are split into ``instalments`` chunks. Receipts are saved after each chunk to limit
        how much is resent after an interruption.
        """
        join_keys = [*self.key, "digest"]
        sent = self.read().filter("accepted").select(*join_keys)
        pending = batches.withColumn("digest", xxhash64("payload")).join(
            sent, join_keys, "left_anti"
        )
        failed_payload = when(~col("accepted"), col("payload"))
        for chunk in iter_chunks(pending, "digest", instalments):
            receipts = send(chunk, sender, retry).withColumn("payload", failed_payload)
            self.table.append(receipts, compact=False)

    def retry_failed(self, sender: Sender, retry: RetryPolicy = RetryPolicy()) -> None:
        """Resend the batches that exhausted their retries, using their stored payloads."""
        failed = (
            self.read().filter(~col("accepted")).drop("attempts", "status", "accepted")
        )
        self.deliver(failed, sender, retry)


def deliver_points(
    points: DataFrame,
    sender: Sender,
    receipts_path: str,
    retry: RetryPolicy = RetryPolicy(),
    batch_size: int = BATCH_POINTS,
    instalments: int = NUM_CHUNKS,
) -> DataFrame:
    """Send points to a remote store, batched by series, and return one receipt per batch."""
    receipts = Receipts.of_series(points.sparkSession, receipts_path)
    receipts.deliver(series_batches(points, batch_size), sender, retry, instalments)
    return receipts.read()


def deliver_calls(
    valid_calls: DataFrame,
    sender: Sender,
    receipts_path: str,
    retry: RetryPolicy = RetryPolicy(),
    batch_size: int = BATCH_POINTS,
    instalments: int = NUM_CHUNKS,
) -> DataFrame:
    """Send write calls to a remote store and return delivery statistics for each call."""
    receipts = Receipts.of_calls(valid_calls.sparkSession, receipts_path)
    receipts.deliver(call_batches(valid_calls, batch_size), sender, retry, instalments)

    aggregations = {
        "points": F.sum("n_points"),
        "batches": count("*"),
        "attempts": F.sum("attempts"),
        "success": F.sum(when(col("accepted"), col("n_points"))),
        "failed": F.sum(when(~col("accepted"), col("n_points"))),
    }
    stats = (
        receipts.read()
        .groupBy("call_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return (
        valid_calls.select("call_id")
        .join(stats, "call_id", "left")
        .fillna(0, list(aggregations))
    )
