"""Streaming jobs that ingest write requests and forward points to a remote store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions.numbers import is_finite
from tagtide.operators.settle import POINT_KEY, keep_latest, with_series_key
from tagtide.remote.payloads import partition_local_batches, parse_payloads
from tagtide.remote.sending import RetryPolicy, Sender, send
from tagtide.sources.put_bodies import parse_put_bodies
from tagtide.sources.quarantine import valid_rows, rejected_rows
from tagtide.store.journal import Journal
from tagtide.store.points import PointStore
from tagtide.streaming.base import TableStreamJob


class PutIngest(TableStreamJob):
    """Upserts a stream of JSON write requests (``request_id``, ``body``) into a point store.

    The highest ``request_id`` wins in any arrival order, so no watermark or state is needed.
    """

    def __init__(self, spark: SparkSession, path: str, store: PointStore):
        super().__init__(spark, path)
        self.store = store
        self.quarantine = Journal(
            spark,
            f"{path}/quarantine",
            "request_id bigint, position int, reason string, source string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_put_bodies(stream.select("request_id", "body"))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            self.quarantine.append(rejected_rows(batch_df), label)
            writes_df = (
                valid_rows(batch_df)
                .drop("source")
                .withColumnRenamed("request_id", "write_id")
            )
            latest_df = keep_latest(writes_df, POINT_KEY, ["write_id", "position"])
            self.store.upsert_feed(with_series_key(latest_df), label)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.store.read()

    def rejects(self) -> DataFrame:
        """Return the deduplicated malformed bodies and invalid elements, with rejection reasons."""
        return self.quarantine.read().dropDuplicates(["request_id", "position"])


class Forwarder(TableStreamJob):
    """Forwards finite writes to a remote store with at-least-once delivery and logs each send."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sender: Sender,
        retry: RetryPolicy = RetryPolicy(),
    ):
        super().__init__(spark, path)
        self.sender = sender
        self.retry = retry
        self.sent = Journal(
            spark,
            f"{path}/sent",
            "payload string, attempts int, status int, accepted boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("metric", "tags", "ts", "value").filter(is_finite())

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.sent.append(
            send(partition_local_batches(batch_df), self.sender, self.retry), label
        )

    def read(self) -> DataFrame:
        """Return the writes from the payloads that the remote store accepted."""
        return parse_payloads(self.sent.read().filter("accepted"))

    def refused(self) -> DataFrame:
        """Return the payloads that exhausted their retries, ready to pass to ``send`` again."""
        return self.sent.read().filter(~col("accepted")).select("payload")
