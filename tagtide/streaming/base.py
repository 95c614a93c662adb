"""Base classes for streaming jobs, with exactly-once commits and table replay for backfills."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampType

from tagtide.runtime import HadoopFiles, spread

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under ``path``.

    ``state_partitions`` applies to jobs that use Spark's state store. It defaults to the session's
    shuffle partitions and is fixed by the checkpoint on the first run. Each partition writes files
    in every micro-batch, so size it for the number of series rather than for large batch jobs.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.path = path
        self.state_partitions = state_partitions

    @abstractmethod
    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer for each of the job's queries, upstream first."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries in the background, resuming from their checkpoints."""
        return [
            self._launch(writer.trigger(processingTime=trigger_interval))
            for writer in self.writers(stream)
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        for writer in self.writers(stream):
            self._launch(writer.trigger(availableNow=True)).awaitTermination()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. It copies the session config on start, so overrides can be reverted."""
        if self.state_partitions is None:
            return writer.start()
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


class TableStreamJob(StreamJob):
    """A streaming job that commits each micro-batch to tables idempotently.

    Spark retries an interrupted batch. Each commit carries a label that is unique to the batch,
    so the retry skips the commits that already succeeded and completes the rest.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Commit one micro-batch of the prepared stream under ``label``."""

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        checkpoint = f"{self.path}/checkpoint"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so add the query id to keep labels unique.
            query_id = json.loads(
                HadoopFiles(self.spark, checkpoint).read_text("metadata")
            )["id"]
            self.absorb(batch_df, f"{query_id}.{batch_id}")

        writer = self.prepare(stream).writeStream.outputMode("update")
        yield writer.option("checkpointLocation", checkpoint).foreachBatch(
            process_batch
        )


def replay(
    df: DataFrame, order_by: str, job: StreamJob, num_batches: int = 3
) -> DataFrame:
    """Backfill ``job`` from a table and return its output.

    Rows are published to the job's ``inbox`` directory in ``num_batches`` batches of similar size,
    in ascending ``order_by`` (an integer or timestamp column). The job stops after each batch and
    restarts from its checkpoint for the next. An interrupted replay resumes when it is rerun.
    """
    files = HadoopFiles(job.spark, job.path)
    is_resuming = bool(files.glob("waves"))
    if not is_resuming:
        files.write_once(
            "waves", lambda path: _write_batches(df, order_by, num_batches, path)
        )

    stream = job.spark.readStream.schema(df.schema).parquet(f"{job.path}/inbox/*")
    pending_batches = sorted(
        int(name.partition("=")[2]) for name in files.glob("waves/wave=*")
    )
    if is_resuming or not pending_batches:
        job.catch_up(stream)
    for batch_number in pending_batches:
        files.publish(f"waves/wave={batch_number}", f"inbox/{batch_number}")
        job.catch_up(stream)
    return job.read()


def _write_batches(df: DataFrame, order_by: str, num_batches: int, path: str) -> None:
    # Write each batch separately to avoid the sort that a partitioned write would trigger.
    batch_col = _batch_number(df, order_by, num_batches)
    for (batch_number,) in df.select(batch_col).distinct().collect():
        spread(df.filter(batch_col.eqNullSafe(batch_number))).write.parquet(
            f"{path}/wave={batch_number}"
        )
    HadoopFiles(df.sparkSession, path).touch("_SUCCESS")


def _batch_number(df: DataFrame, order_by: str, num_batches: int) -> Column:
    is_timestamp = df.schema[order_by].dataType == TimestampType()
    sort_key = unix_micros(order_by) if is_timestamp else col(order_by)
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = df.agg(percentile_approx(sort_key, quantiles, 1000)).first()[0] or []
    return sum(((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))
