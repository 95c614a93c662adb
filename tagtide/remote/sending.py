"""Send payloads from the executors, with retries.

Delivery is at-least-once: a retried task resends its payloads. This is safe because writing a
point to the store is idempotent.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_element_at
from pyspark.sql.types import DataType, StructField, StructType

from tagtide.functions.documents import is_success
from tagtide.operators.joins import deterministic_salt
from tagtide.runtime import HadoopFiles, new_shared_path, save

# Default number of chunks per delivery. Progress is checkpointed after each chunk.
NUM_CHUNKS = 4

_ATTEMPTS_DDL = "array<struct<attempt int, status int, took_ms int>>"
_ATTEMPTS_ARROW = pa.list_(
    pa.struct(dict.fromkeys(["attempt", "status", "took_ms"], pa.int32()))
)


@dataclass(frozen=True)
class Attempt:
    """A single attempt to send a payload. ``number`` is 1-based; ``batch`` is the source row."""

    payload: str
    number: int
    batch: Mapping[str, object]


# Returns the HTTP status. Returning None or raising OSError means there was no response.
Sender = Callable[[Attempt], int | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts and the initial backoff delay, which doubles after each retry."""

    attempts: int = 5
    pause_s: float = 0.1

    def numbers(self, already_made: int = 0) -> Iterator[int]:
        """Yield the remaining attempt numbers, sleeping with exponential backoff between them."""
        for failures, attempt_no in enumerate(
            range(already_made + 1, self.attempts + 1)
        ):
            if failures and self.pause_s:
                time.sleep(self.pause_s * 2 ** (failures - 1))
            yield attempt_no


def succeeded(status: int | None) -> bool:
    """Return whether an HTTP status is 2xx."""
    return status is not None and 200 <= status <= 299


def send(
    batches: DataFrame, sender: Sender, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send each row's ``payload`` until it is accepted or its retries are exhausted.

    An ``attempts_before`` column, if present, counts against the limit. Adds ``tries`` (the attempt
    log), ``attempts`` (the attempt count), the final ``status`` and ``accepted``.

    Every action on the result resends the payloads, so save it once and read the saved copy.
    """

    def send_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in arrow_batches:
            attempt_logs = [
                _send_with_retry(row, sender, retry) for row in record_batch.to_pylist()
            ]
            yield record_batch.append_column(
                "tries", pa.array(attempt_logs, _ATTEMPTS_ARROW)
            )

    schema = StructType(
        [*batches.schema, StructField("tries", DataType.fromDDL(_ATTEMPTS_DDL))]
    )
    status = try_element_at("tries", lit(-1))["status"]
    return batches.mapInArrow(send_partition, schema).withColumns(
        {"attempts": size("tries"), "status": status, "accepted": is_success(status)}
    )


def iter_chunks(batches: DataFrame, key: str, n_chunks: int) -> Iterator[DataFrame]:
    """Hash-partition ``batches`` by ``key`` into ``n_chunks`` on disk and yield non-empty chunks."""
    if n_chunks < 1:
        raise ValueError("a delivery has at least one instalment")
    staging_dir = new_shared_path(batches.sparkSession, "instalments")
    staged = save(
        batches.withColumn("instalment", deterministic_salt(key, n_chunks)),
        staging_dir,
        "instalment",
    )
    for dir_name in sorted(
        HadoopFiles(batches.sparkSession, staging_dir).glob("instalment=*")
    ):
        yield staged.filter(col("instalment") == int(dir_name.partition("=")[2])).drop(
            "instalment"
        )


def _send_with_retry(
    row: dict, sender: Sender, retry: RetryPolicy
) -> list[tuple[int, int | None, int]]:
    attempts = []
    for attempt_no in retry.numbers(row.get("attempts_before", 0)):
        start_time = time.monotonic()
        try:
            status = sender(Attempt(row["payload"], attempt_no, row))
        except OSError:
            status = None
        attempts.append(
            (attempt_no, status, round(1000 * (time.monotonic() - start_time)))
        )
        if succeeded(status):
            break
    return attempts
