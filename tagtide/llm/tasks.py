"""Helpers for bounding the memory usage of Python tasks."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2**21
MODEL_FILE_BYTES = 2**26


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks and would otherwise retain unused Arrow pool memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (key, value) long columns so that no key is split across batches."""
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch[0].to_numpy()])
        values = np.concatenate([values, batch[1].to_numpy()])
        last_key_start = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if last_key_start:
            yield keys[:last_key_start], values[:last_key_start]
            keys = keys[last_key_start:]
            values = values[last_key_start:]
    if len(keys):
        yield keys, values


class BoundedCache(dict):
    """A memoisation cache that holds at most ``limit`` results of a function.

    When full, it evicts the newest half. Frequent keys tend to appear early, so they stay cached.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute = compute
        self._limit = limit

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            for _ in range(len(self) - self._limit // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


class BroadcastModel:
    """A model that each Python worker builds once from a file on the driver.

    The file contents are broadcast, so executors need no local copy. Workers cache broadcast
    values between tasks, so the model and its own caches are reused as well.
    """

    def __init__(
        self, spark: SparkSession, path: str, build: Callable[[bytes], object]
    ):
        if Path(path).stat().st_size > MODEL_FILE_BYTES:
            raise ValueError(f"{path} has more than {MODEL_FILE_BYTES} bytes")
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        self._build = build

    def get(self):
        """Return this worker's model instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]
