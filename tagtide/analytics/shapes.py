"""Matrix profiles of hourly series: the distance from each subsequence to its nearest neighbor."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    inline_outer,
    isnotnull,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_millis,
)

from tagtide.functions.times import HOUR, hour_index
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series

CHUNK_HOURS = 2048

_MATCH_FIELDS = ["hour", "distance", "match_hour"]


def compute_matrix_profile(
    points: DataFrame, stretch_hours: int = 12, page_hours: int = CHUNK_HOURS
) -> DataFrame:
    """Find each subsequence's nearest non-overlapping neighbor within the same series.

    A subsequence is ``stretch_hours`` consecutive hourly maxima; constant subsequences and those
    with gaps are skipped. ``distance`` is the z-normalized Euclidean distance, so small values
    indicate a recurring pattern and large values an anomaly. ``ts`` and ``match_ts`` are the start
    times of the two subsequences.

    The search is exact. Each series is split into chunks of ``page_hours``, and each pair of chunks
    is compared with one matrix product.
    """
    if not 2 <= stretch_hours <= page_hours:
        raise ValueError(f"a stretch has from 2 to {page_hours} hours")

    @arrow_udf("array<struct<hour: bigint, distance: double, match_hour: bigint>>")
    def match_chunks_udf(left_chunks: pa.Array, right_chunks: pa.Array) -> pa.Array:
        matches = [
            _find_nearest_neighbors(
                *_extract_subsequences(left.values, stretch_hours),
                *_extract_subsequences(right.values, stretch_hours),
            )
            for left, right in zip(left_chunks, right_chunks)
        ]
        offsets = np.cumsum([0, *map(len, matches)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(matches))

    # Chunks overlap so that subsequences starting near the end of a chunk are complete.
    hour = col("hour")
    chunk_ids = sequence(
        floor((hour - stretch_hours + 1) / page_hours), floor(hour / page_hours)
    )
    hourly_maxima = aggregate_per_series(
        points, [hour_index().alias("hour")], F.max("value").alias("value")
    )
    chunks = aggregate_per_series(
        hourly_maxima.withColumn("page", explode(chunk_ids)),
        ["page"],
        sort_array(collect_list(struct("hour", "value"))).alias("own"),
    ).select(*SERIES_COLUMNS, "own")

    chunk_pairs = chunks.join(
        chunks.withColumnRenamed("own", "other").hint("merge"), list(SERIES_COLUMNS)
    )
    return (
        chunk_pairs.select(
            *SERIES_COLUMNS, inline_outer(match_chunks_udf("own", "other"))
        )
        .groupBy(*SERIES_COLUMNS, timestamp_millis(hour * HOUR).alias("ts"))
        .agg(
            F.min("distance").alias("distance"),
            timestamp_millis(min_by("match_hour", "distance") * HOUR).alias("match_ts"),
        )
        .filter(isnotnull("ts"))
    )


def _extract_subsequences(
    chunk: pa.StructArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start hours and z-normalized values of a chunk's valid subsequences."""
    if len(chunk) < length:
        return np.empty(0, np.int64), np.empty((0, length))
    hours, values = (
        sliding_window_view(column.to_numpy(), length) for column in chunk.flatten()
    )
    is_valid = (hours[:, -1] - hours[:, 0] == length - 1) & (
        values != values[:, :1]
    ).any(axis=1)
    deltas = values[is_valid] - values[is_valid, :1]
    deltas /= np.abs(deltas).max(axis=1, keepdims=True)
    deltas -= deltas.mean(axis=1, keepdims=True)
    return hours[is_valid, 0], deltas / deltas.std(axis=1, keepdims=True)


def _find_nearest_neighbors(
    query_starts: np.ndarray,
    queries: np.ndarray,
    candidate_starts: np.ndarray,
    candidates: np.ndarray,
) -> pa.StructArray:
    non_overlapping = (
        np.abs(query_starts[:, None] - candidate_starts) >= queries.shape[1]
    )
    rows = np.flatnonzero(non_overlapping.any(axis=1))
    similarity = np.where(non_overlapping[rows], queries[rows] @ candidates.T, -np.inf)
    nearest = similarity.argmax(axis=1) if len(rows) else rows
    distances = np.linalg.norm(queries[rows] - candidates[nearest], axis=1)
    return pa.StructArray.from_arrays(
        [query_starts[rows], distances, candidate_starts[nearest]], _MATCH_FIELDS
    )
