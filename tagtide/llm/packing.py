"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit-decreasing only needs their counts. The
histogram has at most ``capacity`` rows regardless of corpus size, and the packing plan is global
rather than per partition. Pieces are then assigned to slots by their rank within each length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.documents import doc_id, text_or_empty
from tagtide.llm.tasks import slice_batches
from tagtide.llm.tokens import ID_TYPE, broadcast_encoder
from tagtide.runtime import materialize

MAX_CAPACITY = 2**17

# Bounds on the target bucket size (about 0.1% of all pieces) for ranking pieces of equal length.
CELL_ROWS = (64, 200_000)

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class SlotRange(NamedTuple):
    """A rank range for one piece length, assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one
    piece containing only ``eos_id``. Duplicate rows and rows with a null id are encoded as usual.
    """
    _validate_capacity(capacity)
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_file)
    id_size = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = encoder_broadcast.get().encode(batch["text"], eos_id)
            rows = []
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                for piece_index, start in enumerate(
                    range(0, len(ids) // id_size, capacity)
                ):
                    chunk = ids[start * id_size : (start + capacity) * id_size]
                    rows.append(
                        (document_id, piece_index, start, len(chunk) // id_size, chunk)
                    )
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length`` (1 to ``capacity``).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing columns with
    those two names are replaced; all others are preserved. Pieces of equal length are ordered by
    row hash, so the result is independent of partitioning. Duplicate rows each get their own slot.
    """
    _validate_capacity(capacity)
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length = col("length").cast("long")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rows = pieces.select(struct("*").alias("row"), length.alias("length"))
    plan = _broadcast_table(pieces, plan_slots(histogram, capacity), SlotRange._fields)
    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(rows, histogram)
        .join(plan, "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
            (col("first_offset") + relative_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and ordered ``pieces`` (for attention masks) per sequence."""
    members = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(members.alias("members"))
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("members", lambda member: member.dropFields("ids")).alias("pieces"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit-decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout so far are tracked as one group of bins. Each length adds at
    most two groups, so the plan size is bounded by the capacity regardless of the counts.
    """
    plan, num_sequences = [], 0
    bin_groups: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(bin_groups, (length,))
            if best_fit < len(bin_groups):
                free_space, first_id, num_bins = bin_groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = num_sequences
                num_bins = -(-remaining // (capacity // length))
                num_sequences += num_bins
            per_bin = min(free_space // length, remaining)
            used_bins = min(num_bins, remaining // per_bin)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + used_bins * per_bin,
                    first_id,
                    per_bin,
                    capacity - free_space,
                )
            )
            rank += used_bins * per_bin
            if free_space > per_bin * length:
                insort(bin_groups, (free_space - per_bin * length, first_id, used_bins))
            if used_bins < num_bins:
                insort(
                    bin_groups, (free_space, first_id + used_bins, num_bins - used_bins)
                )
    return plan


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, ranking frequent lengths in buckets to avoid skew."""
    bucket_size = int(np.clip(sum(histogram.values()) // 1000, *CELL_ROWS))
    buckets_per_length = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    bucketed = (
        df.join(_broadcast_table(df, buckets_per_length, ("length", "cells")), "length")
        .withColumn("order", xxhash64("row"))
        .withColumn("cell", pmod("order", "cells"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_counts = bucketed.groupBy("length", "cell").count()
    bucket_offsets = bucket_counts.select(
        "length", "cell", preceding_count.alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "cell").orderBy("order")
    return (
        bucketed.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_offsets, ["length", "cell"])
        .select("row", "length", (col("earlier") + col("place")).alias("rank"))
    )


def _broadcast_table(
    df: DataFrame, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    """Build a broadcast DataFrame of long columns. The row count is bounded by the capacity."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(
        df.sparkSession.createDataFrame(pa.table(list(columns), list(column_names)))
    )


def _validate_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
