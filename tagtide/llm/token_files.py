"""Store a corpus as grammar-compressed token ids with random access.

The token ids of all documents, ordered by ``doc_id``, form one stream. The stream is split into
partitions, one per write task, and each partition into shards of whole documents. The output
directory contains two Parquet tables:

``shards``  one row per shard: ``part``, ``offset`` (token offset in the partition), ``n_tokens``,
            ``doc_ids``, ``doc_lengths`` and ``grammar`` (see :mod:`tagtide.llm.grammar`)
``parts``   one row per partition: ``part`` and ``part_start`` (token offset in the stream)

Both tables use Spark's commit protocol, so task retries leave no partial output. ``parts`` is
written last, and a directory without it cannot be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tagtide.llm.documents import doc_id, text_or_empty
from tagtide.llm.grammar import Grammar
from tagtide.llm.tasks import slice_batches
from tagtide.llm.tokens import ID_TYPE, broadcast_encoder
from tagtide.runtime import save

SHARD_TOKENS = 2**19

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,"
    " grammar binary"
)
_PART_SCHEMA = "part int, part_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the ids to the new directory ``path``.

    Documents are packed into shards of up to ``shard_tokens`` tokens; a longer document gets its
    own shard. Null or empty text is encoded as just ``eos_id``. Rows with a null ``doc_id`` sort
    first, ties on ``doc_id`` are broken by a hash of the text, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id = None
        offset = 0
        doc_ids = []
        lengths = []
        buffer = bytearray()
        for batch in slice_batches(batches):
            encoded = encoder.get().encode(batch["text"], eos_id)
            part_id = batch["part"][0].as_py()
            for document_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                if (
                    doc_ids
                    and len(buffer) + len(token_ids) > shard_tokens * ID_TYPE.itemsize
                ):
                    yield _build_shard(part_id, offset, doc_ids, lengths, buffer)
                    offset = offset + sum(lengths)
                    doc_ids = []
                    lengths = []
                    buffer = bytearray()
                doc_ids.append(document_id)
                lengths.append(len(token_ids) // ID_TYPE.itemsize)
                buffer += token_ids
        if doc_ids:
            yield _build_shard(part_id, offset, doc_ids, lengths, buffer)

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    shards = save(
        sorted_docs.mapInArrow(encode_partition, _SHARD_SCHEMA), f"{path}/shards"
    )

    sizes = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    token_counts = sizes["size"].to_numpy()
    parts = pa.table(
        {"part": sizes["part"], "part_start": np.cumsum(token_counts) - token_counts}
    )
    spark.createDataFrame(parts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers and include the EOS token.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(_decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only shards that overlap the range are read, and only the symbols that cover it are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_start, data in zip(
                batch["start"].to_pylist(), batch["grammar"], strict=True
            ):
                offset = max(start - shard_start, 0)
                ids = Grammar.from_bytes(data.as_py()).expand(
                    offset, stop - shard_start
                )
                yield pa.record_batch(
                    {"start": [shard_start + offset], "ids": [ids.tobytes()]}
                )

    parts = (
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{path}/parts")
        .filter(col("part_start") < stop)
    )
    first_part, last_part = parts.agg(
        F.max(when(col("part_start") <= max(start, 0), col("part"))), F.max("part")
    ).first()
    shards = _read_shards_with_offsets(spark, path).filter(
        col("part").between(first_part, last_part)
    )
    overlap_end = least(col("start") + col("n_tokens"), lit(stop))
    overlapping = shards.filter(greatest("start", lit(start)) < overlap_end)
    return overlapping.select("start", "grammar").mapInArrow(
        decode_range, "start long, ids binary"
    )


def _build_shard(
    part_id: int,
    offset: int,
    doc_ids: list[int | None],
    lengths: list[int],
    buffer: bytearray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([part_id], pa.int32()),
            "offset": [offset],
            "n_tokens": [sum(lengths)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [lengths],
            "grammar": [Grammar.compress(np.frombuffer(buffer, ID_TYPE)).to_bytes()],
        }
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add ``start``, each shard's token offset in the stream.

    ``parts`` has only one row per write task, so it is small enough to broadcast.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    joined = shards.join(broadcast(parts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            token_ids = Grammar.from_bytes(batch["grammar"][i].as_py()).expand()
            lengths = batch["doc_lengths"][i].values.to_numpy()
            end_offsets = np.cumsum(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][i].values,
                    "start": batch["start"][i].as_py() + end_offsets - lengths,
                    "n_tokens": lengths,
                    "ids": [
                        tokens.tobytes()
                        for tokens in np.split(token_ids, end_offsets[:-1])
                    ],
                }
            )
