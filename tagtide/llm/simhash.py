"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits,
either no segment differs in more than one bit, or one segment is equal and another differs in at
most one. Fuzzy Golay keys tolerate one differing bit per segment, so the two share one of:

- a fuzzy key for each of the three segments (36 bits), or
- one exact segment and a fuzzy key for another (33 or 34 bits).

Each fingerprint has about 55 keys, and two unrelated ones collide with probability about 2^-25.
The self-join is a merge over sorted keys that verifies the Hamming distance and emits only spanning
edges from each task. This preserves connectivity without expanding a cluster into all its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tagtide.llm.documents import ROW_KEY_TYPE, keep_rows, row_key, text_or_empty
from tagtide.llm.golay import INDEX_BITS, GolayHash
from tagtide.llm.linking import find_component_roots, to_star_edges
from tagtide.llm.tasks import slice_batches, rebatch_by_key
from tagtide.operators.joins import LookupTable, deterministic_salt, salted_join
from tagtide.runtime import materialize

HASH_SEED = 42
MAX_DISTANCE = 3

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, block_size: int = 256
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (the 64 bits as a long),
    ``component_id`` (the cluster's smallest id), ``is_first`` and ``row_key``. ``is_first`` marks
    the cluster's representative row and its exact duplicates. Texts without words have fingerprint
    zero and are clustered as usual. Rows with a null id are also clustered, but become the
    representative only if every id in the cluster is null; ``component_id`` is then null.

    Fingerprints that share a hot key are compared in blocks of about ``block_size``, with one task
    per pair of blocks. The block size does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = materialize(compute_fingerprints(docs, shingle_size), "fingerprints")
    sort_key = struct(col("row_key.doc_id").isNull().alias("is_nameless"), "row_key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "nodes"
    )

    roots = find_component_roots(
        near_duplicate_edges(nodes.select("fingerprint"), max_distance, block_size)
    )
    members = nodes.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("parent", "fingerprint").alias("root")
    )
    members = materialize(members, "members")
    representatives = members.groupBy("root").agg(
        F.min("first")["row_key"].alias("first")
    )
    labels = salted_join(
        members.drop("first"),
        representatives,
        ["root"],
        deterministic_salt("fingerprint"),
    )
    return salted_join(
        fingerprints,
        labels.drop("root"),
        ["fingerprint"],
        deterministic_salt("row_key"),
    ).select(
        "row_key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` cluster, choosing the smallest id."""
    return keep_rows(
        docs, find_near_duplicates(docs, shingle_size, max_distance).filter("is_first")
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of each document.

    Text is split on ASCII whitespace after lowercasing A-Z. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer
    than ``shingle_size`` words is treated as a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [_simhash(text, shingle_size) for text in texts], pa.int64()
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": fingerprints}
            )

    schema = f"row_key {ROW_KEY_TYPE}, fingerprint long"
    return docs.select(row_key(), text_or_empty()).mapInArrow(hash_texts, schema)


def near_duplicate_edges(
    nodes: DataFrame, max_distance: int = 3, block_size: int = 256
) -> DataFrame:
    """Return (``node``, ``parent``) edges spanning each cluster of the given distinct fingerprints."""
    code = GolayHash(max(width for _, width in SEGMENTS))
    keyed = nodes.mapInArrow(
        partial(_with_blocking_keys, code=code), "key long, fingerprint long"
    )
    block_counts = keyed.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    hot_keys = LookupTable(
        materialize(block_counts.filter("blocks > 1"), "crowded-keys"), ["key"]
    )

    num_blocks = coalesce("blocks", lit(1))
    tiled = hot_keys.attach(keyed, deterministic_salt("fingerprint"), "left").select(
        "key",
        "fingerprint",
        deterministic_salt("fingerprint", num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_id = xxhash64("key", least("own", "other"), greatest("own", "other"))
    return (
        tiled.select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "node long, parent long",
        )
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[n:] for n in range(min(shingle_size, len(words)))), strict=False
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _with_blocking_keys(
    batches: Iterator[pa.RecordBatch], code: GolayHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [fingerprints >> offset & 2**width - 1 for offset, width in SEGMENTS]
        fuzzy_keys = [code.keys(segment) for segment in segments]
        tables = [(np.zeros_like(fingerprints), fuzzy_keys)]
        tables += [
            (segments[exact], [fuzzy_keys[fuzzy]])
            for exact, fuzzy in permutations(range(3), 2)
        ]
        for table_id, (keys, fuzzy_parts) in enumerate(tables):
            rows = np.arange(len(fingerprints))
            for indices, is_key in fuzzy_parts:
                prefix_idx, candidate_idx = np.nonzero(is_key[rows])
                rows = rows[prefix_idx]
                keys = keys[prefix_idx] << INDEX_BITS | indices[rows, candidate_idx]
            yield pa.record_batch(
                {
                    "key": keys * len(tables) + table_id,
                    "fingerprint": fingerprints[rows],
                }
            )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile by increasing row offset and emit star edges for matches."""
    for tile_ids, fingerprints in rebatch_by_key(batches):
        tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
        rows = np.arange(len(tile_ids))
        offset = 1
        matches = []
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            candidates = np.stack([fingerprints[rows], fingerprints[rows + offset]])
            distances = np.bitwise_count(
                (candidates[0] ^ candidates[1]).view(np.uint64)
            )
            matches.append(candidates[:, distances <= max_distance])
            offset += 1
        if matches:
            yield pa.record_batch(
                list(to_star_edges(*np.hstack(matches))), ["node", "parent"]
            )
