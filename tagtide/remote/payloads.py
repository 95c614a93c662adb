"""JSON payloads for a remote store's write requests and query responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
)

from tagtide.functions.columns import evaluate_once
from tagtide.functions.numbers import parse_number
from tagtide.functions.tags import TAGS_TYPE, tags_or_empty, tags_from_key
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.operators.shape import (
    chunk_series,
    with_chunk_stats,
    collect_sorted_points,
)
from tagtide.sources.put_calls import epoch_at

# Default number of points per write request and per exported document.
BATCH_POINTS = 20
DOCUMENT_POINTS = 500


def call_batches(valid_calls: DataFrame, batch_size: int = BATCH_POINTS) -> DataFrame:
    """Split each write call, in list order, into request payloads of up to ``batch_size`` points.

    Epochs are passed through unchanged. ``call_points`` is the call's total point count. Payloads
    are built within each row before being exploded, so there is no shuffle.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one point")
    n_points = size("vals")

    def build_batch(offset: Column) -> Column:
        positions = sequence(offset, least(offset + batch_size, n_points) - 1)
        points = transform(
            positions,
            lambda i: _point_struct(
                epoch_at(valid_calls, i), parse_number(get("vals", i))
            ),
        )
        return struct(
            size(positions).alias("n_points"), to_json(points).alias("payload")
        )

    batches = transform(sequence(lit(0), n_points - 1, lit(batch_size)), build_batch)
    return (
        valid_calls.filter(n_points > 0)
        .withColumn("call_points", n_points)
        .select(
            "call_id",
            "metric",
            "call_points",
            posexplode(batches).alias("batch_no", "batch"),
        )
        .select("call_id", "batch_no", "metric", "call_points", "batch.*")
    )


def series_batches(points: DataFrame, batch_size: int = BATCH_POINTS) -> DataFrame:
    """Split each series, in time order, into numbered payloads of up to ``batch_size`` points."""
    return _with_payload(
        chunk_series(points, batch_size).withColumnRenamed("chunk_no", "batch_no")
    )


def partition_local_batches(
    writes: DataFrame, batch_size: int = BATCH_POINTS
) -> DataFrame:
    """Batch raw writes by series and input partition into payloads of up to ``batch_size`` points.

    Writes are numbered within their input partition, so no window is larger than one partition,
    even for a skewed series.
    """
    keyed_writes = with_series_key(writes).withColumn("split", spark_partition_id())
    row_index = (
        row_number().over(Window.partitionBy(*SERIES_COLUMNS, "split").orderBy("ts"))
        - 1
    )
    chunks = (
        keyed_writes.withColumn("chunk_no", floor(row_index / batch_size))
        .groupBy(*SERIES_COLUMNS, "split", "chunk_no")
        .agg(collect_sorted_points().alias("points"))
    )
    return _with_payload(with_chunk_stats(chunks.drop("split", "chunk_no")))


def parse_payloads(batches: DataFrame) -> DataFrame:
    """Parse series payloads into writes. Skips validation, as this module built the payloads."""
    schema = f"array<struct<timestamp bigint, metric string, value double, tags {TAGS_TYPE}>>"
    writes = batches.select(inline(from_json("payload", schema)))
    return writes.select(
        "metric", "tags", timestamp_millis("timestamp").alias("ts"), "value"
    )


def series_documents(
    points: DataFrame, max_points: int = DOCUMENT_POINTS, by: Sequence[str] = ()
) -> DataFrame:
    """Serialize points as ``{metric, tags, dps}`` documents, split by series and UTC day.

    Each document holds at most ``max_points`` points. ``by`` lists additional series key columns.
    """
    dps = map_from_arrays(
        transform("points.ts", lambda ts: unix_millis(ts).cast("string")),
        "points.value",
    )
    return chunk_series(
        points, max_points, daily=True, series=[*by, *SERIES_COLUMNS]
    ).select(
        *by,
        *SERIES_COLUMNS,
        "day",
        col("chunk_no").cast("int").alias("doc_no"),
        "n_points",
        "first_ts",
        "last_ts",
        to_json(
            struct("metric", tags_from_key().alias("tags"), dps.alias("dps"))
        ).alias("doc"),
    )


def _with_payload(chunks: DataFrame) -> DataFrame:
    points = transform(
        "points", lambda point: _point_struct(unix_millis(point["ts"]), point["value"])
    )
    tagged = chunks.select("*", evaluate_once(tags=tags_from_key()))
    return tagged.withColumn("payload", to_json(points)).drop("points", "tags")


def _point_struct(epoch: Column, value: Column) -> Column:
    return struct(
        epoch.alias("timestamp"),
        col("metric").alias("metric"),
        value.alias("value"),
        tags_or_empty(col("tags")).alias("tags"),
    )
