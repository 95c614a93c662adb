"""Partition points by *run*: the points of one series within a six-hour time bucket.

The metric name and tags make up most of a point's size. Partitioning by series and timestamp
scatters each series, so these columns compress poorly and later aggregations gain nothing from
map-side combining. Runs preserve locality while still spreading a hot series over many tasks.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from tagtide.functions.tags import sorted_entries
from tagtide.functions.times import HOUR, Interval
from tagtide.runtime import input_bytes

RUN_COLUMN = "_run"
RUN_MS = 6 * HOUR

# Input file bytes per task. Points are about 25 times larger in memory than in Parquet.
TASK_BYTES = 4 * 2**20
MOST_TASK_BYTES = 32 * 2**20
# Compressed shuffle bytes per task when sorting for a write: just under a million points.
SORTED_BYTES = 16 * 2**20
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_UNBUFFERED_TASKS = 200
_MASK_WORDS = 2**20


def repartition_by_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Spark sizes tasks by compressed bytes, which yields too few for all but small point datasets.
    """
    return df.repartition(*_task_count(df), *keys)


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a write like :func:`repartition_by_size`, but split skewed keys across tasks.

    Spark also splits the small keys in a skewed partition, so more partitions yield fewer files.
    """
    return df.hint("rebalance", *_task_count(df), *keys)


@contextmanager
def small_sorts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the AQE advisory partition size at :data:`SORTED_BYTES`."""
    original_size = spark.conf.get(_ADVISORY_SIZE, None)
    as_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if original_size and as_bytes(original_size) <= SORTED_BYTES:
        yield
        return
    spark.conf.set(_ADVISORY_SIZE, SORTED_BYTES)
    try:
        yield
    finally:
        if original_size:
            spark.conf.set(_ADVISORY_SIZE, original_size)
        else:
            spark.conf.unset(_ADVISORY_SIZE)


def _task_count(df: DataFrame) -> list[int]:
    """Return ``[task_count]`` to unpack as an argument, or ``[]`` to let Spark size small inputs."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    target_tasks = math.ceil(size_bytes / TASK_BYTES)
    if target_tasks <= spark.sparkContext.defaultParallelism:
        return []
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(max(target_tasks, shuffle_partitions), _UNBUFFERED_TASKS)
    return [max(n_tasks, math.ceil(size_bytes / MOST_TASK_BYTES))]


def run_hash(series: Sequence[str]) -> Column:
    """Hash a row's series and time bucket. Runs may collide, so this is not a unique key."""
    series_cols = [sorted_entries(name) if name == "tags" else name for name in series]
    return F.hash(*series_cols, Interval(RUN_MS).index("ts"))


def repartition_by_run(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add :data:`RUN_COLUMN` and repartition by it.

    Aggregations and windows whose keys include that column need no further shuffle.
    """
    return repartition_by_size(df.withColumn(RUN_COLUMN, run_hash(series)), RUN_COLUMN)


def prefilter_by_runs(
    df: DataFrame, reference_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose run may occur in ``reference_df``, without shuffling ``df``.

    Run hashes are broadcast as a bitmap of bounded size, so collisions can cause false positives.
    """
    hash_col = run_hash(series)
    word_index = pmod(shiftright(hash_col, 6), lit(_MASK_WORDS)).alias("_word")
    bit = call_function("shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63))
    masks = reference_df.groupBy(word_index).agg(bit_or(bit).alias("_mask"))
    joined = df.select("*", word_index).join(broadcast(masks), "_word")
    return joined.filter(col("_mask").bitwiseAND(bit) != 0).select(df.columns)
