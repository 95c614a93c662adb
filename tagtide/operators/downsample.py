"""Downsample each series to one row per interval and fill empty buckets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from tagtide.functions.numbers import FillPolicy, validate_fill_policy, fill_value
from tagtide.functions.times import Interval, TimeRange, floor_time
from tagtide.operators.aggregate import (
    DOWNSAMPLING_AGGREGATORS,
    Aggregators,
    aggregate,
    check_aggregator,
)
from tagtide.operators.runs import RUN_MS
from tagtide.operators.settle import aggregate_per_series, with_series_key

_PAGE_BUCKETS = 1024


@dataclass(frozen=True)
class Downsampler:
    """A downsampling interval, aggregator and optional fill policy for empty buckets."""

    interval: str
    aggregator: str = "max"
    fill: FillPolicy | None = None

    def __post_init__(self):
        Interval.parse(self.interval)
        check_aggregator(self.aggregator, DOWNSAMPLING_AGGREGATORS)
        if self.fill is not None:
            validate_fill_policy(self.fill)

    def apply(self, points: DataFrame, time_range: TimeRange) -> DataFrame:
        """Downsample points already within ``time_range``, filling its gaps if ``fill`` is set."""
        buckets_df = downsample(points, self.interval, self.aggregator)
        if self.fill is None:
            return buckets_df
        return fill_buckets(buckets_df, self.interval, time_range, self.fill).drop(
            "filled"
        )


def downsample(
    points: DataFrame, interval: str, aggregators: Aggregators = "max"
) -> DataFrame:
    """Aggregate to one row per series and non-empty bucket, with ``ts`` as the bucket start."""
    bucketed_df = points.withColumns(
        {"_at": col("ts"), "ts": floor_time("ts", interval)}
    )
    keys = ["metric", "tags", "ts"]
    # A series has at most one point per millisecond, which bounds the size of a short bucket.
    is_bounded = 0 < Interval.parse(interval).millis <= RUN_MS
    aggregated_df = aggregate(
        bucketed_df, keys, aggregators, "_at", DOWNSAMPLING_AGGREGATORS, is_bounded
    )
    return with_series_key(aggregated_df)


def fill_buckets(
    buckets_df: DataFrame,
    interval: str,
    time_range: TimeRange,
    fill: FillPolicy = "null",
) -> DataFrame:
    """Fill gaps so each downsampled series has a row for every bucket overlapping ``time_range``.

    Added rows have ``filled`` set to true. The full grid can be far larger than the input, so it
    is never shuffled: buckets are grouped into bounded pages, each exploded within its partition.
    """
    bucket_interval = Interval.parse(interval)
    first_bucket = bucket_interval.index(time_range.start)
    last_bucket = bucket_interval.index(time_range.end)
    slot = bucket_interval.index("ts") - first_bucket
    last_slot = last_bucket - first_bucket

    existing_df = buckets_df.filter(slot.between(0, last_slot)).select(
        "metric",
        "tags",
        floor(slot / _PAGE_BUCKETS).alias("page"),
        struct(slot.alias("slot"), "value", lit(False).alias("filled")).alias("cell"),
    )
    pages_df = aggregate_per_series(
        existing_df, ["page"], collect_list("cell").alias("cells")
    )
    if time_range.count_at_most(bucket_interval) > _PAGE_BUCKETS:
        page_indices = sequence(lit(0), floor(last_slot / _PAGE_BUCKETS))
        empty_pages_df = aggregate_per_series(pages_df, [], count("*")).withColumn(
            "page", explode(page_indices)
        )
        all_pages_df = pages_df.unionByName(empty_pages_df, allowMissingColumns=True)
        pages_df = aggregate_per_series(
            all_pages_df, ["page"], flatten(collect_list("cells")).alias("cells")
        )

    page_start = col("page") * _PAGE_BUCKETS
    slots = sequence(page_start, least(page_start + _PAGE_BUCKETS - 1, last_slot))
    filled_cells = transform(
        array_except(slots, "cells.slot"),
        lambda missing_slot: struct(
            missing_slot.alias("slot"),
            fill_value(fill).alias("value"),
            lit(True).alias("filled"),
        ),
    )
    grid_df = pages_df.select(
        "metric", "tags", "series_key", inline(concat("cells", filled_cells))
    )
    return grid_df.withColumn(
        "ts", bucket_interval.start(first_bucket + col("slot"))
    ).drop("slot")
