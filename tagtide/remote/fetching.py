"""Read a remote store in parallel on the executors, slicing requests by metric, time and tag."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    raise_error,
    sequence,
    struct,
    to_json,
    try_divide,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tagtide.functions.tags import TagFilter, parse_filter_values, tag, tag_map
from tagtide.functions.times import TimeRange, duration_ms
from tagtide.operators.catalog import SUGGESTION_LIMIT
from tagtide.remote.sending import RetryPolicy, succeeded
from tagtide.runtime import materialize
from tagtide.sources.responses import check_query_responses, response_entries

# Takes a JSON request and returns the HTTP status and body. Raises OSError if there is no response.
Fetcher = Callable[[str], tuple[int, str]]

SLICE_COLUMNS = ("start_ms", "end_ms")
SLICE_POINTS = 20_000
# Aggregator that makes the store return raw series.
UNAGGREGATED = "none"

# Limits the number of requests repeated when a task is retried.
REQUESTS_PER_TASK = 200

_FLUSH_BYTES = 4 * 2**20
# Point counts are estimated by sampling 1 / _PROBE_PARTS of the time range.
_PROBE_PARTS = 500


class RemoteStore(Protocol):
    """The two fetchers required to read an entire store."""

    def suggest(self, request: str) -> tuple[int, str]:
        """Respond to ``{"type": "metrics", "q": prefix, "max": limit}`` with an array of names."""

    def query(self, request: str) -> tuple[int, str]:
        """Execute a plain query."""


@dataclass(frozen=True)
class TagSplit:
    """Shards the series of a high-volume metric across requests by the value of one tag.

    Each entry in ``groups`` is a filter such as ``"a|b"``. Two extra shards cover series with any
    other value and series without the tag, so the groups need not be exhaustive.
    """

    key: str
    groups: Sequence[str | Sequence[str]]

    def filters(self) -> list[str]:
        """Return the store's tag filter for each shard."""
        group_filters = ["|".join(parse_filter_values(group)) for group in self.groups]
        return [
            *group_filters,
            f"not_literal_or({'|'.join(group_filters)})",
            "not_key()",
        ]

    def share(self) -> Column:
        """Return the shard index of each series."""
        conditions = [
            tag(self.key).isin(parse_filter_values(group)) for group in self.groups
        ]
        conditions += [tag(self.key).isNotNull(), lit(True)]
        return coalesce(
            *[when(condition, index) for index, condition in enumerate(conditions)]
        )


def fetch_responses(
    requests: DataFrame,
    fetcher: Fetcher,
    retry: RetryPolicy = RetryPolicy(),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Send each row's ``request`` to the remote store and add the final ``status`` and ``body``.

    Requests are small and responses are large, so requests are partitioned by count rather than
    size, and responses are flushed every few megabytes. With ``order_by``, each task sends a sorted,
    contiguous range of requests to improve cache locality on the store.
    """

    def fetch_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches:
            responses, buffered_bytes = [], 0
            for n_processed, request in enumerate(
                batch["request"].to_pylist(), start=1
            ):
                responses.append(_fetch_with_retry(request, fetcher, retry))
                buffered_bytes += len(responses[-1][1] or "")
                if buffered_bytes >= _FLUSH_BYTES or n_processed == batch.num_rows:
                    statuses, bodies = zip(*responses)
                    output = batch.slice(n_processed - len(responses), len(responses))
                    output = output.append_column(
                        "status", pa.array(statuses, pa.int32())
                    )
                    yield output.append_column("body", pa.array(bodies, pa.string()))
                    responses, buffered_bytes = [], 0

    schema = StructType(
        [*requests.schema, *StructType.fromDDL("status int, body string")]
    )
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    requests = materialize(requests, "requests")
    n_tasks = max(parallelism, math.ceil(requests.count() / REQUESTS_PER_TASK))
    if order_by:
        partitioned = requests.repartitionByRange(
            n_tasks, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        partitioned = requests.repartition(n_tasks)
    return partitioned.mapInArrow(fetch_partition, schema)


def list_metrics(
    spark: SparkSession,
    fetcher: Fetcher,
    prefixes: Sequence[str] = ("",),
    limit: int = SUGGESTION_LIMIT,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Return every ``metric`` in a remote store that starts with one of the ``prefixes``.

    Each prefix is looked up in its own task. A response with ``limit`` names may be truncated, so
    the request is repeated with a higher limit. A failed or malformed response fails the job.
    """
    if limit < 1:
        raise ValueError("the limit must be positive")

    def fetch_metric_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                names = _list_names_with_prefix(prefixes[index], limit, fetcher, retry)
                yield pa.record_batch({"metric": pa.array(names, pa.string())})

    tasks = spark.range(len(prefixes), numPartitions=max(len(prefixes), 1))
    return materialize(
        tasks.mapInArrow(fetch_metric_names, "metric string").distinct(), "metrics"
    )


def _list_names_with_prefix(
    prefix: str, limit: int, fetcher: Fetcher, retry: RetryPolicy
) -> list[str]:
    while True:
        request = json.dumps({"type": "metrics", "q": prefix, "max": limit})
        status, body = _fetch_with_retry(request, fetcher, retry)
        try:
            names = json.loads(body or "") if succeeded(status) else None
        except ValueError:
            names = None
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            raise OSError(f"lookup failed (status {status}): {request}")
        if len(names) < limit:
            return names
        limit *= 8


def _fetch_with_retry(
    request: str, fetcher: Fetcher, retry: RetryPolicy
) -> tuple[int | None, str | None]:
    response = None, None
    for _ in retry.numbers():
        try:
            response = fetcher(request)
        except OSError as error:
            response = None, str(error)
        if succeeded(response[0]):
            break
    return response


def split_time_ranges(ranges: DataFrame, slice_ms: Column) -> DataFrame:
    """Split each row's inclusive ``start_ms`` to ``end_ms`` range at multiples of ``slice_ms``."""
    start, end = col("start_ms"), col("end_ms")
    slice_numbers = sequence(floor(start / slice_ms), floor(end / slice_ms))
    slice_start = col("slice_no") * slice_ms
    return (
        ranges.filter(start <= end)
        .withColumn("slice_no", explode(slice_numbers))
        .withColumns(
            {
                "start_ms": greatest(start, slice_start),
                "end_ms": least(end, slice_start + slice_ms - 1),
            }
        )
        .drop("slice_no")
    )


def query_request(aggregator: Column, tags: Column) -> Column:
    """Build the JSON for a plain query of each row's ``metric`` from ``start_ms`` to ``end_ms``."""
    sub_query = struct("metric", aggregator.alias("aggregator"), tags.alias("tags"))
    return to_json(
        struct(
            col("start_ms").alias("start"),
            col("end_ms").alias("end"),
            lit(True).alias("msResolution"),
            array(sub_query).alias("queries"),
        )
    )


def filter_to_slice(entries: DataFrame) -> DataFrame:
    """Drop points outside their slice's time range, since a store may round ranges outwards."""
    in_slice = unix_millis("ts").between(col("start_ms"), col("end_ms"))
    return entries.filter(in_slice).drop(*SLICE_COLUMNS)


def with_time_range(df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Add constant ``start_ms`` and ``end_ms`` columns from ``time_range``."""
    bounds = (
        lit(bound).cast("bigint") for bound in (time_range.start_ms, time_range.end_ms)
    )
    return df.withColumns(dict(zip(SLICE_COLUMNS, bounds)))


def fetch_points(
    ranges: DataFrame,
    fetcher: Fetcher,
    tags: TagFilter | None = None,
    longest_slice: str = "1d",
    retry: RetryPolicy = RetryPolicy(),
    split: TagSplit | None = None,
) -> DataFrame:
    """Fetch unaggregated points from the remote store for distinct ``metric`` and time range rows.

    Use :func:`with_time_range` to add the range. If ``ranges`` has an ``n_points`` estimate,
    high-volume metrics get shorter slices to limit responses to roughly :data:`SLICE_POINTS`
    points, and only those metrics are ``split`` by tag. A failed or malformed response fails the
    job rather than being treated as an empty slice.
    """
    filters = {
        key: lit("|".join(parse_filter_values(values)))
        for key, values in (tags or {}).items()
    }
    if split and split.key in filters:
        raise ValueError(f"cannot both filter and split by {split.key}")
    slice_ms = lit(duration_ms(longest_slice)).cast("bigint")
    is_high_volume = lit(True)
    if "n_points" in ranges.columns:
        ms_per_point = try_divide(col("end_ms") - col("start_ms") + 1, "n_points")
        is_high_volume = ms_per_point * SLICE_POINTS < slice_ms
        slice_ms = least(slice_ms, ceil(ms_per_point * SLICE_POINTS))

    slices = split_time_ranges(ranges, slice_ms)
    request_tags = tag_map(filters)
    shard_filters = lit(split.filters() if split else []).cast("array<string>")
    slices = slices.select(
        "*",
        posexplode_outer(when(is_high_volume, shard_filters)).alias("share", "text"),
    )
    if split:
        shard_tags = tag_map(filters | {split.key: col("text")})
        request_tags = when(isnotnull("share"), shard_tags).otherwise(request_tags)
    request = query_request(lit(UNAGGREGATED), request_tags).alias("request")

    order_by = ["metric", *SLICE_COLUMNS, "share"]
    responses = check_query_responses(
        fetch_responses(slices.select(*order_by, request), fetcher, retry, order_by)
    )
    error_message = format_string(
        "slice failed (%s, status %s): %s", "reason", "status", "request"
    )
    elements = when(isnull("reason"), col("elements")).otherwise(
        raise_error(error_message)
    )
    entries = response_entries(
        responses.withColumn("elements", elements), [*SLICE_COLUMNS, "share"]
    )
    if split:
        entries = entries.filter(isnull("share") | (col("share") == split.share()))
    return filter_to_slice(entries).drop("share")


def with_size_estimates(
    ranges: DataFrame,
    fetcher: Fetcher,
    split: TagSplit | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Add an ``n_points`` estimate by sampling each time range. Expects one range per metric."""
    length_ms = col("end_ms") - col("start_ms")
    midpoint = col("start_ms") + floor(length_ms / 2)
    sample_ranges = ranges.withColumns(
        {"start_ms": midpoint, "end_ms": midpoint + floor(length_ms / _PROBE_PARTS)}
    )
    samples = fetch_points(sample_ranges, fetcher, retry=retry, split=split).groupBy(
        "metric"
    )
    return ranges.join(
        samples.agg((count("*") * _PROBE_PARTS).alias("n_points")), "metric", "left"
    )
