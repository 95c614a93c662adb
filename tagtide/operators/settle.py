"""Deduplicate raw writes to one point per series and timestamp, using last-write-wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import TAGS_TYPE, series_key, tags_from_key
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run

SERIES_COLUMNS = ("metric", "series_key")
# The timestamp comes first because it is the cheapest way to distinguish rows in a sort.
POINT_KEY = ("ts", "metric", "tags")
POINT_TYPES = {
    "metric": "string",
    "tags": TAGS_TYPE,
    "ts": "timestamp",
    "value": "double",
}


def check_point_schema(rows: DataFrame) -> None:
    """Raise ValueError if a required point column is missing or has the wrong type."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in POINT_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError(f"not a table of points: {'; '.join(errors)}")


def with_series_key(rows: DataFrame) -> DataFrame:
    """Derive ``series_key`` from ``tags``. Catalyst prunes the column if it is unused."""
    return rows.withColumn("series_key", series_key())


def aggregate_per_series(
    rows: DataFrame, by: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate per series and ``by``.

    Groups on the tags map itself so that the series key is encoded once per group rather than
    once per row.
    """
    return with_series_key(rows.groupBy("metric", "tags", *by).agg(*aggregates))


def keep_latest(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` per key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a ranking window, so duplicates are combined map-side
    and hot keys do not skew the shuffle.
    """
    ordering = col(precedence[0]) if len(precedence) == 1 else struct(*precedence)
    latest_cols = [
        max_by(name, ordering).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_cols)


def latest_in_runs(
    runs: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Shuffle-free variant of :func:`keep_latest` for rows already partitioned by run.

    The output is sorted within partitions. Nearly every write has a unique key, so map-side
    combining would only add memory pressure to the scan tasks.
    """
    # Ordering by a struct makes Spark sort the rows once instead of hashing them twice.
    ordering = struct(*precedence)
    if len(precedence) == 1:
        ordering = when(isnotnull(precedence[0]), ordering)
    keys = [RUN_COLUMN, *keys]
    latest_cols = [
        max_by(name, ordering).alias(name) for name in runs.columns if name not in keys
    ]
    return runs.groupBy(*keys).agg(*latest_cols).drop(RUN_COLUMN)


def latest_writes(writes: DataFrame) -> DataFrame:
    """Keep the highest ``write_id`` per series and timestamp, replacing tags with ``series_key``."""
    keyed = with_series_key(writes).select(*SERIES_COLUMNS, "ts", "value", "write_id")
    return latest_in_runs(
        repartition_by_run(keyed, SERIES_COLUMNS), ["ts", *SERIES_COLUMNS], ["write_id"]
    )


def deduplicate_writes(
    writes: DataFrame, precedence: Sequence[str] = ("write_id",), packed: bool = False
) -> DataFrame:
    """Return the latest point per series and timestamp, including null and non-finite values.

    ``packed`` gives the same result, but serializes the tags to a string for the shuffle and sort,
    halving the row size. It suits callers that never read ``tags``, which must be parsed back.
    """
    check_point_schema(writes)
    columns = dict.fromkeys([*POINT_TYPES, *precedence])
    valid_writes = writes.select(*columns).filter(isnotnull("metric") & isnotnull("ts"))
    if packed:
        key_col = when(isnotnull("tags"), series_key())
        runs = repartition_by_run(
            valid_writes.withColumn("series_key", key_col).drop("tags"), SERIES_COLUMNS
        )
        points = latest_in_runs(runs, ["ts", *SERIES_COLUMNS], precedence).withColumns(
            {"tags": tags_from_key(), "series_key": coalesce("series_key", lit("{}"))}
        )
    else:
        runs = repartition_by_run(valid_writes, ["metric", "tags"])
        points = with_series_key(latest_in_runs(runs, POINT_KEY, precedence))
    return points.select("metric", "tags", "series_key", "ts", "value")


def usable_points(writes: DataFrame, packed: bool = False) -> DataFrame:
    """Return deduplicated points with finite values. A missing value still overrides older writes."""
    return deduplicate_writes(writes, packed=packed).filter(is_finite())
