"""Catalog queries: name lookup and profiling of metrics, series and tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    map_keys,
    map_values,
    max_by,
    min_by,
    percentile,
    posexplode,
    sort_array,
    struct,
    when,
)

from tagtide.functions.numbers import is_finite
from tagtide.functions.times import SECOND, utc_day
from tagtide.operators.ordered import step_counts
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series

# Default result limit and supported name kinds for lookups.
SUGGESTION_LIMIT = 9999
NAME_KINDS = ("metrics", "tag_keys", "tag_values")


def suggest(
    df: DataFrame,
    kind: str = "metrics",
    prefix: str = "",
    limit: int = SUGGESTION_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` distinct names that start with ``prefix``, in code point order.

    ``kind`` is one of :data:`NAME_KINDS`; ``pos`` is 1-based. Accepts points or raw writes.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, got {limit}")
    match kind:
        case "metrics":
            name = col("metric")
        case "tag_keys":
            name = explode(map_keys("tags"))
        case "tag_values":
            name = explode(map_values("tags"))
        case _:
            raise ValueError(
                f"kind must be one of {', '.join(NAME_KINDS)}, not {kind!r}"
            )
    names_df = (
        df.select(name.alias("name")).filter(col("name").startswith(prefix)).distinct()
    )
    top_names_df = (
        names_df.orderBy("name").limit(limit).agg(collect_list("name").alias("names"))
    )
    ranked_df = top_names_df.select(
        posexplode(sort_array("names")).alias("pos", "name")
    )
    return ranked_df.withColumn("pos", col("pos") + 1)


def metric_profile(writes: DataFrame) -> DataFrame:
    """Return write, point, series and missing-value counts and time and value ranges per metric."""
    points = aggregate_per_series(
        writes,
        ["ts"],
        count_distinct("write_id").alias("n_writes"),
        max_by("value", "write_id").alias("value"),
    )
    finite_value = when(is_finite(), col("value"))
    series_stats_df = aggregate_per_series(
        points,
        [],
        F.sum("n_writes").alias("n_writes"),
        count("*").alias("n_points"),
        count_if(~is_finite()).alias("n_missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return series_stats_df.groupBy("metric").agg(
        F.sum("n_writes").alias("n_writes"),
        F.sum("n_points").alias("n_points"),
        count("*").alias("n_series"),
        F.sum("n_missing").alias("n_missing"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def daily_inventory(points: DataFrame) -> DataFrame:
    """Return point, series and missing-value counts, sum and time range per metric and UTC day."""
    series_stats_df = points.groupBy(*SERIES_COLUMNS, utc_day().alias("day")).agg(
        count("*").alias("n_points"),
        count_if(~is_finite()).alias("n_missing"),
        F.sum(when(is_finite(), col("value"))).alias("value_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return series_stats_df.groupBy("metric", "day").agg(
        F.sum("n_points").alias("n_points"),
        count("*").alias("n_series"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("value_sum").alias("value_sum"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def series_index(points: DataFrame) -> DataFrame:
    """Return each series' point count, time range, latest value and median step in seconds.

    The exact median keeps one counter per *distinct* step. A span of T milliseconds contains at
    most sqrt(2T) distinct integer steps, about 250,000 for a year, so the aggregation buffer
    stays small even for the densest series.
    """
    return (
        step_counts(points)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            F.sum("n").alias("n_points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            max_by("last_value", "last_ts").alias("last_value"),
            (percentile("step_ms", 0.5, col("n")) / SECOND).alias("step_s"),
        )
    )


def tag_profile(df: DataFrame) -> DataFrame:
    """Return the series count, cardinality and most frequent value per metric and tag key."""
    value_counts_df = (
        aggregate_per_series(df, [], count("*"))
        .select("metric", explode("tags").alias("tag_key", "tag_value"))
        .groupBy("metric", "tag_key", "tag_value")
        .agg(count("*").alias("n"))
    )
    return value_counts_df.groupBy("metric", "tag_key").agg(
        F.sum("n").alias("n_series"),
        count("tag_value").alias("n_values"),
        min_by("tag_value", struct(-col("n"), "tag_value")).alias("top_value"),
        F.max("n").alias("top_series"),
    )


def write_conflicts(writes: DataFrame) -> DataFrame:
    """Count duplicate and overwritten writes per metric and UTC day.

    ``n_repeats`` counts duplicates of a write and ``n_overwritten`` counts writes superseded by a
    later one; together with ``n_points`` they sum to ``n_rows``. ``n_corrected`` counts points
    whose final value differs from their initial value.
    """
    point_stats_df = aggregate_per_series(
        writes,
        ["ts"],
        count("*").alias("rows"),
        count_distinct("write_id").alias("writes"),
        min_by("value", "write_id")
        .eqNullSafe(max_by("value", "write_id"))
        .alias("unchanged"),
    )
    return point_stats_df.groupBy("metric", utc_day().alias("day")).agg(
        F.sum("rows").alias("n_rows"),
        F.sum(col("rows") - col("writes")).alias("n_repeats"),
        F.sum(col("writes") - 1).alias("n_overwritten"),
        count("*").alias("n_points"),
        count_if(~col("unchanged")).alias("n_corrected"),
    )


def series_churn(df: DataFrame) -> DataFrame:
    """Count active, first-seen and last-seen series per metric and UTC day."""
    active_days_df = aggregate_per_series(df, [utc_day().alias("day")], count("*"))
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    return (
        active_days_df.withColumns(
            {
                "first_day": F.min("day").over(series_window),
                "last_day": F.max("day").over(series_window),
            }
        )
        .groupBy("metric", "day")
        .agg(
            count("*").alias("n_active"),
            count_if(col("day") == col("first_day")).alias("n_first_seen"),
            count_if(col("day") == col("last_day")).alias("n_last_seen"),
        )
    )
