"""Exact percentiles for groups of any size.

Spark's built-in exact percentile collects a whole group in one task. Here only small groups are
collected in full. A count identifies the large groups, and for those an approximate percentile
sketch gives narrow *bounds* that must contain each target rank. The final pass counts the values on
either side and collects those strictly inside (under 0.1% of the group) to find the exact value.

There is at most one large group per :data:`LARGE_GROUP_THRESHOLD` rows, so the bounds are
broadcast and the join does not shuffle the input.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagtide.functions.tags import sorted_entries

LARGE_GROUP_THRESHOLD = 20_000

# The sketch's relative rank error is at most 1 / accuracy. The margin also covers the two
# adjacent ranks needed for interpolation, because a large group has more values than the
# accuracy.
_SKETCH_ACCURACY = 10_000
_MARGIN = 3 / _SKETCH_ACCURACY
# A 128-bit hash of the grouping keys, which is far cheaper to sort and join on than the tags.
_GROUP_KEY = ("_group_high", "_group_low")


def with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    shares: Mapping[str, float],
    others: Mapping[str, Column],
) -> DataFrame:
    """Group by ``keys`` and compute linearly interpolated percentiles of ``value``.

    ``shares`` maps output column names to quantiles between 0 and 1. Nulls are ignored.
    ``others`` are additional aggregates to compute in the same pass.
    """
    key_cols = [sorted_entries(key) if key == "tags" else col(key) for key in keys]
    fingerprint = {
        name: xxhash64(lit(name), *key_cols, *map(isnull, keys)) for name in _GROUP_KEY
    }
    keyed = rows.withColumns({**fingerprint, "_value": value})
    with_bounds = keyed.join(
        _approx_bounds(keyed, list(shares.values())), list(_GROUP_KEY), "left"
    )

    small_group_values = collect_list(when(isnull("_brackets"), col("_value")))
    aggregated = with_bounds.groupBy(*_GROUP_KEY, *keys).agg(
        count("_value").alias("_n"),
        sort_array(small_group_values).alias("_small"),
        *[
            _bounds_stats(col("_brackets")[i]).alias(f"_tally{i}")
            for i in range(len(shares))
        ],
        *[aggregate.alias(name) for name, aggregate in others.items()],
    )
    percentiles = [
        _interpolate(quantile, _rank_lookup(col(f"_tally{i}"))).alias(name)
        for i, (name, quantile) in enumerate(shares.items())
    ]
    return aggregated.select(*keys, *others, *percentiles)


def with_gathered_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    shares: Mapping[str, float],
    others: Mapping[str, Column],
) -> DataFrame:
    """Single-pass variant of :func:`with_percentiles` for groups of bounded size."""
    aggregated = rows.groupBy(*keys).agg(
        count(value).alias("_n"),
        sort_array(collect_list(value)).alias("_values"),
        *[aggregate.alias(name) for name, aggregate in others.items()],
    )
    percentiles = [
        _interpolate(quantile, lambda rank: get("_values", rank.cast("int"))).alias(
            name
        )
        for name, quantile in shares.items()
    ]
    return aggregated.select(*keys, *others, *percentiles)


def _approx_bounds(keyed: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Compute lower and upper bounds for each quantile, for large groups only."""
    group_sizes = keyed.groupBy(*_GROUP_KEY).agg(count("_value").alias("n"))
    large_groups = group_sizes.filter(col("n") > LARGE_GROUP_THRESHOLD).select(
        *_GROUP_KEY
    )
    bound_quantiles = [
        min(max(q + offset, 0.0), 1.0) for q in shares for offset in (-_MARGIN, _MARGIN)
    ]
    approx_percentiles = (
        keyed.join(broadcast(large_groups), list(_GROUP_KEY), "left_semi")
        .groupBy(*_GROUP_KEY)
        .agg(
            percentile_approx("_value", bound_quantiles, _SKETCH_ACCURACY).alias(
                "edges"
            )
        )
    )
    bounds = [
        struct(col("edges")[i].alias("low"), col("edges")[i + 1].alias("high"))
        for i in range(0, len(bound_quantiles), 2)
    ]
    return broadcast(
        approx_percentiles.select(*_GROUP_KEY, array(*bounds).alias("_brackets"))
    )


def _bounds_stats(bounds: Column) -> Column:
    value = col("_value")
    low = bounds["low"]
    high = bounds["high"]
    return struct(
        F.max(low).alias("low"),
        F.min(high).alias("high"),
        count_if(value < low).alias("below_low"),
        count_if(value <= low).alias("through_low"),
        count_if(value <= high).alias("through_high"),
        sort_array(collect_list(when((value > low) & (value < high), value))).alias(
            "inside"
        ),
    )


def _rank_lookup(stats: Column) -> Callable[[Column], Column]:
    """Return a function that looks up the group's value at a zero-based rank."""

    def value_at(rank: Column) -> Column:
        out_of_bounds = (rank < stats["below_low"]) | (rank >= stats["through_high"])
        offset = rank - stats["through_low"]
        # A retried task may compute different, equally valid bounds, so the rows of a group
        # may not all be joined to the same bounds. The value then lies in their intersection.
        candidate = get(stats["inside"], offset.cast("int"))
        clamped = greatest(stats["low"], least(candidate, stats["high"]))
        return (
            when(stats["low"].isNull(), get("_small", rank.cast("int")))
            .when(out_of_bounds, raise_error("a percentile lies outside its bracket"))
            .when(offset < 0, stats["low"])
            .when(offset < size(stats["inside"]), clamped)
            .otherwise(stats["high"])
        )

    return value_at


def _interpolate(quantile: float, value_at: Callable[[Column], Column]) -> Column:
    position = (col("_n") - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
