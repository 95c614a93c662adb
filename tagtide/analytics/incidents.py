"""Measure how far a host's series deviate from their baseline during an incident."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    sequence,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from tagtide.functions.numbers import population_deviation
from tagtide.functions.tags import tag
from tagtide.functions.times import (
    DAY,
    Interval,
    TimeLike,
    duration_ms,
    timestamp_literal,
)
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series


def compute_incident_shifts(
    points: DataFrame,
    incidents: DataFrame,
    now: TimeLike = "now",
    baseline: str = "24h",
) -> DataFrame:
    """Compare points before and during each incident, for every series on its ``host``.

    An incident runs from ``started_at`` until ``ended_at``, or until ``now`` if it is still open.
    ``score`` is the change in the mean, in standard deviations of the preceding ``baseline``
    period, and is null if the baseline is constant. Series missing either period are omitted.

    The join key is (host, day), so each point is only matched with incidents close to it in time.
    """
    start_ms = unix_micros("started_at") / 1000
    incident_ranges = incidents.select(
        "incident_id",
        "host",
        (start_ms - duration_ms(baseline)).alias("from_ms"),
        start_ms.alias("start_ms"),
        (unix_micros(coalesce("ended_at", timestamp_literal(now))) / 1000).alias(
            "end_ms"
        ),
    ).filter(isnotnull("host") & (col("end_ms") > col("start_ms")))
    days = sequence(floor(col("from_ms") / DAY), floor(col("end_ms") / DAY))
    candidates = LookupTable(
        incident_ranges.withColumn("day", explode(days)), ["host", "day"]
    ).attach(
        points.withColumns({"host": tag("host"), "day": Interval(DAY).index("ts")}),
        deterministic_salt("ts"),
    )

    ts_ms = unix_millis("ts")
    before = when(ts_ms < col("start_ms"), col("value"))
    during = when(ts_ms >= col("start_ms"), col("value"))
    agg_exprs = {
        "n_before": count(before),
        "mean_before": avg(before),
        "n_during": count(during),
        "mean_during": avg(during),
        "score": try_divide(avg(during) - avg(before), population_deviation(before)),
    }
    incident_stats = aggregate_per_series(
        candidates.filter((ts_ms >= col("from_ms")) & (ts_ms < col("end_ms"))),
        ["incident_id"],
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    return incident_stats.filter("n_before > 0 AND n_during > 0").select(
        "incident_id", *SERIES_COLUMNS, *agg_exprs
    )
