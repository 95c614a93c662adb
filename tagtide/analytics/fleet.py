"""Service-level health metrics: error budget burn rates, value histograms and peer outliers.

Points are aggregated by hour first, so a dense series shuffles no more data than a sparse one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

from tagtide.functions.tags import has_tags, tag
from tagtide.functions.times import floor_time, hour_index
from tagtide.operators.aggregate import aggregate_series
from tagtide.operators.downsample import downsample
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.select import select_points
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.runtime import materialize


def compute_burn_rates(
    points: DataFrame,
    error_metric: str,
    request_metric: str,
    by: str,
    budget: float,
    long_hours: int = 6,
    alert_rate: float = 6.0,
) -> DataFrame:
    """Compute the hourly burn rate (error rate divided by ``budget``) per value of the tag ``by``.

    Both metrics are counts per report. ``burn`` covers the current hour and ``long_burn`` the
    trailing ``long_hours`` clock hours including it; each is null if there are no requests.
    ``alert`` requires both to exceed ``alert_rate``, so it ignores brief spikes and clears as soon
    as the service recovers.
    """
    if not 0 < budget <= 1:
        raise ValueError(
            "the budget is the share of requests that may fail, above 0 and up to 1"
        )

    def sum_metric(metric: str) -> Column:
        return F.sum(when(col("metric") == metric, col("value")).otherwise(0.0))

    long_window = (
        Window.partitionBy(by).orderBy(hour_index()).rangeBetween(1 - long_hours, 0)
    )
    long_error_rate = try_divide(
        F.sum("errors").over(long_window), F.sum("requests").over(long_window)
    )
    should_alert = (col("burn") > alert_rate) & (col("long_burn") > alert_rate)
    return (
        select_points(points, [error_metric, request_metric])
        .filter(has_tags([by]))
        .groupBy(tag(by).alias(by), floor_time("ts", "1h").alias("ts"))
        .agg(
            sum_metric(error_metric).alias("errors"),
            sum_metric(request_metric).alias("requests"),
        )
        .withColumn("burn", try_divide("errors", "requests") / budget)
        .withColumn("long_burn", long_error_rate / budget)
        .withColumn("alert", should_alert.eqNullSafe(True))
    )


def exponential_histogram(points: DataFrame, interval: str = "1h") -> DataFrame:
    """Count the finite values in each power-of-two bucket, per metric and interval.

    ``bound`` is the bucket's inclusive boundary nearest zero: 4 means [4, 8), -4 means (-8, -4],
    and 0 means exactly zero. The buckets need no per-metric tuning, and histograms from different
    time ranges or stores can be merged by summing their counts.
    """
    magnitude = F.abs("value")
    # log2 can round across a power-of-two boundary, so check the nearest power against the value.
    nearest_power = F.pow(2, least(rint(log2(magnitude)), lit(1023)))
    floor_power = when(nearest_power > magnitude, nearest_power / 2).otherwise(
        nearest_power
    )
    bound = (
        when(magnitude > 0, signum("value") * floor_power).otherwise(0.0).alias("bound")
    )
    buckets = points.groupBy("metric", floor_time("ts", interval).alias("ts"), bound)
    return buckets.agg(count("*").alias("n_points"))


def compute_peer_scores(points: DataFrame, by: str, min_peers: int = 4) -> DataFrame:
    """Score each series' hourly maximum against peers with the same metric and ``by`` tag value.

    ``score`` is the signed distance from the peer median in median absolute deviations (MAD),
    which is robust to a few outliers. It is null if the MAD is 0 or the group has fewer than
    ``min_peers`` members, including the series itself. A group-wide increase does not affect it.
    """
    peaks = materialize(
        downsample(points.filter(has_tags([by])), "1h", "max"), "hourly-peaks"
    )

    def join_peer_stats(
        df: DataFrame, value: Column, aggregators: dict[str, str]
    ) -> DataFrame:
        series_values = df.select(*SERIES_COLUMNS, "tags", "ts", value.alias("value"))
        peer_stats = aggregate_series(series_values, aggregators, [by])
        lookup = materialize(
            peer_stats.select("metric", tag(by).alias("peers"), "ts", *aggregators),
            "peers",
        )
        return LookupTable(lookup, ["metric", "peers", "ts"]).attach(
            df, deterministic_salt("series_key")
        )

    members = peaks.withColumn("peers", tag(by))
    with_median = join_peer_stats(
        members, col("value"), {"n_peers": "count", "peer_median": "p50"}
    )
    distance = col("value") - col("peer_median")
    score = when(col("n_peers") >= min_peers, try_divide(distance, "deviation"))
    return join_peer_stats(with_median, F.abs(distance), {"deviation": "p50"}).select(
        *SERIES_COLUMNS, "ts", "value", "n_peers", "peer_median", score.alias("score")
    )
