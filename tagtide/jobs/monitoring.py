"""Jobs for capacity planning and host anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.analytics import correlation, fleet, incidents, monitoring, shapes, trend
from tagtide.functions.tags import tag
from tagtide.functions.times import TimeLike
from tagtide.jobs.common import NOW, WEEK_START, read_finite_points
from tagtide.operators.select import select_points
from tagtide.sources.tables import read_table


def daily_peak_by_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily series peaks per metric and data centre to get the worst-case concurrent load."""
    return monitoring.sum_daily_peaks(read_finite_points(spark, data_dir), by="dc")


def traffic_rate_by_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly inbound, outbound and total traffic per data centre from counters."""
    return monitoring.hourly_traffic(
        read_finite_points(spark, data_dir), "net.in", "net.out", by="dc"
    )


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by peak value for each metric and day."""
    return monitoring.get_top_daily_peaks(
        read_finite_points(spark, data_dir), by="host", top=10
    )


def rolling_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores for each series against the preceding 24 hours."""
    return monitoring.hourly_anomaly_scores(read_finite_points(spark, data_dir))


def stuck_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant-value periods of at least four hours, e.g. a hung collector or a full disk."""
    return monitoring.find_constant_periods(
        read_finite_points(spark, data_dir), min_hours=4
    )


def error_budget_burn(
    spark: SparkSession, data_dir: str, budget: float = 0.001
) -> DataFrame:
    """Compute error budget burn rates per data centre and flag when to alert."""
    points = read_finite_points(spark, data_dir)
    return fleet.compute_burn_rates(
        points, "http.errors", "http.requests", by="dc", budget=float(budget)
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly histograms of each metric's values in power-of-two buckets, for heat maps."""
    return fleet.exponential_histogram(read_finite_points(spark, data_dir), "1h")


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly outlier scores for each series against hosts with the same role."""
    return fleet.compute_peer_scores(read_finite_points(spark, data_dir), by="role")


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at several hourly lags to reveal daily seasonality."""
    return monitoring.hourly_autocorrelation(
        read_finite_points(spark, data_dir), [1, 2, 3, 6, 12, 24]
    )


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the metrics of each host."""
    curves = correlation.build_hourly_curves(
        read_finite_points(spark, data_dir), tag("host"), col("metric")
    )
    return correlation.correlations(curves).toDF(
        "host", "metric_a", "metric_b", "n_hours", "r"
    )


def correlated_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rack's hosts by correlated CPU load; such hosts should not share a rack."""
    cpu_points = select_points(read_finite_points(spark, data_dir), "cpu.user")
    curves = correlation.build_hourly_curves(cpu_points, tag("rack"), tag("host"))
    groups = correlation.find_correlated_groups(curves, min_r=0.6)
    return groups.toDF("rack", "host", "group_host", "group_size")


def disk_trend_forecast(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """Estimate the days until each disk is full by extrapolating its usage trend."""
    disk_points = select_points(read_finite_points(spark, data_dir), "disk.used")
    return trend.project_to_limit(disk_points, limit=100.0, now=now).select(
        "series_key",
        "n_points",
        "slope_per_day",
        "level_now",
        col("days_to_limit").alias("days_to_full"),
    )


def robust_trend(
    spark: SparkSession, data_dir: str, start: TimeLike = WEEK_START
) -> DataFrame:
    """Fit a trend line to each series using Huber regression, which is robust to spikes."""
    return trend.fit_huber_trend(read_finite_points(spark, data_dir), origin=start)


def incident_impact(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """For each incident, measure the shift in each of its host's series from the previous day."""
    tickets = read_table(spark, data_dir, "incidents")
    return incidents.compute_incident_shifts(
        read_finite_points(spark, data_dir), tickets, now
    )


def unusual_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' matrix profile: the nearest neighbour of every 12-hour subsequence."""
    return shapes.compute_matrix_profile(
        read_finite_points(spark, data_dir), stretch_hours=12
    )
