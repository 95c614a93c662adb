"""Jobs that replay a table through a streaming job, with restarts, and return the final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tagtide.functions.times import TimeLike, epoch_ms, timestamp_literal
from tagtide.jobs.common import (
    HOST_METRICS,
    NOW,
    POINT_COLUMNS,
    BUCKETED_LAYOUT,
    read_raw_writes,
)
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series
from tagtide.remote.standins import NO_BACKOFF, FlakySender
from tagtide.runtime import new_shared_path
from tagtide.sources.tables import read_table
from tagtide.store.points import PointStore
from tagtide.streaming.anomalies import AdaptiveAnomalies
from tagtide.streaming.base import replay
from tagtide.streaming.derived import (
    HourlyAggregates,
    LatestValues,
    LiveExpression,
    mark_stale,
)
from tagtide.streaming.rates import LiveRates
from tagtide.streaming.transfer import Forwarder, PutIngest
from tagtide.streaming.watch import (
    BaselineScores,
    IngestLag,
    ThresholdEpisodes,
    save_baselines,
)


def stream_put_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the queued JSON write requests into the point store as they arrive."""
    out_dir = out_dir or new_shared_path(spark, "stream-put-ingest")
    job = PutIngest(
        spark, out_dir, PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    )
    requests_df = read_table(spark, data_dir, "put_bodies")
    return replay(requests_df, "queued_at", job).select(*POINT_COLUMNS)


def stream_forward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward writes to a receiver that fails every first attempt; summarise accepted points."""
    out_dir = out_dir or new_shared_path(spark, "stream-forward")
    job = Forwarder(spark, out_dir, FlakySender(lambda batch: 1), NO_BACKOFF)
    received_df = replay(read_raw_writes(spark, data_dir), "received_at", job)
    aggregations = {
        "n_times": count("*"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "max_value": F.max("value"),
    }
    deduplicated_df = aggregate_per_series(
        received_df, ["ts"], F.max("value").alias("value")
    )
    summary_df = aggregate_per_series(
        deduplicated_df, [], *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return summary_df.select(*SERIES_COLUMNS, *aggregations)


def stream_downsample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates per series, updating them for late data and corrections."""
    job = HourlyAggregates(
        spark, out_dir or new_shared_path(spark, "stream-downsample")
    )
    return replay(read_raw_writes(spark, data_dir), "received_at", job)


def stream_latest_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: TimeLike = NOW,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the latest value of each series and mark series inactive for a day as stale."""
    job = LatestValues(
        spark,
        out_dir or new_shared_path(spark, "stream-latest-value"),
        state_partitions,
    )
    latest_df = replay(read_raw_writes(spark, data_dir), "received_at", job)
    return mark_stale(latest_df, quiet_since=epoch_ms("1d-ago", epoch_ms(now)))


def stream_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit per-series rates as points arrive, excluding out-of-order points from the calculation."""
    job = LiveRates(spark, out_dir or new_shared_path(spark, "stream-rate"))
    return replay(read_raw_writes(spark, data_dir), "write_id", job)


def stream_expression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain total CPU per host from user and system CPU metrics, which arrive separately."""
    out_dir = out_dir or new_shared_path(spark, "stream-expression")
    job = LiveExpression(spark, out_dir, ["cpu.user", "cpu.system"], "m1 + m2")
    return replay(read_raw_writes(spark, data_dir), "received_at", job)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group CPU and latency threshold breaches into episodes, so each incident alerts once."""
    out_dir = out_dir or new_shared_path(spark, "stream-threshold-alerts")
    job = ThresholdEpisodes(
        spark, out_dir, {"cpu.user": 80, "http.latency": 200}, gap="90m"
    )
    return replay(read_raw_writes(spark, data_dir), "received_at", job)


def stream_ingest_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor write volume and ingestion lag per metric to detect lagging collectors."""
    job = IngestLag(spark, out_dir or new_shared_path(spark, "stream-ingest-lag"))
    return replay(read_raw_writes(spark, data_dir), "received_at", job)


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: TimeLike = "2024-03-08",
) -> DataFrame:
    """Fit per-series baselines on writes before ``train_until``; score later writes on arrival."""
    out_dir = out_dir or new_shared_path(spark, "stream-baseline-scoring")
    writes_df = read_raw_writes(spark, data_dir)
    is_training = col("received_at") < timestamp_literal(train_until)
    save_baselines(
        writes_df.filter(is_training), f"{out_dir}/baselines", label="first-fit"
    )
    job = BaselineScores(spark, out_dir, f"{out_dir}/baselines")
    return replay(writes_df.filter(~is_training), "received_at", job)


def stream_adaptive_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the hours in which a host deviates from the baseline learned from its history."""
    out_dir = out_dir or new_shared_path(spark, "stream-adaptive-anomalies")
    job = AdaptiveAnomalies(spark, out_dir, HOST_METRICS)
    return replay(read_raw_writes(spark, data_dir), "received_at", job)
