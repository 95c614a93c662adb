"""Streaming monitoring jobs: threshold breach episodes, ingest lag and baseline z-scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from tagtide.functions.numbers import is_finite, population_deviation
from tagtide.functions.times import (
    DAY,
    Interval,
    day_number,
    duration_ms,
    seconds_between,
    utc_day,
)
from tagtide.operators.joins import LookupTable
from tagtide.operators.ordered import preceding_rows
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run, run_hash
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.store.journal import Journal
from tagtide.store.table import Table, upsert_by
from tagtide.streaming.base import TableStreamJob


class WriteDeduplicator:
    """Deduplicates writes across batches, however far apart the duplicates arrive.

    Deduplication in streaming state must either expire ids or grow unbounded, so ids are stored
    in Parquet instead. Duplicates share a timestamp, so each batch reads only the day partitions
    it touches, filtered to its own ``write_id`` range.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        schema = f"write_id bigint, ts timestamp, {columns}, day_no bigint"
        self.journal = Journal(
            spark, path, schema, partition_by="day_no", sort_by=["write_id"]
        )

    def first_seen(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Record and return the distinct writes not seen in any earlier batch."""
        with_day_df = batch_df.withColumn("day_no", Interval(DAY).index("ts"))
        days, *id_bounds = with_day_df.agg(
            collect_set("day_no"), F.min("write_id"), F.max("write_id")
        ).first()
        seen_df = self.journal.read_partitions(days, without=label)
        seen_ids_df = seen_df.select("write_id").filter(
            col("write_id").between(*id_bounds)
        )
        return self.journal.append(
            with_day_df.distinct().join(seen_ids_df, "write_id", "left_anti"), label
        )


class ThresholdEpisodes(TableStreamJob):
    """Sessionizes writes above their metric's threshold into episodes.

    Consecutive breaches in a series share an episode if they are at most ``gap`` apart. A late
    breach may extend or merge episodes; superseded ones are soft-deleted with a count of zero.
    Episodes are partitioned by end date, so old partitions are pruned when processing a batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, thresholds: Mapping[str, float], gap: str
    ):
        super().__init__(spark, path)
        self.thresholds = dict(thresholds)
        self.gap_ms = duration_ms(gap)
        self.breaches = WriteDeduplicator(
            spark, f"{path}/breaches", "metric string, series_key string, value double"
        )
        self.episodes = Table(
            spark,
            f"{path}/episodes",
            "metric string, series_key string, first_ts timestamp, last_ts timestamp,"
            " n_breaches bigint, peak double, day date",
            partition_by=["day"],
            fold=upsert_by(*SERIES_COLUMNS, "first_ts", "day"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        threshold_exprs = [
            when(col("metric") == metric, float(threshold))
            for metric, threshold in self.thresholds.items()
        ]
        breaches_df = stream.filter(
            col("metric").isin(*self.thresholds)
            & is_finite()
            & (col("value") > coalesce(*threshold_exprs))
        )
        return with_series_key(breaches_df).select(
            "write_id", *SERIES_COLUMNS, "ts", "value"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        breaches_df = self.breaches.first_seen(batch_df, label)
        earliest_ms = breaches_df.agg(unix_millis(F.min("ts"))).first()[0]
        if earliest_ms is None:
            return
        # Breaches in the same gap-sized time bucket always share an episode, so pre-aggregate them
        # to reduce a burst to a few rows per day before sorting each series.
        buckets_df = breaches_df.groupBy(
            *SERIES_COLUMNS, Interval(self.gap_ms + 1).index("ts").alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_breaches"),
            F.max("value").alias("peak"),
        )
        partition_filter = {
            "day": lambda day: day_number(day) >= (earliest_ms - self.gap_ms) // DAY
        }
        existing_df = self.episodes.read(
            only=partition_filter,
            matching=buckets_df.select(*SERIES_COLUMNS).distinct(),
        )
        intervals_df = buckets_df.unionByName(
            existing_df.filter(col("n_breaches") > 0), allowMissingColumns=True
        )
        self.episodes.append(self._changes(intervals_df), label)

    def read(self) -> DataFrame:
        return self.episodes.read().filter(col("n_breaches") > 0).drop("day")

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Merge new buckets with existing episodes and return the upserts and soft deletes."""
        series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("first_ts", "slot")
        prev_max_end_ms = F.max(unix_millis("last_ts")).over(
            preceding_rows(series_window)
        )
        merged_df = (
            intervals_df.withColumn(
                "apart", unix_millis("first_ts") - prev_max_end_ms > self.gap_ms
            )
            .withColumn("episode", count_if("apart").over(series_window))
            .groupBy(*SERIES_COLUMNS, "episode")
            .agg(
                F.min("first_ts").alias("start"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_breaches").alias("n_breaches"),
                F.max("peak").alias("peak"),
                count("slot").alias("n_new"),
                collect_list(when(isnull("slot"), struct("first_ts", "day"))).alias(
                    "old"
                ),
            )
        )
        episode_key = struct(
            col("start").alias("first_ts"), utc_day("last_ts").alias("day")
        )
        is_current = struct("first_ts", "day") == episode_key
        return (
            merged_df.filter(col("n_new") > 0)
            .select("*", inline(array_union(array(episode_key), "old")))
            .withColumn("n_breaches", when(is_current, col("n_breaches")).otherwise(0))
        )


class IngestLag(TableStreamJob):
    """Tracks total writes, late writes and max lag per metric in sliding ``received_at`` windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: str = "1h",
        slide: str = "30m",
        late_after: str = "10m",
    ):
        super().__init__(spark, path)
        self.lengths = [
            f"{duration_ms(duration)} milliseconds" for duration in (window, slide)
        ]
        self.late_after_s = duration_ms(late_after) / 1000
        self.writes = WriteDeduplicator(
            spark, f"{path}/writes", "metric string, received_at timestamp"
        )
        self.windows = Table(
            spark,
            f"{path}/windows",
            "metric string, window_start timestamp, n_writes bigint, n_late bigint,"
            " max_lag_s double, day date",
            partition_by=["day"],
            fold=_aggregate_windows,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("write_id", "metric", "ts", "received_at")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        lag_s = seconds_between("ts", "received_at")
        windowed_df = self.writes.first_seen(batch_df, label).select(
            "metric",
            F.window("received_at", *self.lengths)["start"].alias("window_start"),
            lit(1).alias("n_writes"),
            (lag_s > self.late_after_s).cast("int").alias("n_late"),
            lag_s.alias("max_lag_s"),
        )
        increments_df = _aggregate_windows(
            windowed_df.withColumn("day", utc_day("window_start"))
        )
        self.windows.append(increments_df, label)

    def read(self) -> DataFrame:
        return self.windows.read().drop("day")


def _aggregate_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("metric", "window_start", "day").agg(
        F.sum("n_writes").alias("n_writes"),
        F.sum("n_late").alias("n_late"),
        F.max("max_lag_s").alias("max_lag_s"),
    )


def _deduplicate_finite_writes(writes_df: DataFrame) -> DataFrame:
    finite_df = with_series_key(writes_df.filter(is_finite())).select(
        "write_id", *SERIES_COLUMNS, "ts", "value"
    )
    return repartition_by_run(finite_df, SERIES_COLUMNS).distinct().drop(RUN_COLUMN)


def _get_baselines_table(spark: SparkSession, path: str) -> Table:
    schema = "metric string, series_key string, n_writes bigint, mean double, deviation double"
    return Table(spark, path, schema)


def save_baselines(history_df: DataFrame, path: str, label: str | None = None) -> None:
    """Save the count, mean and population standard deviation of distinct finite writes per series.

    Overwrites the existing baselines unless ``label`` has already been committed.
    """
    baselines_df = (
        _deduplicate_finite_writes(history_df)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            count("*").alias("n_writes"),
            avg("value").alias("mean"),
            population_deviation("value").alias("deviation"),
        )
    )
    _get_baselines_table(history_df.sparkSession, path).replace(baselines_df, label)


class BaselineScores(TableStreamJob):
    """Computes the z-score of each finite write against the saved baseline of its series.

    The score is null if that baseline has fewer than ``min_writes`` writes or zero variance.
    """

    def __init__(
        self, spark: SparkSession, path: str, baselines_path: str, min_writes: int = 12
    ):
        super().__init__(spark, path)
        is_valid = (col("n_writes") >= min_writes) & (col("deviation") > 0)
        self.baselines = LookupTable(
            _get_baselines_table(spark, baselines_path).read().filter(is_valid),
            SERIES_COLUMNS,
        )
        self.scores = Table(
            spark,
            f"{path}/scores",
            "write_id bigint, metric string, series_key string, ts timestamp, value double,"
            " score double, day date",
            partition_by=["day"],
            fold=upsert_by("write_id", *SERIES_COLUMNS, "day"),
            series=SERIES_COLUMNS,
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        joined_df = self.baselines.attach(
            _deduplicate_finite_writes(batch_df), run_hash(SERIES_COLUMNS), "left"
        )
        z_score = (col("value") - col("mean")) / col("deviation")
        self.scores.append(
            joined_df.withColumns({"score": z_score, "day": utc_day()}), label
        )

    def read(self) -> DataFrame:
        return self.scores.read().drop("day")
