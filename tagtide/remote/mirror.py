"""Incrementally sync a remote store to a local copy, discovering its metrics on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tagtide.functions.times import TimeLike, duration_ms, epoch_ms
from tagtide.remote.fetching import (
    RemoteStore,
    TagSplit,
    fetch_points,
    list_metrics,
    with_size_estimates,
)
from tagtide.remote.sending import RetryPolicy
from tagtide.runtime import materialize
from tagtide.store.points import Layout, PointStore
from tagtide.store.table import Table, upsert_by


class Mirror:
    """A local replica of a remote store under ``path``, with a high-water mark per metric.

    New metrics are backfilled from ``history_start``. Existing metrics are fetched from ``overlap``
    before their high-water mark, which captures late-arriving points within that window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history_start: TimeLike,
        overlap: str = "1h",
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.history_start_ms = epoch_ms(history_start)
        self.overlap_ms = duration_ms(overlap)
        self.store = PointStore(spark, path, layout)
        self.progress = Table(
            spark,
            f"{path}/progress",
            "metric string, end_ms bigint",
            fold=upsert_by("metric"),
        )

    def catch_up(
        self,
        remote: RemoteStore,
        now: TimeLike = "now",
        split: TagSplit | None = None,
        retry: RetryPolicy = RetryPolicy(),
    ) -> None:
        """Discover metrics, fetch their points up to ``now`` and upsert them into the local store.

        Progress is committed after the points, so an interrupted run is safe to rerun. This is a
        no-op if ``now`` is not later than the last completed run.
        """
        now_ms = epoch_ms(now)
        run_labels = [
            commit.label
            for commit in self.progress.commits()
            if commit.mode == "append"
        ]
        last_run, last_ms = (
            map(int, run_labels[-1].split(".")) if run_labels else (0, now_ms - 1)
        )
        if now_ms <= last_ms:
            return

        start_ms = coalesce(col("end_ms") - self.overlap_ms, lit(self.history_start_ms))
        metrics = list_metrics(self.spark, remote.suggest, retry=retry).join(
            self.progress.read(), "metric", "left"
        )
        ranges = metrics.withColumns(
            {"start_ms": start_ms, "end_ms": lit(now_ms).cast("bigint")}
        )
        materialized_ranges = materialize(ranges, "mirror-ranges")
        sized_ranges = with_size_estimates(
            materialized_ranges, remote.query, split, retry
        )
        points = fetch_points(sized_ranges, remote.query, retry=retry, split=split)

        label = f"{last_run + 1}.{now_ms}"
        self.store.upsert(points, label, load_no=last_run + 1)
        self.progress.append(materialized_ranges, label)

    def read(self) -> DataFrame:
        """Return the mirrored points, each with the ``run_no`` that last fetched it."""
        return self.store.read().withColumnRenamed("load_no", "run_no")
