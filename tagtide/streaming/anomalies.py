"""Hourly anomaly detection using an online model for each host."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    max_by,
    timestamp_millis,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import has_tags, tags_from_key
from tagtide.functions.times import HOUR
from tagtide.operators.select import select_points
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.store.table import Commit, Table, upsert_by
from tagtide.store.write_log import WriteLog
from tagtide.streaming.base import TableStreamJob

WARM_UP_HOURS = 24

# Minimum smoothing factor for each model component, so that old observations decay.
_LEVEL_GAIN = 0.03
_SEASONAL_SMOOTHING = 0.15
_VARIANCE_SMOOTHING = 0.03
# Updates clip residuals at this many standard deviations so anomalies do not become the baseline.
_RESIDUAL_CAP = 2.0

_SERIES_HOURS_SCHEMA = (
    "host string, metric string, series_key string, hour_no bigint, n bigint, total double,"
    " day_no bigint"
)
# One row per host and day: the hourly scores and the model state before and after that day.
_HOST_DAYS_SCHEMA = (
    "host string, scores array<struct<hour_no bigint, score double, top_metric string>>,"
    " before array<double>, after array<double>, day_no bigint"
)


@dataclass
class HostModel:
    """A host's level, hour-of-day seasonal offsets and residual variance for each metric."""

    level: np.ndarray
    variance: np.ndarray
    rhythm: np.ndarray
    seen: np.ndarray

    @classmethod
    def restore(cls, state: Sequence[float] | None, n_metrics: int) -> "HostModel":
        """Restore a model from :meth:`flatten` output, or initialize one if there is no state."""
        matrix = (
            np.reshape(state, (-1, n_metrics))
            if state
            else np.zeros((2 + 2 * 24, n_metrics))
        )
        return cls(matrix[0], matrix[1], *np.split(matrix[2:], 2))

    def flatten(self) -> np.ndarray:
        """Return a copy of the model state as a flat array."""
        return np.vstack(list(vars(self).values())).ravel()

    def observe(self, hour_of_day: int, means: np.ndarray) -> np.ndarray:
        """Compute each metric's z-score (NaN if missing or warming up), then update the model."""
        is_present = ~np.isnan(means)
        n_hours = self.seen.sum(axis=0)
        residual = np.where(
            is_present, means - self.level - self.rhythm[hour_of_day], 0
        )
        stddev = np.maximum(
            np.sqrt(self.variance), 1e-3 * np.maximum(np.abs(self.level), 1)
        )
        can_score = is_present & (n_hours >= WARM_UP_HOURS)
        scores = np.where(can_score, residual / stddev, np.nan)

        cap = np.where(can_score, _RESIDUAL_CAP * stddev, np.inf)
        clipped_residual = np.clip(residual, -cap, cap)
        level_step = clipped_residual * np.maximum(1 / (n_hours + 1), _LEVEL_GAIN)
        seasonal_gain = np.maximum(
            1 / (self.seen[hour_of_day] + 1.5), _SEASONAL_SMOOTHING
        )
        variance_gain = np.maximum(1 / np.maximum(n_hours, 1), _VARIANCE_SMOOTHING)
        self.level += level_step
        self.rhythm[hour_of_day] += seasonal_gain * (clipped_residual - level_step)
        self.variance += (
            (is_present & (n_hours > 0))
            * variance_gain
            * (clipped_residual**2 - self.variance)
        )
        self.seen[hour_of_day] += is_present
        return scores


class AdaptiveAnomalies(TableStreamJob):
    """Scores each host's hourly metrics against a baseline learned from its earlier history.

    Every hour with a finite value has a row, including the current hour, and late data is never
    dropped. Each host's model is checkpointed per day. When a write changes an hour, the model is
    replayed from the start of that day, so the scores match a single pass over the deduplicated
    points regardless of arrival order. A batch recomputes only its own hours and, for each of its
    hosts, the days from that host's earliest write in the batch onwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metrics: Sequence[str],
        threshold: float = 2.5,
    ):
        super().__init__(spark, path)
        self.metrics = list(metrics)
        self.threshold = threshold
        self.log = WriteLog(spark, f"{path}/log")
        self.hours = Table(
            spark,
            f"{path}/hours",
            _SERIES_HOURS_SCHEMA,
            partition_by=["day_no"],
            fold=upsert_by("host", *SERIES_COLUMNS, "hour_no", "day_no"),
        )
        self.days = Table(
            spark,
            f"{path}/days",
            _HOST_DAYS_SCHEMA,
            ["day_no"],
            fold=upsert_by("host", "day_no"),
        )
        self.models = Table(
            spark,
            f"{path}/models",
            "host string, model array<double>",
            fold=upsert_by("host"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_points(stream, self.metrics).where(has_tags(["host"]))

    def absorb(self, batch: DataFrame, label: str) -> None:
        finite_value = when(is_finite(), col("value"))
        hourly_totals = (
            self.log.add(batch, label)
            .affected_points(*SERIES_COLUMNS, "hour_no")
            .groupBy(*SERIES_COLUMNS, "hour_no")
            .agg(count(finite_value).alias("n"), F.sum(finite_value).alias("total"))
            .withColumn("host", tags_from_key()["host"])
            .withColumn("day_no", floor(col("hour_no") / 24))
        )
        daily_commit = self.days.append(
            self._rescored_days(self.hours.append(hourly_totals, label)), label
        )
        # Commit the models last: a retried batch must start from the same model state.
        latest_model = max_by("after", "day_no").alias("model")
        self.models.append(
            self.days.rows_of(daily_commit).groupBy("host").agg(latest_model), label
        )

    def read(self) -> DataFrame:
        """Return the root mean square z-score and most anomalous metric for each host and hour.

        Both are null while the host's model is still warming up.
        """
        hourly_scores = self.days.read().select("host", inline("scores"))
        return hourly_scores.select(
            "host",
            timestamp_millis(col("hour_no") * HOUR).alias("ts"),
            "score",
            "top_metric",
            coalesce(col("score") >= self.threshold, lit(False)).alias("is_anomaly"),
        )

    def _rescored_days(self, hourly_commit: Commit) -> DataFrame:
        affected_days = [
            int(name.partition("=")[2])
            for name in self.hours.partitions_of(hourly_commit)
        ]
        restart_days = (
            self.hours.rows_of(hourly_commit)
            .groupBy("host")
            .agg(F.min("day_no").alias("restart"))
        )

        def read_since_restart(table: Table) -> DataFrame:
            day_filter = {
                "day_no": lambda day: bool(affected_days)
                and int(day) >= min(affected_days)
            }
            return table.read(only=day_filter, matching=restart_days.select("host"))

        def metric_mean(metric: str) -> Column:
            total, n = (
                when(col("metric") == metric, col(name)) for name in ("total", "n")
            )
            return try_divide(F.sum(total), F.sum(n))

        by_hour = read_since_restart(self.hours).groupBy("host", "day_no", "hour_no")
        inputs = by_hour.agg(array(*map(metric_mean, self.metrics)).alias("means"))
        for models in (
            read_since_restart(self.days).select(
                "host", "day_no", col("before").alias("model")
            ),
            self.models.read(matching=restart_days.select("host")),
        ):
            inputs = inputs.unionByName(models, allowMissingColumns=True)
        to_rescore = inputs.join(restart_days, "host").where(
            "day_no IS NULL OR day_no >= restart"
        )
        metrics = self.metrics
        schema = to_arrow_schema(StructType.fromDDL(_HOST_DAYS_SCHEMA))
        return to_rescore.groupBy("host").applyInArrow(
            lambda host_rows: _score_host_hours(host_rows, metrics, schema),
            _HOST_DAYS_SCHEMA,
        )


def _score_host_hours(
    host_rows: pa.Table, metrics: Sequence[str], schema: pa.Schema
) -> pa.Table:
    """Score one host's hours in chronological order.

    Start from the earliest start-of-day checkpoint in ``host_rows``. If there is none, all stored
    days precede the input, so use the host's current model, whose row has a null ``day_no``.
    """
    host_rows = host_rows.sort_by([("day_no", "ascending"), ("hour_no", "ascending")])
    checkpoints = host_rows["model"].drop_null()
    model = HostModel.restore(
        checkpoints[0].as_py() if len(checkpoints) else None, len(metrics)
    )
    hours = (
        host_rows.select(["host", "day_no", "hour_no", "means"]).drop_null().to_pylist()
    )
    days = []
    for (host, day_no), day_hours in groupby(hours, itemgetter("host", "day_no")):
        day = {"host": host, "day_no": day_no, "before": model.flatten(), "scores": []}
        for hour in day_hours:
            if np.isnan(means := np.array(hour["means"], float)).all():
                continue
            squared_z_scores = model.observe(hour["hour_no"] % 24, means) ** 2
            score_and_metric = None, None
            if not np.isnan(squared_z_scores).all():
                score_and_metric = (
                    np.sqrt(np.nanmean(squared_z_scores)),
                    metrics[np.nanargmax(squared_z_scores)],
                )
            day["scores"].append((hour["hour_no"], *score_and_metric))
        days.append(day | {"after": model.flatten()})
    return pa.Table.from_pylist(days, schema)
