"""Point store backed by Parquet and partitioned by metric and day."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    crc32,
    lit,
    regexp_replace,
    substring,
    unix_date,
    unix_millis,
    when,
    xxhash64,
)

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import TagFilter, tags_from_key
from tagtide.functions.times import (
    MAX_ABS_EPOCH_MS,
    TimeLike,
    TimeRange,
    day_number,
    floor_time,
    timestamp_literal,
    utc_day,
)
from tagtide.operators.select import select_points
from tagtide.operators.settle import (
    SERIES_COLUMNS,
    check_point_schema,
    aggregate_per_series,
    latest_writes,
)
from tagtide.runtime import HadoopFiles, materialize
from tagtide.store.journal import Journal
from tagtide.store.table import PartitionFilter, Table, upsert_by

RAW = "raw"
# Ordering columns used to deduplicate versions of a point; the highest value wins.
PRECEDENCE = ("load_no", "write_id", "position")

_POINT_SCHEMA = "metric string, tags map<string,string>, series_key string, ts timestamp, value double"
_SCHEMA = (
    f"{_POINT_SCHEMA}, resolution string, n_points bigint, n_merged int, load_no int, write_id bigint,"
    " position int, metric_folder string, day date"
)
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """Mapping of metrics and timestamps to partitions.

    By default each metric has one partition per UTC day. With thousands of low-volume metrics this
    creates millions of small files, so ``metric_buckets`` hashes them into that many buckets, with
    files sorted by metric. A longer ``span``, such as ``"year"``, likewise helps sparse series.
    """

    metric_buckets: int | None = None
    span: str = "1d"

    def metric_folder(self, metric: Column) -> Column:
        """Return an ASCII partition value that avoids file system name and encoding conflicts."""
        if self.metric_buckets:
            return concat(lit("bucket-"), crc32(metric) % self.metric_buckets)
        sanitized = substring(regexp_replace(metric, "[^A-Za-z0-9.]", "_"), 1, 64)
        return concat(sanitized, lit("-"), F.hex(xxhash64(metric)))

    def day(self, ts: Column) -> Column:
        """Return the start date of the partition containing ``ts``."""
        return utc_day(floor_time(ts, self.span))


class PointStore:
    """A persistent table with one point per series and timestamp.

    The ``layout`` is fixed on the first write and loaded automatically afterwards. A load may have
    a ``label`` as an idempotency key: it is skipped if that label is already committed.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self._files = HadoopFiles(spark, path)
        layout_json = self._files.read_text(_LAYOUT_FILE)
        self.layout = (
            Layout(**json.loads(layout_json)) if layout_json else layout or Layout()
        )
        if layout not in (None, self.layout):
            raise ValueError(f"the store at {path} has {self.layout}, not {layout}")
        partition_cols = ["metric_folder", "day"]
        self.table = Table(
            spark,
            f"{path}/points",
            _SCHEMA,
            partition_by=partition_cols,
            sort_by=[*SERIES_COLUMNS, "ts"],
            fold=upsert_by(
                "ts",
                *SERIES_COLUMNS,
                "resolution",
                *partition_cols,
                precedence=PRECEDENCE,
            ),
            series=SERIES_COLUMNS,
            derived={"tags": tags_from_key()},
        )
        self.too_late = Journal(
            spark, f"{path}/too_late", f"{_POINT_SCHEMA}, reason string"
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "PointStore":
        """Open an existing store or raise, so that a mistyped path does not read as empty."""
        if HadoopFiles(spark, path).read_text(_LAYOUT_FILE) is None:
            raise ValueError(f"there is no point store at {path}")
        return cls(spark, path)

    def upsert(
        self, points: DataFrame, label: str | None = None, load_no: int | None = None
    ) -> None:
        """Insert new points and overwrite existing ones. Rerunning leaves the values unchanged.

        Loads are numbered sequentially unless ``load_no`` is given; the highest takes precedence.
        """
        self._append(self._stamp(points, load_no or self._next_load_no()), label)

    def upsert_writes(self, writes: DataFrame, label: str | None = None) -> None:
        """Upsert a batch from a raw write log. Batches may be replayed or arrive out of order."""
        latest = latest_writes(writes).withColumns(
            {"tags": tags_from_key(), "position": lit(0)}
        )
        self.upsert_feed(latest, label)

    def upsert_feed(self, writes: DataFrame, label: str | None) -> None:
        """Upsert a batch from a live feed, with one write per series and timestamp.

        Batches may arrive out of order: the highest ``write_id`` wins, then the last ``position``.
        The feed is written as load 0, so a bulk load always takes precedence.
        """
        self._append(self._stamp(writes, 0, col("write_id"), col("position")), label)

    def replace_days(
        self, points: DataFrame, label: str | None = None, load_no: int | None = None
    ) -> None:
        """Overwrite every (metric, UTC day) partition present in ``points``.

        Loads are numbered sequentially. To rerun one, pass its original ``load_no``.
        """
        if self.layout != Layout():
            raise ValueError(
                "replacing days needs a store with one folder per metric and day"
            )
        self.table.replace(self._stamp(points, load_no or self._next_load_no()), label)

    def read(
        self,
        metric: str | Sequence[str] | None = None,
        tags: TagFilter | None = None,
        start: TimeLike | None = None,
        end: TimeLike | None = None,
        now: TimeLike = "now",
    ) -> DataFrame:
        """Read the points of one or more metrics, pruning partitions by metric and time.

        Both bounds are inclusive and optional. In addition to the point columns, the result has
        ``resolution``, ``n_points``, ``n_merged`` and the ``load_no`` that wrote the point.
        """
        metrics = [metric] if isinstance(metric, str) else metric
        time_range = (
            None if start is None and end is None else TimeRange.of(start, end, now)
        )
        df = self.table.read(only=self._selection(metrics, time_range))
        return (
            select_points(df, metrics, tags, time_range)
            .withColumn("n_merged", coalesce("n_merged", lit(1)))
            .drop("write_id", "position", "metric_folder", "day")
        )

    def files_per_day(self) -> DataFrame:
        """Count the files (``n_files``) that a read must open for each metric and UTC ``day``."""
        by_day = self.table.versions().groupBy("metric", utc_day().alias("day"))
        return by_day.agg(count_distinct("file").cast("int").alias("n_files"))

    def thin_out(self, before: TimeLike, interval: str = "1h") -> None:
        """Downsample complete intervals ending at or before ``before`` to their means.

        Only partitions that still need downsampling are rewritten, in a single commit, so a rerun
        is a no-op. An interval with only missing values becomes null.

        A late point cannot be deduplicated against a mean, so subsequent upserts for this time
        range are routed to :attr:`too_late`. Whole days can still be overwritten.
        """
        cutoff = floor_time(timestamp_literal(before), interval)
        (cutoff_ms,) = self._evaluate(unix_millis(cutoff))
        self._files.touch(f"_horizons/{cutoff_ms}")
        is_before_cutoff = col("ts") < cutoff
        partition_filter = self._selection(
            None, TimeRange(-MAX_ABS_EPOCH_MS, cutoff_ms - 1)
        )
        pending = self.table.read(only=partition_filter).filter(
            is_before_cutoff & (col("resolution") != interval)
        )
        partitions = self.table.partitions_holding(pending)
        if not partitions:
            return
        df = self.table.read(partitions)
        weight = when(is_finite(), col("n_points"))
        means = aggregate_per_series(
            df.filter(is_before_cutoff),
            ["metric_folder", "day", floor_time("ts", interval).alias("ts")],
            (F.sum(col("value") * weight) / F.sum(weight)).alias("value"),
            coalesce(F.sum(weight), lit(0)).alias("n_points"),
            F.max("load_no").alias("load_no"),
        ).withColumn("resolution", lit(interval))
        self.table.replace(
            df.filter(~is_before_cutoff).unionByName(means, allowMissingColumns=True)
        )

    def _append(self, df: DataFrame, label: str | None) -> None:
        horizons = [
            int(name.partition("/")[2]) for name in self._files.glob("_horizons/*")
        ]
        if horizons and not self.table.labelled(label):
            is_late = unix_millis("ts") < max(horizons)
            df = materialize(df, "upsert")
            if not (late_points := df.filter(is_late)).isEmpty():
                reason = lit("behind_retention_horizon")
                self.too_late.append(
                    late_points.withColumn("reason", reason), label or uuid.uuid4().hex
                )
            df = df.filter(~is_late)
        self.table.append(df, label)

    def _selection(
        self, metrics: Sequence[str] | None, time_range: TimeRange | None
    ) -> PartitionFilter:
        """Build a partition filter for the metrics and time range; None means unrestricted."""
        if metrics is None and time_range is None:
            return {}
        bounds = time_range or TimeRange.of(None, None)
        first_day, last_day, *metric_folders = self._evaluate(
            *[
                unix_date(self.layout.day(bound))
                for bound in (bounds.start, bounds.end)
            ],
            *[self.layout.metric_folder(lit(name)) for name in metrics or ()],
        )
        day_filter = {"day": lambda day: first_day <= day_number(day) <= last_day}
        return (
            day_filter
            if metrics is None
            else day_filter | {"metric_folder": set(metric_folders)}
        )

    def _evaluate(self, *constants: Column) -> tuple:
        return self.table.spark.range(1, numPartitions=1).select(*constants).first()

    def _next_load_no(self) -> int:
        return max((commit.number for commit in self.table.commits()), default=0) + 1

    def _stamp(
        self,
        points: DataFrame,
        load_no: int,
        write_id: Column | int = 0,
        position: Column | int = 0,
    ) -> DataFrame:
        check_point_schema(points)
        if self._files.read_text(_LAYOUT_FILE) is None:
            self._files.create_text(_LAYOUT_FILE, json.dumps(asdict(self.layout)))
        return points.withColumns(
            {
                "resolution": lit(RAW),
                "n_points": lit(1),
                "n_merged": lit(None).cast("int"),
                "load_no": lit(load_no),
                "write_id": lit(write_id),
                "position": lit(position),
                "metric_folder": self.layout.metric_folder(col("metric")),
                "day": self.layout.day(col("ts")),
            }
        )
