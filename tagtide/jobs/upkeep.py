"""Point store and rollup maintenance jobs: writes, upserts, reloads, retention and audits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, timestamp_millis, when

from tagtide.functions.numbers import is_finite
from tagtide.functions.times import (
    DAY,
    MAX_ABS_EPOCH_MS,
    TimeLike,
    epoch_ms,
    floor_time,
    timestamp_literal,
    utc_day,
)
from tagtide.jobs.common import (
    POINT_COLUMNS,
    BUCKETED_LAYOUT,
    read_all_points,
    read_finite_points,
    read_raw_writes,
)
from tagtide.operators.aggregate import without_tags
from tagtide.operators.catalog import daily_inventory
from tagtide.operators.downsample import downsample
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.settle import SERIES_COLUMNS, deduplicate_writes
from tagtide.runtime import materialize, new_shared_path, spread
from tagtide.sources.put_calls import points_to_calls
from tagtide.sources.quarantine import valid_rows
from tagtide.sources.responses import (
    check_query_responses,
    deduplicate_responses,
    response_entries,
)
from tagtide.sources.tables import read_table
from tagtide.store.compare import audit, with_action
from tagtide.store.loads import load_calls
from tagtide.store.points import PointStore
from tagtide.store.relabel import Relabelling, relabel
from tagtide.store.rollups import Rollups

# Drop a decommissioned data centre and normalise inconsistent names from some collectors.
CLEANUP_RELABELLING = Relabelling(
    delete=[{"dc": "dune"}],
    metric_prefixes={"App.": "app."},
    tag_keys={"Host": "host"},
    tag_values={"dc": {"Alder": "alder"}, "iface": {"eth1": "eth0"}},
)


def store_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated write log by metric and day and return the daily inventory.

    The log is rejected if its files do not match the point schema.
    """
    out_dir = out_dir or new_shared_path(spark, "store-write")
    store = PointStore(spark, f"{out_dir}/store")
    store.replace_days(
        deduplicate_writes(read_table(spark, data_dir, "points", as_stored=True))
    )
    return daily_inventory(store.read())


def store_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the write log, then query five days of CPU usage for one data centre's web hosts."""
    out_dir = out_dir or new_shared_path(spark, "store-read")
    store = PointStore(spark, f"{out_dir}/store")
    store.replace_days(read_all_points(spark, data_dir))
    cpu_df = store.read(
        "cpu.user", {"dc": "alder", "role": "web"}, "2024-03-05", "2024-03-10"
    )
    return cpu_df.select(*POINT_COLUMNS)


def store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the write calls into the stored log and return each point with its merge action."""
    out_dir = out_dir or new_shared_path(spark, "store-upsert")
    store = PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    store.upsert(read_all_points(spark, data_dir), label="first-load")
    before_df = store.read()
    load_calls(read_table(spark, data_dir, "put_calls"), store, f"{out_dir}/quarantine")
    return with_action(store.read(), before_df).select(*POINT_COLUMNS, "action")


def store_reload_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_at: TimeLike = "2024-03-08 02:00",
    reload_from: TimeLike = "2024-03-08",
) -> DataFrame:
    """Load the log, overwrite recent days, and report which load wrote each metric and day."""
    out_dir = out_dir or new_shared_path(spark, "store-reload-days")
    store = PointStore(spark, f"{out_dir}/store")
    writes_df = read_raw_writes(spark, data_dir)
    initial_df = writes_df.filter(col("received_at") < timestamp_literal(first_load_at))
    reload_df = writes_df.filter(
        col("ts") >= floor_time(timestamp_literal(reload_from), "1d")
    )
    store.replace_days(deduplicate_writes(initial_df, packed=True), label="first-load")
    store.replace_days(deduplicate_writes(reload_df, packed=True), load_no=2)
    return (
        store.read()
        .groupBy("metric", utc_day().alias("day"), "load_no")
        .agg(
            count("*").alias("n_points"),
            F.sum(when(is_finite(), col("value"))).alias("value_sum"),
        )
    )


def store_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: TimeLike = "2024-03-08",
) -> DataFrame:
    """Store the usable points, then downsample older days to hourly means to save space."""
    out_dir = out_dir or new_shared_path(spark, "store-retention")
    store = PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    store.upsert(read_finite_points(spark, data_dir), label="first-load")
    store.thin_out(before)
    return store.read().select(*SERIES_COLUMNS, "ts", "resolution", "n_points", "value")


def store_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_at: TimeLike = "2024-03-05",
    n_loads: int = 8,
) -> DataFrame:
    """Upsert the log in daily batches, then compact the small files without changing the data."""
    out_dir = out_dir or new_shared_path(spark, "store-compact")
    store = PointStore(spark, f"{out_dir}/store")
    cutoffs_ms = [
        epoch_ms(first_load_at) + day_offset * DAY for day_offset in range(n_loads - 1)
    ]
    for start_ms, end_ms in pairwise(
        [-MAX_ABS_EPOCH_MS, *cutoffs_ms, MAX_ABS_EPOCH_MS]
    ):
        start_ts, end_ts = (timestamp_millis(lit(ms)) for ms in (start_ms, end_ms))
        in_batch = (col("received_at") >= start_ts) & (col("received_at") < end_ts)
        store.upsert_writes(
            read_raw_writes(spark, data_dir).filter(in_batch), f"until{end_ms}"
        )
    store.table.compact()
    file_counts = LookupTable(
        materialize(store.files_per_day(), "files"), ["metric", "day"]
    )
    points_df = file_counts.attach(
        store.read().withColumn("day", utc_day()), deterministic_salt("ts")
    )
    return points_df.select(*POINT_COLUMNS, "n_files")


def store_relabel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Relabelling = CLEANUP_RELABELLING,
) -> DataFrame:
    """Store the write log, then delete, rename and merge series across its full history."""
    out_dir = out_dir or new_shared_path(spark, "store-relabel")
    store = PointStore(spark, f"{out_dir}/store")
    store.upsert_writes(read_raw_writes(spark, data_dir), label="first-load")
    relabel(store, rules)
    return store.read().select(*POINT_COLUMNS, "n_merged")


def preaggregate_write_back(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_tags: Sequence[str] = ("host", "job"),
) -> DataFrame:
    """Sum each metric's hourly maxima across ``drop_tags`` and store them as ``<metric>.total``."""
    out_dir = out_dir or new_shared_path(spark, "preaggregate-write-back")
    totals_df = without_tags(
        downsample(read_finite_points(spark, data_dir), "1h", "max"), drop_tags
    )
    calls_df = points_to_calls(
        totals_df.withColumn("metric", concat("metric", lit(".total")))
    )
    store = PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    load_calls(calls_df, store, f"{out_dir}/quarantine")
    return store.read().select(*POINT_COLUMNS)


def store_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the missing, extra and mismatched points in a remote store per metric and day."""
    out_dir = out_dir or new_shared_path(spark, "store-reconcile")
    responses_df = check_query_responses(
        spread(read_table(spark, data_dir, "query_responses"))
    )
    remote_df = deduplicate_responses(
        response_entries(valid_rows(responses_df)).filter(is_finite())
    )
    return audit(read_finite_points(spark, data_dir), remote_df, f"{out_dir}/findings")


def rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_at: TimeLike = "2024-03-09",
) -> DataFrame:
    """Build hourly and daily rollups, then refresh them incrementally with later writes."""
    out_dir = out_dir or new_shared_path(spark, "rollup-refresh")
    rollups = Rollups(spark, f"{out_dir}/rollups")
    writes_df = read_raw_writes(spark, data_dir)
    in_initial_load = col("received_at") < timestamp_literal(first_load_at)
    rollups.refresh(writes_df.filter(in_initial_load))
    rollups.refresh(writes_df.filter(~in_initial_load))
    return rollups.read("1h").unionByName(rollups.read("1d"))
