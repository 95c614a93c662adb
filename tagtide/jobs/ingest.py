"""Jobs that ingest files, tables, write calls and saved responses into the point store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tagtide.jobs.common import POINT_COLUMNS, BUCKETED_LAYOUT, tag_column
from tagtide.operators.settle import with_series_key
from tagtide.runtime import new_shared_path
from tagtide.sources.csv_files import read_csv, unpack_files
from tagtide.sources.frames import FrameMapping
from tagtide.sources.put_calls import calls_to_writes, validate_calls
from tagtide.sources.quarantine import valid_rows, split_on_disk
from tagtide.sources.tables import read_table
from tagtide.store import loads
from tagtide.store.points import Layout, PointStore

METER_SCHEMA = "taken_at timestamp, site string, meter string, kwh double, volts int, comment string"

METER_MAPPING = FrameMapping(
    "taken_at", ["kwh", "volts"], ["site", "meter"], prefix="meter."
)
PUMP_MAPPING = FrameMapping(
    "taken_at",
    ["rpm", "flow", "pressure", "power_kw"],
    ["site", "pump"],
    prefix="pump.",
    precedence="reading_id",
)
EVENT_MAPPING = FrameMapping(
    "ts", ["value"], {"user": "user_id"}, metric="event_type", precedence="event_id"
)


def csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the meter CSV uploads and read them as a typed DataFrame with one row per record."""
    out_dir = out_dir or new_shared_path(spark, "csv-load")
    csv_dir = unpack_files(
        read_table(spark, data_dir, "meter_files"), f"{out_dir}/uploads"
    )
    return read_csv(spark, csv_dir, declared=METER_SCHEMA)


def csv_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the meter uploads as energy and voltage series, and return the stored points."""
    out_dir = out_dir or new_shared_path(spark, "csv-to-store")
    csv_dir = unpack_files(
        read_table(spark, data_dir, "meter_files"), new_shared_path(spark, "uploads")
    )
    store = PointStore(spark, f"{out_dir}/store")
    loads.load_csv(csv_dir, METER_MAPPING, store, f"{out_dir}/quarantine")
    return store.read().select(*POINT_COLUMNS)


def frame_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the wide-format pump readings as one series per pump and measure."""
    out_dir = out_dir or new_shared_path(spark, "frame-insert")
    store = PointStore(spark, f"{out_dir}/store")
    readings = read_table(spark, data_dir, "pump_readings")
    loads.load_frame(readings, PUMP_MAPPING, store, f"{out_dir}/quarantine")
    return store.read().select(*POINT_COLUMNS)


def events_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the long-format user events as one series per event type and user."""
    out_dir = out_dir or new_shared_path(spark, "events-insert")
    store = PointStore(spark, f"{out_dir}/store", Layout(span="1w"))
    loads.load_frame(
        read_table(spark, data_dir, "events"),
        EVENT_MAPPING,
        store,
        f"{out_dir}/quarantine",
    )
    return store.read().select(*POINT_COLUMNS)


def period_tables_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the monthly and quarterly tables as one series per dataset and column."""
    out_dir = out_dir or new_shared_path(spark, "period-tables-load")
    store = PointStore(spark, f"{out_dir}/store", Layout(span="year"))
    files = read_table(spark, data_dir, "period_files")
    loads.load_period_tables(files, store, f"{out_dir}/quarantine")
    return store.read().select("metric", tag_column("name"), "ts", "value")


def put_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the points from valid write calls and quarantine the invalid calls."""
    out_dir = out_dir or new_shared_path(spark, "put-to-store")
    store = PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    loads.load_calls(
        read_table(spark, data_dir, "put_calls"), store, f"{out_dir}/quarantine"
    )
    return store.read().select(*POINT_COLUMNS)


def arrays_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid write calls into points, keeping the call ID and array position for lineage."""
    calls = valid_rows(validate_calls(read_table(spark, data_dir, "put_calls")))
    return with_series_key(calls_to_writes(calls)).select(
        "call_id", "position", *POINT_COLUMNS
    )


def put_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split write calls into valid and rejected, and return each rejected call's first error."""
    out_dir = out_dir or new_shared_path(spark, "put-rejects")
    validated = validate_calls(read_table(spark, data_dir, "put_calls"))
    _, rejects = split_on_disk(validated, f"{out_dir}/calls")
    return rejects.select(
        "call_id", "metric", array_size("vals").alias("n_values"), "reason"
    )


def responses_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a remote store's points from its saved query responses."""
    out_dir = out_dir or new_shared_path(spark, "responses-import")
    store = PointStore(spark, f"{out_dir}/store", BUCKETED_LAYOUT)
    responses = read_table(spark, data_dir, "query_responses")
    loads.load_responses(responses, store, f"{out_dir}/quarantine")
    return store.read().select(*POINT_COLUMNS)
