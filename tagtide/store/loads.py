"""Load each input type into a point store, writing invalid input to a quarantine directory."""

from pyspark.sql import DataFrame

from tagtide.runtime import spread
from tagtide.sources.csv_files import read_csv_text
from tagtide.sources.frames import FrameMapping, frame_to_points
from tagtide.sources.period_tables import period_points, parse_period_records
from tagtide.sources.put_calls import calls_to_points, validate_calls
from tagtide.sources.quarantine import set_aside
from tagtide.sources.responses import (
    check_query_responses,
    deduplicate_responses,
    response_entries,
)
from tagtide.store.points import PointStore


def load_frame(
    df: DataFrame, mapping: FrameMapping, store: PointStore, quarantine: str
) -> None:
    """Upsert points from a DataFrame in wide or long format."""
    store.upsert(frame_to_points(df, mapping, quarantine))


def load_csv(
    path: str, mapping: FrameMapping, store: PointStore, quarantine: str
) -> None:
    """Upsert points from CSV files with a header. Types come from the mapping, not inference."""
    records = read_csv_text(store.table.spark, path)
    if records.columns:
        load_frame(records, mapping, store, quarantine)


def load_period_tables(files: DataFrame, store: PointStore, quarantine: str) -> None:
    """Upsert wide monthly and quarterly tables, given as rows of ``dataset`` and ``content``."""
    records = set_aside(
        parse_period_records(files), quarantine, without=["is_month", "ts"]
    )
    store.upsert(period_points(records))


def load_calls(calls: DataFrame, store: PointStore, quarantine: str) -> None:
    """Upsert points from write calls. Invalid calls are quarantined in full."""
    store.upsert(calls_to_points(set_aside(validate_calls(calls), quarantine)))


def load_responses(responses: DataFrame, store: PointStore, quarantine: str) -> None:
    """Upsert points from a remote store's responses to earlier queries."""
    parsed = set_aside(
        check_query_responses(spread(responses)), quarantine, without=["elements"]
    )
    store.upsert(deduplicate_responses(response_entries(parsed)))
