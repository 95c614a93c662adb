"""Jobs that transfer points to and from a remote store.

Each job accepts the sender or store to use and defaults to a fake implementation. Pass a
:class:`tagtide.remote.http.HttpStore`, or its ``put`` method, to connect to a real store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions.times import TimeLike, TimeRange, timestamp_literal
from tagtide.jobs.common import (
    NOW,
    POINT_COLUMNS,
    BUCKETED_LAYOUT,
    WEEK_START,
    read_finite_points,
    read_raw_writes,
)
from tagtide.operators.settle import usable_points
from tagtide.remote.delivery import deliver_calls, deliver_points
from tagtide.remote.exchanges import extract_latest_responses, build_unsliced_requests
from tagtide.remote.fetching import (
    RemoteStore,
    TagSplit,
    fetch_points,
    list_metrics,
    with_time_range,
    with_size_estimates,
)
from tagtide.remote.mirror import Mirror
from tagtide.remote.payloads import call_batches, series_documents
from tagtide.remote.send_log import delivered_per_metric, resume_delivery
from tagtide.remote.sending import NUM_CHUNKS, RetryPolicy, Sender
from tagtide.remote.standins import NO_BACKOFF, FolderStore, FlakySender
from tagtide.runtime import materialize, new_shared_path
from tagtide.sources.put_calls import validate_calls
from tagtide.sources.quarantine import valid_rows, set_aside
from tagtide.sources.tables import read_table

ALWAYS_SUCCEEDS = FlakySender(lambda batch: 0)
FAILS_BY_BATCH = FlakySender(lambda batch: batch["batch_no"] % 7)
FAILS_BY_CALL = FlakySender(
    lambda batch: (batch["call_points"] + batch["batch_no"]) % 7
)

ROLE_SPLIT = TagSplit("role", ["web", "db"])


def put_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serialise valid write calls into request bodies and write them as text, one per line."""
    out_dir = out_dir or new_shared_path(spark, "put-batches")
    valid_calls_df = valid_rows(
        validate_calls(read_table(spark, data_dir, "put_calls"))
    )
    batches_df = materialize(
        call_batches(valid_calls_df).drop("call_points"), "batches"
    )
    batches_df.select("payload").write.text(f"{out_dir}/payloads")
    return batches_df


def series_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every series in the remote store's response format, one document per line."""
    out_dir = out_dir or new_shared_path(spark, "series-json-export")
    documents_df = materialize(
        series_documents(read_finite_points(spark, data_dir)), "documents"
    )
    documents_df.select("doc").write.text(f"{out_dir}/documents")
    return documents_df


def put_deliver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = FAILS_BY_CALL,
    retry: RetryPolicy = NO_BACKOFF,
    instalments: int = NUM_CHUNKS,
) -> DataFrame:
    """Send valid write calls in batches with retries and return each call's delivery status."""
    out_dir = out_dir or new_shared_path(spark, "put-deliver")
    validated_df = materialize(
        validate_calls(read_table(spark, data_dir, "put_calls")), "checked-calls"
    )
    valid_calls_df = set_aside(validated_df, f"{out_dir}/quarantine")
    return deliver_calls(
        valid_calls_df, sender, f"{out_dir}/receipts", retry, instalments=instalments
    )


def points_deliver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = FAILS_BY_BATCH,
    retry: RetryPolicy = NO_BACKOFF,
    instalments: int = NUM_CHUNKS,
) -> DataFrame:
    """Copy all usable points to a remote store. Rerun with the same ``out_dir`` to resume."""
    out_dir = out_dir or new_shared_path(spark, "points-deliver")
    points_df = read_finite_points(spark, data_dir)
    receipts_df = deliver_points(
        points_df, sender, f"{out_dir}/receipts", retry, instalments=instalments
    )
    return receipts_df.drop("digest", "accepted", "payload")


def delivery_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = ALWAYS_SUCCEEDS,
    retry: RetryPolicy = NO_BACKOFF,
    instalments: int = NUM_CHUNKS,
) -> DataFrame:
    """Resume an interrupted delivery from its send log, sending only pending requests."""
    out_dir = out_dir or new_shared_path(spark, "delivery-resume")
    requests_df, send_log_df = (
        read_table(spark, data_dir, name) for name in ("put_bodies", "send_log")
    )
    return resume_delivery(
        requests_df, send_log_df, sender, out_dir, retry, instalments
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery per metric to show where points failed to reach the remote store."""
    requests_df, send_log_df = (
        read_table(spark, data_dir, name) for name in ("put_bodies", "send_log")
    )
    return delivered_per_metric(requests_df, send_log_df)


def remote_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: TimeLike = WEEK_START,
    now: TimeLike = NOW,
    remote: RemoteStore | None = None,
    split: TagSplit | None = ROLE_SPLIT,
) -> DataFrame:
    """Fetch every metric a remote store lists, from ``start`` to ``now``, in parallel slices."""
    out_dir = out_dir or new_shared_path(spark, "remote-fetch")
    remote = remote or FolderStore.publish(
        read_finite_points(spark, data_dir, packed=True), f"{out_dir}/remote"
    )
    queries_df = with_time_range(
        list_metrics(spark, remote.suggest), TimeRange.of(start, "now", now)
    )
    sized_queries_df = with_size_estimates(queries_df, remote.query, split)
    return fetch_points(sized_queries_df, remote.query, split=split).select(
        *POINT_COLUMNS
    )


def remote_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: TimeLike = WEEK_START,
    first_run_at: TimeLike = "2024-03-08",
    now: TimeLike = NOW,
    remote: RemoteStore | None = None,
    split: TagSplit | None = ROLE_SPLIT,
) -> DataFrame:
    """Backfill a remote store's metrics, discovered by name lookup, then sync incrementally.

    On each run, the fake store contains only the writes received before that run.
    """
    out_dir = out_dir or new_shared_path(spark, "remote-mirror")
    mirror = Mirror(spark, f"{out_dir}/store", start, layout=BUCKETED_LAYOUT)
    for run_at in (first_run_at, now):
        received_df = read_raw_writes(spark, data_dir).filter(
            col("received_at") < timestamp_literal(run_at)
        )
        source_store = remote or FolderStore.publish(
            usable_points(received_df, packed=True), new_shared_path(spark, "remote")
        )
        mirror.catch_up(source_store, run_at, split)
    return mirror.read().select(*POINT_COLUMNS, "run_no")


def remote_replies_gather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each remote store's latest response to every saved query and expression."""
    out_dir = out_dir or new_shared_path(spark, "remote-replies-gather")
    saved_dfs = (
        read_table(spark, data_dir, name)
        for name in ("saved_queries", "saved_expressions")
    )
    requests_df = build_unsliced_requests(
        *saved_dfs, tags={"role": "web|db|cache|batch"}
    )
    return extract_latest_responses(
        read_table(spark, data_dir, "remote_replies"), requests_df, out_dir
    )
