"""Tests for remote delivery and fetching, using stub senders and fetchers instead of a server."""

import hashlib
import io
import json
import os
import urllib.error
import urllib.request
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest

from tagtide.functions.times import TimeRange
from tagtide.jobs import transfer
from tagtide.jobs.plain_sql import load_job_sql
from tagtide.plans.saved_queries import validate_saved_queries
from tagtide.remote import fetching, pushdown, sending
from tagtide.remote.delivery import Receipts, deliver_points
from tagtide.remote.fetching import (
    TagSplit,
    fetch_points,
    list_metrics,
    with_time_range,
)
from tagtide.remote.http import HttpStore
from tagtide.remote.mirror import Mirror
from tagtide.remote.send_log import resume_delivery
from tagtide.remote.standins import NO_BACKOFF, FolderStore
from tagtide.sources.responses import (
    check_expression_responses,
    collapse_outputs,
    collapsed_documents,
)
from tagtide.sources.tables import read_table
from tagtide.store.table import Table
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_series,
    make_df,
    make_points,
    series,
    collect_tuples,
)

START_MS = int(at(0).timestamp()) * 1000


@pytest.fixture
def wire(tmp_path):
    """Return a directory where senders record one file per attempt."""
    (tmp_path / "wire").mkdir()
    return tmp_path / "wire"


def make_recording_sender(payload_dir, respond):
    def sender(attempt):
        (payload_dir / uuid.uuid4().hex).write_text(attempt.payload)
        return respond(attempt)

    return sender


def count_first_values(payload_dir) -> Counter:
    return Counter(
        json.loads(file.read_text())[0]["value"] for file in payload_dir.iterdir()
    )


def test_failed_batches_are_retried_persisted_and_resumed(spark, tmp_path, wire):
    def flaky_receiver(attempt):
        if attempt.batch["batch_no"] == 2 and attempt.number == 1:
            raise TimeoutError
        return 300 if attempt.batch["batch_no"] == 1 else 204

    points_df = make_points(spark, series("m", {n: n for n in range(45)}))
    path = str(tmp_path / "receipts")
    receipts_df = deliver_points(
        points_df,
        make_recording_sender(wire, flaky_receiver),
        path,
        NO_BACKOFF,
        instalments=2,
    )
    for _ in range(2):
        assert collect_tuples(
            receipts_df, "batch_no", "n_points", "attempts", "status"
        ) == [
            (0, 20, 1, 204),
            (1, 20, 5, 300),
            (2, 5, 2, 204),
        ]
    assert count_first_values(wire) == {0: 1, 20: 5, 40: 2}

    successful_sender = make_recording_sender(wire, lambda attempt: 200)
    Receipts.of_series(spark, path).retry_failed(successful_sender)
    assert (
        collect_tuples(deliver_points(points_df, successful_sender, path), "accepted")
        == [(True,)] * 3
    )
    assert count_first_values(wire) == {0: 1, 20: 6, 40: 2}

    deliver_points(
        make_points(spark, series("m", {n: n for n in range(46)})),
        successful_sender,
        path,
    )
    assert count_first_values(wire) == {0: 1, 20: 6, 40: 3}


def test_resume_delivery_is_idempotent(spark, made_up_dir, tmp_path, wire):
    requests_df, log_df = (
        read_table(spark, made_up_dir, name) for name in ("put_bodies", "send_log")
    )
    sender = make_recording_sender(wire, lambda attempt: 204)
    resume_delivery(requests_df, log_df, sender, str(tmp_path / "first"))
    updated_log_df = spark.read.parquet(str(tmp_path / "first" / "send_log"))
    report_df = resume_delivery(
        requests_df, updated_log_df, sender, str(tmp_path / "second")
    )

    pending_bodies = collect_tuples(
        requests_df.filter("request_id IN (2, 3)").distinct(), "body"
    )
    assert sorted((file.read_text(),) for file in wire.iterdir()) == pending_bodies
    assert collect_tuples(
        report_df.filter("request_id = 2"), "outcome", "attempts_after"
    ) == [("delivered", 5)]
    exhausted_df = spark.read.parquet(
        str(tmp_path / "first" / "requests" / "outcome=exhausted")
    )
    assert "tired" in exhausted_df.first().body


@pytest.mark.parametrize(
    ("name", "receiver"),
    [
        ("points_deliver", transfer.FAILS_BY_BATCH),
        ("put_deliver", transfer.FAILS_BY_CALL),
        ("delivery_resume", transfer.ALWAYS_SUCCEEDS),
    ],
)
def test_interrupted_delivery_resends_at_most_one_chunk(
    spark, sample_dir, tmp_path, wire, monkeypatch, name, receiver
):
    def sender(attempt):
        if (status := receiver(attempt)) == 204:
            with open(wire / str(os.getpid()), "a") as accepted_log:
                print(
                    hashlib.sha256(repr(attempt.batch).encode()).hexdigest(),
                    file=accepted_log,
                )
        return status

    def send_then_fail_before_commit(table, df, **kwargs):
        if len(table.commits()) == 2:
            df.collect()
            raise RuntimeError("stopped")
        return original_append(table, df, **kwargs)

    original_append = Table.append
    job = getattr(transfer, name)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "append", send_then_fail_before_commit)
        job(spark, sample_dir, f"{tmp_path}/job", sender)
    actual = job(spark, sample_dir, f"{tmp_path}/job", sender).toArrow()
    assert_same_rows(
        actual, connect_duckdb(sample_dir).sql(load_job_sql(name)).to_arrow_table()
    )
    send_counts = Counter(
        line for file in wire.iterdir() for line in file.read_text().split()
    )
    assert 0 < send_counts.total() - len(send_counts) < 0.4 * len(send_counts)


def test_exponential_backoff_counts_previous_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr(sending.time, "sleep", delays.append)
    assert list(sending.RetryPolicy(attempts=5, pause_s=1).numbers(already_made=1)) == [
        2,
        3,
        4,
        5,
    ]
    assert delays == [1, 2, 4]


@pytest.mark.parametrize("length", ["1d", "7h", "1w"])
def test_fetch_result_is_independent_of_slice_length(spark, tmp_path, length):
    in_range = {0: 1, DAY - 0.001: 2, DAY: 3, 3 * DAY: 4}
    rows = series("größe", in_range | {-0.001: 0, 3 * DAY + 0.001: 5}, dc="a") + series(
        "größe", {1: 9}, dc="b"
    )
    store = FolderStore.publish(make_points(spark, rows), str(tmp_path / "remote"))
    metrics_df = make_df(spark, "metric string", [("größe",), ("absent",)])
    ranges_df = with_time_range(metrics_df, TimeRange.of(at(0), at(3 * DAY)))
    assert (
        collect_series(fetch_points(ranges_df, store.query, {"dc": "a|c"}, length))
        == in_range
    )


@pytest.mark.parametrize("answer", [(503, "[]"), (200, '[{"metric": "m"'), (200, None)])
def test_failed_slice_raises(spark, answer):
    ranges_df = with_time_range(
        make_df(spark, "metric string", [("m",)]), TimeRange.of(at(0), at(HOUR))
    )
    with pytest.raises(Exception, match="slice failed"):
        fetch_points(ranges_df, lambda request: answer, retry=NO_BACKOFF).count()


def test_large_metric_is_split_by_tag_without_missing_or_duplicate_series(
    spark, tmp_path, wire
):
    tag_sets = [{"dc": "a"}, {"dc": "b"}, {"dc": "c"}, {"dc": "unlisted"}, {}]
    rows = [
        (metric, tags, n, n)
        for metric in ("busy", "quiet")
        for n, tags in enumerate(tag_sets)
    ]
    store = FolderStore.publish(make_points(spark, rows), str(tmp_path / "remote"))

    def fetcher(request):
        (wire / uuid.uuid4().hex).write_text(
            json.loads(request)["queries"][0]["metric"]
        )
        return store.query(request)

    sizes_df = make_df(
        spark, "metric string, n_points long", [("busy", 10_000), ("quiet", None)]
    )
    ranges_df = with_time_range(sizes_df, TimeRange.of(at(0), at(HOUR - 0.001)))
    result_df = fetch_points(ranges_df, fetcher, split=TagSplit("dc", ["a|b", "b|c"]))
    assert collect_tuples(result_df, "metric", "value") == [
        (row[0], row[3]) for row in rows
    ]
    assert Counter(file.read_text() for file in wire.iterdir()) == {
        "busy": 4,
        "quiet": 1,
    }


def test_partition_count_scales_with_request_count(spark):
    requests_df = spark.range(20 * fetching.REQUESTS_PER_TASK).selectExpr(
        "string(id) AS request"
    )
    assert (
        fetching.fetch_responses(
            requests_df, lambda request: (200, "")
        ).rdd.getNumPartitions()
        == 20
    )


def test_task_fetches_consecutive_slices(spark):
    def fetcher(request):
        dps = {json.loads(request)["start"]: 1}
        return 200, json.dumps([{"metric": "m", "tags": {}, "dps": dps}])

    metrics_df = make_df(spark, "metric string", [("m",)])
    ranges_df = with_time_range(metrics_df, TimeRange.of(at(0), at(39 * HOUR)))
    actual = fetch_points(ranges_df, fetcher, longest_slice="1h").toArrow()
    assert actual["ts"].to_pylist() == [at(hour * HOUR) for hour in range(40)]


def test_lists_all_metrics_regardless_of_limit(spark, tmp_path):
    names = sorted(["", "größe", *(f"m{n}" for n in range(14))])
    store = FolderStore.publish(
        make_points(spark, [(n, {}, 0, 1) for n in names]), f"{tmp_path}/remote"
    )
    assert collect_tuples(
        list_metrics(spark, store.suggest, ["", "m"], limit=2)
    ) == list(zip(names))


@pytest.mark.parametrize("answer", [(503, "[]"), (200, '["m"'), (200, '{"error": 1}')])
def test_failed_lookup_raises(spark, answer):
    with pytest.raises(Exception, match="lookup failed"):
        list_metrics(spark, lambda request: answer, retry=NO_BACKOFF)


def test_mirror_syncs_incrementally_and_recovers_from_failure(spark, tmp_path):
    initial_rows = series("a", {0: 1, 5 * HOUR: 1})
    updated_rows = series("a", {0: 2, 5 * HOUR: 2, 7 * HOUR: 2}) + series("b", {1: 2})
    initial_store, updated_store = (
        FolderStore.publish(make_points(spark, rows), f"{tmp_path}/{len(rows)}")
        for rows in (initial_rows, updated_rows)
    )
    mirror = Mirror(spark, f"{tmp_path}/mirror", at(0))
    mirror.catch_up(initial_store, at(6 * HOUR))
    failing_store = SimpleNamespace(
        suggest=updated_store.suggest, query=lambda request: (500, "")
    )
    with pytest.raises(Exception, match="slice failed"):
        mirror.catch_up(failing_store, at(8 * HOUR), retry=NO_BACKOFF)
    for remote in (updated_store, failing_store):
        mirror.catch_up(remote, at(8 * HOUR))
    assert collect_tuples(mirror.read(), "metric", "ts", "value", "run_no") == [
        ("a", 0, 1, 1),
        ("a", 5 * HOUR, 2, 2),
        ("a", 7 * HOUR, 2, 2),
        ("b", 1, 2, 2),
    ]


def test_pushdown_merges_aggregates_and_computes_rates_across_slices(spark, tmp_path):
    def fetch_ignoring_range(request):
        """Return all points, ignoring the requested time range."""
        (query,) = json.loads(request)["queries"]
        if query["metric"] == "unknown":
            return 400, "no such metric"
        scale = 1 if query["aggregator"] == "none" else 10
        dps = {START_MS: 0, START_MS + 5 * HOUR * 1000: scale * 5 * HOUR}
        return 200, json.dumps([{"metric": "m", "tags": {"dc": "a"}, "dps": dps}])

    saved_queries = [
        (0, "7h-ago", None, "m", "sum", {"dc": "a"}, False),
        (1, "7h-ago", None, "m", "sum", {"dc": "a"}, True),
        (2, "now", None, "unknown", "sum", {}, False),
    ]
    queries_df = validate_saved_queries(
        make_df(spark, "saved_queries", saved_queries), at(7 * HOUR)
    )
    result_df = pushdown.fetch_query_results(
        queries_df, fetch_ignoring_range, str(tmp_path), NO_BACKOFF
    )
    expected = [("0", 0, 0), ("0", 5 * HOUR, 50 * HOUR), ("1", 5 * HOUR, 1)]
    assert collect_tuples(result_df, "saved_id", "ts", "value") == expected
    failed_df = spark.read.parquet(str(tmp_path / "unanswered"))
    assert collect_tuples(failed_df, "saved_id", "status") == [("2", 400)]


def test_expression_requests_batch_hosts_and_set_fill_policy(spark):
    fill_policies = {
        None: {"policy": "nan"},
        "0": {"policy": "zero"},
        "2": {"policy": "scalar", "value": 2},
    }
    expressions_df = make_df(
        spark,
        "saved_expressions",
        [(f"e{vpol}", ["a", "b"], "m1/m2", vpol) for vpol in fill_policies],
    )
    hostnames = [f"h{i:03}" for i in range(450)]
    hosts_df = make_df(spark, "host string", zip(hostnames * 2))
    requests = pushdown.expression_requests(
        expressions_df, hosts_df, TimeRange.of(at(0), at(HOUR))
    ).collect()

    for vpol, policy in fill_policies.items():
        payloads = [
            json.loads(row.request) for row in requests if row.saved_id == f"e{vpol}"
        ]
        host_filters = [
            payload["filters"][0]["tags"][0]["filter"] for payload in payloads
        ]
        assert len(host_filters) == 3
        assert sorted("|".join(host_filters).split("|")) == hostnames
        assert payloads[0]["metrics"][1] == {
            "id": "m2",
            "metric": "b",
            "filter": "f1",
            "fillPolicy": policy,
        }
        assert payloads[0]["expressions"] == [{"id": f"e{vpol}", "expr": "m1/m2"}]


def test_collapsed_responses_have_one_series_and_no_meta(spark, made_up_dir):
    parsed_df = check_expression_responses(
        read_table(spark, made_up_dir, "expr_responses").filter("response_id = 1")
    )
    output = json.loads(collapsed_documents(collapse_outputs(parsed_df)).first().doc)[
        "outputs"
    ][0]
    dps = [
        [START_MS + offset_ms, value]
        for offset_ms, value in enumerate([3.5, 2, "NaN", None])
    ]
    assert output == {
        "id": "sum",
        "alias": "Expression sum",
        "dps": dps,
        "dpsMeta": {"series": 1},
        "meta": [],
    }


def test_http_store_posts_json_and_returns_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Content-type") == "application/json"
        raise urllib.error.HTTPError(
            request.full_url,
            503,
            "",
            None,
            io.BytesIO(request.full_url.encode() + request.data),
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Placeholder URL; no network request is made.
    store = HttpStore("http://store.invalid/")
    assert store.put(sending.Attempt("[]", 1, {})) == 503
    assert store.query_expression("{}") == (503, "http://store.invalid/api/query/exp{}")
