"""Test that streaming jobs reach the same final state regardless of arrival order or crashes."""

import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_array_length, rand

from tagtide.jobs.common import HOST_METRICS
from tagtide.jobs.plain_sql import load_job_sql
from tagtide.remote.standins import NO_BACKOFF, FlakySender
from tagtide.sources.tables import read_table
from tagtide.store.journal import Journal
from tagtide.store.points import PointStore
from tagtide.store.table import Table
from tagtide.streaming.anomalies import AdaptiveAnomalies
from tagtide.streaming.base import replay
from tagtide.streaming.derived import HourlyAggregates, LatestValues, LiveExpression
from tagtide.streaming.rates import LiveRates
from tagtide.streaming.transfer import Forwarder, PutIngest
from tagtide.streaming.watch import (
    BaselineScores,
    IngestLag,
    WriteDeduplicator,
    ThresholdEpisodes,
    save_baselines,
)
from tests.compare import (
    to_sorted_pandas,
    assert_same_rows,
    connect_duckdb,
    reference_anomaly_scores,
)
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    at,
    collect_series,
    series,
    collect_tuples,
    writes,
)

THRESHOLDS = {"cpu.user": 80, "http.latency": 200}


def with_random_arrival(df):
    """Add a random ``arrival`` ordering column, so duplicate rows also arrive separately."""
    return df.withColumn("arrival", (rand(1) * 1e9).cast("bigint"))


def replay_with_crash(df, order_by, make_job, monkeypatch, after_commits: int):
    """Crash the job right after ``after_commits`` commits, then resume with a new instance."""
    commits = []

    def inject_failure(original_append):
        def append_and_maybe_fail(table, *args):
            commits.append(original_append(table, *args))
            if len(commits) == after_commits:
                raise RuntimeError("stopped")
            return commits[-1]

        return append_and_maybe_fail

    for store_cls in (Table, Journal):
        monkeypatch.setattr(store_cls, "append", inject_failure(store_cls.append))
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(df, order_by, make_job())
    return replay(df, order_by, make_job())


def assert_matches_sql(actual, data_dir: str, job_name: str) -> None:
    expected: pa.Table = (
        connect_duckdb(data_dir).sql(load_job_sql(job_name)).to_arrow_table()
    )
    columns = [name for name in expected.schema.names if name in actual.columns]
    assert_same_rows(actual.select(columns).toArrow(), expected.select(columns))


@pytest.mark.parametrize(
    ("name", "kind", "arguments"),
    [
        ("stream_downsample", HourlyAggregates, ()),
        ("stream_latest_value", LatestValues, ()),
        ("stream_expression", LiveExpression, (["cpu.user", "cpu.system"], "m1 + m2")),
        ("stream_threshold_alerts", ThresholdEpisodes, (THRESHOLDS, "90m")),
        ("stream_ingest_lag", IngestLag, ()),
    ],
)
def test_results_match_sql_with_out_of_order_input_and_crash(
    spark, made_up_dir, tmp_path, monkeypatch, name, kind, arguments
):
    writes_df = with_random_arrival(read_table(spark, made_up_dir, "points"))
    actual = replay_with_crash(
        writes_df,
        "arrival",
        lambda: kind(spark, str(tmp_path), *arguments),
        monkeypatch,
        3,
    )
    assert_matches_sql(actual, made_up_dir, name)


def test_baseline_scores_count_each_write_once(
    spark, made_up_dir, tmp_path, monkeypatch
):
    writes_df = read_table(spark, made_up_dir, "points")
    baselines_dir = str(tmp_path / "baselines")
    is_history = col("received_at") < at(4 * DAY)
    save_baselines(writes_df.where(is_history), baselines_dir)
    live_df = with_random_arrival(writes_df.where(~is_history))
    actual = replay_with_crash(
        live_df,
        "arrival",
        lambda: BaselineScores(spark, str(tmp_path), baselines_dir),
        monkeypatch,
        2,
    )
    assert_matches_sql(actual, made_up_dir, "stream_baseline_scoring")


def test_ingest_quarantines_each_invalid_record_once(
    spark, made_up_dir, tmp_path, monkeypatch
):
    def make_job():
        return PutIngest(
            spark, str(tmp_path), PointStore(spark, str(tmp_path / "store"))
        )

    requests = read_table(spark, made_up_dir, "put_bodies")
    actual = replay_with_crash(
        with_random_arrival(requests.union(requests)),
        "arrival",
        make_job,
        monkeypatch,
        3,
    )
    assert_matches_sql(actual, made_up_dir, "stream_put_ingest")
    assert make_job().rejects().count() == 8 + 7


@pytest.mark.parametrize("after_commits", [3, 4])
def test_rates_recover_from_crash_before_or_after_state_commit(
    spark, tmp_path, monkeypatch, after_commits
):
    def make_job():
        return LiveRates(spark, str(tmp_path))

    arrivals = [
        (0, 0),
        (10, 10),
        (5, 99),
        (10, 99),
        (30, NAN),
        (20, 40),
        (15, 99),
        (40, 0),
        (50, 5),
    ]
    writes_df = writes(spark, [("m", {}, *arrival) for arrival in arrivals])
    actual = replay_with_crash(
        writes_df.union(writes_df), "write_id", make_job, monkeypatch, after_commits
    )
    assert collect_series(actual) == {10: 1, 20: 3, 40: -2, 50: 0.5}
    assert collect_series(make_job().set_aside()) == {5: 99, 10: 99, 15: 99}


def test_late_breach_merges_two_episodes(spark, tmp_path):
    writes_df = writes(
        spark, series("m", {60: 2, 180: 3, 240.001: 4, 1000: 1, 120: 5, 0: 2})
    )
    actual = replay(
        writes_df,
        "write_id",
        ThresholdEpisodes(spark, str(tmp_path), {"m": 1}, gap="1m"),
    )
    assert collect_tuples(actual, "first_ts", "last_ts", "n_breaches", "peak") == [
        (0, 180, 4, 5),
        (240.001, 240.001, 1, 4),
    ]


def test_forwarder_retains_undelivered_batches(spark, tmp_path):
    job = Forwarder(
        spark,
        str(tmp_path),
        FlakySender(lambda batch: 5 * (batch["metric"] == "b")),
        NO_BACKOFF,
    )
    received = replay(
        writes(spark, series("a", {n: n for n in range(41)}) + series("b", {0: 1})),
        "write_id",
        job,
        1,
    )
    assert collect_series(received) == {n: n for n in range(41)}
    assert job.sent.read().select(F.max(json_array_length("payload"))).first()[0] <= 20
    assert job.refused().count() == 1


def test_anomaly_scores_match_batch_reference_on_deduplicated_points(
    spark, made_up_dir, tmp_path, monkeypatch
):
    def make_job():
        return AdaptiveAnomalies(spark, str(tmp_path), HOST_METRICS)

    writes_df = with_random_arrival(read_table(spark, made_up_dir, "points"))
    actual = to_sorted_pandas(
        replay_with_crash(writes_df, "arrival", make_job, monkeypatch, 7)
    )
    expected = reference_anomaly_scores(made_up_dir)
    assert list(zip(actual.host, actual.ts)) == list(expected.index)
    assert_allclose(actual.score, expected, rtol=1e-6)


def test_anomaly_score_is_removed_for_retracted_hour(spark, tmp_path):
    writes_df = writes(
        spark,
        series("m", {0: 1, 9 * DAY: 2}, host="a") + series("m", {0: None}, host="a"),
    )
    job = AdaptiveAnomalies(spark, str(tmp_path), ["m"])
    for i in range(3):
        job.absorb(writes_df.where(f"write_id = {i}"), f"batch-{i}")
    assert collect_tuples(job.read(), "host", "ts") == [("a", 9 * DAY)]


def test_deduplicator_is_append_only_and_prunes_day_partitions(
    spark, tmp_path, monkeypatch
):
    deduplicator = WriteDeduplicator(spark, str(tmp_path), "metric string")
    scans = []
    scan = Journal._scan
    monkeypatch.setattr(
        Journal, "_scan", lambda *args: scans.append(args[1]) or scan(*args)
    )
    writes_df = writes(spark, series("m", {n * DAY / 2: 1 for n in range(40)})).drop(
        "tags"
    )
    for i in range(40):
        new_df = deduplicator.first_seen(
            writes_df.where(f"write_id IN ({i}, {i // 2 * 2})"), f"b{i}"
        )
    assert collect_tuples(new_df, "write_id") == [(39,)]
    assert max(map(len, scans)) == 1
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == deduplicator.journal.read().count()
        == 40
    )


def test_late_write_does_not_read_unaffected_hours_or_old_episodes(spark, tmp_path):
    writes_df = writes(
        spark, series("m", {0: 5, 3 * DAY: 5, 3 * DAY + 6 * HOUR: 5, 3 * DAY + 1: 7})
    )
    hourly = HourlyAggregates(spark, f"{tmp_path}/hourly")
    episodes = ThresholdEpisodes(spark, f"{tmp_path}/alerts", {"m": 1}, gap="1m")
    for job in (hourly, episodes):
        job.absorb(job.prepare(writes_df.where("write_id < 3")), "first")

    late_partition = f"span_no={int(at(3 * DAY).timestamp()) // (6 * HOUR)}"
    unaffected_files = [
        file
        for file in tmp_path.glob("hourly/*/log/**/*.parquet")
        if late_partition not in str(file)
    ]
    unaffected_files += tmp_path.glob("alerts/episodes/**/day=2024-03-04/*.parquet")
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    assert len(original_contents) == 3
    for file in original_contents:
        # Corrupt the file so that any attempt to read it fails the test.
        file.write_bytes(b"not parquet")
    for job in (hourly, episodes):
        job.absorb(job.prepare(writes_df.where("write_id = 3")), "late")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_tuples(hourly.read(), "n", "max_value") == [(1, 5), (1, 5), (2, 7)]
    assert collect_tuples(episodes.read(), "n_breaches", "peak") == [
        (1, 5),
        (1, 5),
        (2, 7),
    ]


def test_job_runs_in_background(spark, tmp_path):
    writes_df = writes(spark, series("m", {0: 1, 5: 2}))
    writes_df.write.parquet(str(tmp_path / "feed"))
    job = LatestValues(spark, str(tmp_path / "job"))
    (query,) = job.start(
        spark.readStream.schema(writes_df.schema).parquet(str(tmp_path / "feed")),
        "100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    assert collect_series(job.read()) == {5: 2}


def test_state_partitions_are_applied_and_session_config_is_preserved(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    job = LatestValues(session, str(tmp_path), state_partitions=7)
    replay(writes(session, series("m", {0: 1})), "write_id", job)
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == 7
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_zero_variance_baselines_produce_null_scores(spark, tmp_path, scattered):
    constants = [round(10 + 0.37 * n, 2) for n in range(50)]
    history = [
        row for c in constants for row in series(str(c), dict.fromkeys(range(47), c))
    ]
    save_baselines(writes(spark, history), f"{tmp_path}/baselines")
    job = BaselineScores(spark, str(tmp_path), f"{tmp_path}/baselines")
    job.absorb(writes(spark, [(str(c), {}, DAY, 0) for c in constants]), "only")
    assert collect_tuples(job.read(), "score") == [(None,)] * 50
