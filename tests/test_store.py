"""Tests for persisted tables: round trips, idempotency, failure recovery and partition isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tagtide.runtime import materialize, get_shared_dir
from tagtide.store import table as table_module
from tagtide.store.points import Layout, PointStore
from tagtide.store.relabel import Relabelling, relabel
from tagtide.store.rollups import Rollups
from tagtide.store.table import Table, upsert_by
from tagtide.store.write_log import WriteLog
from tests.rows import (
    DAY,
    HOUR,
    INF,
    NAN,
    at,
    collect_series,
    make_df,
    make_points,
    series,
    collect_tuples,
    writes,
)


@pytest.fixture
def store(spark, tmp_path):
    return PointStore(spark, str(tmp_path / "a store, with spaces"))


def inject_failure(df):
    """Return a DataFrame that fails the job when a positive value is evaluated."""
    return df.withColumn(
        "value", when(col("value") > 0, raise_error("stopped")).otherwise(0.0)
    )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(metric_buckets=2), Layout(span="year")]
)
def test_edge_case_metrics_and_values_round_trip(spark, tmp_path, layout):
    names = ["", "größe", "Größe", "a/b=c%20", "1e999999999", "x" * 1000]
    points_df = make_points(
        spark,
        [
            row
            for name in names
            for row in series(name, {-DAY: None, 0: NAN, 0.001: -INF}, k="")
        ],
    )
    PointStore(spark, str(tmp_path), layout).upsert(points_df)

    reopened = PointStore(spark, str(tmp_path))
    columns = ("metric", "series_key", "ts", "value")
    assert collect_tuples(reopened.read(), *columns) == collect_tuples(
        points_df, *columns
    )
    assert collect_series(reopened.read("größe", {"k": ""}, start=at(0))) == {
        0: "NaN",
        0.001: -INF,
    }
    assert collect_series(reopened.read("", end=at(0))) == {-DAY: None, 0: "NaN"}
    with pytest.raises(ValueError):
        PointStore(spark, str(tmp_path), Layout(metric_buckets=3))


def test_empty_result_preserves_schema(spark, store):
    empty_df = store.read()
    store.upsert(make_points(spark, series("m", {0: 1})))
    assert empty_df.count() == store.read("other").count() == 0
    assert empty_df.dtypes == store.read("other").dtypes == store.read().dtypes


def test_read_prunes_partitions_by_metric_and_day(spark, store, tmp_path):
    rows = series("cpu", {0: 1, DAY: 2}) + series("mem", {0: 3}) + series("net", {1: 4})
    store.upsert(make_points(spark, rows))
    for file in tmp_path.rglob("*.parquet"):
        if "=mem-" in str(file) or "day=2024-03-04" not in str(file):
            # Corrupt the file so the test fails if it is opened.
            file.write_bytes(b"not parquet")
    for metrics, expected in [
        ("cpu", {0: 1}),
        (["cpu", "net"], {0: 1, 1: 4}),
        ([], {}),
    ]:
        result_df = store.read(metrics, start=at(0), end=at(DAY - 1))
        assert collect_series(result_df) == expected
        assert len(result_df.inputFiles()) == len(expected)


def test_upserts_overwrite_idempotently_and_survive_compaction(spark, store):
    store.upsert(make_points(spark, series("m", {0: 1, 1: 1, DAY: 1})))
    snapshot_df = store.read()
    for _ in range(2):
        store.upsert(make_points(spark, series("m", {1: None, 2: 2})))
    expected = {0: 1, 1: None, 2: 2, DAY: 1}
    assert collect_series(store.read()) == expected
    assert collect_series(snapshot_df) == {0: 1, 1: 1, DAY: 1}

    store.table.compact()
    assert collect_series(store.read()) == expected
    assert len(store.read().inputFiles()) == 2
    obsolete = [Path(folder).name for folder in store.table.obsolete_folders()]
    assert obsolete == ["day=2024-03-04", "commit_no=2", "commit_no=3"]


def test_failed_write_leaves_store_unchanged(spark, store):
    store.upsert(make_points(spark, series("m", {0: 1})))
    update_df = make_points(spark, series("m", {1: 2}))
    with pytest.raises(Exception, match="stopped"):
        store.replace_days(inject_failure(update_df), label="update")
    assert collect_series(store.read()) == {0: 1}
    store.replace_days(update_df, label="update")
    assert collect_series(store.read()) == {1: 2}


def test_commit_without_success_marker_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path), "v int")
    table.append(make_df(spark, "v int", [(1,)]))
    incomplete_commit = table.replace(make_df(spark, "v int", [(2,)]))
    (tmp_path / incomplete_commit.folder / "_SUCCESS").unlink()
    table.append(make_df(spark, "v int", [(3,)]))
    assert collect_tuples(table.read()) == [(1,), (3,)]


def test_fragmented_partitions_are_auto_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT", 3)
    table = Table(spark, str(tmp_path), "k int, v int", fold=upsert_by("k"))
    for batch_no in (1, 2, 3, 3, 4):
        table.append(
            make_df(spark, "k int, v int", [(batch_no % 2, batch_no)]),
            label=f"batch-{batch_no}",
        )
    assert [commit.mode for commit in table.commits()] == ["append"] * 3 + [
        "replace",
        "append",
    ]
    assert collect_tuples(table.read()) == [(0, 4), (1, 3)]

    table.compact()
    obsolete = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete == [f"commit_no={commit_no}" for commit_no in (1, 2, 3, 4)]


def test_replace_days_preserves_other_metrics_and_days(spark, store):
    store.replace_days(
        make_points(spark, series("a", {0: 1, 1: 1, DAY: 1}) + series("b", {0: 1}))
    )
    for _ in range(2):
        store.replace_days(make_points(spark, series("a", {2: 2})), load_no=2)
    assert collect_tuples(store.read(), "metric", "ts", "load_no") == [
        ("a", 2, 2),
        ("a", DAY, 1),
        ("b", 0, 1),
    ]


def test_retention_downsamples_once_and_quarantines_late_writes(spark, store):
    store.upsert(
        make_points(
            spark, series("m", {1: 1, 2: 2, 3: 6, 4: NAN, DAY + 1: 7, 2 * DAY: 8})
        )
    )
    recent_files = [
        name for name in store.read().inputFiles() if "day=2024-03-04" not in name
    ]
    for _ in range(2):
        store.thin_out(before=at(DAY + 60))
    assert len(store.table.commits()) == 2
    assert set(recent_files) < set(store.read().inputFiles())

    store.upsert(make_points(spark, series("m", {0: 11, 1: 1, DAY: 9})))
    store.thin_out(before=at(DAY))
    actual = collect_tuples(store.read(), "ts", "resolution", "n_points", "value")
    assert actual == [
        (0, "1h", 3, 3),
        (DAY, "raw", 1, 9),
        (DAY + 1, "raw", 1, 7),
        (2 * DAY, "raw", 1, 8),
    ]
    quarantined_df = store.too_late.read().filter("reason = 'behind_retention_horizon'")
    assert collect_series(quarantined_df) == {0: 11, 1: 1}


def test_compaction_deduplicates_merges_files_and_is_idempotent(
    spark, store, monkeypatch, scattered
):
    monkeypatch.setattr(table_module, "MIN_FILE_ROWS", 10)
    monkeypatch.setattr(table_module, "FILE_ROWS", 20)
    initial_rows = series("m", dict.fromkeys(range(60), 1)) + series("rare", {0: 1})
    log_df = writes(spark, initial_rows + series("m", {0: None, 60: 2}))
    for batch_filter in ("write_id > 60", "write_id <= 60"):
        store.upsert_writes(log_df.filter(batch_filter))
    rows_before = collect_tuples(store.read(), "metric", "ts", "value")
    assert len(rows_before) == 62 and rows_before[0] == ("m", 0, None)

    for _ in range(2):
        store.table.compact()
    assert [commit.mode for commit in store.table.commits()] == [
        "append",
        "append",
        "replace",
    ]
    assert store.table.versions().count() == 62
    assert collect_tuples(store.files_per_day(), "n_files") in (
        [(1,), (2,)],
        [(1,), (3,)],
    )
    store.upsert_writes(log_df.filter("write_id <= 60"))
    assert collect_tuples(store.read(), "metric", "ts", "value") == rows_before


def test_relabel_is_atomic_and_rewrites_only_affected_partitions(
    spark, store, monkeypatch
):
    rows = series("Old.a", {0: 1, DAY: 2}, Host="x") + series(
        "new.a", {0: None, 1: 3}, host="x"
    )
    rows += series("gone", {0: 4}, dc="dune") + series("new.a", {2 * DAY: 5}, host="x")
    store.upsert_writes(
        writes(spark, [*rows, *series("both", {0: 6}, Host="x", host="Y")])
    )
    rules = Relabelling(
        [{"dc": "dune"}], {"Old.": "new."}, {"Host": "host"}, {"host": {"Y": "y"}}
    )
    unaffected_files = store.read(start=at(2 * DAY)).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, "_balanced", lambda table, df: inject_failure(df))
        relabel(store, rules)
    assert store.read().count() == 7
    for _ in range(2):
        relabel(store, rules)
    assert collect_tuples(
        store.read(), "metric", "series_key", "ts", "value", "n_merged"
    ) == [
        ("both", '{"host":"y"}', 0, 6, 1),
        ("new.a", '{"host":"x"}', 0, None, 2),
        ("new.a", '{"host":"x"}', 1, 3, 1),
        ("new.a", '{"host":"x"}', DAY, 2, 1),
        ("new.a", '{"host":"x"}', 2 * DAY, 5, 1),
    ]
    assert len(store.table.commits()) == 2
    assert store.read("gone").count() == 0
    assert store.read(start=at(2 * DAY)).inputFiles() == unaffected_files


def test_rollups_exclude_overwritten_values_and_empty_buckets(spark, tmp_path):
    log_df = writes(
        spark,
        series("m", {0: 100, 1: 2, HOUR: 3, DAY: 4}) + series("m", {0: 1, DAY: None}),
    )
    rollups = Rollups(spark, str(tmp_path))
    for batch_filter in ("write_id < 4", "write_id >= 4", "write_id < 4"):
        rollups.refresh(log_df.filter(batch_filter))
    columns = ("ts", "n", "sum_value", "max_value")
    assert collect_tuples(rollups.read("1h"), *columns) == [
        (0, 2, 3, 2),
        (HOUR, 1, 3, 3),
    ]
    assert collect_tuples(rollups.read("1d"), *columns) == [(0, 3, 6, 3)]


def test_write_log_pushes_down_affected_hours_filter(spark, tmp_path, capsys):
    writes_df = writes(spark, series("m", {0: 1, HOUR: 2, 1: 3}))
    log = WriteLog(spark, str(tmp_path))
    log.add(writes_df.filter("write_id < 2"))
    affected_df = log.add(writes_df.filter("write_id = 2")).affected_points(
        "series_key", "hour"
    )
    affected_df.explain("formatted")
    assert "EqualTo(hour_no," in capsys.readouterr().out
    assert collect_series(affected_df) == {0: 1, 1: 3}


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in name
        for name in materialize(spark.range(1), "test").inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
