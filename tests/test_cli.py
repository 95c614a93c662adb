"""End-to-end CLI tests, from CSV ingestion to query results."""

import json
from types import SimpleNamespace

import pytest

from tagtide.cli import build_parser, main
from tagtide.jobs.registry import discover_jobs
from tagtide.remote.standins import FolderStore, FlakySender
from tagtide.store.points import PointStore
from tests.rows import DAY, HOUR, collect_series, make_points, series, collect_tuples


@pytest.fixture
def result(spark, tmp_path):
    def run_cli(*args: str):
        main(["--output", str(tmp_path / "result"), *args])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_cli


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    lines = [
        "time,site,used,made",
        "2024-03-04 00:00:00,a,4,1",
        "2024-03-04 00:00:00,b,6,2",
        "2024-03-04 01:00:00,a,5,",
    ]
    (base_dir / "power.csv").write_text("\n".join(lines))
    mapping_args = [
        "--time",
        "time",
        "--values",
        "used",
        "made",
        "--tags",
        "site",
        "--prefix",
        "power.",
    ]
    main(
        [
            "load-csv",
            str(base_dir / "power.csv"),
            str(base_dir / "store"),
            *mapping_args,
        ]
    )
    (base_dir / "rain fall.csv").write_text(" DATE, Ås\r\n2024M03,7\r\n2024M04,-\r\n")
    main(["load-periods", str(base_dir / "rain fall.csv"), str(base_dir / "store")])
    return str(base_dir / "store")


def test_read(result, store):
    assert collect_series(
        result("read", store, "--metric", "rain fall", "--tag", "name=Ås|Bø")
    ) == {-3 * DAY: 7}


def test_query(result, store):
    sub_query = '{"metric": "power.used", "tags": {}, "aggregator": "sum"}'
    assert collect_series(
        result("query", store, sub_query, "--merge", "--now", "2024-03-04 01:00")
    ) == {0: 10, HOUR: 5}


def test_query_returns_long_format_and_prunes_metric_partitions(spark, store):
    sub_query = '{"metric": "power.made", "tags": {}, "aggregator": "sum"}'
    args = build_parser().parse_args(
        ["query", store, sub_query, "--start", "2024-03-01"]
    )
    result_df = args.action(spark, args)
    assert collect_series(result_df) == {0: 3}
    assert ["power.made" in path for path in result_df.inputFiles()] == [True]


@pytest.mark.parametrize(
    "arguments",
    [
        [
            "query",
            '{"metric": "power.made", "tags": {}, "aggregator": "sum", "align": "linear"}',
        ],
        [
            "expression",
            "power.made=m1",
            '--operand={"metric": "power.made", "tags": {}}',
        ],
    ],
)
def test_results_can_be_written_as_json(spark, store, tmp_path, arguments):
    main(
        [
            arguments[0],
            store,
            *arguments[1:],
            "--start",
            "2024-03-04",
            "--json",
            f"{tmp_path}/out",
        ]
    )
    (line,) = spark.read.text(f"{tmp_path}/out").collect()
    assert json.loads(line.value) == {
        "metric": "power.made",
        "tags": {},
        "dps": {"1709510400000": 3},
    }


def test_relabel(spark, result, tmp_path):
    PointStore(spark, f"{tmp_path}/store").upsert(
        make_points(spark, series("old.m", {0: 1}))
    )
    main(["relabel", f"{tmp_path}/store", '{"metric_prefixes": {"old.": ""}}'])
    assert collect_tuples(result("read", f"{tmp_path}/store"), "metric") == [("m",)]


def test_expression(result, store):
    operands = [
        f'--operand={{"metric": "power.{name}", "tags": {{}}}}'
        for name in ("used", "made")
    ]
    net_df = result(
        "expression",
        store,
        "net=m1 - m2",
        *operands,
        "--fill",
        "0",
        "--start",
        "2024-03-04",
    )
    assert collect_series(net_df) == {0: 7, HOUR: 5}


def test_suggest(result, store):
    assert collect_tuples(result("suggest", store, "--kind", "tag_keys")) == [
        (1, "name"),
        (2, "site"),
    ]


def test_invalid_query_exits_with_usage_error(store, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                store,
                '{"metric": "power.used", "tags": {}, "aggregator": "total"}',
            ]
        )
    assert "unknown aggregator 'total'" in capsys.readouterr().err


def test_missing_store_exits_with_usage_error(store, capsys):
    with pytest.raises(SystemExit):
        main(["read", f"{store}s"])
    assert "no point store" in capsys.readouterr().err


@pytest.mark.parametrize(("command", "metrics"), [("pull", ["m"]), ("mirror", [])])
def test_fetch_and_push(spark, result, tmp_path, monkeypatch, command, metrics):
    remote = FolderStore.publish(
        make_points(spark, series("m", {0: 1, HOUR: 2})), f"{tmp_path}/remote"
    )
    sender = FlakySender(lambda batch: 1)
    fake_store = SimpleNamespace(query=remote.query, suggest=remote.suggest, put=sender)
    monkeypatch.setattr("tagtide.cli.HttpStore", lambda url: fake_store)
    main(
        [command, "unused", f"{tmp_path}/store", *metrics, "--now", "2024-03-04 01:00"]
    )
    receipts_df = result("push", f"{tmp_path}/store", "unused", f"{tmp_path}/receipts")
    assert collect_tuples(receipts_df, "n_points", "attempts", "accepted") == [
        (2, 2, True)
    ]


def test_jobs_are_listed_and_run(result, made_up_dir, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert (
        result("run", "suggest_metrics", made_up_dir, "--set", "limit=2").count() == 2
    )
