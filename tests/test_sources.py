"""Tests for source readers, parsers and quarantining of invalid records."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tagtide.jobs import expressions, ingest, querying
from tagtide.remote.payloads import call_batches
from tagtide.remote.send_log import delivered_per_metric, classify_requests
from tagtide.sources import responses
from tagtide.sources.csv_files import read_csv
from tagtide.sources.frames import FrameMapping, frame_to_points
from tagtide.sources.put_bodies import parse_put_bodies
from tagtide.sources.put_calls import calls_to_points, validate_calls
from tagtide.sources.quarantine import valid_rows
from tagtide.sources.tables import read_table
from tests.rows import START, at, collect_series, make_df, collect_tuples

EPOCH = int(START.timestamp())


@pytest.fixture
def boats(tmp_path):
    path = tmp_path / "boats.csv"
    path.write_text(
        'built,hull.code,length,note\n"1998","007",7.5,"two ""masts"", red"\n\n2004,011,9\n'
    )
    return str(path)


def test_csv_type_inference_ignores_quoting(spark, boats):
    records_df = read_csv(spark, boats, declared="`hull.code` string")
    assert [dtype for _, dtype in records_df.dtypes] == [
        "int",
        "string",
        "double",
        "string",
    ]
    assert collect_tuples(records_df, "*") == [
        (1998, "007", 7.5, 'two "masts", red'),
        (2004, "011", 9, None),
    ]
    declared_df = read_csv(spark, boats, declared="built double, length int")
    assert collect_tuples(declared_df, "built", "length") == [(1998, None), (2004, 9)]


@pytest.mark.parametrize("elsewhere", ["231", "231.5", "n/a"])
def test_field_parsing_is_independent_of_other_files(spark, tmp_path, elsewhere):
    (tmp_path / "a.csv").write_text("id,volts,kwh\n1,230.0,3.5f\n2,230,3.5\n")
    (tmp_path / "b.csv").write_text(f"id,volts,kwh\n3,{elsewhere},{elsewhere}\n")
    records_df = read_csv(spark, str(tmp_path), declared="volts int, kwh double")
    assert collect_tuples(records_df)[:2] == [(1, None, None), (2, 230, 3.5)]


def test_explicit_schema_overrides_inference(spark, boats):
    records_df = read_csv(spark, boats, "year string, code int, length int")
    assert collect_tuples(records_df) == [("1998", 7, None), ("2004", 11, 9)]


@pytest.mark.parametrize(
    ("kind", "cell"),
    [
        ("timestamp", START.replace(microsecond=999)),
        ("timestamp_ntz", START.replace(tzinfo=None)),
        ("date", date(2024, 3, 4)),
        ("int", int(START.timestamp())),
        ("bigint", int(START.timestamp()) * 1000),
        ("string", "2024-03-04 00:00:00"),
    ],
)
def test_all_time_column_types_are_read_as_utc(spark, kind, cell):
    df = make_df(spark, f"`seen.at` {kind}, `a.b` int", [(cell, 3)])
    assert collect_series(frame_to_points(df, FrameMapping("seen.at", ["a.b"]))) == {
        0: 3
    }


@pytest.mark.parametrize(
    "mapping",
    [
        FrameMapping("when", ["v"]),
        FrameMapping("t", []),
        FrameMapping("t", ["v"], ["site"]),
        FrameMapping("t", ["v", "v"], metric="name"),
        FrameMapping("v", ["v"]),
        FrameMapping("t", ["t"]),
    ],
)
def test_invalid_mappings_are_rejected(spark, mapping):
    with pytest.raises(ValueError):
        frame_to_points(
            make_df(spark, "t timestamp, v double, name string", []), mapping
        )


@pytest.mark.parametrize(
    ("job", "folder", "expected"),
    [
        (ingest.csv_to_store, "quarantine", {"no_time": 2}),
        (
            ingest.events_insert,
            "quarantine",
            {"no_time": 1, "no_metric": 1, "no_value": 1},
        ),
        (ingest.period_tables_load, "quarantine", {"unreadable_label": 7}),
        (
            ingest.responses_import,
            "quarantine",
            {"failed_status": 2, "unreadable_body": 3},
        ),
        (
            expressions.expression_responses_collapse,
            "quarantine",
            {"failed_status": 2, "unreadable_body": 3},
        ),
        (
            querying.saved_queries_run,
            "skipped",
            {
                "unreadable_start": 4,
                "unknown_aggregator": 3,
                "no_metric": 1,
                "no_tags": 1,
            },
        ),
    ],
)
def test_invalid_records_are_quarantined_with_reason(
    spark, made_up_dir, tmp_path, job, folder, expected
):
    job(spark, made_up_dir, str(tmp_path))
    assert Counter(pq.read_table(tmp_path / folder)["reason"].to_pylist()) == expected


def test_each_call_is_written_once_as_valid_or_rejected(spark, made_up_dir, tmp_path):
    ingest.put_rejects(spark, made_up_dir, str(tmp_path))
    outcomes = collect_tuples(
        spark.read.parquet(str(tmp_path / "calls")), "call_id", "side"
    )
    assert outcomes == list(enumerate(["valid"] * 6 + ["rejected"] * 15, start=1))


def test_rejected_elements_preserve_source_text(spark, made_up_dir):
    parsed_df = parse_put_bodies(read_table(spark, made_up_dir, "put_bodies")).filter(
        "request_id IN (3, 7)"
    )
    actual = collect_tuples(parsed_df, "request_id", "position", "reason", "source")
    assert [row[2] for row in actual[:5]] == [
        "bad_metric",
        *["bad_value"] * 2,
        *["bad_timestamp"] * 2,
    ]
    assert actual[5] == (3, 5, "bad_metric", "5")
    assert actual[-2:] == [(3, 8, None, None), (7, None, "unreadable_body", "busy")]


def test_duplicate_json_keys_do_not_invalidate_write_request(spark):
    # Synthetic request body.
    body = f"""[
        {{"timestamp": {EPOCH}, "metric": "m", "value": NaN}},
        {{"timestamp": {EPOCH + 1}, "metric": "old", "metric": "m", "value": NaN,
          "tags": {{"k": "a", "j": "NaN", "k": "b"}}}},
        {{"timestamp": {EPOCH + 2}, "metric": "m", "value": "NaN"}}, 5, null]"""
    requests_df = make_df(
        spark, "put_bodies", [(1, START, body), (2, START, body[:-1])]
    )
    parsed_df = parse_put_bodies(requests_df)
    assert collect_tuples(valid_rows(parsed_df), "ts", "metric", "value", "tags") == [
        (0, "m", "NaN", []),
        (1, "m", "NaN", [("j", "NaN"), ("k", "b")]),
    ]
    reasons = [
        reason
        for *_, reason in collect_tuples(parsed_df, "request_id", "position", "reason")
    ]
    assert reasons == [
        None,
        None,
        "bad_value",
        "bad_metric",
        "bad_metric",
        "unreadable_body",
    ]

    log_df = make_df(spark, "send_log", [])
    assert collect_tuples(
        delivered_per_metric(requests_df, log_df), "metric", "points"
    ) == [("m", 3)]
    outcomes = collect_tuples(
        classify_requests(requests_df, log_df, 5), "n_points", "outcome"
    )
    assert outcomes == [(5, "resent"), (None, "unreadable")]


def test_duplicate_response_timestamps_keep_max_value(spark):
    dps = f'"{EPOCH}": 1, "{EPOCH}": 7, "{EPOCH}": 2, "{EPOCH + 1}": NaN, "{EPOCH + 1}": "9"'
    body = f'[{{"metric": "a", "dps": {{{dps}}}}}, {{"metric": "b", "dps": {{"{EPOCH}": 3}}}}]'
    parsed_df = responses.check_query_responses(
        make_df(spark, "query_responses", [(1, START, 200, body)])
    )
    result_df = responses.deduplicate_responses(responses.response_entries(parsed_df))
    assert collect_tuples(result_df, "metric", "ts", "value") == [
        ("a", 0, 7),
        ("a", 1, "NaN"),
        ("b", 0, 3),
    ]


@pytest.mark.parametrize(
    ("rest", "second_key"),
    [
        ("", "{}"),
        (', "meta": []', "{}"),
        (', "meta": [{"index": 2, "tags": {"k": "v"}}]', '{"k":"v"}'),
        (
            ', "id": "e", "meta": [{"index": 2, "tags": {"k": "u", "k": "v"}}]',
            '{"k":"v"}',
        ),
    ],
)
def test_parses_all_expression_response_values(spark, rest, second_key):
    body = f'{{"outputs": [{{"id": "e", "dps": [[{EPOCH}000, 1, 2.5], [{EPOCH}500, NaN]]{rest}}}]}}'
    responses_df = make_df(
        spark, "expr_responses", [(1, START, 200, body), (2, START, 200, body[:-1])]
    )
    parsed_df = responses.check_expression_responses(responses_df)
    assert collect_tuples(
        responses.output_entries(parsed_df), "ts", "series_no", "series_key", "value"
    ) == [
        (0, 1, "{}", 1),
        (0, 2, second_key, 2.5),
        (0.5, 1, "{}", "NaN"),
    ]
    collapsed_df = responses.collapsed_rows(responses.collapse_outputs(parsed_df))
    assert collect_series(collapsed_df) == {0: 3.5, 0.5: "NaN"}


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_write_calls_accept_timestamp_and_numeric_arrays(spark, kind):
    schema = (
        "call_id long, called_at timestamp, metric string, tags map<string,string>,"
    )
    timestamps = [at(0.0019), at(5 - EPOCH)]
    calls = [
        (1, START, "m", None, timestamps, [1.5, 1e300]),
        (2, START, "m", None, [None], [1.0]),
    ]
    validated_df = validate_calls(
        make_df(spark, f"{schema} timestamps array<{kind}>, vals array<double>", calls)
    )
    assert collect_tuples(validated_df, "call_id", "reason") == [
        (1, None),
        (2, "bad_timestamp"),
    ]
    assert collect_series(calls_to_points(valid_rows(validated_df))) == {
        0.001: 1.5,
        5 - EPOCH: 1e300,
    }
    assert (
        f'"timestamp":{EPOCH}001'
        in call_batches(valid_rows(validated_df)).first().payload
    )


def test_well_typed_responses_skip_variant_parsing_with_same_results(
    spark, monkeypatch
):
    def make_body(metric='"m"', tags='"a":"b"', dps='"1":1', extra=""):
        return f'[{{"metric":{metric},"tags":{{{tags}}},{extra}"dps":{{{dps}}}}}]'

    def parse_bodies(bodies):
        rows = [
            (response_id, START, 200, body) for response_id, body in enumerate(bodies)
        ]
        parsed_df = responses.check_query_responses(
            make_df(spark, "query_responses", rows)
        )
        entries_df = responses.response_entries(parsed_df).drop("tags")
        string_values_df = entries_df.withColumn("value", col("value").cast("string"))
        return collect_tuples(parsed_df, "response_id", "reason"), collect_tuples(
            string_values_df
        )

    typed_bodies = [
        "[]",
        make_body(
            r'"größe"', r'"z":"\"\n\\","a":"😀"', '"1":0.1,"2":-1.5E-20,"3":-0.0,"-4":7'
        ),
        make_body(tags='"a":"b","a":"c"', dps='"1":1,"1":2,"12345678901234":3'),
        make_body(tags="", extra='"aggregateTags":["host"],'),
        make_body(dps=",".join(f'"{n}":{n / 7}' for n in range(20_000))),
    ]
    # Synthetic bodies with wrong types or invalid JSON.
    malformed_bodies = [
        *[
            make_body(dps=f'"1":{value},"2":2')
            for value in ('"12"', '"NaN"', "NaN", "true", "01")
        ],
        make_body(metric="12"),
        make_body(tags='"a":1.50'),
        make_body()[:-1],
        make_body() + "x",
    ]
    assert parse_bodies(typed_bodies + malformed_bodies) == parse_bodies(
        [f" {body}" for body in typed_bodies + malformed_bodies]
    )

    expected = parse_bodies(typed_bodies)
    original_array_elements = responses.array_elements
    monkeypatch.setattr(
        responses,
        "array_elements",
        lambda _, schema: original_array_elements(lit(""), schema),
    )
    assert len(expected[1]) == 20_007 and parse_bodies(typed_bodies) == expected
