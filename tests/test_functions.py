"""Tests for the tag, time, number, JSON and arithmetic column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array_size, col, lit, unix_millis

from tagtide.functions import documents, numbers, tags, times
from tagtide.functions.arithmetic import parse_arithmetic
from tests.rows import INF, NAN, START, make_df, collect_tuples

START_MS = int(START.timestamp()) * 1000


def apply(spark, data_type: str, inputs: list, column_fn) -> list:
    df = make_df(spark, f"place int, cell {data_type}", enumerate(inputs))
    return [
        result
        for _, result in collect_tuples(
            df.select("place", column_fn(col("cell")).alias("out"))
        )
    ]


def test_series_key_ignores_tag_order_and_uses_minimal_json_escaping(spark):
    tag_maps = [{"b": "fjärd", "a": 'x"\\'}, {"a": 'x"\\', "b": "fjärd"}, {}, None]
    key = '{"a":"x\\"\\\\","b":"fjärd"}'
    assert apply(spark, tags.TAGS_TYPE, tag_maps, tags.series_key) == [
        key,
        key,
        "{}",
        "{}",
    ]


@pytest.mark.parametrize(
    "moment",
    [
        START,
        datetime(2024, 3, 4),
        "2024-03-04",
        "2024-03-04T01:00+01:00",
        START_MS,
        str(START_MS // 1000),
        "90m-ago",
    ],
)
def test_epoch_ms_accepts_all_timestamp_formats(moment):
    assert times.epoch_ms(moment, now_ms=START_MS + 90 * times.MINUTE) == START_MS


@pytest.mark.parametrize("text", [None, "", "h", "6", "0s", "1.5h", "-1h", "1y", "1h "])
def test_rejects_invalid_intervals(text):
    with pytest.raises(ValueError):
        times.Interval.parse(text)


def test_relative_bounds_use_same_reference_time():
    last_hour = times.TimeRange.of("1h-ago", "now")
    assert last_hour.end_ms - last_hour.start_ms == times.HOUR


def test_from_epoch_infers_unit_from_magnitude(spark):
    epochs = [10**10 - 1, 10**10, -5, -(10**10), 10**13, -(2**63), None]
    actual = apply(
        spark, "bigint", epochs, lambda epoch: unix_millis(times.from_epoch(epoch))
    )
    assert actual == [10**13 - 1000, 10**10, -5000, -(10**10), None, None, None]


@pytest.mark.parametrize(
    ("interval", "start"),
    [
        ("1d", date(1969, 12, 31)),
        ("1w", date(1969, 12, 25)),
        ("quarter", date(1969, 10, 1)),
        ("year", date(1969, 1, 1)),
    ],
)
def test_floor_time_rounds_down_in_utc_before_unix_epoch(spark, interval, start):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    assert apply(
        spark,
        "timestamp",
        [pre_epoch_ts],
        lambda ts: times.utc_day(times.floor_time(ts, interval)),
    ) == [start]


def test_number_parsing_is_strict(spark):
    inputs = [
        ".5",
        "+7",
        " 1e3 ",
        "-NaN",
        "-inf",
        "INFINITY",
        "",
        "-",
        "12,5",
        "0x1F",
        "3.5f",
        "٣",
        None,
    ]
    assert (
        apply(spark, "string", inputs, numbers.parse_number)
        == [0.5, 7, 1000, "NaN", -INF, INF] + [None] * 7
    )
    assert (
        apply(spark, "string", inputs, numbers.parse_decimal)
        == [0.5, 7, 1000] + [None] * 10
    )


def test_is_finite_is_false_for_null_nan_and_infinity(spark):
    values = [-0.0, 1e308, None, NAN, INF, -INF]
    assert apply(spark, "double", values, numbers.is_finite) == [True] * 2 + [False] * 4


@pytest.mark.parametrize("policy", ["previous", "NaN", "inf", "", None, True, [0]])
def test_rejects_invalid_fill_policies(policy):
    with pytest.raises(ValueError):
        numbers.validate_fill_policy(policy)


def test_array_elements_requires_well_formed_json_array(spark):
    # The malformed documents are synthetic test data.
    bodies = [
        " [NaN, null] ",
        "[]",
        "[1",
        "[1]]",
        "[1]}",
        "[1] x",
        "{}",
        "['a']",
        "null",
        "",
        None,
    ]
    actual = apply(
        spark, "string", bodies, lambda body: array_size(documents.array_elements(body))
    )
    assert actual == [2, 0] + [None] * 9


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1 + m1 * 2", [7, 1, None, "NaN"]),
        ("-(m1--007)/\n.5", [-20, -14, None, "NaN"]),
        ("3 / m1", [1, None, None, "NaN"]),
        ("m1 / 0", [None] * 4),
    ],
)
def test_arithmetic(spark, text, expected):
    assert (
        apply(
            spark,
            "double",
            [3, 0, None, NAN],
            lambda m1: parse_arithmetic(text, {"m1": m1}),
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "()",
        "m2",
        "M1",
        "m1 +",
        "1 2",
        "2m1",
        "m1(2)",
        "m1 ** 2",
        "m1 // 2",
        "m1 % 2",
        "abs(m1)",
        "m1 # x",
    ],
)
def test_rejects_invalid_arithmetic_expressions(spark, text):
    with pytest.raises(ValueError):
        parse_arithmetic(text, {"m1": lit(1.0)})
