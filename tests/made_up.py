"""Generate a small synthetic dataset that covers every input table and many edge cases.

All hosts, readings and documents are synthetic test data, including the malformed ones.
"""

import json
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import DAY, HOUR, INF, NAN, START, at

PEAK_HOUR_BY_ROLE = {"web": 13, "db": 18, "cache": 22, "batch": 3}
HOSTS = [f"{role}-{number}" for role in PEAK_HOUR_BY_ROLE for number in range(6)]

_EPOCH = int(START.timestamp())
_EDGE_CASE_TAGS = {"mount": '/mnt/"倉庫", a=\\b', "run": "", "Host": "X"}
_COLUMN_TYPES = {
    "tags": pa.map_(pa.string(), pa.string()),
    "power_kw": pa.decimal128(9, 2),
}
_COLUMN_TYPES |= dict.fromkeys(["attempt", "status", "took_ms", "rpm"], pa.int32())


def write_tables(output_dir: Path) -> str:
    """Write all input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    incident_starts = [
        (host, rng.randrange(hour, hour + 40))
        for host in HOSTS
        for hour in (30, 75, 122)
    ]
    tables = {
        "points": (
            "write_id metric tags ts value received_at",
            _points(rng, incident_starts),
        ),
        "incidents": (
            "incident_id host started_at ended_at",
            _make_incidents(incident_starts),
        ),
        "put_calls": (
            "call_id called_at metric tags timestamps vals",
            _make_put_calls(),
        ),
        "put_bodies": ("request_id queued_at body", _make_put_bodies()),
        "send_log": ("request_id attempt status took_ms", _make_send_log()),
        "query_responses": (
            "response_id fetched_at status body",
            _make_query_responses(),
        ),
        "expr_responses": (
            "response_id fetched_at status body",
            _make_expr_responses(),
        ),
        "period_files": ("file_id dataset content", _make_period_files(rng)),
        "meter_files": ("file_id content", _make_meter_files()),
        "pump_readings": (
            "reading_id taken_at site pump rpm flow pressure power_kw",
            _make_pump_readings(rng),
        ),
        "events": ("event_id ts user_id event_type value", _make_events()),
        "saved_queries": (
            "query_id range_start range_end metric aggr tags rate",
            _make_saved_queries(),
        ),
        "saved_expressions": ("expr_id metrics expr vpol", _make_saved_expressions()),
    }
    for table, (column_names, rows) in tables.items():
        data = dict(zip(column_names.split(), zip(*rows), strict=True))
        columns = {
            name: pa.array(column, _COLUMN_TYPES.get(name))
            for name, column in data.items()
        }
        pq.write_table(pa.table(columns), output_dir / f"{table}.parquet")
    return str(output_dir)


def _add_row_ids(rows: list[tuple], repeat: int = 0) -> list[tuple]:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return rows_with_ids + rows_with_ids[:repeat]


def _generate_fleet_writes(rng: random.Random, incident_starts: list[tuple]):
    for host_idx, host in enumerate(HOSTS):
        role = host.partition("-")[0]
        dc = ["alder", "birch", "fjärd", "cedar", "Alder"][host_idx % 5]
        tags = {"host": host, "role": role, "dc": dc, "rack": f"r{host_idx % 3}"}
        for hour in range(7 * 24):
            if rng.random() < 0.04 or (host_idx == 5 and 40 < hour < 70):
                continue
            in_incident = any(
                name == host and 0 <= hour - start < 3
                for name, start in incident_starts
            )
            seasonality = math.cos((hour - PEAK_HOUR_BY_ROLE[role]) / 24 * math.tau)
            load = 35 + 18 * seasonality + 45 * in_incident + rng.gauss(0, 3)
            values = {
                "cpu.user": load,
                "cpu.system": load / 5 + 6 * in_incident + rng.gauss(0, 1),
                "mem.used": 40 if host_idx == 2 else 40 + rng.gauss(0, 2),
                "power.draw": 100 + 2 * load + rng.gauss(0, 5),
            }
            if host_idx < 4:
                values |= {
                    "net.in": hour % 50 * 1e4,
                    "net.out": hour * 7e3,
                    "disk.used": hour / 4 * host_idx,
                }
                values |= {
                    "http.requests": rng.randrange(3),
                    "http.errors": rng.randrange(2),
                }
            for metric, value in values.items():
                yield metric, tags, hour * HOUR + host_idx % 3 * 17.5, round(value, 1)


def _points(rng: random.Random, incident_starts: list[tuple]) -> list[tuple]:
    rows = list(_generate_fleet_writes(rng, incident_starts))
    gateway_tags = {"host": "gate", "rack": "r0"}
    times = {round(DAY + rng.uniform(-4, 4) * HOUR, 3) for _ in range(5000)}
    rows += [
        ("http.latency", gateway_tags, time, round(rng.expovariate(1 / 40), 2))
        for time in sorted(times)
    ]
    rows += [
        ("http.latency", {"rack": "r0"}, time, 5.0 + time % 7)
        for time in (0, DAY + 1, 3 * DAY)
    ]
    for metric in ("app.größe", "App.größe", "app.a/b=c", "appXy", ""):
        rows += [(metric, tags, 5 * DAY, -1.5) for tags in ({}, _EDGE_CASE_TAGS)]
    rows += [
        ("app.void", {}, 60, None),
        ("app.void", {}, 120, NAN),
        ("app.void", {}, 180, -INF),
    ]

    arrivals = [(*row, rng.choice([-3, 5, 9] * 12 + [2 * DAY])) for row in rows]
    for metric, tags, time, value in rng.sample(rows, 400):
        correction = rng.choice([value, 81.5, None, NAN, INF])
        arrivals.append(
            (metric, dict(reversed(tags.items())), time, correction, 3 * DAY)
        )
    arrivals.sort(key=lambda row: row[2] + row[4])
    write_log = [
        (7 * i, metric, tags, at(time), value, at(time + lag))
        for i, (metric, tags, time, value, lag) in enumerate(arrivals)
    ]
    write_log += rng.sample(write_log, 300)
    rng.shuffle(write_log)
    return write_log


def _make_incidents(incident_starts: list[tuple]) -> list[tuple]:
    incidents = [
        (host, at(start * HOUR), at((start + 3) * HOUR))
        for host, start in incident_starts
    ]
    late_ts = at(6 * DAY + 600)
    edge_cases = [
        (None, late_ts, at(7 * DAY)),
        ("web-0", late_ts, None),
        ("db-1", late_ts, at(0)),
        incidents[-1],
    ]
    return _add_row_ids(incidents + edge_cases)


def _make_put_calls() -> list[tuple]:
    tags = {"host": "web-0", "role": "web", "dc": "alder", "rack": "r0"}
    calls = [
        (
            "cpu.user",
            tags,
            [_EPOCH + n * HOUR for n in range(45)],
            [str(n) for n in range(45)],
        ),
        ("cpu.user", tags, [_EPOCH * 1000, _EPOCH, _EPOCH + 1], [" 1e3 ", ".5", "+7"]),
        ("", None, [], ["NaN", "-inf", "Infinity"]),
        ("app.void", {}, [_EPOCH + 60, _EPOCH + 120], ["1.", "nan"]),
        (
            "app.größe",
            _EDGE_CASE_TAGS,
            [999_999_999, 1_000_000_000, -5],
            ["1", "2", "3"],
        ),
        ("empty", {}, [], []),
        (None, {}, None, None),
        ("bad", {}, [_EPOCH], None),
        ("bad", {}, None, ["1"]),
        ("bad", {}, [_EPOCH], []),
        *[("bad", {}, [epoch], ["x"]) for epoch in (None, 10**13, -(10**13))],
        *[
            ("bad", {}, [], [text])
            for text in (None, "", "-", "12,5", "0x1F", "3.5f", "1e", "1_0")
        ],
    ]
    return _add_row_ids([(at(9.5), *call) for call in calls], repeat=8)


def _make_put_bodies() -> list[tuple]:
    valid = {
        "timestamp": _EPOCH,
        "metric": "größe",
        "value": 1,
        "tags": _EDGE_CASE_TAGS,
    }
    invalid_fields = [
        {"metric": None},
        {"value": "1"},
        {"value": True},
        {"timestamp": 1.5},
        {"timestamp": 10**13},
    ]
    payloads = [
        [
            valid,
            valid | {"value": 2.5, "timestamp": _EPOCH * 1000},
            valid | {"timestamp": _EPOCH + 1},
        ],
        [valid | {"timestamp": _EPOCH + 1, "value": NAN}, valid | {"tags": None}],
        [
            *(valid | field for field in invalid_fields),
            5,
            None,
            [valid],
            valid | {"metric": "neighbour"},
        ],
        [valid | {"metric": "tired"}],
        [],
    ]
    valid_body = json.dumps([valid | {"metric": "never"}])
    malformed_bodies = [
        None,
        "busy",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        json.dumps(valid),
        valid_body.replace('"', "'"),
    ]
    bodies = [*map(json.dumps, payloads), *malformed_bodies]
    return _add_row_ids([(at(-i), body) for i, body in enumerate(bodies)], repeat=2)


def _make_send_log() -> list[tuple]:
    attempts = [
        (1, 1, 503),
        (1, 2, 204),
        (1, 2, 204),
        (1, 3, 500),
        (2, 4, 300),
        (4, 5, None),
        (7, 1, 200),
    ]
    return [(*attempt, 10) for attempt in [*attempts, (99, 1, 204)]]


def _make_query_responses() -> list[tuple]:
    def make_body(dps: dict) -> str:
        return json.dumps(
            [{"metric": "appXy", "dps": dps}, {"statsSummary": {"dps": 1}}]
        )

    epoch = _EPOCH + 5 * DAY
    edge_cases = {
        "x": 1,
        "1.5": 1,
        str(10**13): 1,
        epoch + 3: None,
        epoch + 4: NAN,
        999_999_999: 3,
    }
    responses = [
        (200, make_body({epoch: 9, epoch + 1: 4, epoch + 4: 2})),
        (204, make_body({epoch: -1.5, epoch * 1000: -2} | edge_cases)),
        (200, make_body({})),
        *[(status, make_body({epoch: 0})) for status in (300, None)],
        *[
            (200, body)
            for body in (None, "[]", '{"error": 1}', make_body({epoch: 0})[:-2])
        ],
    ]
    return _add_row_ids([(at(0), *response) for response in responses], repeat=1)


def _make_expr_responses() -> list[tuple]:
    epoch_ms = _EPOCH * 1000
    meta = [{"index": 2, "tags": _EDGE_CASE_TAGS}, {"index": 1}]
    rows = [
        [epoch_ms, 1, 2.5],
        [epoch_ms],
        [None, 1, 1],
        [],
        [epoch_ms + 1, None, 2],
        [epoch_ms + 2, NAN, 1],
        [epoch_ms + 3, None, None],
    ]
    outputs = [
        {"id": "sum", "alias": "Expression sum", "dps": rows, "meta": meta},
        {"id": "none", "dps": [], "meta": []},
        {"id": "Sum", "dps": [[epoch_ms, 4]], "meta": meta[1:]},
    ]
    body = json.dumps({"outputs": outputs})
    responses = [
        (200, body),
        (300, body),
        (None, body),
        (200, body[:-1]),
        (200, '{"error": 1}'),
        (200, None),
    ]
    return _add_row_ids([(at(0), *response) for response in responses], repeat=1)


def _make_period_files(rng: random.Random) -> list[tuple]:
    def make_csv(
        header: str, first_year: int, level: float, line_end: str = "\n"
    ) -> str:
        lines = [header]
        for month in range(first_year * 12, 2009 * 12 + 8):
            mean = level + 8 * math.sin(month / 12 * math.tau) + 3 * (month > 2003 * 12)
            cells = [
                (
                    rng.choice(["-", "..", ""])
                    if rng.random() < 0.01
                    else f"{rng.gauss(mean, 1):.1f}"
                )
                for _ in range(header.count(","))
            ]
            lines.append(",".join([f"{month // 12}M{month % 12 + 1:02}", *cells]))
        return line_end.join([*lines, "", "2003M13,1", "Provisional"])

    files = [
        (
            "temperature",
            make_csv(" DATE, Åsmax,ÅsMin,ÅsMAX,NordMin,Note", 1997, 0, "\r\n"),
        ),
        (
            "visitors",
            make_csv("Date," + ",".join(f"Old.Town.{n}" for n in range(90)), 1999, 50),
        ),
        ("rainfall", make_csv("DATE,Late", 2008, 20)),
        (
            "rainfall",
            "DATE,Late,Late\n2009M01,99,0,7\n2008M01,0\n2007M01,0\n2009M01,-1",
        ),
        (
            "rainfall",
            "DATE,Dry\n"
            + "".join(
                f"{year}M0{month},0\n" for year in range(1990, 2010) for month in (1, 2)
            ),
        ),
        ("harvest", "DATE,Rye\n2003Q4,5\n2003Q5,6\n2003Q1, -7 \n"),
        ("harvest", "DATE,Rye"),
        ("harvest", ""),
    ]
    return _add_row_ids(files)


def _make_meter_files() -> list[tuple]:
    header = "taken_at,site,meter,kwh,volts,comment"
    time = "2024-03-10 02:30:00"
    crlf_lines = [
        header,
        f'{time},007,1,1.5,230,"said ""no"", twice"',
        "",
        f'"{time}","007","2","-2",""',
        f"{time},007",
    ]
    lf_lines = [
        header,
        f"{time},007,1,2.5,n/a, 点検 ,surplus",
        f"{time},,,3,231,",
        "soon,007,1,4,229,",
        ",,,,,",
    ]
    return _add_row_ids(
        [
            ("\r\n".join(crlf_lines),),
            ("\n".join([*lf_lines, lf_lines[1], ""]),),
            (header,),
        ]
    )


def _make_pump_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for _ in range(600):
        flow = rng.uniform(20, 90)
        pressure = rng.uniform(1, 8)
        power = Decimal(f"{flow * pressure / 24 + rng.gauss(0, 0.2):.2f}")
        time = at(rng.randrange(7 * 24) * HOUR + 0.0019)
        row = (
            time,
            "Weir",
            "P1",
            int(30 * flow + rng.gauss(0, 50)),
            rng.choice([flow] * 20 + [NAN]),
            pressure,
            power,
        )
        readings.append(tuple(None if rng.random() < 0.04 else value for value in row))
    return _add_row_ids(readings, repeat=30)


def _make_events() -> list[tuple]:
    time = at(6 * DAY + 2.5 * HOUR + 0.0019).replace(tzinfo=None)
    return [
        (1, time, 5, "view", 9.0),
        (2, time, 5, "view", 1.0),
        (2, time, 5, "view", NAN),
        (3, time, 5, "view", None),
        (4, time, None, "View ", INF),
        (5, None, 5, "view", 1.0),
        (6, time, 5, None, 1.0),
    ]


def _make_saved_queries() -> list[tuple]:
    queries = [
        (None, None, "cpu.user", "sum", {}, None),
        (
            "1w-ago",
            "1d-ago",
            "net.in",
            "max",
            {"role": "web|web", "dc": "alder|fjärd"},
            True,
        ),
        (
            str(_EPOCH + DAY),
            str(_EPOCH + 2 * DAY),
            "http.latency",
            "count",
            {"rack": "r0"},
            True,
        ),
        ("3000m-ago", "now", "app.größe", "avg", {"run": "|x"}, False),
        ("now", "1d-ago", "cpu.user", "min", {}, False),
        *[
            (bound, None, "cpu.user", "sum", {}, False)
            for bound in ("1y-ago", "5ms-ago", "NOW", "")
        ],
        *[
            (None, None, "cpu.user", aggregator, {}, False)
            for aggregator in (None, "SUM", "dev")
        ],
        (None, None, None, "sum", {}, False),
        (None, None, "cpu.user", "sum", None, False),
    ]
    return _add_row_ids(queries)


def _make_saved_expressions() -> list[tuple]:
    http_metrics = ["http.errors", "http.requests"]
    invalid_exprs = [
        None,
        "",
        "m1 + m3",
        "(m1 +",
        "sqrt(m1)",
        "m1 ** 2",
        "m1 m2",
        "m1; drop table points",
    ]
    return [
        ("share", http_metrics, "100 * m1 / m2", "0"),
        ("signs", ["cpu.user", "net.in"], "-m1--m2*(007+.5)", None),
        ("lonely", ["disk.used", "swap.used", None], "m1 + m2 * m3", "-1.5"),
        ("strict", ["cpu.user", "net.in"], "m1 + m2", "null"),
        *[
            (f"draft_{i}", http_metrics, expr, "0")
            for i, expr in enumerate(invalid_exprs)
        ],
        ("draft_policy", http_metrics, "m1", "previous"),
        ("draft_empty", [], "1 + 1", "0"),
        ("draft_null", None, "1 + 1", "0"),
    ]
