"""Test jobs with no SQL equivalent using brute-force references, round trips or error bounds."""

import contextlib
import json
import math
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tagtide.jobs import (
    expressions,
    inventory,
    monitoring,
    resampling,
    seasons,
    transfer,
)
from tagtide.jobs.plain_sql import load_job_sql
from tests.compare import (
    to_sorted_pandas,
    connect_duckdb,
    load_monthly_series,
    load_usable_points,
)

SERIES_COLUMNS = ["metric", "series_key"]


@pytest.fixture(scope="module")
def points(data_dir):
    return load_usable_points(data_dir)


@pytest.fixture(scope="module")
def monthly(data_dir):
    return (
        load_monthly_series(data_dir)
        .set_index("ts")
        .groupby(["metric", "name"])["value"]
    )


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().split("\n")[:-1]
    )


def test_put_batches_preserves_point_order_per_call(spark, data_dir, tmp_path):
    batches = to_sorted_pandas(transfer.put_batches(spark, data_dir, str(tmp_path)))
    rejected_ids = {
        row[0]
        for row in connect_duckdb(data_dir)
        .execute(load_job_sql("put_rejects"))
        .fetchall()
    }
    expected = {}
    for call in pq.read_table(f"{data_dir}/put_calls.parquet").to_pylist():
        if call["call_id"] in rejected_ids:
            continue
        epochs = call["timestamps"] or [
            round(call["called_at"].timestamp() * 1000)
        ] * len(call["vals"])
        common_fields = {"metric": call["metric"], "tags": dict(call["tags"] or [])}
        records = [
            common_fields | {"timestamp": epoch, "value": float(raw_value)}
            for epoch, raw_value in zip(epochs, call["vals"])
        ]
        expected |= {
            (call["call_id"], i // 20): records[i : i + 20]
            for i in range(0, len(records), 20)
        }

    actual = {
        (batch.call_id, batch.batch_no): [
            record | {"value": float(record["value"])}
            for record in json.loads(batch.payload)
        ]
        for batch in batches.itertuples()
    }
    np.testing.assert_equal(actual, expected)
    assert list(batches.n_points) == [len(payload) for payload in actual.values()]
    assert read_output_lines(tmp_path / "payloads") == sorted(batches.payload)


def test_json_export_round_trips_points(spark, data_dir, points, tmp_path):
    documents = to_sorted_pandas(
        transfer.series_json_export(spark, data_dir, str(tmp_path))
    )
    decoded = []
    for row in documents.itertuples():
        document = json.loads(row.doc)
        timestamps = [pd.Timestamp(int(epoch), unit="ms") for epoch in document["dps"]]
        assert document.keys() == {"metric", "tags", "dps"}
        assert document["tags"] == json.loads(row.series_key)
        assert (len(timestamps), timestamps[0], timestamps[-1]) == (
            row.n_points,
            row.first_ts,
            row.last_ts,
        )
        document_key = document["metric"], row.series_key, row.day, row.doc_no
        decoded += [
            (*document_key, *point)
            for point in zip(timestamps, document["dps"].values())
        ]

    days = points.ts.dt.date
    doc_numbers = points.groupby([*SERIES_COLUMNS, days]).cumcount() // 500
    assert decoded == list(
        zip(
            points.metric, points.series_key, days, doc_numbers, points.ts, points.value
        )
    )
    assert read_output_lines(tmp_path / "documents") == sorted(documents.doc)


def test_saved_expressions_match_duckdb_evaluation(spark, data_dir, points, tmp_path):
    result = to_sorted_pandas(
        expressions.saved_expressions_run(spark, data_dir, str(tmp_path))
    )
    definitions = pq.read_table(f"{data_dir}/saved_expressions.parquet").to_pylist()
    draft_ids = {
        row["expr_id"] for row in definitions if row["expr_id"].startswith("draft")
    }
    assert set(pq.read_table(tmp_path / "skipped")["expr_id"].to_pylist()) == draft_ids
    assert not draft_ids & set(result.expr_id)

    means = (
        points.groupby(["host", points.ts.dt.floor("h"), "metric"])
        .value.mean()
        .unstack()
    )
    connection = connect_duckdb(data_dir).execute(
        "SET ieee_floating_point_ops = false; SET error_on_division_by_zero = false"
    )
    for definition in definitions:
        if definition["expr_id"] in draft_ids:
            continue
        operands = means.reindex(columns=definition["metrics"]).dropna(how="all")
        operands.columns = [f"m{i + 1}" for i in range(len(definition["metrics"]))]
        fill_sql = (
            "NULL"
            if definition["vpol"] == "null"
            else f"'{definition['vpol'] or 'nan'}'"
        )
        formula = re.sub(
            r"m\d",
            rf"coalesce(\g<0>, {fill_sql}::DOUBLE)",
            definition["expr"].replace("-", " -"),
        )
        connection.register("operands", operands.reset_index())
        expected = connection.execute(
            f"SELECT host, ts, {formula} AS value FROM operands"
        ).df()
        actual = result[result.expr_id == definition["expr_id"]]
        assert list(zip(actual.host, actual.ts)) == list(
            zip(expected.host, expected.ts)
        )
        assert_allclose(actual.value, expected.value, atol=1e-9)


def test_exponential_smoothing_matches_pandas_ewm(spark, data_dir, points):
    result = to_sorted_pandas(resampling.exponential_smoothing(spark, data_dir))
    expected = points.groupby(SERIES_COLUMNS).value.ewm(alpha=0.1, adjust=False).mean()
    assert list(result.ts) == list(points.ts)
    assert_allclose(result.smoothed, expected, rtol=1e-10, atol=1e-10)


def test_thinning_bounds_error_and_run_count(spark, data_dir, points):
    runs = to_sorted_pandas(resampling.series_thinning(spark, data_dir))
    daily_values = points.groupby([*SERIES_COLUMNS, points.ts.dt.date]).value
    tolerance = 0.05 * (daily_values.transform("max") - daily_values.transform("min"))
    end_offsets = runs.n_points.cumsum()
    assert end_offsets.iloc[-1] == len(points)
    assert list(runs.first_ts) == list(points.ts[end_offsets - runs.n_points])
    assert list(runs.last_ts) == list(points.ts[end_offsets - 1])
    assert (
        abs(runs.level.repeat(runs.n_points).to_numpy() - points.value)
        <= tolerance + 1e-9
    ).all()

    def count_optimal_runs(values: pd.Series) -> int:
        width = 0.1 * np.ptp(values)
        count = 0
        low = -math.inf
        high = math.inf
        for value in values:
            low, high = min(low, value), max(high, value)
            if high - low > width:
                count, low, high = count + 1, value, value
        return count

    run_counts = runs.groupby([*SERIES_COLUMNS, runs.first_ts.dt.date]).size()
    assert (
        run_counts.to_numpy() < 2 * daily_values.agg(count_optimal_runs).to_numpy()
    ).all()


def test_robust_trend_loss_is_within_tolerance_of_irls_reference(
    spark, data_dir, points
):
    def huber_loss(residuals: np.ndarray) -> float:
        return np.where(
            abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5
        ).sum()

    trends = to_sorted_pandas(monitoring.robust_trend(spark, data_dir))
    eligible_series = [
        rows for _, rows in points.groupby(SERIES_COLUMNS) if len(rows) >= 10
    ]
    for trend, rows in zip(trends.itertuples(), eligible_series, strict=True):
        days = (rows.ts - pd.Timestamp("2024-03-04")) / pd.Timedelta(days=1)
        design = np.column_stack([np.ones(len(rows)), days])
        values = rows.value.to_numpy()
        residuals = np.zeros(len(rows))
        for _ in range(200):
            weighted = design.T / np.maximum(abs(residuals), 1)
            residuals = values - design @ np.linalg.solve(
                weighted @ design, weighted @ values
            )
        assert trend.n_points == len(rows)
        assert trend.loss == pytest.approx(
            huber_loss(values - design @ [trend.level, trend.slope_per_day]),
            abs=1e-6,
            rel=1e-9,
        )
        assert trend.loss <= huber_loss(residuals) * 1.0005 + 1e-7


def test_approx_series_counts_are_within_tolerance(spark, data_dir):
    result = to_sorted_pandas(inventory.approx_series_count(spark, data_dir))
    exact = (
        connect_duckdb(data_dir)
        .execute(f"{load_job_sql('series_churn')} ORDER BY metric, day")
        .df()
    )
    assert list(result.metric) == list(exact.metric)
    assert_allclose(result.day_series, exact.n_active, rtol=0.03)
    assert_allclose(
        result.series_so_far, exact.groupby("metric").n_first_seen.cumsum(), rtol=0.03
    )


def test_approx_percentiles_have_bounded_rank_error(spark, data_dir, points):
    result = to_sorted_pandas(inventory.approx_percentile_rollup(spark, data_dir))
    for row, (_, values) in zip(
        result.itertuples(), points.groupby("metric").value, strict=True
    ):
        assert (row.n_points, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip(
            [0.5, 0.9, 0.95, 0.99], [row.p50, row.p90, row.p95, row.p99]
        ):
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_holt_winters_matches_reference_recurrence(spark, data_dir, monthly):
    expected = []
    for key, values in monthly:
        if len(values) < 24:
            continue
        months = values.asfreq("MS")
        level, trend = months[:12].mean(), 0.0
        seasonal = (months[:12] - level).fillna(0).to_list()
        for i, value in enumerate(months[12:]):
            error = (
                0 if math.isnan(value) else value - (level + trend + seasonal[i % 12])
            )
            level = level + trend + 0.3 * error
            trend = trend + 0.01 * error
            seasonal[i % 12] += 0.2 * error
        for horizon in range(1, 13):
            forecast = (
                level + horizon * trend + seasonal[(len(months) + horizon - 1) % 12]
            )
            expected.append(
                (
                    *key,
                    horizon,
                    months.index[-1] + pd.DateOffset(months=horizon),
                    forecast,
                )
            )

    result = to_sorted_pandas(seasons.holt_winters_forecast(spark, data_dir))
    pd.testing.assert_frame_equal(
        result,
        pd.DataFrame(expected, columns=result.columns),
        check_dtype=False,
        rtol=1e-9,
    )


def test_backtest_outperforms_seasonal_naive_with_calibrated_intervals(
    spark, data_dir, monthly
):
    result = to_sorted_pandas(seasons.seasonal_forecast_backtest(spark, data_dir))
    eligible_series = {
        key: values for key, values in monthly if len(values[:"2008-08"]) >= 36
    }
    actuals = [
        value
        for values in eligible_series.values()
        for value in values["2008-09":"2009-08"]
    ]
    seasonal_naive = pd.Series(
        eligible_series[row.metric, row.name].get(
            row.ts - pd.DateOffset(years=1), math.nan
        )
        for row in result.itertuples()
    )
    mae = abs(result.forecast - result.actual)[seasonal_naive.notna()].mean()
    assert list(result.actual) == actuals
    assert ((result.low <= result.forecast) & (result.forecast <= result.high)).all()
    assert 0.72 <= result.actual.between(result.low, result.high).mean() <= 0.88
    assert mae <= 0.9 * abs(seasonal_naive - result.actual).mean()


def test_remote_replies_gather_keeps_latest_valid_replies(spark, sample_dir):
    def read_rows(table: str) -> list[dict]:
        return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    requests = {}
    for row in read_rows("saved_queries"):
        query = {
            "aggregator": row["aggr"],
            "metric": row["metric"],
            "tags": row["tags"],
        }
        requests["query", str(row["query_id"])] = {
            "start": "1h-ago" if row["range_start"] is None else row["range_start"],
            "end": "now" if row["range_end"] is None else row["range_end"],
            "queries": [query | {"rate": bool(row["rate"]), "show_summary": False}],
        }
    fill_policies = {None: {"policy": "nan"}, "0": {"policy": "zero"}}
    fill_policies["1.5"] = {"policy": "scalar", "value": 1.5}
    role_filter = {
        "type": "literal_or",
        "tagk": "role",
        "filter": "web|db|cache|batch",
        "groupBy": True,
    }
    for name, metrics, expr, vpol in map(dict.values, read_rows("saved_expressions")):
        operand = {
            "filter": "f1",
            "fillPolicy": fill_policies.get(vpol, {"policy": vpol}),
        }
        requests["expression", name] = {
            "time": {"start": "1d-ago", "end": "now", "aggregator": "sum"},
            "metrics": [
                operand | {"id": f"m{n}", "metric": m} for n, m in enumerate(metrics, 1)
            ],
            "filters": [{"id": "f1", "tags": [role_filter]}],
            "expressions": [{"id": name, "expr": expr}],
            "outputs": [{"id": name, "alias": f"Expression {name}"}],
        }

    latest = {}
    for reply in sorted(read_rows("remote_replies"), key=lambda row: row["reply_id"]):
        with contextlib.suppress(ValueError, TypeError, KeyError, AttributeError):
            request, body = json.loads(reply["request"]), json.loads(reply["body"])
            if "queries" in request:
                values = [
                    v
                    for series in body
                    for v in series.get("dps", {}).values()
                    if v is not None
                ]
            else:
                values = [
                    v
                    for output in body["outputs"]
                    for row in output["dps"]
                    for v in row[1:]
                ]
            if 200 <= reply["status"] <= 299:
                latest |= {
                    (reply["store"], *key): values
                    for key in requests
                    if requests[key] == request
                }

    result = (
        transfer.remote_replies_gather(spark, sample_dir)
        .drop("series_key", "ts")
        .collect()
    )
    expected = [
        (*key, v if v is None else v + 0.0) for key in latest for v in latest[key]
    ]
    assert sorted(str(tuple(row)) for row in result) == sorted(map(str, expected))
    assert {row.kind for row in result} == {"query", "expression"}
