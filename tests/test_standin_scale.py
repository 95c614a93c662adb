"""Tests that the fake store's query cost scales with request size rather than total data size."""

import json

from tagtide.remote import standins
from tests.rows import HOUR, at, make_points, series


def query_store(store, metric, start, end, **tags):
    start, end = (round(at(seconds).timestamp() * 1000) for seconds in (start, end))
    request = {
        "start": start,
        "end": end,
        "queries": [{"metric": metric, "tags": tags}],
    }
    return json.loads(store.query(json.dumps(request))[1])


def test_query_prunes_files_by_time_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(standins, "_FILE_ROWS", 4, raising=False)
    points_df = make_points(
        spark, series("m", {hour * HOUR: hour for hour in range(24)})
    )
    store = standins.FolderStore.publish(points_df, str(tmp_path / "store"))
    (result,) = query_store(store, "m", HOUR, 2 * HOUR)
    assert list(result["dps"].values()) == [1, 2]
    assert sum(dataset.count_rows() for dataset in store._opened.values()) < 24


def test_tag_filters_avoid_per_series_json_parsing(spark, tmp_path, monkeypatch):
    tag_sets = [
        {"role": role, "host": str(n)} for role in ("web", 'd"ö\n') for n in range(20)
    ]
    rows = [("m", tags, 0, -1e-20) for tags in [*tag_sets, {}]]
    store = standins.FolderStore.publish(
        make_points(spark, rows), str(tmp_path / "store")
    )
    loads_calls, original_loads = [], json.loads
    monkeypatch.setattr(
        json, "loads", lambda text: loads_calls.append(text) or original_loads(text)
    )
    role_filters = ['d"ö\n', "not_literal_or(web)", "not_key()", "db"]
    responses = [
        query_store(store, "m", 0, 0, role=role_filter) for role_filter in role_filters
    ]
    assert [len(response) for response in responses] == [20, 21, 1, 0]
    assert list(responses[2][0]["dps"].values()) == [-1e-20]
    assert len(loads_calls) == 2 * len(role_filters)


def test_slice_is_read_once_across_tag_filters(spark, tmp_path, monkeypatch):
    rows = series("m", {0: 1, HOUR: 2}, role="web") + series(
        "m", {0: 3}, role="db", dc="a"
    )
    store = standins.FolderStore.publish(
        make_points(spark, rows), str(tmp_path / "store")
    )
    read_calls = []
    original_read = standins.FolderStore._points
    monkeypatch.setattr(
        standins.FolderStore,
        "_points",
        lambda *args: read_calls.append(args) or original_read(*args),
    )

    def query_values(end, **tags):
        response = query_store(store, "m", 0, end, **tags)
        return sorted(value for result in response for value in result["dps"].values())

    assert [query_values(HOUR, role=role) for role in ("web", "db", "not_key()")] == [
        [1, 2],
        [3],
        [],
    ]
    assert len(read_calls) == 1
    assert [
        query_values(HOUR, dc="a"),
        query_values(0, role="web"),
        query_values(0),
    ] == [[3], [1], [1, 3]]
