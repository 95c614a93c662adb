"""Serverless fake senders and a fake remote store, for simulating transfers and failures."""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.json as pj
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_millis

from tagtide.operators.catalog import SUGGESTION_LIMIT
from tagtide.operators.runs import RUN_MS, rebalance, small_sorts
from tagtide.remote.sending import Attempt, RetryPolicy
from tagtide.runtime import save

ACCEPTED = 204
UNAVAILABLE = 503

# Fakes need no recovery time between retries.
NO_BACKOFF = RetryPolicy(pause_s=0)

# Each request reads entire Parquet footers and decodes entire row groups, so keep both small.
_FILE_ROWS, _GROUP_ROWS = 2**17, 2**11
_POINT_SCHEMA = pa.schema(
    {
        "metric": pa.string(),
        "series_key": pa.string(),
        "ms": pa.int64(),
        "value": pa.string(),
    }
)


@dataclass(frozen=True)
class FlakySender:
    """A fake sender that fails the first ``refusals(batch)`` attempts for each batch."""

    refusals: Callable[[Mapping], int]

    def __call__(self, attempt: Attempt) -> int:
        return (
            UNAVAILABLE if attempt.number <= self.refusals(attempt.batch) else ACCEPTED
        )


@dataclass(frozen=True)
class FolderStore:
    """A fake store that serves metric lookups and raw series from a shared Parquet directory."""

    path: str
    # Per-task caches of index entries and Parquet footers.
    _entries: dict[str, pa.Table] = field(
        default_factory=dict, compare=False, repr=False
    )
    _opened: dict[str, ds.Dataset] = field(
        default_factory=dict, compare=False, repr=False
    )
    # Also cache the latest slice, since a fetch that is split by tag requests it repeatedly.
    _latest: dict[tuple, tuple] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def publish(cls, points: DataFrame, path: str) -> "FolderStore":
        """Write ``points`` along with an index of time ranges per file and metric."""
        df = points.select(
            "metric", "series_key", unix_millis("ts").alias("ms"), "value"
        )
        df = df.withColumn("span", floor(col("ms") / RUN_MS))
        sorted_df = rebalance(df, "metric", "span").sortWithinPartitions("metric", "ms")
        output_df = sorted_df.withColumn("value", col("value").cast("string"))
        options = {
            "maxRecordsPerFile": _FILE_ROWS,
            "parquet.block.row.count.limit": _GROUP_ROWS,
        }
        with small_sorts(points.sparkSession):
            output_df.write.options(**options).parquet(f"{path}/points")

        saved = points.sparkSession.read.schema(output_df.schema).parquet(
            f"{path}/points"
        )
        spans = saved.groupBy(
            "metric", "span", col("_metadata.file_name").alias("file")
        ).agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
        index = save(
            spans.repartition("metric").sortWithinPartitions("metric"), f"{path}/index"
        )
        index.select("metric").distinct().write.parquet(f"{path}/names")
        return cls(path)

    def suggest(self, request: str) -> tuple[int, str]:
        """Return sorted metric names that match the requested prefix, up to the limit."""
        payload = json.loads(request)
        names = pq.read_table(f"{self._root}/names")["metric"].to_pylist()
        matches = sorted(
            name for name in names if name.startswith(payload.get("q", ""))
        )
        return 200, json.dumps(matches[: payload.get("max", SUGGESTION_LIMIT)])

    def query(self, request: str) -> tuple[int, str]:
        """Return the series that match the metric and tag filters in an inclusive time range."""
        query = json.loads(request)
        results = []
        for sub_query in query["queries"]:
            filters = sub_query.get("tags") or {}
            rows, tags = self._slice(
                sub_query["metric"], query["start"], query["end"], *filters
            )
            if tags is not None:
                rows = rows.filter(_tag_filter_mask(tags, filters))
            if rows.num_rows:
                results.append(_series_to_json(sub_query["metric"], rows))
        return 200, f"[{','.join(results)}]"

    @property
    def _root(self) -> str:
        return self.path.replace("s3a://", "s3://")

    def _slice(
        self, metric: str, start_ms: int, end_ms: int, *names: str
    ) -> tuple[pa.Table, pa.Table | None]:
        """Return the points in a range and their named tags (None if nothing needs filtering)."""
        cache_key = (metric, start_ms, end_ms, names)
        if not (cached := self._latest.get(cache_key)):
            rows = self._points(metric, start_ms, end_ms).combine_chunks()
            tags = (
                _tag_columns(rows["series_key"], names)
                if rows.num_rows and names
                else None
            )
            self._latest.clear()
            cached = self._latest[cache_key] = rows, tags
        return cached

    def _points(self, metric: str, start_ms: int, end_ms: int) -> pa.Table:
        metric_filter = ds.field("metric") == metric
        ms = ds.field("ms")
        if metric not in self._entries:
            index = self._open("index")
            self._entries[metric] = index.to_table(
                filter=metric_filter, use_threads=False
            )
        entries = self._entries[metric]
        first_ms, last_ms = (
            entries[name].to_numpy() for name in ("first_ms", "last_ms")
        )
        file_names = (
            entries["file"]
            .filter((first_ms <= end_ms) & (last_ms >= start_ms))
            .unique()
        )
        predicate = metric_filter & (ms >= start_ms) & (ms <= end_ms)
        tables = [_POINT_SCHEMA.empty_table()]
        for name in file_names.to_pylist():
            dataset = self._open(f"points/{name}")
            tables.append(
                dataset.to_table(_POINT_SCHEMA.names, predicate, use_threads=False)
            )
        return pa.concat_tables(tables, promote_options="default").drop_null()

    def _open(self, name: str) -> ds.Dataset:
        if name not in self._opened:
            self._opened[name] = ds.dataset(f"{self._root}/{name}")
        return self._opened[name]


def _join_strings(strings: pa.ChunkedArray, separator: str) -> pa.StringScalar:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.combine_chunks())
    return pc.binary_join(list_array, separator)[0]


def _tag_columns(keys: pa.ChunkedArray, tag_names: Iterable[str]) -> pa.Table:
    """Parse series keys into a table with one column per requested tag."""
    json_lines = _join_strings(keys, "\n").as_buffer()
    schema = pa.schema(dict.fromkeys(tag_names, pa.string()))
    return pj.read_json(
        pa.BufferReader(json_lines),
        pj.ReadOptions(use_threads=False, block_size=json_lines.size + 1),
        pj.ParseOptions(explicit_schema=schema, unexpected_field_behavior="ignore"),
    )


def _tag_filter_mask(tags: pa.Table, filters: Mapping[str, str]) -> pa.ChunkedArray:
    """Return a boolean mask of the rows in ``tags`` that match every tag filter."""
    mask = True
    for name, expr in filters.items():
        values = [
            value
            for value in tags[name].unique().to_pylist()
            if _matches_filter(value, expr)
        ]
        mask = pc.and_(mask, pc.is_in(tags[name], pa.array(values, pa.string())))
    return mask


def _series_to_json(metric: str, rows: pa.Table) -> str:
    """Serialize ``rows`` as comma-separated JSON objects, one per series."""
    join = pc.binary_join_element_wise
    dps = join('"', rows["ms"].cast(pa.string()), '":', rows["value"], "")
    by_key = pa.table({"key": rows["series_key"], "dps": dps}).group_by(
        "key", use_threads=False
    )
    series = by_key.aggregate([("dps", "list")])
    prefix = f'{{"metric":{json.dumps(metric)},"tags":'
    dps = pc.binary_join(series["dps_list"], ",")
    return _join_strings(
        join(prefix, series["key"], ',"dps":{', dps, "}}", ""), ","
    ).as_py()


def _matches_filter(value: str | None, expr: str) -> bool:
    if expr == "not_key()":
        return value is None
    if expr.startswith("not_literal_or("):
        return value not in expr.removeprefix("not_literal_or(")[:-1].split("|")
    return value in expr.split("|")
