"""Helpers to build and collect small test DataFrames, with times in seconds since ``START``."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.operators.settle import deduplicate_writes
from tagtide.sources.tables import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR
NAN = float("nan")
INF = float("inf")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def writes(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a write log from (metric, tags, seconds, value) tuples, with IDs in input order."""
    write_log = [
        (write_id, metric, tags, at(seconds), value, at(seconds))
        for write_id, (metric, tags, seconds, value) in enumerate(rows)
    ]
    return make_df(spark, "points", write_log)


def make_points(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return deduplicate_writes(writes(spark, rows))


def series(metric: str, values: dict, **tags: str) -> list[tuple]:
    """Build the rows of a single series from a {seconds: value} mapping."""
    return [(metric, tags, seconds, value) for seconds, value in values.items()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples, with timestamps as seconds and NaN as a string for ``==`` checks."""
    table = df.select(*columns or df.columns).toArrow()
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [(cell is None, isinstance(cell, str), cell) for cell in row],
    )


def collect_series(df: DataFrame) -> dict:
    """Collect a single series as a {seconds: value} mapping."""
    pairs = collect_tuples(df, "ts", "value")
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def _normalize_value(cell):
    if isinstance(cell, datetime):
        return (cell - START).total_seconds()
    if isinstance(cell, list):
        return [_normalize_value(item) for item in cell]
    return "NaN" if cell != cell else cell
