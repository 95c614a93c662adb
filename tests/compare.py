"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagtide.jobs.common import HOST_METRICS
from tagtide.jobs.plain_sql import prepend_shared_ctes
from tagtide.streaming.anomalies import HostModel


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, with a tolerance for doubles. NaN does not equal null."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
        actual_col, expected_col = (
            col.drop_null().to_numpy(zero_copy_only=False)
            for col in (actual_col, expected_col)
        )
        if actual_col.dtype == np.float64:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_table(table: pa.Table) -> pa.Table:
    table = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def load_usable_points(data_dir: str) -> pd.DataFrame:
    """Load the latest finite write per series and timestamp with DuckDB, sorted by those keys."""
    query = """
        SELECT metric, series_key, tags['host'] AS host, ts, value FROM usable
        ORDER BY metric, series_key, ts"""
    return (
        connect_duckdb(data_dir)
        .execute(prepend_shared_ctes(query, ["writes", "usable"]))
        .df()
    )


def reference_anomaly_scores(data_dir: str) -> pd.Series:
    """Score each host and hour in a single pass over the deduplicated points, without Spark."""
    points = load_usable_points(data_dir)
    means = (
        points.groupby(["host", points.ts.dt.floor("h"), "metric"])
        .value.mean()
        .unstack()
    )
    means = means[list(HOST_METRICS)].dropna(how="all")
    models = {}
    for (host, ts), row in means.iterrows():
        model = models.setdefault(host, HostModel.restore(None, len(HOST_METRICS)))
        means.loc[(host, ts)] = model.observe(ts.hour, row.to_numpy())
    return (means**2).mean(axis=1) ** 0.5


def load_monthly_series(data_dir: str) -> pd.DataFrame:
    """Load the monthly values from the period tables with DuckDB, sorted by series and time."""
    query = "SELECT * FROM monthly ORDER BY metric, name, ts"
    return (
        connect_duckdb(data_dir)
        .execute(prepend_shared_ctes(query, ["period_cells", "monthly"]))
        .df()
    )


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame with timezone-naive UTC timestamps, matching DuckDB."""
    return _sort_table(df.toArrow()).to_pandas()
