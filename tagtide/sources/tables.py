"""Schemas and a reader for the Parquet tables that the built-in jobs expect in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_RESPONSES = "response_id bigint, fetched_at timestamp, status int, body string"

SCHEMAS = {
    "points": "write_id bigint, metric string, tags map<string,string>, ts timestamp,"
    " value double, received_at timestamp",
    "put_calls": "call_id bigint, called_at timestamp, metric string, tags map<string,string>,"
    " timestamps array<bigint>, vals array<string>",
    "put_bodies": "request_id bigint, queued_at timestamp, body string",
    "send_log": "request_id bigint, attempt int, status int, took_ms int",
    "query_responses": _RESPONSES,
    "expr_responses": _RESPONSES,
    "remote_replies": "reply_id bigint, store string, status int, request string, body string",
    "period_files": "file_id bigint, dataset string, content string",
    "meter_files": "file_id bigint, content string",
    "incidents": "incident_id bigint, host string, started_at timestamp, ended_at timestamp",
    "saved_queries": "query_id bigint, range_start string, range_end string, metric string,"
    " aggr string, tags map<string,string>, rate boolean",
    "saved_expressions": "expr_id string, metrics array<string>, expr string, vpol string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The stored schema is used if none is declared, or if ``as_stored`` is set for validation.
    """
    reader = (
        spark.read
        if as_stored or name not in SCHEMAS
        else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
