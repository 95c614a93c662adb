"""Extract saved query and expression results from a request/response log of multiple stores.

Each log row has a ``reply_id``, ``store``, ``request``, ``status`` and ``body``. The log does not
record which saved definition produced a request, so the two are joined on canonical JSON.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, to_json, when

from tagtide.functions.documents import canonical_json, json_object
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.settle import keep_latest
from tagtide.plans import expression_query, series_query
from tagtide.remote.pushdown import expression_request
from tagtide.runtime import materialize, spread
from tagtide.sources import responses
from tagtide.sources.quarantine import split_on_disk

_RESPONSE_KEY = ("store", "kind", "saved_id")


def build_unsliced_requests(
    queries: DataFrame, expressions: DataFrame, tags: Mapping[str, str]
) -> DataFrame:
    """Return the ``kind``, ``saved_id`` and unsliced ``request`` for each saved definition.

    Expressions are summed over their default range, grouped by the filtered ``tags``.
    """
    sub_query = json_object(
        aggregator=col("aggr"),
        metric=col("metric"),
        tags=col("tags"),
        rate=coalesce("rate", lit(False)),
        show_summary=False,
    )
    query_body = json_object(
        start=coalesce("range_start", lit(series_query.DEFAULT_START)),
        end=coalesce("range_end", lit("now")),
        queries=array(sub_query),
    )
    time_spec = json_object(
        start=expression_query.DEFAULT_START, end="now", aggregator="sum"
    )

    def build_columns(kind: str, id_column: str, request: Column) -> list[Column]:
        saved_id = col(id_column).cast("string").alias("saved_id")
        return [lit(kind).alias("kind"), saved_id, request.alias("request")]

    return queries.select(
        build_columns("query", "query_id", to_json(query_body))
    ).union(
        expressions.select(
            build_columns("expression", "expr_id", expression_request(time_spec, tags))
        )
    )


def extract_latest_responses(
    exchanges: DataFrame, requests: DataFrame, out_dir: str
) -> DataFrame:
    """Return the points of the latest valid response per ``store`` and definition in ``requests``.

    Unmatched, failed and malformed exchanges are quarantined with a reason in
    ``<out_dir>/exchanges``. Null values in expression outputs are preserved.
    """
    known_requests = materialize(
        requests.withColumn("request", canonical_json("request")), "requests"
    )
    exchange_log = spread(exchanges).withColumn("sent", col("request"))
    joined = LookupTable(known_requests, ["request"]).attach(
        exchange_log.withColumn("request", canonical_json("request")),
        deterministic_salt("reply_id"),
        "left",
    )
    joined = joined.drop("request").withColumnRenamed("sent", "request")
    is_query = col("kind") == "query"
    query_checked = responses.check_query_responses(joined).withColumnRenamed(
        "reason", "query_fault"
    )
    checked = responses.check_expression_responses(query_checked.drop("elements"))
    reason = when(is_query, col("query_fault")).when(~is_query, col("reason"))
    classified = checked.select(
        *joined.columns, reason.otherwise("unknown_request").alias("reason")
    )
    valid, _ = split_on_disk(classified, f"{out_dir}/exchanges")

    latest = keep_latest(valid.drop("request"), _RESPONSE_KEY, ["reply_id"])

    def to_points(df: DataFrame, validate: Callable, extract: Callable) -> DataFrame:
        return extract(validate(df), _RESPONSE_KEY).select(
            *_RESPONSE_KEY, "series_key", "ts", "value"
        )

    query_fns = responses.check_query_responses, responses.response_entries
    expr_fns = responses.check_expression_responses, responses.output_entries
    return to_points(latest.filter(is_query), *query_fns).union(
        to_points(latest.filter(~is_query), *expr_fns)
    )
