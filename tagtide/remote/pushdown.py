"""Push saved queries and expressions down to a remote store and fetch the results.

Requests are split by time and by host wherever that cannot change the result, which spreads the
load and keeps responses small. Responses are saved before parsing, so reading the result does not
repeat any requests. Failed requests are quarantined in ``<out_dir>/unanswered``.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    sort_array,
    to_json,
    transform,
    when,
)

from tagtide.functions.documents import json_object
from tagtide.functions.numbers import parse_decimal
from tagtide.functions.times import DAY, HOUR, TimeRange
from tagtide.operators.joins import deterministic_salt
from tagtide.plans.expression_query import DEFAULT_FILL
from tagtide.plans.saved_queries import run_saved_queries, metric_time_ranges
from tagtide.remote import fetching
from tagtide.remote.fetching import SLICE_COLUMNS, Fetcher
from tagtide.remote.sending import RetryPolicy
from tagtide.runtime import materialize, save
from tagtide.sources import responses
from tagtide.sources.quarantine import set_aside

QUERY_SLICE_MS = HOUR
EXPRESSION_SLICE_MS = DAY
HOSTS_PER_REQUEST = 200

_RESULT_COLUMNS = ("saved_id", "series_key", "ts", "value")


def query_requests(queries: DataFrame) -> DataFrame:
    """Build time-sliced requests for validated saved queries that do not compute a rate."""
    request = fetching.query_request(col("aggr"), col("tags"))
    return fetching.split_time_ranges(queries, lit(QUERY_SLICE_MS)).select(
        col("query_id").cast("string").alias("saved_id"),
        *SLICE_COLUMNS,
        request.alias("request"),
    )


def fetch_query_results(
    queries: DataFrame,
    fetcher: Fetcher,
    out_dir: str,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch the results of saved queries that passed ``validate_saved_queries``.

    Rates need an unbounded lookback, so the store cannot compute them per slice. For rate queries,
    the raw series are fetched and the query is evaluated in Spark.
    """
    requests = query_requests(queries.filter(~col("rate")))
    parsed = _fetch_valid_responses(
        requests, responses.check_query_responses, fetcher, out_dir, retry
    )
    remote_results = fetching.filter_to_slice(
        responses.response_entries(parsed, ["saved_id", *SLICE_COLUMNS])
    )

    rate_queries = queries.filter("rate")
    series = fetching.fetch_points(
        metric_time_ranges(rate_queries), fetcher, None, f"{QUERY_SLICE_MS}ms", retry
    )
    rates = run_saved_queries(save(series, f"{out_dir}/series"), rate_queries)
    rates = rates.withColumn("saved_id", col("query_id").cast("string"))
    return remote_results.select(*_RESULT_COLUMNS).unionByName(
        rates.select(*_RESULT_COLUMNS)
    )


def expression_requests(
    expressions: DataFrame, hosts: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Build requests for saved expressions over the hourly means of each ``host`` in ``hosts``.

    Each request covers one day and one shard of hosts. The store validates the expression text.
    """
    host_names = materialize(hosts.select("host").dropna().distinct(), "hosts")
    n_shards = max(1, math.ceil(host_names.count() / HOSTS_PER_REQUEST))
    host_shards = host_names.groupBy(
        deterministic_salt("host", n_shards).alias("share")
    ).agg(sort_array(collect_list("host")).alias("hosts"))
    shard_ids = explode(sequence(lit(0), lit(n_shards - 1)))
    sharded_expressions = expressions.withColumn("share", shard_ids).join(
        host_shards, "share"
    )
    slices = fetching.split_time_ranges(
        fetching.with_time_range(sharded_expressions, time_range),
        lit(EXPRESSION_SLICE_MS),
    )
    hourly_avg = json_object(interval="1h", aggregator="avg")
    time_spec = json_object(
        start=col("start_ms"),
        end=col("end_ms"),
        aggregator="avg",
        downsampler=hourly_avg,
    )
    request = expression_request(time_spec, {"host": array_join("hosts", "|")}).alias(
        "request"
    )
    return slices.select(
        col("expr_id").alias("saved_id"), *SLICE_COLUMNS, "hosts", request
    )


def expression_request(time_spec: Column, tags: Mapping[str, Column | str]) -> Column:
    """Build the JSON request for each row's saved expression, grouped by the filtered ``tags``."""
    expr_id = col("expr_id")
    fill_policy = _fill_policy(coalesce("vpol", lit(DEFAULT_FILL)))

    def build_operand(metric: Column, index: Column) -> Column:
        operand_id = concat(lit("m"), index + 1)
        return json_object(
            id=operand_id, metric=metric, filter="f1", fillPolicy=fill_policy
        )

    filters = [
        json_object(type="literal_or", tagk=key, filter=values, groupBy=True)
        for key, values in tags.items()
    ]
    request = json_object(
        time=time_spec,
        filters=array(json_object(id="f1", tags=array(*filters))),
        metrics=transform("metrics", build_operand),
        expressions=array(json_object(id=expr_id, expr=col("expr"))),
        outputs=array(
            json_object(id=expr_id, alias=concat(lit("Expression "), expr_id))
        ),
    )
    return to_json(request)


def fetch_expression_results(
    requests: DataFrame,
    fetcher: Fetcher,
    out_dir: str,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch the results of requests built by :func:`expression_requests`."""
    to_fetch = requests.drop("hosts")
    parsed = _fetch_valid_responses(
        to_fetch, responses.check_expression_responses, fetcher, out_dir, retry
    )
    entries = responses.output_entries(parsed, ["saved_id", *SLICE_COLUMNS])
    return fetching.filter_to_slice(entries).select(*_RESULT_COLUMNS)


def _fetch_valid_responses(
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    fetcher: Fetcher,
    out_dir: str,
    retry: RetryPolicy,
) -> DataFrame:
    raw_responses = save(
        fetching.fetch_responses(requests, fetcher, retry), f"{out_dir}/answers"
    )
    return set_aside(
        validate(raw_responses), f"{out_dir}/unanswered", without=["elements"]
    )


def _fill_policy(policy: Column) -> Column:
    fill_value = parse_decimal(policy)
    name = (
        when(fill_value == 0, "zero")
        .when(fill_value.isNotNull(), "scalar")
        .otherwise(policy)
    )
    return json_object(policy=name, value=when(fill_value != 0, fill_value))
