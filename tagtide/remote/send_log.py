"""Report on and resume delivery of queued write requests using the log of send attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from tagtide.functions.columns import evaluate_once
from tagtide.functions.documents import array_elements, is_success
from tagtide.remote.sending import NUM_CHUNKS, RetryPolicy, Sender, iter_chunks, send
from tagtide.runtime import save_if_absent
from tagtide.store.table import Table

_LOG_SCHEMA = "request_id bigint, attempt int, status int, took_ms int"


def _summarize_attempts(log: DataFrame) -> DataFrame:
    return log.groupBy("request_id").agg(
        F.max("attempt").alias("last_attempt"),
        bool_or(is_success(col("status"))).alias("delivered"),
    )


def delivered_per_metric(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count total, delivered and failed points per metric.

    A point counts as delivered if any attempt to send its request succeeded.
    """
    outcomes = requests.dropDuplicates(["request_id"]).join(
        _summarize_attempts(log), "request_id", "left"
    )
    request_points = outcomes.select(
        "delivered", explode(array_elements(col("body"))).alias("element")
    )
    totals = (
        request_points.groupBy(col("element.fields.metric").alias("metric"))
        .agg(count("*").alias("points"), count_if("delivered").alias("success"))
        .filter(isnotnull("metric"))
    )
    points = col("points")
    success = col("success")
    half_up_percent = call_function("div", 200 * success + points, 2 * points)
    return totals.withColumns(
        {"failed": points - success, "success_pct": half_up_percent.cast("int")}
    )


def classify_requests(
    requests: DataFrame, log: DataFrame, max_attempts: int
) -> DataFrame:
    """Return one row per request, with an ``outcome`` for how it is handled on restart."""
    sized_requests = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "body",
        evaluate_once(n_points=array_size(array_elements(col("body")))),
    )
    attempts = coalesce("last_attempt", lit(0))
    outcome = (
        when(col("delivered"), "delivered")
        .when(isnull("n_points"), "unreadable")
        .when(col("n_points") == 0, "empty")
        .when(attempts >= max_attempts, "exhausted")
        .otherwise("resent")
    )
    return sized_requests.join(_summarize_attempts(log), "request_id", "left").select(
        "request_id",
        "body",
        "n_points",
        attempts.alias("attempts_before"),
        outcome.alias("outcome"),
    )


def resume_delivery(
    requests: DataFrame,
    log: DataFrame,
    sender: Sender,
    out_dir: str,
    retry: RetryPolicy = RetryPolicy(),
    n_chunks: int = NUM_CHUNKS,
) -> DataFrame:
    """Resend an interrupted delivery's pending requests unchanged and report on all requests.

    ``<out_dir>/send_log`` holds the old and new attempts and is the log for the next restart.
    ``<out_dir>/requests`` is partitioned by outcome, which quarantines malformed requests and
    those with exhausted retries, along with their bodies.

    Attempts are checkpointed after each of the ``n_chunks`` chunks. If this run is also
    interrupted, rerun it with the same input and ``out_dir``; at most one chunk is resent.
    """
    is_complete = col("outcome").isin("delivered", "empty")
    undelivered_body = when(~is_complete, col("body"))
    classified = classify_requests(requests, log, retry.attempts).withColumn(
        "body", undelivered_body
    )
    saved = save_if_absent(classified, out_dir, "requests", partition_by="outcome")

    new_attempts = Table(requests.sparkSession, f"{out_dir}/new_attempts", _LOG_SCHEMA)
    pending = (
        saved.filter(col("outcome") == "resent")
        .join(new_attempts.read(), "request_id", "left_anti")
        .withColumnRenamed("body", "payload")
    )
    for chunk in iter_chunks(pending, "request_id", n_chunks):
        new_attempts.append(
            send(chunk, sender, retry).select("request_id", inline("tries"))
        )
    attempts = new_attempts.read()
    new_log = save_if_absent(
        attempts.union(log.select(attempts.columns).distinct()), out_dir, "send_log"
    )

    return saved.join(_summarize_attempts(new_log), "request_id", "left").select(
        "request_id",
        "n_points",
        "attempts_before",
        "outcome",
        coalesce("last_attempt", lit(0)).alias("attempts_after"),
    )
