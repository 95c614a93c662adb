"""Jobs that align metrics and compute derived metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tagtide.functions.numbers import fill_value
from tagtide.functions.tags import tag
from tagtide.functions.times import TimeLike
from tagtide.jobs.common import NOW, read_finite_points, tag_column
from tagtide.operators.align import align, forward_fill, operand_names
from tagtide.operators.select import Selector
from tagtide.operators.shape import as_matrix
from tagtide.plans.expression_query import (
    force_single_series,
    query_expressions,
    query_sum,
)
from tagtide.plans.saved_expressions import save_derived_metrics
from tagtide.runtime import materialize, new_shared_path
from tagtide.sources import responses
from tagtide.sources.quarantine import valid_rows, set_aside
from tagtide.sources.tables import read_table
from tagtide.store.points import PointStore

CPU_METRICS = ("cpu.user", "cpu.system")


def expression_query(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """Compute error percentage and successful requests per data centre in 10-minute buckets."""
    outputs = query_expressions(
        read_finite_points(spark, data_dir),
        [
            Selector(metric, {"dc": "alder|birch|cedar"})
            for metric in ("http.errors", "http.requests")
        ],
        {"error_percent": "100 * m1 / m2", "good": "m2 - m1"},
        now=now,
        fill=0,
        downsampler=("10m", "sum"),
    )
    return outputs.select("id", "alias", tag_column("dc"), "ts", "value")


def expression_query_forced(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """Sum hourly per-role busy and idle CPU across roles, treating hosts with no data as idle."""
    outputs = query_expressions(
        read_finite_points(spark, data_dir),
        [Selector(metric, {"role": "web|db|cache|batch"}) for metric in CPU_METRICS],
        {"busy": "m1 + m2", "idle": "100 - m1 - m2"},
        aggregator="avg",
        now=now,
        downsampler=("1h", "max", 0),
    )
    return force_single_series(outputs).select("id", "ts", "value", "n_series")


def sum_metrics(spark: SparkSession, data_dir: str, now: TimeLike = NOW) -> DataFrame:
    """Sum the last day's user and system CPU for three data centres; NaN if either is missing."""
    operands = [Selector(metric, {"dc": "alder|birch|fjärd"}) for metric in CPU_METRICS]
    total = query_sum(read_finite_points(spark, data_dir), operands, now=now)
    return total.select("id", "alias", "ts", "value")


def expression_matrix(
    spark: SparkSession, data_dir: str, now: TimeLike = NOW
) -> DataFrame:
    """Return hourly busy CPU as matrix rows for charting, with a fixed position per data centre."""
    outputs = query_expressions(
        read_finite_points(spark, data_dir),
        [Selector(metric, {}) for metric in CPU_METRICS],
        {"busy": "m1 + m2"},
        now=now,
        downsampler=("1h", "max"),
        on=["dc"],
    )
    return as_matrix(outputs, tag("dc")).withColumnRenamed("labels", "dcs")


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align CPU, disk and traffic on host and timestamp, with one row per fill policy."""
    operands = [Selector(metric, {}) for metric in ("cpu.user", "disk.used", "net.in")]
    policies = [
        struct(lit(name).alias("policy"), fill_value(policy).alias("fill"))
        for name, policy in {
            "zero": 0,
            "scalar": 1.5,
            "nan": "nan",
            "null": "null",
        }.items()
    ]
    filled = [
        coalesce(name, "fill").alias(name) for name in operand_names(len(operands))
    ]
    return (
        align(read_finite_points(spark, data_dir), operands, on=["host"])
        .select("*", inline(array(*policies)))
        .select("policy", tag_column("host"), "ts", *filled)
    )


def asof_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align latency, CPU and disk usage per host, forward-filling for up to 30 minutes."""
    operands = [
        Selector(metric, {}) for metric in ("http.latency", "cpu.user", "disk.used")
    ]
    names = operand_names(len(operands))
    aligned = align(read_finite_points(spark, data_dir), operands, on=["host"])
    filled = forward_fill(aligned, names, "30m").select(
        tag_column("host"), "ts", *names
    )
    return filled.toDF("host", "ts", "latency", "cpu", "disk")


def saved_expressions_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved expression per host and hour, and store each as a new metric."""
    out_dir = out_dir or new_shared_path(spark, "saved-expressions-run")
    store = PointStore(spark, f"{out_dir}/store")
    expressions = read_table(spark, data_dir, "saved_expressions")
    save_derived_metrics(
        read_finite_points(spark, data_dir), expressions, store, f"{out_dir}/skipped"
    )
    return store.read().select(
        col("metric").alias("expr_id"), tag_column("host"), "ts", "value"
    )


def expression_responses_collapse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite saved expression responses so that each output is the sum of its series."""
    out_dir = out_dir or new_shared_path(spark, "expression-responses-collapse")
    saved_responses = read_table(spark, data_dir, "expr_responses").dropDuplicates(
        ["response_id"]
    )
    validated = responses.check_expression_responses(saved_responses)
    parsed = set_aside(validated, f"{out_dir}/quarantine", without=["elements"])
    collapsed = materialize(responses.collapse_outputs(parsed), "collapsed")
    responses.collapsed_documents(collapsed).write.text(f"{out_dir}/responses")
    return responses.collapsed_rows(collapsed)


def expression_responses_unfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode saved expression response matrices into long-format rows labelled by series."""
    saved_responses = read_table(spark, data_dir, "expr_responses").dropDuplicates(
        ["response_id"]
    )
    return responses.output_entries(
        valid_rows(responses.check_expression_responses(saved_responses))
    )
