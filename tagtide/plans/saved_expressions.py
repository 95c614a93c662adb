"""Evaluate a table of derived-metric definitions for every host.

Definitions are expressions, so they are compiled into the query plan. They are read one page at a
time to bound both driver memory and plan size. The points are scanned once and aggregated into
hourly means that every page reuses.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
)

from tagtide.functions.arithmetic import parse_arithmetic
from tagtide.functions.numbers import validate_fill_policy, fill_value
from tagtide.functions.tags import has_tags, tag, tag_map
from tagtide.functions.times import floor_time
from tagtide.operators.align import hourly_host_means, operand_names
from tagtide.operators.joins import fits_broadcast
from tagtide.operators.select import select_points
from tagtide.operators.settle import with_series_key
from tagtide.plans.expression_query import DEFAULT_FILL
from tagtide.runtime import materialize
from tagtide.sources.quarantine import rejected_rows, write_quarantine
from tagtide.store.points import PointStore

PAGE_SIZE = 200

# Maximum total size of the metric names to push down as a scan filter.
_FILTER_BYTES = 2**16


@dataclass(frozen=True)
class MetricDefinition:
    """A derived metric: an expression over ``metrics``, referenced as ``m1``, ``m2``, ..."""

    expr_id: str
    metrics: Sequence[str] | None
    expr: str | None
    fill: str

    def fault(self) -> str | None:
        """Return the validation error message, or None if the definition is valid."""
        if not self.metrics:
            return "no metrics are listed"
        try:
            validate_fill_policy(self.fill)
            parse_arithmetic(
                self.expr, dict.fromkeys(operand_names(len(self.metrics)), lit(0.0))
            )
        except ValueError as error:
            return str(error)
        return None


def derive_metrics(
    points: DataFrame, definitions: Sequence[MetricDefinition]
) -> DataFrame:
    """Evaluate valid definitions on hourly host means, using ``expr_id`` as the metric name.

    A definition produces a point for each host and hour in which any of its metrics has data.
    """
    metrics = sorted(
        {metric for definition in definitions for metric in definition.metrics} - {None}
    )
    means = {metric: col("means")[i] for i, metric in enumerate(metrics)}
    results = array(
        *[_evaluate_definition(definition, means) for definition in definitions]
    )
    evaluated = hourly_host_means(points, metrics).select("host", "ts", inline(results))
    tags = tag_map({"host": col("host")}).alias("tags")
    return with_series_key(
        evaluated.filter("present").select("metric", tags, "ts", "value")
    )


def save_derived_metrics(
    points: DataFrame,
    definitions_df: DataFrame,
    store: PointStore,
    quarantine_path: str,
) -> None:
    """Evaluate saved definitions and upsert the results into ``store``; quarantine invalid ones."""
    means = materialize(_operand_means(points, definitions_df), "operand-means")
    for definitions in iter_valid_definitions(definitions_df, quarantine_path):
        store.upsert(derive_metrics(means, definitions))


def iter_valid_definitions(
    definitions_df: DataFrame, quarantine_path: str
) -> Iterator[list[MetricDefinition]]:
    """Yield pages of valid definitions, quarantining invalid ones with a rejection reason."""
    rows = definitions_df.select(
        "expr_id", "metrics", "expr", coalesce("vpol", lit(DEFAULT_FILL))
    )
    for page in batched(
        (MetricDefinition(*row) for row in rows.toLocalIterator()), PAGE_SIZE
    ):
        errors = [definition.fault() for definition in page]
        columns = [
            [definition.expr_id for definition in page],
            pa.array(errors, pa.string()),
        ]
        report = definitions_df.sparkSession.createDataFrame(
            pa.table(columns, ["expr_id", "reason"])
        )
        write_quarantine(rejected_rows(report).coalesce(1), quarantine_path)
        if not all(errors):
            yield [definition for definition, error in zip(page, errors) if not error]


def _operand_means(points: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Average per metric, host and hour, sorting by metric to enable data skipping for each page."""
    metrics_df = (
        definitions_df.select(explode("metrics").alias("metric")).dropna().distinct()
    )
    if fits_broadcast(metrics_df, _FILTER_BYTES):
        points = select_points(points, [row.metric for row in metrics_df.collect()])
    return (
        points.filter(has_tags(["host"]))
        .groupBy(
            "metric", tag("host").alias("host"), floor_time("ts", "1h").alias("ts")
        )
        .agg(avg("value").alias("value"))
        .select("metric", tag_map({"host": col("host")}).alias("tags"), "ts", "value")
        .sortWithinPartitions("metric")
    )


def _evaluate_definition(
    definition: MetricDefinition, means: dict[str, Column]
) -> Column:
    operands = [means.get(metric, fill_value("null")) for metric in definition.metrics]
    filled = [coalesce(mean, fill_value(definition.fill)) for mean in operands]
    value = parse_arithmetic(
        definition.expr, dict(zip(operand_names(len(operands)), filled))
    )
    return struct(
        lit(definition.expr_id).alias("metric"),
        coalesce(*operands).isNotNull().alias("present"),
        value.alias("value"),
    )
