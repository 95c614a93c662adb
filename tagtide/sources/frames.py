"""Convert a user-supplied DataFrame in wide or long format to points."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    isnotnull,
    lit,
    map_filter,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from tagtide.functions.columns import column
from tagtide.functions.numbers import parse_decimal
from tagtide.functions.tags import tag_map
from tagtide.functions.times import TIME_FORMAT, as_point_time
from tagtide.operators.settle import deduplicate_writes
from tagtide.sources.quarantine import rejected_rows, write_quarantine


@dataclass(frozen=True)
class FrameMapping:
    """A mapping from source columns to point fields.

    In *wide* format, each column in ``values`` holds one metric, named after the column. *Long*
    format has a single value column and a ``metric`` column. ``prefix`` is prepended to the metric
    name in both formats.

    ``tags`` lists columns, or maps tag names to columns; null tags are omitted. Deduplication
    keeps the row with the highest ``precedence``, breaking ties by the largest value.
    """

    time: str
    values: Sequence[str]
    tags: Sequence[str] | Mapping[str, str] = ()
    metric: str | None = None
    prefix: str = ""
    precedence: str | None = None
    time_format: str = TIME_FORMAT

    @property
    def tag_columns(self) -> Mapping[str, str]:
        return (
            self.tags
            if isinstance(self.tags, Mapping)
            else {name: name for name in self.tags}
        )

    def metric_of(self, value_column: str) -> Column:
        """Return the metric name expression for a value column."""
        name = column(self.metric) if self.metric else lit(value_column)
        return concat(lit(self.prefix), name)

    def check(self, df: DataFrame) -> None:
        """Raise ValueError if the mapping is invalid for ``df``."""
        if not self.values or (self.metric and len(self.values) > 1):
            raise ValueError(
                "give one or more value columns, or exactly one with a metric column"
            )
        mapped = [
            self.time,
            *self.values,
            *self.tag_columns.values(),
            self.metric,
            self.precedence,
        ]
        unknown = [
            name for name in mapped if name is not None and name not in df.columns
        ]
        if unknown:
            raise ValueError(f"unknown columns {unknown}; the table has {df.columns}")


def frame_to_points(
    df: DataFrame, mapping: FrameMapping, quarantine_path: str | None = None
) -> DataFrame:
    """Unpivot the non-null values of ``df`` into deduplicated points.

    Rows without a valid timestamp, and long-format rows without a metric or value, are rejected.
    They are written to ``quarantine_path`` if one is given.
    """
    mapping.check(df)
    time_type = df.schema[mapping.time].dataType
    ts = as_point_time(column(mapping.time), time_type, mapping.time_format)
    values = {name: _as_double(df.schema[name]) for name in mapping.values}

    reason = when(ts.isNull(), "no_time")
    if mapping.metric:
        reason = reason.when(column(mapping.metric).isNull(), "no_metric")
        reason = reason.when(values[mapping.values[0]].isNull(), "no_value")
    if quarantine_path:
        validated = df.select(struct("*").alias("row"), reason.alias("reason"))
        write_quarantine(rejected_rows(validated), quarantine_path)

    cells = [
        struct(mapping.metric_of(name).alias("metric"), value.alias("value"))
        for name, value in values.items()
    ]
    tags = tag_map({key: column(name) for key, name in mapping.tag_columns.items()})
    rows = df.select(
        map_filter(tags, lambda _, tag_value: tag_value.isNotNull()).alias("tags"),
        ts.alias("ts"),
        (column(mapping.precedence) if mapping.precedence else lit(0)).alias(
            "precedence"
        ),
        array(*cells).alias("cells"),
    )
    writes = rows.select("tags", "ts", "precedence", inline("cells")).filter(
        isnotnull("value")
    )
    return deduplicate_writes(
        writes, ["precedence", "value"] if mapping.precedence else ["value"]
    )


def _as_double(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return parse_decimal(column(field.name))
    if isinstance(field.dataType, NumericType | BooleanType):
        return column(field.name).cast("double")
    raise ValueError(
        f"column {field.name!r} of type {field.dataType.simpleString()} holds no numbers"
    )
