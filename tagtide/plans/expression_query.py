"""Expression queries: filter, downsample, aggregate, align, fill, then evaluate arithmetic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tagtide.functions.arithmetic import parse_arithmetic
from tagtide.functions.numbers import FillPolicy
from tagtide.functions.times import TimeLike, TimeRange
from tagtide.operators.aggregate import sum_series
from tagtide.operators.align import align, fill_operands, operand_names
from tagtide.operators.downsample import Downsampler
from tagtide.operators.select import Selector, matches_any

# Default range start and fill policy for expression queries.
DEFAULT_START = "1d-ago"
DEFAULT_FILL = "nan"

Operand = Selector | Mapping


def query_expressions(
    points: DataFrame,
    operands: Sequence[Operand],
    expressions: Mapping[str, str | Column],
    *,
    aggregator: str = "sum",
    start: TimeLike = DEFAULT_START,
    end: TimeLike = "now",
    now: TimeLike = "now",
    fill: FillPolicy = DEFAULT_FILL,
    downsampler: Downsampler | Sequence | None = None,
    on: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate named expressions that reference the operands as ``m1``, ``m2``, ...

    An operand is a :class:`Selector` or a mapping with ``metric`` and ``tags``. An expression is
    an arithmetic string or a Column. ``downsampler`` may be given as ``(interval, aggregator)`` or
    ``(interval, aggregator, fill)``. Operands are aligned on timestamp and the ``on`` tags, as in
    :func:`align`, and missing operands are filled according to ``fill``.

    Returns ``id``, ``alias``, ``tags``, ``series_key``, ``ts`` and ``value``, including nulls.
    """
    selectors = [as_selector(operand) for operand in operands]
    if not selectors or not expressions:
        raise ValueError("at least one operand and one expression are required")
    names = operand_names(len(selectors))
    outputs = [
        _output_struct(name, expression, names)
        for name, expression in expressions.items()
    ]

    time_range = TimeRange.of(start, end, now)
    series = points.filter(time_range.contains() & matches_any(selectors))
    if downsampler is not None:
        series = _as_downsampler(downsampler).apply(series, time_range)
    aligned = fill_operands(align(series, selectors, on, aggregator), names, fill)
    evaluated = aligned.select("tags", "series_key", "ts", inline(array(*outputs)))
    return evaluated.select("id", "alias", "tags", "series_key", "ts", "value")


def force_single_series(outputs: DataFrame) -> DataFrame:
    """Sum all series of each output into a single series. NaN propagates; nulls are ignored."""
    return sum_series(outputs, ["id", "alias"]).withColumn("n_series", lit(1))


def query_sum(points: DataFrame, operands: Sequence[Operand], **options) -> DataFrame:
    """Sum all operands into a single series. ``options`` are passed to :func:`query_expressions`."""
    total = sum(map(col, operand_names(len(operands))), lit(0.0))
    return force_single_series(
        query_expressions(points, operands, {"sum": total}, **options)
    )


def _output_struct(
    name: str, expression: str | Column, operands: Sequence[str]
) -> Column:
    if not isinstance(name, str):
        raise ValueError(f"the id of an expression must be text, got {name!r}")
    if not isinstance(expression, Column):
        expression = parse_arithmetic(
            expression, {operand: col(operand) for operand in operands}
        )
    return struct(
        lit(name).alias("id"),
        lit(f"Expression {name}").alias("alias"),
        expression.cast("double").alias("value"),
    )


def as_selector(operand: Operand) -> Selector:
    """Build a selector from a mapping such as parsed JSON, or return an existing one unchanged."""
    try:
        return operand if isinstance(operand, Selector) else Selector(**operand)
    except TypeError as error:
        raise ValueError(f"an operand has a metric and tags: {operand!r}") from error


def _as_downsampler(spec: Downsampler | Sequence) -> Downsampler:
    if isinstance(spec, Downsampler):
        return spec
    if not isinstance(spec, list | tuple) or len(spec) not in (2, 3):
        raise ValueError(
            f"a downsampler is (interval, aggregator[, fill]), not {spec!r}"
        )
    return Downsampler(*spec)
