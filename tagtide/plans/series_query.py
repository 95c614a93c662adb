"""Series queries: sub-queries that filter, optionally compute rates, and aggregate across series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import has_tags, select_tags
from tagtide.functions.times import TimeLike, TimeRange
from tagtide.operators.aggregate import sum_series, aggregate, check_aggregator
from tagtide.operators.interpolate import aggregate_aligned
from tagtide.operators.rates import rate
from tagtide.operators.select import Selector, matches_any
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.operators.shape import to_parallel_arrays, style_times, collect_series

# Default range start for series queries.
DEFAULT_START = "1h-ago"
ALIGNMENTS = ("exact", "linear")

_RESULT_COLUMNS = ("metric", "tags", "series_key", "ts", "value")


@dataclass(frozen=True)
class SubQuery(Selector):
    """A series selector with grouping and aggregation options.

    The filtered tags are also the grouping tags, unless ``group`` is false. ``by`` adds grouping
    tags that may have any value; series without them are excluded. With ``rate``, each series
    is converted to its change per second before aggregation.

    By default only points with identical timestamps are aggregated. With ``align="linear"``, each
    series is interpolated at its group's timestamps, without extrapolation.
    """

    aggregator: str
    rate: bool = False
    group: bool = True
    by: Sequence[str] = ()
    align: str = "exact"

    def __post_init__(self):
        super().__post_init__()
        check_aggregator(self.aggregator)
        if not isinstance(self.rate, bool) or not isinstance(self.group, bool):
            raise ValueError("rate and group must each be true or false")
        if not isinstance(self.by, list | tuple) or not all(
            isinstance(k, str) for k in self.by
        ):
            raise ValueError(f"by is a list of tag keys, not {self.by!r}")
        if self.align not in ALIGNMENTS:
            raise ValueError(
                f"align must be one of {', '.join(ALIGNMENTS)}, not {self.align!r}"
            )

    @property
    def grouping(self) -> list[str]:
        """The sorted tag keys to group by."""
        return sorted({*self.by, *(self.tags if self.group else ())})

    def matches(self) -> Column:
        return super().matches() & has_tags(self.by)

    @classmethod
    def of(cls, query: "SubQuery | Mapping") -> "SubQuery":
        """Build a sub-query from a mapping such as parsed JSON, or return an existing one unchanged."""
        try:
            return query if isinstance(query, cls) else cls(**query)
        except TypeError as error:
            raise ValueError(
                f"a sub-query has a metric, tags and an aggregator: {query!r}"
            ) from error


def query(
    points: DataFrame,
    sub_queries: Sequence[SubQuery | Mapping],
    start: TimeLike = DEFAULT_START,
    end: TimeLike = "now",
    now: TimeLike = "now",
) -> DataFrame:
    """Run all sub-queries over one time range, returning points labelled with ``query_index``.

    Regardless of the number of sub-queries, the points are scanned once for those with a rate and
    once for those without. Only linearly aligned sub-queries each need a separate scan.
    """
    indexed_queries = dict(enumerate(map(SubQuery.of, sub_queries)))
    if not indexed_queries:
        raise ValueError("at least one sub-query is required")
    in_range = points.filter(TimeRange.of(start, end, now).contains())

    exact_queries = {
        index: spec for index, spec in indexed_queries.items() if spec.align == "exact"
    }
    results = [_aggregate_exact(in_range, exact_queries)] if exact_queries else []
    for index, spec in indexed_queries.items():
        if index not in exact_queries:
            selected = in_range.filter(spec.matches() & is_finite())
            series = rate(selected) if spec.rate else selected
            aligned = aggregate_aligned(series, spec.aggregator, spec.grouping)
            results.append(
                aligned.select(lit(index).alias("query_index"), *_RESULT_COLUMNS)
            )
    return reduce(DataFrame.unionByName, results)


def as_series(answers: DataFrame, times: str = "datetime") -> DataFrame:
    """Return one row per result series of :func:`query`, with parallel time and value arrays."""
    return to_parallel_arrays(
        collect_series(answers, ["query_index", *SERIES_COLUMNS]), times
    )


def merge_results(answers: DataFrame, times: str = "datetime") -> DataFrame:
    """Sum all result series of :func:`query` into a single series, sorted by timestamp."""
    return style_times(sum_series(answers).orderBy("ts"), times)


def aggregate_labelled(
    labelled: DataFrame, id_col: str, aggregators: Sequence[str]
) -> DataFrame:
    """Aggregate points labelled with their query ID, ``aggregator`` and grouping tags."""
    keys = [id_col, "aggregator", "metric", "tags", "ts"]
    aggregated = aggregate(
        labelled, keys, {name: name for name in aggregators}, "series_key"
    )
    cases = [when(col("aggregator") == name, col(name)) for name in aggregators]
    value = coalesce(*cases).cast("double")
    return (
        with_series_key(aggregated)
        .withColumn("value", value)
        .select(id_col, *_RESULT_COLUMNS)
    )


def _aggregate_exact(
    points: DataFrame, sub_queries: Mapping[int, SubQuery]
) -> DataFrame:
    branches = []
    for is_rate in (False, True):
        branch_queries = {
            index: spec for index, spec in sub_queries.items() if spec.rate == is_rate
        }
        if branch_queries:
            selected = points.filter(matches_any(list(branch_queries.values())))
            branches.append(
                _label_by_sub_query(
                    rate(selected) if is_rate else selected, branch_queries
                )
            )
    aggregators = sorted({spec.aggregator for spec in sub_queries.values()})
    return aggregate_labelled(
        reduce(DataFrame.unionByName, branches), "query_index", aggregators
    )


def _label_by_sub_query(
    points: DataFrame, sub_queries: Mapping[int, SubQuery]
) -> DataFrame:
    """Explode each point into one row per matching sub-query."""
    labels = [
        struct(
            when(spec.matches(), index).alias("query_index"),
            lit(spec.aggregator).alias("aggregator"),
            select_tags(spec.grouping).alias("tags"),
        )
        for index, spec in sub_queries.items()
    ]
    exploded = points.select(*SERIES_COLUMNS, "ts", "value", inline(array(*labels)))
    return exploded.filter(isnotnull("query_index"))
