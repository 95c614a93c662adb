"""Filter points by metric, tags and time.

The predicates reference only a point's key columns, so Catalyst pushes them below the
deduplication shuffle and pushes the metric and time filters down to the Parquet scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tagtide.functions.tags import TagFilter, parse_filter_values, matches_tags
from tagtide.functions.times import TimeRange


@dataclass(frozen=True)
class Selector:
    """A series filter: one metric name and the allowed literal values for each filtered tag."""

    metric: str
    tags: TagFilter

    def __post_init__(self):
        if not isinstance(self.metric, str):
            raise ValueError(f"a metric name is required, got {self.metric!r}")
        if not isinstance(self.tags, Mapping):
            raise ValueError(f"a map of tag filters is required, got {self.tags!r}")
        for allowed_values in self.tags.values():
            parse_filter_values(allowed_values)

    def matches(self) -> Column:
        """Return a predicate that is true for rows of the selected series."""
        return (col("metric") == self.metric) & matches_tags(self.tags)


def matches_any(selectors: Sequence[Selector]) -> Column:
    """Return a predicate that is true for rows matching at least one selector."""
    return reduce(or_, (selector.matches() for selector in selectors))


def select_points(
    points: DataFrame,
    metrics: str | Sequence[str] | None = None,
    tags: TagFilter | None = None,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return the points that match all given filters. Omitted filters match everything."""
    if metrics is not None:
        names = [metrics] if isinstance(metrics, str) else list(metrics)
        points = points.filter(col("metric").isin(names))
    if time_range is not None:
        points = points.filter(time_range.contains())
    return points.filter(matches_tags(tags or {}))
