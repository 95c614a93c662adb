"""Relabel metrics and tags across the full history of a point store."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    map_contains_key,
    map_filter,
    overlay,
    struct,
    transform_keys,
    transform_values,
    when,
)

from tagtide.functions.tags import (
    TagFilter,
    matches_tags,
    sorted_entries,
    tags_from_key,
)
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.store.points import PRECEDENCE, PointStore


@dataclass(frozen=True)
class Relabelling:
    """Relabeling rules, applied in field order.

    ``delete``           tag filters; a series that matches any of them is deleted
    ``metric_prefixes``  old to new metric name prefixes; the first match applies
    ``tag_keys``         old to new tag keys; the old tag is dropped if the new key already exists
    ``tag_values``       old to new values, per tag key
    """

    delete: Sequence[TagFilter] = ()
    metric_prefixes: Mapping[str, str] = field(default_factory=dict)
    tag_keys: Mapping[str, str] = field(default_factory=dict)
    tag_values: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        if not all(self.delete):
            raise ValueError("an empty tag filter would delete every series")

    def mark(self, points: DataFrame) -> DataFrame:
        """Add the ``is_deleted``, ``new_metric`` and ``new_tags`` columns."""
        delete_conditions = (
            matches_tags(tag_filter).eqNullSafe(True) for tag_filter in self.delete
        )
        metric_renames = [
            when(
                col("metric").startswith(old), overlay("metric", lit(new), 1, len(old))
            )
            for old, new in self.metric_prefixes.items()
        ]
        marked = points.withColumns(
            {
                "is_deleted": reduce(or_, delete_conditions, lit(False)),
                "new_metric": coalesce(*metric_renames, "metric"),
                "new_tags": col("tags"),
            }
        )
        for old, new in self.tag_keys.items():
            if old != new:
                marked = marked.withColumn(
                    "new_tags", _rename_key(col("new_tags"), old, new)
                )
        return marked.withColumn(
            "new_tags", transform_values("new_tags", self._new_value)
        )

    def _new_value(self, key: Column, value: Column) -> Column:
        replacements = [
            when((key == tag_key) & (value == old), new)
            for tag_key, value_mapping in self.tag_values.items()
            for old, new in value_mapping.items()
        ]
        return coalesce(*replacements, value)


def relabel(store: PointStore, rules: Relabelling, label: str | None = None) -> None:
    """Apply ``rules`` to every stored point in a single atomic commit.

    Points that end up with the same series and timestamp are deduplicated to the latest write and
    counted in ``n_merged``. Only affected partitions are rewritten. Pass a ``label`` if the rules
    are not idempotent; a migration whose label is already committed is not applied again.
    """
    table = store.table
    is_affected = (
        col("is_deleted")
        | (col("new_metric") != col("metric"))
        | (sorted_entries("new_tags") != sorted_entries("tags"))
    )
    new_folder = store.layout.metric_folder(col("new_metric"))
    affected_folders = array_compact(
        array("metric_folder", when(~col("is_deleted"), new_folder))
    )
    affected = rules.mark(table.read()).filter(is_affected)
    partitions = table.partitions_holding(
        affected.withColumn("metric_folder", explode(affected_folders))
    )
    if not partitions:
        return

    renamed = (
        rules.mark(table.read(partitions))
        .filter(~col("is_deleted"))
        .withColumn("metric_folder", new_folder)
        .withColumns({"metric": col("new_metric"), "tags": col("new_tags")})
    )
    repartitioned = repartition_by_run(with_series_key(renamed), SERIES_COLUMNS)
    merged = repartitioned.groupBy(
        RUN_COLUMN, "ts", *SERIES_COLUMNS, "resolution", "metric_folder", "day"
    ).agg(
        F.max(struct(*PRECEDENCE, "value", "n_points")).alias("latest"),
        F.sum(coalesce("n_merged", lit(1))).alias("n_merged"),
    )
    points = merged.select("*", "latest.*", tags_from_key().alias("tags"))
    table.replace(points, label, emptying=partitions)


def _rename_key(tags: Column, old: str, new: str) -> Column:
    filtered_tags = map_filter(
        tags, lambda key, _: (key != old) | ~map_contains_key(tags, new)
    )
    return transform_keys(
        filtered_tags, lambda key, _: when(key == old, new).otherwise(key)
    )
