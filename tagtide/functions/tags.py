"""Column helpers for building tag maps, deriving series keys and filtering by tag."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    to_json,
    when,
)

TAGS_TYPE = "map<string,string>"

TagFilter = Mapping[str, str | Sequence[str]]


def sorted_entries(tags: Column | str) -> Column:
    """Return the map entries sorted by key, so that Spark can compare, hash and join on them."""
    return sort_array(map_entries(tags))


def series_key(tags: Column | str = "tags") -> Column:
    """Serialize tags as compact JSON with sorted keys, so equal tag sets get the same key."""
    return coalesce(to_json(map_from_entries(sorted_entries(tags))), lit("{}"))


def tags_from_key(key: Column | str = "series_key") -> Column:
    """Parse a series key into a tag map; the inverse of :func:`series_key`."""
    return from_json(key, TAGS_TYPE)


def tags_or_empty(tags: Column) -> Column:
    """Replace a null tag map with an empty map."""
    return coalesce(tags, tag_map({}))


def normalize_json_tags(tags: Column) -> Column:
    """Deduplicate tag keys parsed from JSON, keeping the last value; null becomes an empty map."""
    keys = map_keys(tags)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    deduplicated = map_from_entries(F.filter(map_entries(tags), is_last_occurrence))
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, deduplicated).otherwise(tags_or_empty(tags))


def tag_map(values: Mapping[str, Column]) -> Column:
    """Build a tag map from a mapping of tag keys to value columns."""
    pairs = [
        part
        for key in sorted(values)
        for part in (lit(key), values[key].cast("string"))
    ]
    return create_map(*pairs).cast(TAGS_TYPE)


def tag(key: str) -> Column:
    """Return the value of a tag, or null if the series does not have it."""
    return col("tags")[key]


def select_tags(keys: Iterable[str]) -> Column:
    """Return a tag map containing only ``keys``."""
    return tag_map({key: tag(key) for key in keys})


def has_tags(keys: Iterable[str]) -> Column:
    """Check that the series has a non-null tag for every key in ``keys``."""
    return reduce(and_, (tag(key).isNotNull() for key in keys), lit(True))


def parse_filter_values(allowed: str | Sequence[str]) -> list[str]:
    """Parse a filter such as ``"web|db"`` or ``["web", "db"]`` into sorted distinct values."""
    values = allowed.split("|") if isinstance(allowed, str) else allowed
    if not isinstance(values, Sequence) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError(f"a tag filter is text or a list of texts, not {allowed!r}")
    return sorted(set(values))


def matches_tags(filters: TagFilter) -> Column:
    """Check that every tag in ``filters`` exactly matches one of its allowed values."""
    predicates = (
        tag(key).isin(parse_filter_values(values)) for key, values in filters.items()
    )
    return reduce(and_, predicates, lit(True))
