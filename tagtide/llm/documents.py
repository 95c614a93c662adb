"""Column expressions and joins shared by the corpus operators. None of them uses a Python UDF."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tagtide.functions.columns import column, evaluate_once

# Row keys have the same type before and after being written, so joins on them need no cast.
ROW_KEY_TYPE = "struct<doc_id: long, checksum: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def row_key(extra_cols: Sequence[str] = ()) -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids.

    Filter results carry this key instead of the text, and :func:`keep_rows` joins on it.
    ``extra_cols`` lists any additional columns that the filter depends on.
    """
    checksum = xxhash64(text_or_empty(), to_json(group_path(extra_cols)))
    return (
        struct(doc_id(), checksum.alias("checksum")).cast(ROW_KEY_TYPE).alias("row_key")
    )


def group_path(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a string array for use as a null-safe grouping key."""
    return array(*(column(name).cast("string") for name in columns)).cast(
        "array<string>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def drop_rows(
    docs: DataFrame, keys_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in ``keys_df``."""
    keyed_df = _with_row_key(docs, extra_cols)
    return keyed_df.join(keys_df.select("row_key"), "row_key", "left_anti").select(
        "row.*"
    )


def keep_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is in ``keys_df``, deduplicated by that key."""
    tiebreak_cols = [col("row")[name] for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy("row_key").orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        _with_row_key(docs)
        .join(keys_df.select("row_key"), "row_key", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def _with_row_key(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Pair each ``row`` struct with a precomputed key, so sorting never rehashes the text."""
    return docs.select(
        evaluate_once(
            row=struct(*map(column, docs.columns)), row_key=row_key(extra_cols)
        )
    )
