"""Sort-based exact deduplication using only built-in Spark functions.

The normalised bytes are range-partitioned using sampled boundaries. Spark's external sort makes
equal texts adjacent within a partition, and each is compared in full with the previous one.
Hashes are used only for partitioning, never to test texts for equality.

A boundary may split a large duplicate group across several partitions. Each of those partitions
contributes one text to a small second pass that merges the partial groups.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    inline,
    lag,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tagtide.llm.documents import doc_id, keep_rows, let, row_key, text_or_empty
from tagtide.runtime import materialize

SAMPLES_PER_RANGE = 32

# A range boundary has a fixed width: a text prefix, a hash of the full text to separate texts
# with the same prefix, and a hash of the id to separate duplicates.
_PREFIX_BYTES = 16
_CONTENT_BYTES = _PREFIX_BYTES + 8
_BOUNDARY_BYTES = _CONTENT_BYTES + 8

_KEEP_ORDERINGS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    ranges: int | None = None,
) -> DataFrame:
    """Group documents whose texts are identical after ``normalise``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``"smallest"`` or ``"largest"`` id
    in the group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``row_key``.
    Null and empty texts form one group. Exactly one row per group is kept, even among identical
    rows. A row with a null id is kept only if all ids in its group are null. ``ranges`` is the
    number of range partitions to sort and defaults to ``spark.sql.shuffle.partitions``; it does
    not affect the result.
    """
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {sorted(_KEEP_ORDERINGS)}")
    keep_order = [_KEEP_ORDERINGS[keep]("row_key.doc_id"), F.col("row_key.checksum")]
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = normalise(text_or_empty()).cast("binary").alias("content")

    boundaries = _sample_range_boundaries(docs, content, ranges)
    assigned_df = _assign_ranges(docs.select(row_key(), content), boundaries)
    runs_df = materialize(
        _find_duplicate_runs(assigned_df.repartitionById(ranges, "range"), keep_order),
        "sorted-runs",
    )

    group_window = Window.partitionBy("content").orderBy(*keep_order, "range")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs_df = runs_df.filter("is_cut AND is_head").select(
        "range",
        "run",
        first("row_key.doc_id").over(full_group_window).alias("keep_id"),
        F.sum("group_size").over(full_group_window).alias("group_size"),
        (row_number().over(group_window) == 1).alias("is_best_run"),
    )
    split_df = (
        runs_df.filter("is_cut")
        .drop("keep_id", "group_size")
        .join(merged_runs_df, ["range", "run"])
    )
    unsplit_df = runs_df.filter("NOT is_cut").withColumn("is_best_run", lit(True))
    return unsplit_df.unionByName(split_df).select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        (F.col("is_head") & F.col("is_best_run")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return keep_rows(docs, find_exact_duplicates(docs, keep, normalise).filter("kept"))


def _range_sort_key(id_col: Column) -> Column:
    """Build the fixed-width binary sort key used for range partitioning."""
    hashes = [lpad(F.hex(xxhash64(col)), 16, "0") for col in (F.col("content"), id_col)]
    return concat(rpad("content", _PREFIX_BYTES, lit(b"\0")), unhex(concat(*hashes)))


def _sample_range_boundaries(
    docs: DataFrame, content: Column, ranges: int
) -> list[bytes]:
    """Estimate up to ``ranges - 1`` boundaries for balanced partitions from a bounded sample."""
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / max(docs.count(), 1))
    sample_df = (
        docs.sample(fraction, seed=0)
        .select(doc_id(), content)
        .select(_range_sort_key(F.col("doc_id")))
    )
    sort_keys = sorted(bytes(row[0]) for row in sample_df.collect())
    boundary_indices = {n * len(sort_keys) // ranges for n in range(1, ranges)} - {0}
    return [sort_keys[index] for index in sorted(boundary_indices)]


def _assign_ranges(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign each row a ``range`` by binary search and flag groups that a boundary may split."""
    packed_boundaries = lit(b"".join(boundaries))

    def get_boundary(index: Column, num_bytes: int = _BOUNDARY_BYTES) -> Column:
        start = (index - 1) * _BOUNDARY_BYTES + 1
        return when(
            index.between(1, len(boundaries)),
            substring(packed_boundaries, start, num_bytes),
        )

    def find_range(sort_key: Column) -> Column:
        steps = [
            lit(2**bit) for bit in reversed(range(max(len(boundaries).bit_length(), 1)))
        ]

        def advance(range_id: Column, step: Column) -> Column:
            return when(
                get_boundary(range_id + step) <= sort_key, range_id + step
            ).otherwise(range_id)

        def build_assignment(range_id: Column) -> Column:
            content_key = substring(sort_key, 1, _CONTENT_BYTES)
            matches_lower, matches_upper = (
                get_boundary(range_id + n, _CONTENT_BYTES).eqNullSafe(content_key)
                for n in (0, 1)
            )
            return struct(
                range_id.alias("range"), (matches_lower | matches_upper).alias("is_cut")
            )

        return aggregate(array(*steps), lit(0), advance, build_assignment)

    assignment = let(_range_sort_key(F.col("row_key.doc_id")), find_range)
    return df.select("*", inline(array(assignment)))


def _find_duplicate_runs(
    partitioned_df: DataFrame, keep_order: list[Column]
) -> DataFrame:
    """Find runs of equal texts in each range.

    ``content`` is retained only on the first row of each run flagged ``is_cut``.
    """
    content_window = Window.partitionBy("range").orderBy("content", *keep_order)
    flagged_df = partitioned_df.withColumns(
        {
            "is_head": ~F.col("content").eqNullSafe(
                lag("content").over(content_window)
            ),
            "number": row_number().over(content_window),
        }
    ).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(F.col("is_cut") & F.col("is_head"), F.col("content")),
        }
    )
    row_order_window = Window.partitionBy("range").orderBy("number")
    run_window = Window.partitionBy("range", "run")
    return flagged_df.withColumn(
        "run", count_if("is_head").over(row_order_window)
    ).withColumns(
        {
            "keep_id": F.max(when(F.col("is_head"), F.col("row_key.doc_id"))).over(
                run_window
            ),
            "group_size": count("*").over(run_window),
        }
    )
