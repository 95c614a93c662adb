"""A Parquet table with atomic commits and snapshot reads.

Spark's partition overwrite deletes the old files before the new ones are in place, so a failure in
between loses data. Here every change is a *commit*: a new numbered directory that becomes visible
only once Spark writes its ``_SUCCESS`` marker. Files are never modified or deleted, so incomplete
writes are invisible and an existing DataFrame keeps its snapshot. Concurrent writers are not
supported.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.runs import (
    RUN_COLUMN,
    repartition_by_size,
    repartition_by_run,
    rebalance,
    small_sorts,
)
from tagtide.operators.settle import keep_latest, latest_in_runs
from tagtide.runtime import HadoopFiles, materialize

# A merge-on-read partition is compacted once it has this many live commits.
COMPACT_AT = 16
# Compaction targets FILE_ROWS rows per file; MIN_FILE_ROWS is the small-file threshold.
MIN_FILE_ROWS, FILE_ROWS = 100_000, 2_000_000

MergeFunction = Callable[[DataFrame], DataFrame]
# Maps each partition column to its allowed values or a predicate.
PartitionFilter = Mapping[str, Collection[str] | Callable[[str], bool]]

_COMMIT_COLUMNS = "commit_no int, commit_mode string, commit_label string"
_COMMIT_GLOB = "commit_no=*/commit_mode=*/commit_label=*"
_COMMIT_PATH_PATTERN = re.compile(
    r"commit_no=(\d+)/commit_mode=(\w+)/commit_label=([\w.-]+)/?(.*)"
)
_NO_LABEL = "-"
_MAX_GLOB_VALUES = 500
# Sorted points compress to a few bytes each, so default row groups are too large for data skipping.
_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 2**18,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write to a table."""

    number: int
    mode: str
    label: str

    @property
    def folder(self) -> str:
        return (
            f"commit_no={self.number}/commit_mode={self.mode}/commit_label={self.label}"
        )


# Identifies a partition directory within a commit.
_CommitPartition = tuple[Commit, str]


def upsert_by(*keys: str, precedence: Sequence[str] = ()) -> MergeFunction:
    """Build a merge function for upserts: highest ``precedence`` wins, then the latest commit."""

    def deduplicate(df: DataFrame) -> DataFrame:
        select_latest = latest_in_runs if RUN_COLUMN in df.columns else keep_latest
        return select_latest(df, keys, [*precedence, "commit_no"])

    return deduplicate


class Table:
    """A table with a declared ``schema``, partitioned by the ``partition_by`` columns.

    ``fold`` merges rows with the same key across commits. It is applied on read, and only to
    partitions with multiple commits, so an upsert only has to write its own rows.
    A partition is identified by its directory name, e.g. ``day=2024-03-04``.

    A table whose key includes ``ts`` and the ``series`` columns is merged by run. ``derived``
    columns are recomputed from the other columns after a shuffle rather than being shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fold: MergeFunction | None = None,
        series: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.fold = fold
        self.series = list(series)
        self.derived = dict(derived or {})
        self._fields = StructType.fromDDL(schema)
        self._files = HadoopFiles(spark, path)

    def append(
        self, df: DataFrame, label: str | None = None, compact: bool = True
    ) -> Commit:
        """Append rows. If a commit with this ``label`` exists, return it and skip the write.

        With ``compact``, partitions that have become expensive to merge are compacted afterwards.
        """
        commit = self._commit(self._balanced(df), "append", label)
        if compact and self.fold and commit.number >= COMPACT_AT:
            live = _live_commits(self._finished_parts(self.partitions_of(commit)))
            if to_compact := {
                name for name, commits in live.items() if len(commits) >= COMPACT_AT
            }:
                self.replace(self.read(to_compact))
        return commit

    def replace(
        self, df: DataFrame, label: str | None = None, emptying: Collection[str] = ()
    ) -> Commit:
        """Atomically overwrite the partitions present in ``df`` or listed in ``emptying``."""
        return self._commit(self._balanced(df), "replace", label, emptying)

    def compact(self) -> None:
        """Compact partitions that span multiple commits or contain too many small files."""
        by_commit = (
            self.versions()
            .groupBy(self._partition_name(), "commit_no")
            .agg(count("*").alias("n_rows"), count_distinct("file").alias("n_files"))
        )
        # The largest commit gives a lower bound on the partition's row count after merging.
        sizes = by_commit.groupBy("partition").agg(
            count("*").alias("n_commits"),
            F.max("n_rows").alias("n_rows"),
            F.sum("n_files").alias("n_files"),
        )
        has_small_files = col("n_files") > ceil(col("n_rows") / MIN_FILE_ROWS)
        to_compact = materialize(
            sizes.filter((col("n_commits") > 1) | has_small_files), "due-partitions"
        )
        if partitions := {name for (name,) in to_compact.select("partition").collect()}:
            file_counts = to_compact.select(
                "partition", ceil(col("n_rows") / FILE_ROWS).alias("_files")
            )
            salt_key = struct(*(self.sort_by or self._fields.names))
            # Merge points in the task that writes their file to avoid a second shuffle.
            merge_in_writer = self.fold and self.series
            if merge_in_writer:
                salt_key = struct(*self.series, "ts")
            df = self.versions(partitions) if merge_in_writer else self.read(partitions)
            with_partition = df.select("*", self._partition_name())
            with_counts = LookupTable(file_counts, ["partition"]).attach(
                with_partition, deterministic_salt(salt_key)
            )
            file_no = F.hash("partition", deterministic_salt(salt_key, col("_files")))
            repartitioned = repartition_by_size(
                with_counts.withColumn(RUN_COLUMN, file_no), RUN_COLUMN
            )
            self._commit(
                self.fold(repartitioned) if merge_in_writer else repartitioned,
                "replace",
                None,
            )

    def read(
        self,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
        only: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned by ``partitions`` or the ``only`` filter.

        Pruned partitions are never opened. If ``matching`` is given, rows are semi-joined to it on
        all its columns, which must be part of the key. The join runs before the merge, so
        unmatched rows are never merged.
        """
        parts = self._finished_parts(partitions, only)
        live = _live_commits(parts)
        to_merge = {
            name: commits
            for name, commits in live.items()
            if self.fold and len(commits) > 1
        }
        passthrough = {
            name: commits for name, commits in live.items() if name not in to_merge
        }
        all_parts = parts if partitions is None and not only else None

        def scan(commits_by_partition: Mapping[str, list[Commit]]) -> DataFrame:
            df = self._scan(self._folders(commits_by_partition, all_parts))
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        df = scan(passthrough).select(self._fields.names)
        if to_merge:
            versions = scan(to_merge)
            merged = self.fold(
                repartition_by_run(versions, self.series) if self.series else versions
            )
            df = df.unionByName(
                merged.withColumns(self.derived).select(self._fields.names)
            )
        return df

    def versions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows in the live files, including superseded ones, with their ``file`` path."""
        parts = self._finished_parts(partitions)
        all_parts = parts if partitions is None else None
        return self._scan(
            self._folders(_live_commits(parts), all_parts), with_file=True
        )

    def rows_of(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``."""
        return self._scan([commit.folder]).select(self._fields.names)

    def partitions_of(self, commit: Commit) -> set[str]:
        """Return the partitions written by ``commit``."""
        return {name for _, name in self._parts(commit.folder)}

    def partitions_holding(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to. Triggers a Spark job."""
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        return sorted(
            _parse_commit_path(path)[0]
            for path in self._files.glob(f"{_COMMIT_GLOB}/_SUCCESS")
        )

    def labelled(self, label: str | None) -> Commit | None:
        """Return the completed commit with this label, if any."""
        if label is None:
            return None
        if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label has letters, digits, dots and dashes only: {label!r}"
            )
        markers = self._files.glob(
            f"commit_no=*/commit_mode=*/commit_label={label}/_SUCCESS"
        )
        return _parse_commit_path(markers[0])[0] if markers else None

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories that can be cleaned up.

        They are safe to remove while no job is writing or reading an earlier snapshot.
        """
        completed = self.commits()
        parts = self._finished_parts()
        live = _live_commits(parts)
        # A restarted stream may replay its latest batch.
        resumable = [commit for commit in completed if commit.label != _NO_LABEL][-1:]
        retained = {*completed[-1:], *resumable, *chain.from_iterable(live.values())}

        obsolete = set(self._files.glob("commit_no=*"))
        obsolete -= {f"commit_no={commit.number}" for commit in retained}
        for commit, name in parts:
            if commit in retained and commit not in [*resumable, *live[name]]:
                obsolete.add(f"{commit.folder}/{name}")
        return [f"{self._files.root}/{folder}" for folder in sorted(obsolete)]

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        df = df.select(self._fields.names)
        return rebalance(df, *self.partition_by) if self.partition_by else df

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        emptying: Collection[str] = (),
    ) -> Commit:
        if existing := self.labelled(label):
            return existing
        commit_numbers = [
            int(name.partition("=")[2]) for name in self._files.glob("commit_no=*")
        ]
        commit = Commit(max(commit_numbers, default=0) + 1, mode, label or _NO_LABEL)
        for name in emptying:
            self._files.touch(f"{commit.folder}/{name}/_REPLACED")

        output = df.select(
            *[col(field.name).cast(field.dataType) for field in self._fields]
        )
        if self.sort_by:
            output = output.sortWithinPartitions(*self.partition_by, *self.sort_by)
        output = output.withColumns(self.derived)
        writer = output.write.options(**_WRITE_OPTIONS).partitionBy(*self.partition_by)
        path = f"{self._files.root}/{commit.folder}"
        with small_sorts(df.sparkSession):
            writer.parquet(path, mode="append" if emptying else None)
        return commit

    def _partition_name(self) -> Column:
        segments = [concat(lit(f"{name}="), col(name)) for name in self.partition_by]
        return concat_ws("/", *segments).alias("partition")

    def _parts(
        self, commit_glob: str, only: PartitionFilter | None = None
    ) -> list[_CommitPartition]:
        filters = [(only or {}).get(name) for name in self.partition_by]
        segments = [
            f"{name}={_partition_glob(values)}"
            for name, values in zip(self.partition_by, filters)
        ]
        candidates = map(
            _parse_commit_path, self._files.glob("/".join([commit_glob, *segments]))
        )
        return sorted(
            part
            for part in candidates
            if all(map(_matches_filter, filters, _values(part[1])))
        )

    def _finished_parts(
        self,
        partitions: Collection[str] | None = None,
        only: PartitionFilter | None = None,
    ) -> list[_CommitPartition]:
        if partitions is not None:
            partition_values = [_values(name) for name in partitions]
            only = {
                key: {values[i] for values in partition_values}
                for i, key in enumerate(self.partition_by)
            }
        # List the markers first to avoid a partial read of a commit that completes mid-listing.
        completed = set(self.commits())
        return [
            (commit, name)
            for commit, name in self._parts(_COMMIT_GLOB, only)
            if commit in completed and (partitions is None or name in partitions)
        ]

    @staticmethod
    def _folders(
        commits_by_partition: Mapping[str, list[Commit]],
        all_parts: Sequence[_CommitPartition] | None,
    ) -> set[str]:
        # Spark lists a whole commit directory much faster than each of its partitions separately.
        parts = {
            (commit, name)
            for name, commits in commits_by_partition.items()
            for commit in commits
        }
        partially_read = {
            commit
            for commit, _ in (parts if all_parts is None else set(all_parts) - parts)
        }
        return {
            f"{commit.folder}/{name}" if commit in partially_read else commit.folder
            for commit, name in parts
        }

    def _scan(self, folders: Collection[str], with_file: bool = False) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_COMMIT_COLUMNS}")
        if folders:
            paths = [f"{self._files.root}/{folder}" for folder in sorted(folders)]
            df = reader.option("basePath", self._files.root).parquet(*paths)
        else:
            df = reader.parquet().limit(0)
        if with_file:
            df = df.withColumn("file", col("_metadata.file_path"))
        return df.drop("commit_mode", "commit_label")


def _partition_glob(wanted: Collection[str] | Callable | None) -> str:
    is_short_list = isinstance(wanted, Collection) and len(wanted) <= _MAX_GLOB_VALUES
    return f"{{{','.join(sorted(wanted))}}}" if is_short_list else "*"


def _matches_filter(wanted: Collection[str] | Callable | None, value: str) -> bool:
    return wanted is None or (wanted(value) if callable(wanted) else value in wanted)


def _values(partition: str) -> list[str]:
    return [segment.partition("=")[2] for segment in partition.split("/")]


def _live_commits(parts: Sequence[_CommitPartition]) -> dict[str, list[Commit]]:
    """Return each partition's latest replace commit and all subsequent appends."""
    live = defaultdict(list)
    for commit, name in parts:
        live[name] = [commit] if commit.mode == "replace" else [*live[name], commit]
    return live


def _parse_commit_path(path: str) -> _CommitPartition:
    number, mode, label, subpath = _COMMIT_PATH_PATTERN.fullmatch(path).groups()
    return Commit(int(number), mode, label), subpath
