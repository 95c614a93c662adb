"""Shared working directories and helpers for file access outside Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark reports a very large size when statistics are unavailable.
_UNKNOWN_BYTES = 2**46


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_if_absent(
    rows: DataFrame, directory: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`save` to ``<directory>/<name>``, but reuse an earlier run's completed output."""
    spark = rows.sparkSession
    HadoopFiles(spark, directory).write_once(
        name, lambda path: save(rows, path, partition_by)
    )
    return spark.read.schema(rows.schema).parquet(f"{directory}/{name}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    return save(rows, new_shared_path(rows.sparkSession, purpose))


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a scan of whole documents or files to at least one partition per core.

    These rows compress well and can expand a thousandfold, so even a table with only a few file
    splits can take minutes to parse. Scans with enough partitions are returned unchanged.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if documents.rdd.getNumPartitions() < cores
        else documents
    )


def input_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes for ``rows`` from plan statistics, without running a job."""
    tables = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


class HadoopFiles:
    """File listing and small text file I/O on the Hadoop file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(root)
        self._system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(path).toString()

    def glob(self, pattern: str) -> list[str]:
        """List the paths matching ``pattern``. The pattern and results are relative to the root."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch the listing in one JVM call, as "{path,path}"; thousands of per-path calls are slow.
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{self.root}/")[1:]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self._system.exists(self._path(name)):
            return None
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def touch(self, name: str) -> None:
        """Create an empty file unless it exists."""
        self._system.createNewFile(self._path(name))

    def write_once(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create the directory ``name`` atomically with ``write_fn``, unless it already exists."""
        if not self._system.exists(self._path(name)):
            temp_name = f"_draft-{uuid.uuid4().hex}"
            write_fn(f"{self.root}/{temp_name}")
            self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or directory to its final ``name``, which must not exist."""
        target = self._path(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(temp_name), target
        ):
            raise OSError(f"cannot publish {temp_name} as {name} in {self.root}")

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")
