"""An append-only table whose append cost is independent of its history size."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagtide.runtime import HadoopFiles


class Journal:
    """Immutable batches of rows, each stored in a directory named after its label.

    If ``partition_by`` names a date or integer column, each batch is partitioned by it. An index of
    empty marker files maps partition values to batches, so reads avoid listing unrelated batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.sort_by = list(sort_by)
        self._fields = StructType.fromDDL(schema)
        self._files = HadoopFiles(spark, path)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless its label already exists, and return the stored batch."""
        key = self.partition_by
        batch_dir = f"batches/batch={label}"
        typed = df.select(
            *[col(field.name).cast(field.dataType) for field in self._fields]
        )
        if key:
            typed = typed.hint("rebalance", key).sortWithinPartitions(
                key, *self.sort_by
            )
        self._files.write_once(
            batch_dir, lambda path: typed.write.parquet(path, partitionBy=key)
        )
        for partition_dir in self._files.glob(f"{batch_dir}/{key}=*") if key else ():
            self._files.touch(f"index/{partition_dir.rpartition('/')[2]}/{label}")
        return self._scan([batch_dir])

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._files.glob("batches"))

    def read_partitions(
        self, values: Collection, without: str | None = None
    ) -> DataFrame:
        """Read the partitions for ``values``, excluding the batch labelled ``without``."""
        dirs = []
        for name in (f"{self.partition_by}={value}" for value in values):
            labels = {
                entry.rpartition("/")[2]
                for entry in self._files.glob(f"index/{name}/*")
            }
            dirs += [
                f"batches/batch={label}/{name}" for label in sorted(labels - {without})
            ]
        return self._scan(dirs)

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        root = self._files.root
        reader = self.spark.read.schema(self._fields)
        if not dirs:
            return reader.parquet().limit(0)
        paths = [f"{root}/{directory}" for directory in dirs]
        df = reader.option("basePath", f"{root}/batches").parquet(*paths)
        return df.select(self._fields.names)
