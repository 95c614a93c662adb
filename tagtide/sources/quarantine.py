"""Quarantine invalid input instead of failing the job or discarding it.

Decoders never drop a row. They return *validated* rows, whose ``reason`` column holds the first
validation error, or null if the row is valid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tagtide.runtime import save


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(isnull("reason")).drop("reason")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(isnotnull("reason"))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows to the Parquet directory at ``path``."""
    rejected.write.mode("append").parquet(path)


def set_aside(
    validated: DataFrame, path: str, without: Sequence[str] = ()
) -> DataFrame:
    """Quarantine rejected rows, excluding the ``without`` columns, and return the valid rows."""
    write_quarantine(rejected_rows(validated).drop(*without), path)
    return valid_rows(validated)


def split_on_disk(validated: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected rows to separate partitions in one pass, and read both back.

    Use this when validation is too expensive to run once per output.
    """
    df = validated.withColumn(
        "side", when(isnull("reason"), "valid").otherwise("rejected")
    )
    saved = save(df, path, partition_by="side")
    return (
        saved.filter(col("side") == "valid").drop("side", "reason"),
        saved.filter(col("side") == "rejected").drop("side"),
    )
