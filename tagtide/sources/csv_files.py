"""Read directories of CSV files that share a header but may have ragged rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tagtide.functions.columns import column
from tagtide.functions.numbers import parse_decimal
from tagtide.functions.times import TIME_FORMAT, parse_time
from tagtide.runtime import spread

# Quotes are escaped by doubling; short records are null-padded and extra fields are ignored.
_CSV_OPTIONS = {"header": True, "escape": '"', "mode": "PERMISSIVE"}


def unpack_files(files: DataFrame, output_dir: str) -> str:
    """Write each row's ``content`` to a separate file in the new directory ``output_dir``."""
    spread(files.select("content")).write.option("maxRecordsPerFile", 1).text(
        output_dir
    )
    return output_dir


def read_csv_text(
    spark: SparkSession, path: str, names: Sequence[str] = ()
) -> DataFrame:
    """Read all fields as strings, null if empty or missing. ``names`` overrides the header."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.csv(path, schema=schema if names else None, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    declared: StructType | str | None = None,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Read CSV files with a header. Fields that cannot be cast to the column type become null.

    Without a ``schema``, names come from the header and types are inferred, which costs an extra
    pass over the files. One malformed field widens an entire inferred column, and codes with
    leading zeros are inferred as numbers, so use ``declared`` to pin the types consumers rely on.
    Each field is parsed from its raw text, independently of other files. Timestamps are UTC.
    """
    if schema is None:
        inferred = spark.read.options(timeZone="UTC").csv(
            path, inferSchema=True, timestampFormat=time_format, **_CSV_OPTIONS
        )
        fields = [*inferred.schema, *_as_struct(declared or StructType())]
        types = {field.name: field.dataType for field in fields}
    else:
        types = {field.name: field.dataType for field in _as_struct(schema)}
    return read_csv_text(spark, path, list(types)).select(
        *[
            _parse(column(name), dtype, time_format).alias(name)
            for name, dtype in types.items()
        ]
    )


def _parse(text: Column, data_type: DataType, time_format: str) -> Column:
    if isinstance(data_type, TimestampType):
        return parse_time(text, time_format)
    if isinstance(data_type, DoubleType | FloatType):
        return parse_decimal(text).cast(data_type)
    return text.try_cast(data_type)


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
