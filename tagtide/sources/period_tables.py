"""Parse wide monthly or quarterly CSV tables whose columns differ from file to file.

Spark's CSV reader applies one schema to all files, and one read per distinct header would not
scale. Instead, each file is read as a single row and its cells are matched to headers by position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    trim,
    url_decode,
    when,
)

from tagtide.functions.numbers import is_finite, parse_decimal
from tagtide.functions.tags import tag_map
from tagtide.functions.times import month_start
from tagtide.operators.settle import deduplicate_writes
from tagtide.runtime import spread
from tagtide.sources.quarantine import valid_rows

_PERIOD_PATTERN = r"\A[0-9]{4}(?:M(?:0[1-9]|1[0-2])|Q[1-4])\z"


def read_period_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a row of ``dataset`` (file name without extension) and ``content``."""
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(name, r"\.[^.]*\z", "").alias("dataset"),
        col("value").alias("content"),
    )


def parse_period_records(files: DataFrame) -> DataFrame:
    """Return one validated row per non-blank record, with its ``cells`` and file ``header``.

    The first cell is a label such as 2003M07 or 2003Q3, and ``ts`` is the start of that period.
    """
    lines = F.filter(split("content", r"\r?\n"), lambda line: trim(line) != "")
    records = (
        spread(files)
        .select("dataset", lines.alias("lines"))
        .select("dataset", split(get("lines", 0), ",").alias("header"), "lines")
        .select("dataset", "header", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line_no") > 0)
    )
    label = substring_index("line", ",", 1)
    year = substring(label, 1, 4).try_cast("int")
    period_number = substring(label, 6, 2).try_cast("int")
    is_month = substring(label, 5, 1) == "M"
    period_start = month_start(
        year * 12 + (period_number - 1) * when(is_month, 1).otherwise(3)
    )
    return records.select(
        "dataset",
        "header",
        split("line", ",").alias("cells"),
        is_month.alias("is_month"),
        when(label.rlike(_PERIOD_PATTERN), period_start).alias("ts"),
        when(~label.rlike(_PERIOD_PATTERN), "unreadable_label").alias("reason"),
    )


def period_points(records: DataFrame) -> DataFrame:
    """Convert numeric cells to points, with the dataset as metric and the header as tag ``name``.

    Deduplication keeps the largest value, both within and across files.
    """
    cells = records.select(
        "dataset", "ts", "header", posexplode("cells").alias("place", "cell")
    )
    writes = cells.filter(col("place").between(1, size("header") - 1)).select(
        col("dataset").alias("metric"),
        tag_map({"name": trim(get("header", "place"))}).alias("tags"),
        "ts",
        parse_decimal(col("cell")).alias("value"),
    )
    # Unparseable cells are null and rank below any number, so they can be dropped after
    # deduplication. Filtering earlier would make Spark parse every cell twice.
    cleaned = writes.withColumn("value", when(is_finite(), col("value")))
    return deduplicate_writes(cleaned, ["value"]).filter(isnotnull("value"))


def monthly_points(files: DataFrame) -> DataFrame:
    """Return the points from all records with a monthly period label."""
    return period_points(valid_rows(parse_period_records(files)).filter("is_month"))
