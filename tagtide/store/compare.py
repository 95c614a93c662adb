"""Compare two sets of points by series and timestamp, a join key that cannot be skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, first, isnull, lit, struct, when

from tagtide.functions.times import utc_day
from tagtide.operators.runs import RUN_COLUMN, repartition_by_run
from tagtide.operators.settle import SERIES_COLUMNS
from tagtide.runtime import save

OUTCOMES = ("equal", "different", "local_only", "remote_only")

_JOIN_KEY = ["ts", *SERIES_COLUMNS]


def with_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``action`` column to ``after``: 'inserted', 'updated' or 'kept'."""
    old = before.dropna(subset=_JOIN_KEY).select(
        *_JOIN_KEY, struct("value").alias("old")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(col("value").eqNullSafe(col("old.value")), "kept")
        .otherwise("updated")
    )
    df = after.withColumn("is_after", lit(True)).unionByName(
        old, allowMissingColumns=True
    )
    window = Window.partitionBy(RUN_COLUMN, *_JOIN_KEY).orderBy("is_after")
    paired = repartition_by_run(df, SERIES_COLUMNS).withColumn(
        "old", first("old").over(window)
    )
    return paired.filter("is_after").select(*after.columns, action.alias("action"))


def reconcile(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Full outer join the points, returning both values and one of the :data:`OUTCOMES` for each.

    Neither input may contain null values.
    """
    joined = local.select(*_JOIN_KEY, col("value").alias("local_value")).join(
        remote.select(*_JOIN_KEY, col("value").alias("remote_value")), _JOIN_KEY, "full"
    )
    outcome = (
        when(isnull("remote_value"), "local_only")
        .when(isnull("local_value"), "remote_only")
        .when(col("local_value") == col("remote_value"), "equal")
        .otherwise("different")
    )
    return joined.withColumn("outcome", outcome)


def audit(local: DataFrame, remote: DataFrame, findings_path: str) -> DataFrame:
    """Save mismatched points and return the count of each outcome per metric and UTC day.

    Findings are partitioned by outcome. Matching points are saved with only their metric and day,
    which take very little space in Parquet, so the inputs only need to be joined once.
    """
    is_mismatch = col("outcome") != "equal"
    details = {
        name: when(is_mismatch, col(name))
        for name in ("series_key", "ts", "local_value", "remote_value")
    }
    findings = (
        reconcile(local, remote).withColumn("day", utc_day()).withColumns(details)
    )
    counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    ]
    saved = save(findings, findings_path, partition_by="outcome")
    return saved.groupBy("metric", "day").agg(*counts)
