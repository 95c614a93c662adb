"""Read and write query results in the JSON format that dashboards use (metric, tags and dps)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, timestamp_millis

from tagtide.functions.tags import TAGS_TYPE
from tagtide.operators.settle import SERIES_COLUMNS, with_series_key
from tagtide.remote.payloads import series_documents
from tagtide.runtime import materialize


def write_json(results: DataFrame, path: str, by: str = "query_index") -> None:
    """Write query results as JSON Lines, partitioned by the column ``by``.

    Long series are split across several documents. The keys of ``dps`` are epoch milliseconds.
    """
    materialized = materialize(
        results.select(by, *SERIES_COLUMNS, "ts", "value"), "answers"
    )
    series_documents(materialized, by=[by]).select(by, "doc").write.partitionBy(
        by
    ).text(path)


def read_json(spark: SparkSession, path: str, by: str = "query_index int") -> DataFrame:
    """Read points written by :func:`write_json`. ``by`` is the partition column's name and type."""
    schema = f"metric string, tags {TAGS_TYPE}, dps map<string,double>, {by}"
    documents = with_series_key(spark.read.schema(schema).json(path, mode="FAILFAST"))
    entries = documents.select("*", explode("dps").alias("epoch", "value"))
    points = entries.withColumn("ts", timestamp_millis(col("epoch").cast("bigint")))
    return points.drop("dps", "epoch")
