"""Parse write requests: JSON arrays of ``{timestamp, metric, value, tags}`` objects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, posexplode_outer, size, when

from tagtide.functions.columns import evaluate_once
from tagtide.functions.documents import array_elements, as_integer, as_number, as_text
from tagtide.functions.tags import TAGS_TYPE, normalize_json_tags
from tagtide.functions.times import from_epoch

POINT_SCHEMA = f"timestamp variant, metric variant, value variant, tags {TAGS_TYPE}"


def parse_put_bodies(requests: DataFrame, body_column: str = "body") -> DataFrame:
    """Return one validated write per array element and one rejected row per malformed body.

    Elements are validated independently. ``position`` is the element's array index, and ``source``
    holds the text of rejected input. Other request columns are passed through.
    """
    passthrough_columns = [name for name in requests.columns if name != body_column]
    parsed = requests.select(
        "*", evaluate_once(elements=array_elements(col(body_column), POINT_SCHEMA))
    )
    is_malformed = isnull("elements")
    elements = (
        parsed.filter(is_malformed | (size("elements") > 0))
        .select(
            *passthrough_columns,
            is_malformed.alias("unreadable"),
            when(is_malformed, col(body_column)).alias("source"),
            "elements",
        )
        .select("*", posexplode_outer("elements").alias("position", "element"))
    )

    decoded = elements.withColumn("point", col("element.fields"))
    typed_fields = evaluate_once(
        metric=as_text(col("point.metric")),
        ts=from_epoch(as_integer(col("point.timestamp"))),
        value=as_number(col("point.value")),
    )
    reason = (
        when(col("unreadable"), "unreadable_body")
        .when(isnull("metric"), "bad_metric")
        .when(isnull("ts"), "bad_timestamp")
        .when(isnull("value"), "bad_value")
    )
    source = coalesce("source", col("element.source").cast("string"))
    return decoded.select("*", typed_fields).select(
        *passthrough_columns,
        "position",
        "metric",
        normalize_json_tags(col("point.tags")).alias("tags"),
        "ts",
        "value",
        reason.alias("reason"),
        when(reason.isNotNull(), source).alias("source"),
    )
