"""Parse a remote store's responses to plain queries and expression queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    timestamp_millis,
    to_json,
    transform,
    transform_values,
    when,
)

from tagtide.functions.columns import evaluate_once
from tagtide.functions.documents import (
    array_elements,
    as_number,
    as_text,
    is_success,
    parse_json_strict,
)
from tagtide.functions.tags import TAGS_TYPE, normalize_json_tags, series_key
from tagtide.functions.times import from_epoch, is_epoch
from tagtide.operators.settle import deduplicate_writes

# Schemas for one element of a query response and one output of an expression response.
SERIES_SCHEMA = f"metric variant, tags {TAGS_TYPE}, dps map<string,variant>"
OUTPUT_SCHEMA = (
    "id string, alias string, dps array<array<double>>,"
    f" meta array<struct<index int, tags {TAGS_TYPE}>>"
)

_TYPED_SERIES_SCHEMA = (
    f"array<struct<metric string, tags {TAGS_TYPE}, dps map<string,double>>>"
)
# Possessive quantifiers avoid backtracking and stack growth, regardless of body length.
_JSON_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
)
_JSON_NUMBER_PATTERN = (
    r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,20}+)?+(?:[eE][+-]?+[0-9]{1,3}+)?+"
)


def check_query_responses(responses: DataFrame) -> DataFrame:
    """Validate query responses, parsing each successful, complete JSON array into ``elements``.

    Non-string metrics and non-numeric values become null. Detecting them requires a variant per
    field, so bodies that pass a regex type check are parsed directly, without variants.
    """

    def cast_series(series: Column) -> Column:
        dps = transform_values(series["dps"], lambda _, value: as_number(value))
        metric = as_text(series["metric"])
        return struct(
            metric.alias("metric"), series["tags"].alias("tags"), dps.alias("dps")
        )

    body = col("body")
    fast_path = when(
        _is_well_typed(body), parse_json_strict(body, _TYPED_SERIES_SCHEMA)
    )
    fallback = transform(array_elements(body, SERIES_SCHEMA)["fields"], cast_series)
    return _validate_responses(responses, coalesce(fast_path, fallback))


def _is_well_typed(body: Column) -> Column:
    """Check whether a body is a series array in the standard layout with correct field types."""

    def csv_of(item: str) -> str:
        return f"(?:{item}(?:,{item})*+)?+"

    tags = csv_of(f"{_JSON_STRING_PATTERN}:{_JSON_STRING_PATTERN}")
    dps = csv_of(f'"-?+[0-9]++":{_JSON_NUMBER_PATTERN}')
    agg_tags = rf'(?:"aggregateTags":\[{csv_of(_JSON_STRING_PATTERN)}\],)?+'
    series = rf'\{{"metric":{_JSON_STRING_PATTERN},"tags":\{{{tags}\}},{agg_tags}"dps":\{{{dps}\}}\}}'
    return body.rlike(rf"\A\[{csv_of(series)}\]\s*+\z")


def check_expression_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, parsing ``outputs`` of successful, complete objects into ``elements``."""
    outputs = array_elements(col("body"), OUTPUT_SCHEMA, inside="outputs")
    return _validate_responses(responses, outputs["fields"])


def _validate_responses(responses: DataFrame, elements: Column) -> DataFrame:
    succeeded = is_success(col("status"))
    parsed = responses.select("*", evaluate_once(elements=when(succeeded, elements)))
    reason = when(~succeeded, "failed_status").when(
        isnull("elements"), "unreadable_body"
    )
    return parsed.withColumn("reason", reason)


def response_entries(
    parsed: DataFrame, keep: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Explode parsed query responses into one write per ``dps`` entry, with the ``keep`` columns.

    Elements without a metric, such as a summary, are skipped, as are entries with an invalid epoch
    key or a non-numeric value.
    """
    fields = evaluate_once(
        metric=col("series.metric"), tags=normalize_json_tags(col("series.tags"))
    )
    series = (
        parsed.select(*keep, explode("elements").alias("series"))
        .select("*", fields)
        .filter(isnotnull("metric"))
        .select("*", evaluate_once(series_key=series_key()))
    )
    entries = series.select("*", explode("series.dps").alias("digits", "number"))
    epoch = when(
        col("digits").rlike(r"\A-?[0-9]{1,13}\z"), col("digits").try_cast("bigint")
    )
    with_epoch = entries.select("*", evaluate_once(epoch=epoch))
    # Adding zero normalizes -0.0 to 0.0, consistent with variant parsing.
    point = [from_epoch(col("epoch")).alias("ts"), (col("number") + 0.0).alias("value")]
    decoded = with_epoch.select(*keep, "metric", "tags", "series_key", *point)
    return decoded.filter(isnotnull("ts") & isnotnull("value"))


def deduplicate_responses(entries: DataFrame) -> DataFrame:
    """Deduplicate points from overlapping responses by latest response, then by largest value."""
    return deduplicate_writes(entries, ["response_id", "value"])


def output_entries(
    parsed: DataFrame, keep: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Explode parsed expression responses into one row per output value, including nulls.

    Each output row holds a timestamp followed by one value per series. A series takes its tags from
    the ``meta`` entry whose ``index`` matches its column, and has no tags if there is no match.
    """

    def get_key(column_index: Column) -> Column:
        meta_position = (
            array_position("output.meta.index", column_index).cast("int") - 1
        )
        return series_key(
            normalize_json_tags(get("output.meta", meta_position)["tags"])
        )

    max_width = array_max(transform("output.dps", lambda entry: size(entry)))
    epoch_ms = get("entry", 0).try_cast("bigint")
    return (
        parsed.select(*keep, posexplode("elements").alias("output_no", "output"))
        .select(
            "*", evaluate_once(keys=transform(sequence(lit(0), max_width), get_key))
        )
        .select(
            *keep,
            "output_no",
            "output.id",
            "keys",
            explode("output.dps").alias("entry"),
        )
        .filter(is_epoch(epoch_ms))
        .select("*", posexplode("entry").alias("series_no", "value"))
        .filter(col("series_no") > 0)
        .select(
            *keep,
            "output_no",
            "id",
            "series_no",
            get("keys", "series_no").alias("series_key"),
            timestamp_millis(epoch_ms).alias("ts"),
            "value",
        )
    )


def collapse_outputs(parsed: DataFrame) -> DataFrame:
    """Sum across the series in each output of parsed expression responses.

    ``outputs`` lists ``id``, ``alias`` and ``rows`` of (``row_no``, ``epoch_ms``, ``value``). The
    sum ignores nulls and propagates NaN. It is computed within each row, so no shuffle is needed.
    """
    outputs = transform(
        "elements",
        lambda output: struct(
            output["id"].alias("id"),
            output["alias"].alias("alias"),
            _collapse_rows(output["dps"]).alias("rows"),
        ),
    )
    return parsed.select("response_id", outputs.alias("outputs"))


def _collapse_rows(dps: Column) -> Column:
    def sum_row(entry: Column, row_no: Column) -> Column:
        total = aggregate(
            F.slice(entry, 2, size(entry)),
            lit(None).cast("double"),
            lambda acc, x: coalesce(acc + x, acc, x),
        )
        epoch_ms = get(entry, 0).try_cast("bigint")
        row = struct(
            row_no.alias("row_no"), epoch_ms.alias("epoch_ms"), total.alias("value")
        )
        return when((size(entry) > 1) & is_epoch(epoch_ms), row)

    return array_compact(transform(dps, sum_row))


def collapsed_rows(collapsed: DataFrame) -> DataFrame:
    """Flatten :func:`collapse_outputs` results to one row per response, output and timestamp."""
    return (
        collapsed.select(
            "response_id", posexplode_outer("outputs").alias("output_no", "output")
        )
        .select("response_id", "output_no", "output.id", inline("output.rows"))
        .withColumn("ts", timestamp_millis("epoch_ms"))
        .select("response_id", "output_no", "row_no", "id", "ts", "value")
    )


def collapsed_documents(collapsed: DataFrame) -> DataFrame:
    """Serialize :func:`collapse_outputs` results in the response format, one JSON line each."""

    def to_entry(row: Column) -> Column:
        return array(row["epoch_ms"].cast("variant"), row["value"].cast("variant"))

    outputs = transform(
        "outputs",
        lambda output: struct(
            output["id"].alias("id"),
            output["alias"].alias("alias"),
            transform(output["rows"], to_entry).alias("dps"),
            struct(lit(1).alias("series")).alias("dpsMeta"),
            array().cast("array<string>").alias("meta"),
        ),
    )
    return collapsed.select(
        to_json(struct("response_id", outputs.alias("outputs"))).alias("doc")
    )
