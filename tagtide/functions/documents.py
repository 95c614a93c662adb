"""Strict parsing of JSON documents.

Documents are parsed to variants, which preserve the JSON type of every field. A type mismatch
therefore affects only that field, and ``"12"`` can be distinguished from ``12``.

A variant cannot hold duplicate keys. An array that contains any is split into one JSON string per
element, and only the affected elements use a fallback parser, in which a struct keeps the last
duplicate field and a map keeps all its entries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_NON_FINITE_PATTERN = "NaN|-?Infinity"
# A code point that Unicode reserves for internal use.
_STRING_SENTINEL = "\ufdd0"


def is_success(status: Column) -> Column:
    """Check whether an HTTP status is 2xx. A null status (no response) counts as a failure."""
    return status.isNotNull() & status.between(200, 299)


def json_object(**fields: Column | str | bool) -> Column:
    """Build a struct of columns and literals that ``to_json`` serializes as an object."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def canonical_json(text: Column | str) -> Column:
    """Normalize the key order, whitespace, escapes and number format of a JSON string."""
    return regexp_replace(
        to_json(try_parse_json(text)), r'(?<!\\)(":-?[0-9]+)\.0\b', "$1"
    )


def parse_json_strict(body: Column, data_type: str) -> Column:
    """Parse exactly one JSON value of ``data_type``, or return null. Unquoted NaN is allowed."""
    # from_json ignores trailing content after the first value, so wrap the body and accept it only
    # if the parser reaches the wrapper's last entry directly after it.
    wrapped = concat(lit('{"body":'), body, lit(',"end":null}'))
    entries = map_values(from_json(wrapped, f"map<string,{data_type}>", _JSON_OPTIONS))
    return try_element_at(entries, lit(-2))


def array_elements(
    body: Column, schema: str = "metric string", inside: str | None = None
) -> Column:
    """Parse the elements of a complete JSON array, or return null for any other body.

    Each element has its ``source`` and its ``fields``, a struct of ``schema`` in which mismatched
    values are null. If ``inside`` is set, the body is an object with the array under that key.
    """
    if inside:
        variants = try_variant_get(
            parse_json_strict(body, "variant"), f"$.{inside}", "array<variant>"
        )
        raw_elements = parse_json_strict(
            _escape_non_finite_strings(body), f"struct<{inside} array<string>>"
        )[inside]
    else:
        variants = parse_json_strict(body, "array<variant>")
        raw_elements = parse_json_strict(
            _escape_non_finite_strings(body), "array<string>"
        )

    def from_variant(element: Column) -> Column:
        fields = try_variant_get(element, "$", f"struct<{schema}>")
        return struct(fields.alias("fields"), element.alias("source"))

    def from_text(text: Column) -> Column:
        element = parse_json_strict(text, "variant")
        fields = from_json(text, schema, _JSON_OPTIONS)
        fallback = struct(fields.alias("fields"), text.cast("variant").alias("source"))
        return when(element.isNull(), fallback).otherwise(from_variant(element))

    return coalesce(
        transform(variants, from_variant),
        transform(transform(raw_elements, _restore_non_finite), from_text),
    )


def _escape_non_finite_strings(body: Column) -> Column:
    """Append a sentinel to string literals such as ``"NaN"`` and ``"Infinity"``.

    Spark quotes a bare NaN when it copies JSON, so the two would otherwise be indistinguishable.
    """
    return regexp_replace(body, f'"({_NON_FINITE_PATTERN})"', f'"$1{_STRING_SENTINEL}"')


def _restore_non_finite(text: Column) -> Column:
    return replace(
        regexp_replace(text, f'"({_NON_FINITE_PATTERN})"', "$1"), lit(_STRING_SENTINEL)
    )


def as_text(value: Column) -> Column:
    """Extract a JSON string, or return null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer, or return null for any other JSON type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, or return null for any other JSON type."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))
