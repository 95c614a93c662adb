"""Number parsing, finite-value checks and fill policies."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, stddev_pop, when

UNSIGNED_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

FillPolicy = float | int | str


def is_finite(value: Column | str = "value") -> Column:
    """Check whether a value is neither null, NaN nor infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return isnotnull(value) & (F.abs(value) < math.inf)


def population_deviation(value: Column | str) -> Column:
    """Compute the population standard deviation, returning exactly 0 if all values are equal.

    Spark's ``stddev_pop`` introduces rounding error when it merges moments across partitions.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def is_number_text(text: Column) -> Column:
    """Check whether trimmed text is a decimal number, NaN or infinity (case-insensitive)."""
    pattern = rf"(?i)\A\s*[+-]?(?:{UNSIGNED_DECIMAL}|nan|inf|infinity)\s*\z"
    return text.isNotNull() & text.rlike(pattern)


def parse_number(text: Column) -> Column:
    """Parse text as a double if it passes :func:`is_number_text`, otherwise return null."""
    # A signed NaN is the only accepted format that the cast does not support.
    return when(is_number_text(text), coalesce(text.try_cast("double"), lit(math.nan)))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double.

    Returns null for anything else, including ``3.5f``, which a plain cast accepts.
    """
    return when(
        text.rlike(rf"\A\s*[+-]?{UNSIGNED_DECIMAL}\s*\z"), text.try_cast("double")
    )


def validate_fill_policy(policy: FillPolicy) -> None:
    """Raise ValueError unless ``policy`` is a number, a numeric string, "nan" or "null"."""
    is_valid_text = isinstance(policy, str) and re.fullmatch(
        rf"nan|null|[+-]?{UNSIGNED_DECIMAL}", policy
    )
    is_number = isinstance(policy, int | float) and not isinstance(policy, bool)
    if not (is_valid_text or is_number):
        raise ValueError(f"a fill policy is a number, 'nan' or 'null', not {policy!r}")


def fill_value(policy: FillPolicy) -> Column:
    """Return the literal that replaces missing values under a fill policy."""
    validate_fill_policy(policy)
    return lit(None if policy == "null" else float(policy)).cast("double")
