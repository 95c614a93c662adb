"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col, get, inline, lit, struct, when


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(**columns: Column) -> Column:
    """Select expensive named columns so that each is evaluated once per row.

    Catalyst may inline a plain projection into the filters and lambdas that use it, which would
    re-parse a document for each one. A generator acts as an optimization barrier, even if it
    yields a single row.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def count_up_to(sorted_array: Column, limit: Column, bits: int = 31) -> Column:
    """Count the array elements that are at most ``limit``, using binary search.

    The array must be sorted in ascending order and have fewer than 2 ** ``bits`` elements.
    """

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + (step - 1)) <= limit, count + step
        ).otherwise(count)

    return aggregate(lit([2**bit for bit in reversed(range(bits))]), lit(0), advance)
