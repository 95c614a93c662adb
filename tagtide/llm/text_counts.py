"""Text statistics (counts and ratios), computed with built-in Spark functions only.

All statistics are computed per row, in time nearly linear in the text length, so profiling a
corpus requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.documents import let

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
WINDOW_WORDS = 8


def text_counts(text: Column) -> Column:
    """Return text statistics as a struct of longs.

    Words are split on ASCII whitespace, and characters are counted as code points.

    ``n_words``, ``n_distinct_words``  total and distinct words
    ``word_chars``                     characters in words
    ``n_symbols``                      occurrences of the characters in ``SYMBOLS``
    ``n_capitals``, ``n_non_letters``  uppercase letters; non-letters (digits, punctuation, etc.)
    ``n_dup_lines``                    non-blank lines that duplicate an earlier line
    ``dup_line_chars``                 characters in those duplicate lines
    ``n_repeat_words``                 words covered by repeated n-grams (n = ``WINDOW_WORDS``)
    """

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        remaining = parts["rest"]
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(remaining, lit(f"[{SYMBOLS}]")),
            "n_capitals": regexp_count(remaining, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                remaining, lit(rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]")
            ),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": _total_length(lines)
            - _total_length(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = array_remove(split(text, f"[{WHITE_SPACE}]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    # Matching character classes is slow, so strip the most common characters in one cheap pass.
    remaining = regexp_replace(text, "[a-z ]+", "")
    return let(
        struct(words.alias("words"), lines.alias("lines"), remaining.alias("rest")),
        build_counts,
    )


def text_ratios() -> dict[str, Column]:
    """Return length-normalised ratios derived from the columns of :func:`text_counts`."""
    n_words = greatest("n_words", lit(1))
    n_chars = greatest("word_chars", lit(1))
    return {
        "word_length": col("word_chars") / n_words,
        "variety": log1p("n_distinct_words") / log1p(n_words),
        "symbols": col("n_symbols") / n_words,
        "capitals": col("n_capitals") / n_chars,
        "non_letters": col("n_non_letters") / n_chars,
        "dup_lines": col("dup_line_chars") / (n_chars + n_words),
        "repeats": col("n_repeat_words") / n_words,
    }


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    String comparison is skipped when all n-gram hashes are distinct, as they are for most texts.
    """
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))

    def count_distinct_windows(hashes: Column) -> Column:
        window_hashes = transform(
            starts, lambda i: xxhash64(F.slice(hashes, i, WINDOW_WORDS))
        )
        return size(array_distinct(window_hashes))

    n_distinct = let(
        transform(words, lambda word: xxhash64(word)), count_distinct_windows
    )
    windows = transform(
        starts, lambda i: array_join(F.slice(words, i, WINDOW_WORDS), " ")
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(n_distinct > size(words) - WINDOW_WORDS, 0)
        .otherwise(let(windows, _duplicate_window_coverage))
    )


def _duplicate_window_coverage(windows: Column) -> Column:
    """Find duplicate windows by sorting, and count the distinct word positions they cover."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = get(entries, i - 1)["window"]
            following = get(entries, i + 1)["window"]
            return entry["window"].eqNullSafe(previous) | entry["window"].eqNullSafe(
                following
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_windows = transform(
        windows, lambda text, i: struct(text.alias("window"), i.alias("start"))
    )
    return let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
