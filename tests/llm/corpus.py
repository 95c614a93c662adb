"""Small test corpora and single-machine reference implementations of the operators.

All texts are synthetic.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "base_failed cell content cues fingerprint first group host ids kept key label length masked n"
    " n_words offset order part piece range rank repeat row row_key run score site spans start"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: int, n_words: int = 150) -> str:
    """Generate deterministic sentences of pseudo-words mixed with stop words."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else pseudo_word
        )
        word = word.capitalize() if i % 12 == 0 else word
        parts.append(word + (".\n" if i % 48 == 47 else ". " if i % 12 == 11 else " "))
    return "".join(parts).strip()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_COLUMNS, "a.b c"])
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, ties, duplicate rows and ids."""
    return [
        (-(2**63), prose(1)),
        (2**63 - 1, prose(1).translate(str.maketrans("t", "T"))),
        (1, None, None, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Word"),
        (5, "two\xa0Words É\x00 😀 x"),
        (6, prose(2), None, "web"),
        (7, prose(3), "en", None),
        (8, prose(4)),
        (8, prose(4)),
        (9, prose(5)),
        (9, prose(6)),
        (None, prose(5)),
        (None, prose(7)),
        (None, None, None, None),
        (10, prose(8, 70_000)),
    ]


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def ids_of(content: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(content, "<u4").tolist())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Label each fingerprint with the lowest index in its Hamming-distance connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
