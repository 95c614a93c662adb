"""Tests for exact deduplication, including duplicate groups that span several range partitions."""

import hashlib
from collections import Counter

import pytest

from tagtide.llm import exact_dedup, jobs
from tagtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import make_documents, ascii_lower, make_edge_case_rows, rows_of


def assert_matches_brute_force(actual_df, rows, select_keep_id):
    group_sizes = Counter(ascii_lower(row[1]) for row in rows)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [
            row[0]
            for row in rows
            if ascii_lower(row[1]) == ascii_lower(text) and row[0] is not None
        ]
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        expected[
            doc_id,
            select_keep_id(ids, default=None),
            group_sizes[ascii_lower(text)],
            digest,
        ] += 1
    assert (
        rows_of(actual_df, "doc_id", "keep_id", "group_size", "text_sha256") == expected
    )
    expected_retained = Counter(
        {(keep_id, digest) for _, keep_id, _, digest in expected}
    )
    assert (
        rows_of(actual_df.filter("kept"), "doc_id", "text_sha256") == expected_retained
    )


@pytest.mark.parametrize(
    ("keep", "choose", "ranges"), [("smallest", min, 1), ("largest", max, 12)]
)
def test_edge_case_rows_match_brute_force(odd_docs, keep, choose, ranges):
    assert_matches_brute_force(
        find_exact_duplicates(odd_docs, keep, ranges=ranges),
        make_edge_case_rows(),
        choose,
    )


def test_large_groups_and_shared_prefixes_do_not_skew_ranges(spark, monkeypatch):
    prefix = "a header that is longer than any splitter "
    texts = [*["same", "SAME"] * 100, *(f"{prefix}{n % 150}" for n in range(200))]
    rows = list(enumerate([*texts, "É", "é", "a", "a\0", "a\0\0", "K", "K"]))
    captured_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda *args: captured_dfs.append(original_materialize(*args))
        or captured_dfs[0],
    )
    assert_matches_brute_force(
        find_exact_duplicates(make_documents(spark, rows), ranges=10), rows, min
    )
    assert max(rows_of(captured_dfs[0], "range").values()) < 2 * len(rows) / 10


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    rows = [
        (n, f"a header that is longer than any splitter {n % 3}") for n in range(60)
    ]
    original_xxhash64 = exact_dedup.F.xxhash64
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2
    )
    assert_matches_brute_force(
        find_exact_duplicates(make_documents(spark, rows), ranges=8), rows, min
    )


def test_supports_custom_normalization_and_rejects_invalid_keep(spark):
    docs_df = make_documents(spark, [(1, "a"), (2, "A"), (3, "a")])
    deduplicated_df = drop_exact_duplicates(docs_df, normalise=lambda text: text)
    assert set(rows_of(deduplicated_df, "doc_id")) == {(1,), (2,)}
    with pytest.raises(ValueError):
        find_exact_duplicates(docs_df, keep="first")


def test_job_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir).sql(jobs.EXACT_COPY_GROUPS_SQL).to_arrow_table()
    )
    assert_same_rows(jobs.exact_copy_groups(spark, sample_dir).toArrow(), expected)
