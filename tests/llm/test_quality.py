"""Test text statistics against brute force, adaptive thresholds and shrinkage of site priors."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtide.llm import jobs
from tagtide.llm.learning import fit_logistic
from tagtide.llm.quality_classifier import score_quality, url_host, url_section
from tagtide.llm.quality_rules import QualityRules
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    reference_quality_counts,
    prose,
    rows_of,
)
from tests.rows import make_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def expected_base_filter_row(doc_id, text) -> tuple:
    counts = reference_quality_counts(text)
    return doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0]


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "a", "a", "b", "<é|😀>", "\n", "\r\n", "\xa0", "\x85"]
    texts = [" ".join(rng.choices(fragments[: 2 + n % 8], k=n)) for n in range(120)]
    boundary_text = " ".join(map(str, [*range(15), *range(100, 170), *range(15)]))
    rows = list(enumerate([*texts, boundary_text, boundary_text.replace(" 100 ", " ")]))
    result_df = QualityRules().judge(make_documents(spark, rows))
    expected = Counter(expected_base_filter_row(*row) for row in rows)
    assert rows_of(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected


def test_edge_case_rows_are_rejected_only_by_base_filter(odd_docs):
    expected = [expected_base_filter_row(*row[:2]) for row in make_edge_case_rows()]
    actual = rows_of(
        QualityRules().judge(odd_docs), "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert actual == Counter((*row, not row[-1]) for row in expected)


def test_thresholds_adapt_per_source_with_fallback_for_sparse_sources(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    rows = [(n, prose(n), "en", "news") for n in range(300)]
    rows += [(1000 + n, make_table_text(n), "en", "tables") for n in range(40)]
    rows += [
        (-1, make_table_text(1), "en", "news"),
        (-2, make_table_text(2), "en", "tiny"),
    ]
    rows += [(-3, prose(3).upper(), "xx", "tiny"), (2000, prose(4), "xx", "tiny")]
    rejected_df = (
        QualityRules(min_group_size=30)
        .judge(make_documents(spark, rows))
        .where("NOT kept")
    )
    violations = {row.doc_id: row.broken_rules for row in rejected_df.collect()}
    assert set(violations) == {-1, -2, -3}
    assert "symbols" in violations[-1] and violations[-3] == ["capitals"]


def test_rules_work_without_grouping_columns(spark):
    docs_df = make_documents(spark, [(1, prose(1)), (2, "short")]).select(
        "doc_id", "text"
    )
    assert rows_of(QualityRules(groups=()).filter(docs_df), "doc_id") == {(1,): 1}


def test_rules_keep_clean_and_reject_low_quality_documents(
    spark, sample_dir, sample_texts, sample_labels
):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    expected = Counter(expected_base_filter_row(*row) for row in sample_texts.items())
    assert rows_of(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    labelled_pdf = result_df.where("NOT base_failed").toPandas().merge(sample_labels)
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() >= 0.995
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() <= 0.1


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir, sample_labels):
    held_out_pdf = (
        jobs.quality_scores(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(sample_labels)
    )
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() >= 0.97


def test_identical_texts_are_scored_by_site_prior_with_shrinkage_for_sparse_sites(
    spark,
):
    labels_by_site = {
        ("good", "a"): [1] * 38 + [0] * 2,
        ("good", "b"): [1] * 36 + [0] * 4,
        ("good", "forum"): [1] * 16 + [0] * 24,
        ("good", "new"): [],
        ("spam", "a"): [1] * 2 + [0] * 38,
        ("spam", "b"): [1] * 4 + [0] * 36,
        ("spam", "new"): [],
        ("tiny", "a"): [0],
        ("unknown", "a"): [],
    }
    cases = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [None, *labels]
    ]
    docs_df = make_documents(
        spark,
        [(n, "one text", path, host) for n, ((host, path), _) in enumerate(cases)],
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(cases)]
    )
    actual = score_quality(docs_df, labels_df, col("source"), col("lang")).collect()
    scores = {
        cases[row.doc_id][0]: row.score
        for row in actual
        if cases[row.doc_id][1] is None
    }

    assert scores["good", "a"] > scores["good", "new"] > 0.6 > scores["good", "forum"]
    assert (
        scores["spam", "a"]
        < scores["spam", "new"]
        < scores["tiny", "a"]
        < scores["unknown", "a"]
    )
    assert scores["unknown", "a"] == pytest.approx(96 / 201, abs=0.01)


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, 0), (6, 1), (6, 1), (7, None), (None, 0), (8, 1)],
    )
    actual = score_quality(odd_docs, labels_df, col("source"), col("lang")).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert [
        row.kept for doc_id in (3, 7) for row in actual if row.doc_id == doc_id
    ] == [False, True]


@pytest.mark.parametrize("n_docs", [0, 2])
def test_scores_are_neutral_without_labels(spark, n_docs):
    docs_df = make_documents(spark, [(n, prose(n)) for n in range(n_docs)])
    scores_df = score_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, []), col("source"), col("lang")
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * n_docs


def test_extracts_url_host_and_section(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/x?a=/b/",
        "http://example.org/x",
        "no url",
        None,
    ]
    parsed_df = make_df(spark, "url string", zip(urls)).select(
        url_host("url"), url_section("url")
    )
    expected = [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert [tuple(row) for row in parsed_df.collect()] == expected


def test_logistic_regression_recovers_weights_from_probabilities():
    features = np.random.default_rng(1).normal(size=(500, 2))
    probabilities = 1 / (1 + np.exp(-(1 + features @ [2, -3])))
    np.testing.assert_allclose(
        fit_logistic(features, probabilities, 1e-9), [1, 2, -3], atol=1e-3
    )
