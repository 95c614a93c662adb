"""Test each pipeline stage on synthetic documents, edge-case rows and empty tables."""

import re

import pytest

import corpus_pipeline
from tagtide import runtime
from tagtide.llm import jobs
from tagtide.llm.documents import keep_rows, row_key
from tests.llm.corpus import make_documents, ids_of, reference_simhash, prose, rows_of

STAGES = dict(corpus_pipeline.STAGES)
SMALLEST, LARGEST = -(2**63), 2**63 - 1


def test_synthetic_cases_are_handled_by_expected_stage(spark, tmp_path, library_ids):
    original = prose(1000, 4000)
    near_duplicate = f"{original} extra"
    assert (
        reference_simhash(original) ^ reference_simhash(near_duplicate)
    ).bit_count() <= 3
    # The password is made up for the test.
    text_with_secret = f"{prose(1001)} password=k3Jd92mQx7"
    cases = {
        100: "too short",
        101: prose(1002).replace(" ", "### "),
        102: prose(0).replace("the", "THE", 1),
        103: original,
        104: near_duplicate,
        105: text_with_secret,
    }
    texts = {n: prose(n) for n in range(20)} | cases
    make_documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    for name, dropped_ids in zip(
        STAGES, [(100, 101), (0,), (104,), (), ()], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        retained_rows = rows_of(spark.read.parquet(f"{tmp_path}/out/{name}"), "doc_id")
        assert {doc_id for (doc_id,) in retained_rows} == set(texts)
    texts[105] = text_with_secret.replace("k3Jd92mQx7", "[REDACTED]")
    stream = [
        n
        for row in packed_df.orderBy("doc_id", "piece").collect()
        for n in ids_of(row.ids)
    ]
    assert stream == [n for text in texts.values() for n in (*library_ids(text), 1)]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [SMALLEST, LARGEST, 6, 7, 8, 8, 9, 9, None, None, 10]),
        ("exact_dedup", [LARGEST, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, 10]),
        ("simhash_near_dedup", [SMALLEST, 1, 4, 5, 6, 7, 8, 9, 9, None, 10]),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, odd_docs, name, staying
):
    result_df = STAGES[name](spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    actual = rows_of(result_df, "*")
    assert actual <= rows_of(odd_docs, "*")
    assert sorted((row[0] for row in actual.elements()), key=str) == sorted(
        staying, key=str
    )


def test_keep_rows_shuffles_each_join_side_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = runtime.materialize(make_documents(session, [(1, "a")]), "test")
    keep_rows(docs_df, runtime.materialize(docs_df.select(row_key()), "test")).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path, tokenizer_dir):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.exact_copy_groups])
def test_rules_and_exact_dedup_avoid_python_udfs_and_shuffle_text_at_most_once(
    spark, sample_dir, monkeypatch, capsys, job
):
    save = runtime.save
    monkeypatch.setattr(
        runtime, "save", lambda df, path: df.explain() or save(df, path)
    )
    job(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert plans.split("== Physical Plan ==")[1].count("Exchange") <= 1
