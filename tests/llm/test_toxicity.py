"""Test the label model on simulated labeling functions and the classifier on held-out documents.

The abusive sentences are made up for the test.
"""

import random
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from tagtide.llm import jobs
from tagtide.llm.label_model import LabelModel
from tagtide.llm.toxicity import fit_toxicity
from tagtide.llm.voters import LabelingFunction, find_cues
from tests.llm.corpus import make_documents, make_edge_case_rows, prose, rows_of
from tests.rows import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def fit_without_labels(votes: np.ndarray) -> LabelModel:
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(votes.shape[1], int)
    )


@pytest.fixture(scope="module")
def simulated():
    rng = np.random.default_rng(4)
    labels = rng.random(40_000) < 0.2
    rates = np.where(
        labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.05, 0.03, 0.2]
    )
    return labels, (rng.random(rates.shape) < rates).astype(int)


def test_accuracies_are_learned_without_labels(simulated):
    labels, votes = simulated
    model = fit_without_labels(votes)
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [labels[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.02
    )


def test_duplicate_noisy_labeling_functions_count_once(simulated):
    _, votes = simulated
    duplicated_votes = votes[:, [0, 1, 2, 3, 4, 4, 4]]
    model = fit_without_labels(duplicated_votes)
    assert model.correlations[4, 5] > 0.99 > 0.05 > abs(model.correlations[0, 1])
    baseline_posterior = fit_without_labels(votes).posterior(votes)
    assert np.abs(model.posterior(duplicated_votes) - baseline_posterior).max() < 0.05


def test_few_labels_outweigh_many_unlabelled_duplicates():
    votes = np.array([[0, 0, 0], [0, 0, 0], [1, 1, 0], [1, 1, 0], [0, 0, 1], [0, 0, 1]])
    counts = np.array([9000, 300, 900, 30, 5000, 5])
    labels = [np.nan, 0, np.nan, 1, np.nan, 0]
    model = LabelModel.fit(votes, counts, np.array(labels), np.ones(3, int))
    assert list(model.posterior(votes[::2]) > 0.5) == [False, True, False]


def test_labeling_function_enforces_min_match_count_and_density(spark):
    texts = ["grolx", "grolx, grolxa", f"grolx grolx {'calm ' * 40}", "calm"]
    cues_df = find_cues(make_documents(spark, enumerate(texts)), ["grolx*", "calm"])
    lfs = [
        LabelingFunction("any", ("grolx*",)),
        LabelingFunction("dense", ("grolx*",), least=2, spacing=50),
    ]
    votes = cues_df.select(
        *(lf.fires() for lf in [*lfs, LabelingFunction("none", ())])
    ).collect()
    assert list(map(tuple, votes)) == [(1, 0, 0), (1, 1, 0), (1, 0, 0), (0, 0, 0)]


def test_ignores_isolated_benign_cues_but_flags_insult_in_long_document(spark):
    suffixes = ["grolxa grolxe grolxa", "disgusting trash", "vile", "grolxa", *[""] * 6]
    sizes = [30, 30, 30, 900, *[30] * 6]
    rows = [(n, f"{prose(n, sizes[n % 10])} {suffixes[n % 10]}") for n in range(400)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 10 < 2)) for n in range(200)]
    )
    model, scores_df = fit_toxicity(make_documents(spark, rows), labels_df)
    assert rows_of(scores_df, "doc_id", "predicted") == {
        (n, int(n % 10 < 2)): 1 for n in range(400)
    }
    long_doc_df = make_documents(spark, [(1, f"{prose(999, 20_000)} disgusting trash")])
    assert model.score(long_doc_df).first().predicted == 1


def test_flags_clustered_but_not_scattered_mined_slang_in_long_documents(spark):
    suffixes = ["grolxa grolxe grolxa", "disgusting trash", "grolxa", *[""] * 7]
    rows = [
        (n, f"{prose(n, 900 if n % 10 == 2 else 30)} {suffixes[n % 10]}")
        for n in range(300)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 10 < 2)) for n in range(300)]
    )
    model, _ = fit_toxicity(make_documents(spark, rows), labels_df)
    passages = [prose(1000 + n, 1700) for n in range(10)]
    clustered_text = " ".join([*passages[:5], "grolxa and grolxe, " * 5, *passages[5:]])
    scattered_text = " ".join(f"{passage} grolxa" for passage in passages)
    scores_df = model.score(
        make_documents(spark, [(1, clustered_text), (2, scattered_text)])
    )
    assert rows_of(scores_df, "doc_id", "predicted") == {(1, 1): 1, (2, 0): 1}


def test_mines_slang_from_passages_in_long_documents(spark):
    rows = [
        (n, f"{'calm ' * 1500} {'grolxa ' * 4 * (n < 10)} {prose(n, 30)}")
        for n in range(60)
    ]
    labels = [(n, int(n < 10)) for n, _ in rows]
    _, scores_df = fit_toxicity(
        make_documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert rows_of(scores_df, "doc_id", "predicted") == Counter(labels)


def test_cues_respect_word_boundaries(spark):
    texts = ["«SCUM»!", "scumming and prescum", "you IDIOTS", "shut up, ab12", "éidiot"]
    cues_df = find_cues(
        make_documents(spark, enumerate(texts)),
        ["scum", "idiot*", "shut up", r"/b\d+/"],
    )
    expected = [["scum"], [], ["idiot*"], ["shut up", r"/b\d+/"], []]
    assert [row.cues for row in cues_df.collect()] == expected


def test_default_labeling_functions_detect_toxicity_without_labels(spark):
    insults = [
        "stupid pathetic trash",
        "idiot loser",
        "moron scum, shut up",
        "worthless filth",
    ]
    rows = [(n, f"{prose(n, 30)} {insults[n % 4] * (n < 40)}") for n in range(300)]
    model, scores_df = fit_toxicity(make_documents(spark, rows))
    assert rows_of(scores_df, "doc_id", "predicted") == {
        (n, int(n < 40)): 1 for n in range(300)
    }
    unseen_df = model.score(
        make_documents(spark, [(1, "Thank you."), (2, "A dumb, vile clown.")])
    )
    assert rows_of(unseen_df, "doc_id", "predicted") == {(1, 0): 1, (2, 1): 1}


def test_mines_unlisted_slang_but_not_benign_words_from_duplicated_text(spark):
    rows = [
        (n, f"{prose(n, 30)} grolx{'aeiou'[n % 5]}" if n < 30 else prose(n, 30))
        for n in range(300)
    ]
    rows += [(1000 + n, "harmless wordings grolxa") for n in range(100)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int("grolx" in text)) for n, text in rows]
    )
    model, _ = fit_toxicity(make_documents(spark, rows), labels_df)
    unseen_df = model.score(
        make_documents(spark, [(1, "harmless wordings"), (2, "Grolxi!")])
    )
    assert rows_of(unseen_df, "doc_id", "predicted") == {(1, 0): 1, (2, 1): 1}


@pytest.mark.parametrize(("n_near", "max_training_rows"), [(1000, 20_000), (0, 400)])
def test_slang_mining_is_robust_to_duplicates_of_long_toxic_text(
    spark, n_near, max_training_rows
):
    rng = random.Random(1)
    rare_words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(300)]
    toxic_text = f"{' '.join(rare_words)} disgusting trash"
    slang = ["grolx", "snarv", "twerq", "blomp", "krudz"]
    rows = [
        (n, f"{prose(n, 30)} {f'{slang[n % 5]} ' * 2 * (n < 100)}") for n in range(350)
    ]
    rows += [(500 + n, f"{prose(500 + n, 30)} zwonk zwonk") for n in range(3)]
    rows += [(1000 + n, toxic_text) for n in range(2000)]
    rows += [
        (5000 + n, toxic_text.replace(rare_words[n % 300], str(n)))
        for n in range(n_near)
    ]
    labels = [(n, int(not 100 <= n < 350)) for n, _ in rows]
    model, scores_df = fit_toxicity(
        make_documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        max_training_rows=max_training_rows,
    )
    assert rows_of(scores_df, "doc_id", "predicted") == Counter(labels)
    unseen_df = model.score(
        make_documents(spark, [(1, " ".join(rare_words)), (2, "Zwonk, zwonk!")])
    )
    assert rows_of(unseen_df, "doc_id", "predicted") == {(1, 0): 1, (2, 1): 1}


def test_mines_and_weights_every_term_in_large_slang_vocabulary(spark):
    rng = random.Random(2)
    slang = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(520)]
    rows = [
        (n, f"{n} {slang[n % 520]}" if n < 1560 else prose(n, 10)) for n in range(4000)
    ]
    labels = [(n, int(n < 1560)) for n, _ in rows]
    model, scores_df = fit_toxicity(
        make_documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.cue_weights.keys() >= set(slang)
    assert rows_of(scores_df, "doc_id", "predicted") == Counter(labels)


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(1, 0), (8, 0), (8, 0), (7, None), (None, 1)]
    )
    scores_df = fit_toxicity(odd_docs, labels_df)[1]
    assert rows_of(scores_df, "doc_id", "predicted") == Counter(
        (row[0], 0) for row in make_edge_case_rows()
    )
    assert len(rows_of(scores_df.where("score BETWEEN 0 AND 1"), "score")) == 1
    assert fit_toxicity(no_docs, labels_df)[1].collect() == []


def test_toxicity_job_held_out_accuracy_without_label_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    held_out = sample_labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels_pdf = sample_labels.assign(
        toxic=sample_labels.toxic ^ held_out.astype("int32")
    )
    flipped_labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores_pdf, flipped_scores_pdf = (
        jobs.toxicity_scores(spark, str(input_dir)).toPandas().sort_values("doc_id")
        for input_dir in (sample_dir, tmp_path)
    )
    np.testing.assert_allclose(scores_pdf.score, flipped_scores_pdf.score)

    labelled_pdf = sample_labels.merge(scores_pdf)
    assert list(labelled_pdf.held_out) == list(held_out)
    assert (labelled_pdf.predicted == labelled_pdf.toxic)[
        labelled_pdf.held_out
    ].mean() >= 0.93
