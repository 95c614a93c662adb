"""A toxicity classifier trained with weak supervision, following Ratner et al. (2016).

1. Labeling functions (LFs) based on keywords and patterns vote on every document. Any known labels
   are used to prune cues that are benign in this corpus, and to mine additional keyword lists for
   its languages and slang.
2. A generative label model estimates LF accuracies and dependencies from all the votes, and maps
   each vote pattern to a posterior label.
3. A logistic regression over the votes and individual cues is trained on those posteriors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    xxhash64,
)

from tagtide.llm.documents import doc_id, text_or_empty
from tagtide.llm.label_model import LabelModel
from tagtide.llm.learning import (
    bounded_sample,
    fit_logistic,
    get_valid_labels,
    linear_predictor,
    sigmoid,
)
from tagtide.llm.lexicons import (
    find_candidate_cues,
    extract_example_cues,
    mine_voters,
    prune_voters,
)
from tagtide.llm.voters import DEFAULT_LABELING_FUNCTIONS, LabelingFunction, find_cues
from tagtide.runtime import materialize, spread

# The label model stores one row per vote pattern: at most 2 ** 20, counting the four mined LFs.
MAX_LABELING_FUNCTIONS = 16

_REG_PARAM = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their label model, and the classifier's intercept and weights."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    vote_weights: tuple[float, ...]
    cue_weights: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents from text alone, returning ``doc_id``, ``score`` and ``predicted``."""
        return self.score_cues(
            find_cues(docs, [*_flatten_cues(self.voters), *self.cue_weights])
        )

    def score_cues(self, cue_matches: DataFrame) -> DataFrame:
        """Score documents as in :meth:`score`, using precomputed cue matches."""
        cues = lit(list(self.cue_weights)).cast("array<string>")
        weights = lit(list(self.cue_weights.values())).cast("array<double>")
        weight_by_cue = map_from_arrays(cues, weights)
        log_odds = aggregate(
            "cues",
            linear_predictor(self.vote_weights, _vote_columns(self.voters)),
            lambda acc, cue: acc
            + coalesce(try_element_at(weight_by_cue, cue), lit(0.0)),
        )
        scores = cue_matches.select("doc_id", sigmoid(log_odds).alias("score"))
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_training_rows: int = 20_000,
) -> tuple[ToxicityModel, DataFrame]:
    """Train on a corpus, and return the model and its scores for every row of that corpus.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Keyword lists are mined from at
    most ``max_training_rows`` distinct labelled texts, evaluating every informative word and stem.
    The classifier is fitted on up to the same number of documents with posterior labels, using all
    seed and mined cues. The label model is fitted on the votes of all documents.

    Null or empty text scores the same as text with no cue matches. Duplicate rows each contribute
    votes and get equal scores, and rows with a null ``doc_id`` are treated as unlabelled.
    """
    if not 1 <= len(lfs) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"give from 1 to {MAX_LABELING_FUNCTIONS} voters")
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    labels = get_valid_labels(labels, "toxic")

    examples = _sample_distinct_examples(docs, labels, max_training_rows)
    seed_cues = _flatten_cues(lfs)
    candidates = find_candidate_cues(examples)
    example_cues = extract_example_cues(examples, candidates, seed_cues)
    lfs = prune_voters(example_cues, lfs)
    lfs = (*lfs, *mine_voters(example_cues, candidates, lfs))

    cue_matches = materialize(
        find_cues(docs, [*seed_cues, *_flatten_cues(lfs)]), "cues"
    )
    label_model = _fit_label_model(cue_matches.join(labels, "doc_id", "left"), lfs)
    model = _fit_classifier(
        bounded_sample(cue_matches, max_training_rows), lfs, label_model
    )
    return model, model.score_cues(cue_matches)


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts, deduplicating first so that duplicates cannot dominate the sample."""
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "checksum", xxhash64("text")
    )
    labelled = texts.drop("text").join(labels, "doc_id")
    deduplicated = labelled.groupBy("checksum", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled = bounded_sample(materialize(deduplicated, "labelled"), limit)
    examples = texts.join(broadcast(sampled), ["doc_id", "checksum"]).drop("checksum")
    return spread(materialize(examples.distinct(), "examples"))


def _flatten_cues(lfs: Sequence[LabelingFunction]) -> list[str]:
    return [cue for lf in lfs for cue in lf.cues]


def _vote_columns(lfs: Sequence[LabelingFunction]) -> list[Column]:
    return [lf.fires().cast("int") for lf in lfs]


def _fit_label_model(
    cue_matches: DataFrame, lfs: Sequence[LabelingFunction]
) -> LabelModel:
    votes = array(*_vote_columns(lfs)).alias("votes")
    pattern_counts = cue_matches.groupBy(votes, "label").count().collect()
    pattern_counts.sort(key=str)
    return LabelModel.fit(
        fired=np.array([row.votes for row in pattern_counts], int).reshape(
            -1, len(lfs)
        ),
        counts=np.array([row["count"] for row in pattern_counts], float),
        known=np.array([row.label for row in pattern_counts], float),
        votes_for=np.array([lf.label for lf in lfs]),
    )


def _fit_classifier(
    sample: DataFrame, lfs: tuple[LabelingFunction, ...], label_model: LabelModel
) -> ToxicityModel:
    rows = sample.select(array(*_vote_columns(lfs)).alias("votes"), "cues").collect()
    vote_matrix = np.array([row.votes for row in rows], np.int8).reshape(-1, len(lfs))
    vocabulary = sorted({cue for row in rows for cue in row.cues})
    index_by_cue = {cue: index for index, cue in enumerate(vocabulary)}
    cue_matrix = np.zeros((len(rows), len(index_by_cue)), np.int8)
    for i, row in enumerate(rows):
        cue_matrix[
            i, [index_by_cue[cue] for cue in row.cues if cue in index_by_cue]
        ] = 1

    posteriors = label_model.posterior(vote_matrix)
    weights = fit_logistic(
        np.hstack([vote_matrix, cue_matrix]), posteriors, _REG_PARAM
    ).tolist()
    cue_weights = dict(zip(index_by_cue, weights[1 + len(lfs) :], strict=True))
    return ToxicityModel(lfs, label_model, tuple(weights[: 1 + len(lfs)]), cue_weights)
