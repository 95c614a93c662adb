"""Fit lexicons to labelled documents by pruning false-positive cues and mining unlisted slang."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import replace
from sys import intern
from zlib import crc32

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    split,
    transform_values,
    when,
)

from tagtide.llm.voters import LabelingFunction, find_cues, is_dense
from tagtide.runtime import materialize

STEM_LETTERS = (4, 8)
MIN_SUPPORT = 3
MIN_PRECISION = 0.7
# A mined word may have benign uses, so it is most reliable at one hit per this many characters.
SPACING = 2000

_MAX_HITS_PER_TEXT = 3
_MIN_COOCCURRING_SCORE = 2


def find_candidate_cues(examples: DataFrame) -> list[str]:
    """Return the words and stems that meet the support and precision thresholds for toxic text."""
    words = explode(array_distinct(split(lower("text"), r"\P{L}+"))).alias("word")
    word_counts = (
        examples.select(words, "label")
        .filter(length("word").between(1, 40))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), count("*").alias("n"))
    )
    min_length, max_length = STEM_LETTERS
    stems = [
        when(length("word") >= size, concat(left("word", lit(size)), lit("*")))
        for size in range(min_length, max_length + 1)
    ]
    cue_counts = (
        word_counts.select(explode(array("word", *stems)).alias("cue"), "toxic", "n")
        .dropna(subset="cue")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    n_toxic = col("toxic")
    n_clean = col("n") - col("toxic")
    candidates = cue_counts.filter(
        (n_toxic >= MIN_SUPPORT) & (n_toxic >= MIN_PRECISION * col("n"))
    )
    return sorted(row.cue for row in candidates.select("cue").collect())


def extract_example_cues(
    examples: DataFrame, candidates: list[str], seed_cues: list[str]
) -> list[Row]:
    """Collect each text's ``label``, matched seed ``cues``, and ``evidence`` for mining.

    Evidence maps each cue that occurs densely somewhere in the text to its capped hit count.
    """
    positions = map_from_arrays("cues", "places")
    max_hits = lit(_MAX_HITS_PER_TEXT)
    dense_hits = map_filter(positions, lambda _, hits: is_dense(hits, SPACING))
    hit_counts = transform_values(
        dense_hits, lambda _, hits: least(F.size(hits), max_hits)
    )
    matches = find_cues(examples, [*seed_cues, *candidates], also=["label"]).select(
        "label",
        F.filter("cues", lambda cue: cue.isin(*seed_cues)).alias("cues"),
        hit_counts.alias("evidence"),
    )
    # Near duplicates repeat the same cues, so intern the strings to save memory.
    return [
        Row(
            label=label,
            cues=cues,
            evidence={intern(cue): n for cue, n in evidence.items()},
        )
        for label, cues, evidence in materialize(matches, "evidence").toLocalIterator()
    ]


def prune_voters(
    examples: list[Row], seed_voters: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Return the voters without the toxicity cues that occur mostly in clean examples.

    An insult in one language may be benign in another, lowering the precision of its whole lexicon.
    """
    clean_counts, toxic_counts = (
        Counter(cue for row in examples if row.label == label for cue in row.cues)
        for label in (0, 1)
    )
    benign_cues = {cue for cue, n in clean_counts.items() if n > toxic_counts[cue]}
    return [
        (
            replace(
                voter, cues=tuple(cue for cue in voter.cues if cue not in benign_cues)
            )
            if voter.label
            else voter
        )
        for voter in seed_voters
    ]


def mine_voters(
    examples: list[Row], candidates: list[str], seed_voters: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Mine lexicon-based voters that cover the toxic examples missed by the seed voters.

    ``examples`` is the output of :func:`extract_example_cues`, in any order.
    """
    seed_cues = {cue for voter in seed_voters if voter.label for cue in voter.cues}
    uncovered = [
        row.evidence for row in examples if row.label and seed_cues.isdisjoint(row.cues)
    ]
    uncovered.sort(key=lambda hits: crc32(repr(sorted(hits.items())).encode()))
    clean_counts = _sum_counts([row.evidence for row in examples if not row.label])

    all_stems = {cue for cue in candidates if cue.endswith("*")}
    all_words = set(candidates) - all_stems
    stems, words = (
        _greedy_set_cover(uncovered, clean_counts, cues)
        for cues in (all_stems, all_words)
    )
    selected = stems | words | _find_subsumed_cues(stems, all_words)
    selected |= _find_cooccurring_cues(
        uncovered, clean_counts, set(candidates), selected
    )
    stems = selected & all_stems
    words = (selected | _find_subsumed_cues(stems, all_words)) - stems

    distinct_cues = tuple(sorted(selected - _find_subsumed_cues(stems, selected)))
    return [
        LabelingFunction("mined_words", tuple(sorted(words)), least=2, spacing=SPACING),
        LabelingFunction("mined_once", distinct_cues, spacing=SPACING),
        LabelingFunction("mined_often", distinct_cues, least=2, spacing=SPACING),
        LabelingFunction(
            "any_listed_word", tuple(sorted({*seed_cues, *distinct_cues}))
        ),
    ]


def _sum_counts(hit_counts: Collection[dict[str, int]]) -> Counter:
    total = Counter()
    for hits in hit_counts:
        total.update(hits)
    return total


def _score_cues(
    toxic_hits: Collection[dict[str, int]], clean_counts: Counter, candidates: set[str]
) -> dict[str, float]:
    """Return the smoothed toxic-to-clean odds of each cue with enough support and precision."""
    support = Counter(cue for hits in toxic_hits for cue in hits.keys() & candidates)
    return {
        cue: n / (clean_counts[cue] + 3)
        for cue, n in _sum_counts(toxic_hits).items()
        if support[cue] >= MIN_SUPPORT and n >= MIN_PRECISION * (n + clean_counts[cue])
    }


def _greedy_set_cover(
    uncovered: list[dict[str, int]], clean_counts: Counter, candidates: set[str]
) -> set[str]:
    """Select cues greedily. A document supports only the first selected cue that covers it.

    This avoids selecting benign words from a heavily duplicated toxic text.
    """
    selected = set()
    while scores := _score_cues(uncovered, clean_counts, candidates):
        *_, best_cue = max((score, len(cue), cue) for cue, score in scores.items())
        selected.add(best_cue)
        uncovered = [hits for hits in uncovered if best_cue not in hits]
    return selected


def _find_cooccurring_cues(
    uncovered: list[dict[str, int]],
    clean_counts: Counter,
    candidates: set[str],
    selected: set[str],
) -> set[str]:
    """Find cues that co-occur with many distinct ``selected`` cue sets. Duplicates count once."""
    hits_by_cue_set = {frozenset(hits.keys() & selected): hits for hits in uncovered}
    scores = _score_cues(hits_by_cue_set.values(), clean_counts, candidates)
    return {cue for cue, score in scores.items() if score >= _MIN_COOCCURRING_SCORE}


def _find_subsumed_cues(stems: set[str], cues: set[str]) -> set[str]:
    """Return the cues whose matches are all covered by a different cue in ``stems``."""
    return {
        cue for cue in cues if any(cue.startswith(stem[:-1]) for stem in stems - {cue})
    }
