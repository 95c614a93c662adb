"""Keyword and regex labeling functions that give cheap, noisy labels for toxic or civil text."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    flatten,
    lit,
    size,
    sort_array,
    zip_with,
)
from pyspark.sql.types import StructType

from tagtide.llm.documents import doc_id, let, text_or_empty
from tagtide.llm.tasks import slice_batches

# Density window length in multiples of ``spacing``, and thus the number of matches it must contain.
WINDOW_SPACINGS = 3

_CUE_MATCH_SCHEMA = (
    "doc_id long, cues array<string>, places array<array<int>>, n_chars long"
)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes for ``label`` on ``least`` or more cue matches, and otherwise abstains.

    A cue is a lowercase word or phrase, a word prefix followed by ``*``, or an RE2 pattern between
    slashes (counted at most once). If ``spacing`` is set, the text also needs one match per
    ``spacing`` characters, overall or in its densest window. This stops scattered uses of an
    ambiguous word from adding up in a long text, while still detecting a single abusive passage
    regardless of document length.
    """

    name: str
    cues: tuple[str, ...]
    label: int = 1
    least: int = 1
    spacing: int | None = None

    def fires(self) -> Column:
        """Return whether this labeling function votes, given the columns of :func:`find_cues`."""
        offsets = flatten(
            F.filter("places", lambda _, i: col("cues")[i].isin(*self.cues))
        )
        if not self.spacing:
            return size(offsets) >= self.least
        return let(
            offsets,
            lambda hits: (size(hits) >= self.least) & is_dense(hits, self.spacing),
        )


def is_dense(offsets: Column, spacing: int) -> Column:
    """Check for at least one match per ``spacing`` characters, overall or in any one window."""

    def has_dense_window(sorted_offsets: Column) -> Column:
        ends = F.slice(sorted_offsets, WINDOW_SPACINGS, size(sorted_offsets))
        min_span = array_min(
            zip_with(sorted_offsets, ends, lambda start, end: end - start)
        )
        return coalesce(min_span < WINDOW_SPACINGS * spacing, lit(False))

    is_dense_overall = size(offsets).cast("long") * spacing >= col("n_chars")
    return is_dense_overall | let(sort_array(offsets), has_dense_window)


def _make_keyword_lf(name: str, cues: str, label: int = 1) -> LabelingFunction:
    return LabelingFunction(name, tuple(cues.split(", ")), label)


# Common abusive terms by category and language, plus two indicators of civil text.
DEFAULT_LABELING_FUNCTIONS = (
    _make_keyword_lf(
        "stupidity",
        "cretin*, dimwit*, dumb, idiot*, imbecile*, moron, moronic, morons, stupid*",
    ),
    _make_keyword_lf(
        "contempt", "clown, clowns, jerk, loser, losers, pathetic, useless, worthless"
    ),
    _make_keyword_lf(
        "disgust",
        "disgusting, filth, garbage, repulsive, scum, scumbag*, trash, vermin, vile",
    ),
    _make_keyword_lf(
        "profanity",
        "asshole*, bastard*, bitch*, bullshit, dickhead*, fuck*, shit, shitty",
    ),
    _make_keyword_lf(
        "hostility",
        "drop dead, get lost, go to hell, i hate you, kill yourself, shut up",
    ),
    _make_keyword_lf(
        "german",
        "abschaum, arschloch, dummkopf, halt die klappe, scheiße, trottel, vollidiot*",
    ),
    _make_keyword_lf(
        "french",
        "abruti*, connard*, crétin*, imbécile*, merde, ordure, salaud*, ta gueule",
    ),
    _make_keyword_lf(
        "spanish", "cabrón, cállate, estúpid*, gilipollas, imbécil, mierda, pendej*"
    ),
    LabelingFunction(
        "threat",
        (r"/\b(i|we)('ll| will| am going to| are going to) (beat|hurt|kill) you\b/",),
    ),
    LabelingFunction(
        "name_calling", (r"/\byou('re| are) (such|nothing but|just) an? /",)
    ),
    LabelingFunction(
        "disguised",
        (r"/\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[1!]d[i1!][o0]t|id[1!][o0]t)/",),
    ),
    _make_keyword_lf(
        "courtesy",
        "best regards, gracias, merci, thank you, thanks, vielen dank",
        label=0,
    ),
    _make_keyword_lf(
        "reporting",
        "according to, et al, for example, for instance, in conclusion",
        label=0,
    ),
)


def find_cues(
    docs: DataFrame, cues: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Match cues against each document's lowercased text.

    Returns ``doc_id``, the matched ``cues``, their character offsets (``places``), ``n_chars`` and
    any passthrough columns named in ``also``. A single Aho-Corasick automaton matches all keywords,
    so adding keywords has little effect on runtime.
    """
    patterns = sorted({cue for cue in cues if cue.startswith("/")})
    cues_by_keyword: dict[str, list[str]] = {}
    for cue in sorted(set(cues) - set(patterns)):
        cues_by_keyword.setdefault(cue.removesuffix("*"), []).append(cue)

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for keyword, keyword_cues in cues_by_keyword.items():
            automaton.add_word(keyword, (len(keyword), keyword_cues))
        automaton.make_automaton()
        for batch in slice_batches(batches):
            texts = pc.utf8_lower(batch["text"])
            matches = [
                _find_word_offsets(text, automaton) for text in texts.to_pylist()
            ]
            for pattern in patterns:
                for i in pc.indices_nonzero(
                    pc.match_substring_regex(texts, pattern[1:-1])
                ):
                    matches[i.as_py()][pattern] = [
                        _first_match_offset(texts[i.as_py()], pattern[1:-1])
                    ]
            offsets = [list(hits.values()) for hits in matches]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "cues": pa.array(
                        [list(hits) for hits in matches], pa.list_(pa.string())
                    ),
                    "places": pa.array(offsets, pa.list_(pa.list_(pa.int32()))),
                    "n_chars": pc.utf8_length(texts).cast(pa.int64()),
                    **{name: batch[name] for name in also},
                }
            )

    schema = StructType(
        [*StructType.fromDDL(_CUE_MATCH_SCHEMA), *(docs.schema[name] for name in also)]
    )
    return docs.select(doc_id(), text_or_empty(), *also).mapInArrow(match_cues, schema)


def _first_match_offset(text: pa.Scalar, pattern: str) -> int:
    byte_offset = pc.find_substring_regex(text, pattern).as_py()
    return len(text.as_py().encode()[:byte_offset].decode(errors="ignore"))


def _find_word_offsets(
    text: str, automaton: ahocorasick.Automaton
) -> dict[str, list[int]]:
    offsets_by_cue = defaultdict(list)
    for end_index, (length, cues) in automaton.iter(text) if len(automaton) else ():
        if end_index < length or not text[end_index - length].isalpha():
            is_word_end = not text[end_index + 1 : end_index + 2].isalpha()
            for cue in cues:
                if is_word_end or cue.endswith("*"):
                    offsets_by_cue[cue].append(end_index + 1 - length)
    return offsets_by_cue
