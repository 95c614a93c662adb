"""Secret detection and redaction.

Three regexes match known secret formats. A literal is also flagged if it flows into a sensitive
name and itself looks like a credential; see :mod:`tagtide.llm.bindings`. In text that is clearly
code or configuration, a long literal assigned to a high-confidence name is flagged even if it does
not look like a credential. Each text is scanned independently, so neither job shuffles.
"""

import re
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from tagtide.llm.bindings import Value, extract_bindings
from tagtide.llm.documents import doc_id, text_or_empty

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ASSIGN_MIN_CHARS = 8
_PATTERNS_BY_KIND = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# How strongly the last words of a name suggest that it holds a secret.
_NAME_WEIGHTS = (
    (
        1.0,
        re.compile(
            r"(password|passwd|passphrase|secret|token|credential|\bpwd|\bpass|\bpw)s?$"
        ),
    ),
    (
        1.0,
        re.compile(
            r"(access|account|api|auth|encryption|master|private|secret|signing) ?key$"
        ),
    ),
    (1.0, re.compile(r"(authorization|bearer)$")),
    (0.5, re.compile(r"\b(auth|cookie|key|salt|session|signature)$")),
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAME_SUFFIXES = (
    "b64",
    "base64",
    "dev",
    "hex",
    "prod",
    "staging",
    "str",
    "string",
    "value",
)

# Placeholder values used in documentation instead of real secrets.
_PLACEHOLDER = re.compile(
    r"change.?me|dummy|example|placeholder|redacted|replace.?me|\byour|x{4}|\*{3}|\.{3}|^<.*>$",
    re.IGNORECASE,
)

_SETTING_MIN_CHARS = 8
_SETTING_SCORE = 0.6
# Non-secret values a sensitive setting may hold: prompts, labels, keywords, paths, URLs or dates.
_SECRET_MENTION = re.compile(
    r"(?<![a-z])(password|passphrase|token|credential|api.key)s?(?![a-z])|[:?] ?$"
    r"|^(disabled|optional|required|undefined)$|^[~.]{0,2}/|^\w++://|^\d{4}-\d\d-\d\d",
    re.IGNORECASE,
)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A detected secret, with offsets in code points. Its value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then ``KINDS`` order.

    An ``assign`` span runs from the name to the end of the value. Spans from the same pattern do
    not overlap, but different kinds may. A ``literal`` must score at least ``min_score`` and is
    omitted if pattern matches already cover it. Null or empty text has no spans.
    """

    @arrow_udf(_SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (secret_spans(text.as_py(), min_score) for text in texts), _ARROW_SPANS_TYPE
        )

    return docs.select(doc_id(), scan(text_or_empty()).alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns of ``docs``.

    Only values are masked, not names, and overlapping secrets share one mask. Null text and text
    without secrets are unchanged. If present, ``n_chars`` is updated for the redacted rows.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_secrets(text.as_py(), mask, min_score) for text in texts),
            pa.string(),
        )

    redacted = docs.select(
        struct("*").alias("row"), redact(text_or_empty()).alias("masked")
    )
    updates = {"text": col("masked"), "n_chars": length("masked")}

    def update_column(name: str) -> Column:
        original = col("row")[name]
        if name not in updates:
            return original
        return coalesce(updates[name].cast(docs.schema[name].dataType), original)

    return redacted.select(*(update_column(name).alias(name) for name in docs.columns))


def secret_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the spans of all secrets detected in ``text``."""
    spans = [
        Span(kind, *match.span(), match.start(), 1.0)
        for kind, pattern in _PATTERNS_BY_KIND.items()
        for match in pattern.finditer(text)
    ]
    if "=" in text or ":" in text:
        matches = (
            match
            for match in _ASSIGN.finditer(text)
            if len(match[2]) >= _ASSIGN_MIN_CHARS
        )
        spans += [
            Span("assign", *match.span(), match.start(2), 1.0) for match in matches
        ]

    is_covered = bytearray(len(text))
    for span in spans:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    spans += [
        span
        for span in _find_literal_spans(text, min_score)
        if 0 in is_covered[span.start : span.end]
    ]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_literal_spans(text: str, min_score: float) -> list[Span]:
    """Return deduplicated spans of literals that flow into values scoring at least ``min_score``."""
    visited: set[tuple[Value, bool]] = set()
    spans: dict[tuple[int, int], Span] = {}
    for name, value in extract_bindings(text):
        weight = _name_weight(name)
        score = weight and weight * _score_secret_value(value)
        is_low_score = score < min_score
        if weight == 1 and _is_long_setting(value):
            score = max(score, _SETTING_SCORE)
        allowlist = (_PLACEHOLDER, _SECRET_MENTION) if is_low_score else (_PLACEHOLDER,)
        pending = [value] if score and score >= min_score else []
        while pending:
            if (node := pending.pop(), is_low_score) not in visited:
                visited.add((node, is_low_score))
                pending += node.uses
                for start, end in node.spans:
                    if not any(
                        pattern.search(text[start:end]) for pattern in allowlist
                    ):
                        spans.setdefault(
                            (start, end), Span("literal", start, end, start, score)
                        )
    return list(spans.values())


def _name_weight(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    while words and words[-1] in _NAME_SUFFIXES:
        words.pop()
    suffix = " ".join(words[-2:])
    return next(
        (weight for weight, pattern in _NAME_WEIGHTS if pattern.search(suffix)), 0.0
    )


def _is_long_setting(value: Value) -> bool:
    return (
        value.is_setting
        and value.length >= _SETTING_MIN_CHARS
        and len(value.alphabet) > 1
    )


def _score_secret_value(value: Value) -> float:
    """Score a value from 0 to 1. Bare words and sentences score below 0.5 to avoid flagging prose."""
    alphabet = value.alphabet
    if value.length < 6 or len(alphabet) < 4:
        return 0.0
    has_digits_and_letters = any(map(str.isdigit, alphabet)) and any(
        map(str.isalpha, alphabet)
    )
    signals = (
        0.4 * min(1.0, value.length * log2(len(alphabet)) / 48),
        0.35 * has_digits_and_letters,
        0.3 * value.is_quoted,
        0.2 * (not alphabet.isdisjoint("#$%&*+=@^~")),
        -0.4 * (" " in alphabet),
    )
    return min(1.0, max(0.0, sum(signals)))


def _mask_secrets(text: str, mask: str, min_score: float) -> str | None:
    """Return ``text`` with its secrets masked, or None if no secrets are found."""
    spans = secret_spans(text, min_score)
    parts = []
    position = 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > position or not parts:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if parts else None
