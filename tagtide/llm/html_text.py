"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels the clear cases by length, link density and stop-word density, following
Pomikálek's thesis (2011). In the second, short and doubtful blocks inherit a label from the
nearest decided blocks on either side. Pages are independent, so the job does not shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tagtide.llm.documents import text_or_empty
from tagtide.llm.html_blocks import Block, extract_blocks

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be but by for from has have he in is it not of on or she that the"
    " they this to was we were which will with you",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "it": "che con da del della di e è il in la le non per si un una",
    "nl": "dat de die een en het in is met niet op te van voor zijn",
    "pt": "a com da de do dos e em não o os para por que se um uma",
}

GOOD = "good"
BAD = "bad"
DOUBTFUL = "doubtful"
SHORT = "short"

# Patterns for legal and cookie notices, and for comment section headings.
_BOILERPLATE_NOTICE = re.compile(
    r"©|all rights reserved|\b(we use|site uses) cookies|subscribe to our newsletter",
    re.IGNORECASE,
)
_COMMENTS_HEADING = re.compile(
    r"(\d+|no|one|readers?'?|user) (comment|response|repl(y|ie)|thought)s?( (on|to) [“\"].*)?"
    r"|comments \(\d+\)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    notice_length: int = 400
    low_stop_words: float = 0.08
    high_stop_words: float = 0.16
    max_links: float = 0.33
    max_article_links: float = 0.66
    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())

    def main_text(self, html: str) -> str:
        """Return the main text of a page, one block per line.

        Blocks are first filtered by markup. Boilerplate such as menus, adverts and comments is
        excluded, as is everything outside the article if the page marks one. If neither prose nor
        an article remains, an excluded element that contains the title is treated as a wrapper,
        e.g. a form around the whole page.
        """
        regions = defaultdict(list)
        for block in extract_blocks(html):
            if not block.in_header:
                regions[block.furniture].append(block)

        def label_blocks(blocks: list[Block]) -> list[tuple[Block, str]]:
            return [
                (block, self.first_label(block))
                for block in _skip_comment_sections(blocks)
            ]

        candidates = [label_blocks(regions.pop(0, []))]
        if not any(block.in_article or label == GOOD for block, label in candidates[0]):
            titled_regions = (
                region
                for region in regions.values()
                if any(b.heading == 1 for b in region)
            )
            candidates += map(label_blocks, titled_regions)
        return max(map(_select_main_text, candidates), key=len)

    def first_label(self, block: Block) -> str:
        """Classify a block in isolation. Within an article, only link density can make it BAD."""
        max_link_density = (
            self.max_article_links if block.in_article else self.max_links
        )
        if block.link_share > max_link_density and not (
            block.heading and block.in_article
        ):
            return BAD
        may_be_notice = not block.in_article and len(block.text) < self.notice_length
        if may_be_notice and _BOILERPLATE_NOTICE.search(block.text):
            return BAD
        if len(block.text) < self.short_length or block.heading:
            return SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density >= self.high_stop_words and len(block.text) >= self.long_length:
            return GOOD
        may_be_prose = (
            density >= self.low_stop_words or len(block.text) >= self.long_length
        )
        return DOUBTFUL if may_be_prose or block.in_article else BAD


def extract_main_text(pages: DataFrame, rules: BlockRules | None = None) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. A page that is null, empty or has no main text yields an empty string.
    Duplicate rows and rows with a null id or URL are preserved.
    """
    rules = rules or BlockRules()

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((rules.main_text(page.as_py()) for page in html), pa.string())

    texts = pages.select("page_id", "url", extract(text_or_empty("html")).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _skip_comment_sections(blocks: list[Block]) -> Iterator[Block]:
    """Skip blocks from a comments heading up to the next heading of equal or higher rank."""
    skipped_level = 0
    for block in blocks:
        if 0 < block.heading <= skipped_level:
            skipped_level = 0
        if block.heading > 1 and not skipped_level:
            is_comments_title = (
                not block.in_article and block.text.lower() == "comments"
            )
            skipped_level = (
                block.heading
                if is_comments_title or _COMMENTS_HEADING.fullmatch(block.text)
                else 0
            )
        if not skipped_level:
            yield block


def _select_main_text(labelled: list[tuple[Block, str]]) -> str:
    """Join the good blocks, restricted to the marked article unless all prose is outside it."""
    article = [(block, label) for block, label in labelled if block.in_article]
    has_prose = [
        any(label == GOOD for _, label in region) for region in (article, labelled)
    ]
    use_article = (
        any(label == DOUBTFUL for _, label in article) or has_prose[0] == has_prose[1]
    )
    use_article = use_article and bool(article)
    return "\n".join(
        _resolve_undecided_blocks(article if use_article else labelled, use_article)
    )


def _resolve_undecided_blocks(
    labelled: list[tuple[Block, str]], is_article: bool
) -> list[str]:
    """Label undecided blocks from their neighbours and return the text of all good blocks.

    Article boundaries count as good neighbours, and page boundaries as bad ones. A doubtful block
    needs one good neighbour. A heading inherits the next decided label. Any other short block
    needs good neighbours on both sides, or on one side within an article.
    """
    blocks = [block for block, _ in labelled]
    labels = [label for _, label in labelled]
    boundary_label = GOOD if is_article else BAD
    if GOOD not in labels and DOUBTFUL in labels:
        doubtful_indices = (i for i, label in enumerate(labels) if label == DOUBTFUL)
        labels[max(doubtful_indices, key=lambda i: len(blocks[i].text))] = GOOD

    for i, neighbours in enumerate(_nearest_decided_labels(labels, boundary_label)):
        if labels[i] == DOUBTFUL:
            labels[i] = GOOD if GOOD in neighbours else BAD
    for i, (before, after) in enumerate(
        _nearest_decided_labels(labels, boundary_label)
    ):
        if labels[i] == SHORT:
            labels[i] = (
                after if blocks[i].heading or before == after else boundary_label
            )
    return [
        block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD
    ]


def _nearest_decided_labels(
    labels: list[str], boundary_label: str
) -> list[tuple[str, str]]:
    """Return the nearest GOOD or BAD label before and after each block."""

    def forward_fill(sequence: Iterable[str]) -> list[str]:
        filled = accumulate(
            sequence,
            lambda acc, x: x if x in (GOOD, BAD) else acc,
            initial=boundary_label,
        )
        return list(filled)[:-1]

    return list(
        zip(forward_fill(labels), reversed(forward_fill(reversed(labels))), strict=True)
    )
