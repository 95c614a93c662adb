"""Split a web page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements that have no end tag, and those implicitly closed by the next tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Elements whose content is not readable page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Elements, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sharing side sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class containing one of these words describes a layout or a topic, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Classes and ids that mark an article.
_ARTICLE_NAMES = re.compile(
    r"(article|blog|entry|main|page|post|story)[-_]?(body|content|text)|article|entry|post|story"
)

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integer strings with thousands of digits. Eight already exceed the max code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed.

    ``heading`` is the heading level, and ``furniture`` is the id of the nearest enclosing
    boilerplate element, such as a menu or an advert. Each is 0 if not applicable.
    """

    text: str
    link_share: float
    heading: int
    in_article: bool
    in_header: bool
    furniture: int


class _Scope(NamedTuple):
    """An open element and the parser state that applies to its content."""

    tag: str = ""
    is_silent: bool = False
    in_link: bool = False
    heading: int = 0
    in_header: bool = False
    in_article: bool = False
    furniture: int = 0


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order. Malformed HTML is parsed on a best-effort basis."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._open = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._linked = 0
        self._origin: _Scope | None = None

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        elif tag == "br":
            self._parts.append(" ")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._scopes[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._scopes.append(
                _enter_scope(self._scopes[-1], tag, dict(attrs), next(self._numbers))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._scopes.pop().tag] -= 1

    def handle_data(self, data):
        scope = self._scopes[-1]
        if scope.is_silent:
            return
        if not data.isspace():
            if self._origin and scope.furniture > self._origin.furniture:
                return
            if self._origin and scope.furniture < self._origin.furniture:
                self.end_block()
            self._origin = self._origin or scope
            self._linked += len("".join(data.split())) if scope.in_link else 0
        self._parts.append(data)

    def end_block(self):
        words = "".join(self._parts).split()
        scope = self._origin
        if words:
            text = " ".join(words)
            in_header = scope.in_header and not (scope.in_article and scope.heading)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    scope.heading,
                    scope.in_article,
                    in_header,
                    scope.furniture,
                )
            )
        self._parts, self._linked, self._origin = [], 0, None


def _enter_scope(
    parent: _Scope, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Scope:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    role = attributes.get("role")
    style = (attributes.get("style") or "").replace(" ", "")
    is_page = tag in ("html", "body", "main") or role == "main"
    names = [] if is_page else names
    name_words = (
        {word.lower() for word in _NAME_WORDS.findall(name)} for name in names
    )
    words = set().union(
        *(words for words in name_words if words.isdisjoint(_MODIFIER_WORDS))
    )

    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_article = (
        tag in ("article", "main")
        or role in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
        or any(_ARTICLE_NAMES.fullmatch(name.lower()) for name in names)
    )
    return _Scope(
        tag,
        is_silent=parent.is_silent
        or tag in _IGNORED_TAGS
        or (is_hidden and not is_page),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        heading=_HEADING_LEVELS.get(tag, parent.heading),
        in_header=(parent.in_header and not is_article)
        or tag == "header"
        or "header" in words,
        in_article=parent.in_article or is_article,
        furniture=0 if is_page else element_id if is_boilerplate else parent.furniture,
    )
