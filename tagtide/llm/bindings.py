"""Extract name-to-literal assignments from source code and configuration.

A single lexer handles the common languages and formats, since web text has no format label.
"""

import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

# Lines without one of these markers have no assignments, so the lexer can skip most prose.
_ASSIGNMENT_MARKER = re.compile(r"[=:>(]|--|#define|ENV")

_ASSIGNMENT_TARGET = re.compile(
    r"""
      \b(?:key|name)=["'](?P<attribute>[\w.:-]++)["'][ \t]++value=    # key="name" value=
    | <(?P<element>[A-Za-z_][\w.-]*+)>                                # <name>
    | \b(?P<setter>(?:set|with)[A-Z_]\w*+)\(                          # setName(
    | \b(?:define|[gs]etenv|put|setdefault)\(["'](?P<argument>[\w.-]++)["'],  # define("name",
    | (?:\#define|\bENV)[ \t]++(?P<directive>\w++)[ \t]               # #define NAME, ENV NAME
    | (?<!\S)--(?P<option>[a-z][\w-]*+)[ \t]++(?![-:=])               # --name
    | (?<![\w$.-])(?P<name>[\w$.-]++)["']?\]?                         # name, "name" or ["name"]
      (?::[ \t]*+&?[A-Za-z_][\w\[\]<>?]*+(?=[ \t]++=[ \t]))?          # : Type
      [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [ \t]*+(?:
      [rbfuRBFU@$]{0,2}(?P<quote>"{3}|'{3})(?P<long>(?s:.*?))(?P=quote)
    | [rbfuRBFU@$]{0,2}(?P<mark>["'`])
      (?P<short>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
    | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;<>(){}\[\]])++)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_ENTRY_NAME = re.compile(r"""[ \t]*+["']?([\w.-]++)""")
_TEXT_BLOCK = re.compile(r"[ \t]++[|>][+-]?[ \t]*+\r?\n( {1,32}+)(?=\S)")
_INDENTED_LINES = re.compile(r"( ++)(.++(?:\n\1.*+)*+)")
_AUTH_SCHEME = re.compile(r"[ \t]*+(?:Basic|Bearer)(?= )")
_OPEN_PAREN = re.compile(r"[ \t]*+\(\s*+")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+[\"'$])|\\\r?\n)\s*+")
_ADJACENT_STRING = re.compile(r"\s*+(?=[\"'])")
_REFERENCE = re.compile(
    r"\$\{([\w.-]++)\}|\$([A-Za-z_]\w*+)|\{\{ *+([\w.-]++) *+\}\}|\{(\w++)\}"
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s:/@]++)@")

# Heuristics for code or configuration: compound identifiers, mapping entries, value terminators.
_COMPOUND_NAME = re.compile(r"\w[_.-]\w|[a-z][A-Z]")
_BEFORE_ENTRY = re.compile(r"""(?:\t|[ -] |[{,] ?|["'])\Z""")
_VALUE_END = re.compile(r"""[ \t]*+(?:[\r\n;,)}<"'`\\#]|//|&&|--|\w++=|\Z)""")
_VARIABLE = re.compile(r"[A-Za-z]*+[_.][A-Za-z_.]++|[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)++")

_MAX_VALUE_LENGTH = 2**31


@dataclass(eq=False)
class Value:
    """The statically known value of an expression: its literal spans and referenced constants."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    uses: list["Value"] = field(default_factory=list)
    length: int = 0
    alphabet: set[str] = field(default_factory=set)
    is_quoted: bool = False
    # Whether the surrounding syntax is clearly code or configuration rather than prose.
    is_setting: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append ``text[start:end]`` as a literal span, unless it is empty."""
        if start < end:
            self.spans.append((start, end))
            self.length += end - start
            self.alphabet.update(text[start:end])

    def add_constant(self, other: "Value") -> None:
        """Append a reference to a previously parsed value without copying its literals."""
        self.uses.append(other)
        self.length = min(self.length + other.length, _MAX_VALUE_LENGTH)
        self.alphabet |= other.alphabet
        self.is_quoted |= other.is_quoted


def extract_bindings(text: str) -> Iterator[tuple[str, Value]]:
    """Return a ``(name, value)`` pair for each assignment, with constants propagated.

    Constants propagate through aliases, concatenation, ``+=`` and interpolation. A name resolves
    to its latest value, and names assigned only once also support forward references. Calls and
    subscripts cannot be resolved and are ignored. A password in a URL is bound to ``password``.
    """
    bindings = list(_scan_bindings(text, {}))
    assignment_counts = Counter(name for name, _ in bindings)
    assigned_once = {
        name: value for name, value in bindings if assignment_counts[name] == 1
    }
    return (
        _scan_bindings(text, assigned_once)
        if assigned_once and len(bindings) > 1
        else iter(bindings)
    )


def _scan_bindings(
    text: str, assigned_once: dict[str, Value]
) -> Iterator[tuple[str, Value]]:
    """Yield assignments in source order, followed by URL passwords.

    A ``value`` entry that follows a ``name`` or ``key`` entry is bound to the name given there.
    """
    latest_values: dict[str, Value] = {}
    constants = ChainMap(latest_values, assigned_once)
    position, entry_name_match = 0, None
    while marker := _ASSIGNMENT_MARKER.search(text, position):
        position = max(position, text.rfind("\n", position, marker.start()) + 1)
        line_end = text.find("\n", marker.start()) + 1 or len(text)
        while target := _ASSIGNMENT_TARGET.search(text, position, line_end):
            name = next(filter(None, target.groups())).lstrip("$-")
            if entry_name_match and name.lower() == "value":
                name = entry_name_match[1]
            value = Value()
            if target["operator"] == "+=" and name in latest_values:
                value.add_constant(latest_values[name])
            position = _parse_expression(text, target.end(), value, constants)
            value.is_setting = _is_setting(text, target, position, value)
            latest_values[name] = value
            entry_name_match = name.lower() in ("key", "name") and _ENTRY_NAME.match(
                text, target.end()
            )
            yield name, value
        position = max(position, line_end)

    for password_match in _URL_PASSWORD.finditer(text):
        value = Value(is_quoted=True, is_setting=True)
        _parse_template(text, *password_match.span(1), value, constants)
        yield "password", value


def _is_setting(text: str, target: re.Match, end: int, value: Value) -> bool:
    """Return whether an assignment looks like a setting in code or configuration.

    Rejects ``word: text`` labels, words within a sentence and unresolved variables.
    """
    name, start = target["name"] or "", target.start()
    at_line_start = text[start - 1 : start] in ("", "\n")
    if target["operator"] == ":" and not _COMPOUND_NAME.search(name):
        is_entry = _BEFORE_ENTRY.search(text, max(start - 2, 0), start)
        is_key = (is_entry or at_line_start) and not name.istitle()
        if sum(map(bool, (is_entry, is_key, value.is_quoted))) < 2:
            return False
    if value.is_quoted:
        return True
    is_unspaced = (
        target[0] == f"{name}=" and not text[target.end() : target.end() + 1].isspace()
    )
    if is_unspaced and name.isupper():
        return True
    is_config_line = is_unspaced and at_line_start
    may_be_code = (
        target["setter"] or target["argument"] or target["operator"] not in (None, ":")
    )
    if (
        may_be_code
        and not is_config_line
        and any(_VARIABLE.fullmatch(text, *span) for span in value.spans)
    ):
        return False
    ends_sentence = not is_unspaced and text[end - 1] in ".!?"
    return not ends_sentence and bool(_VALUE_END.match(text, end))


def _parse_expression(
    text: str, position: int, value: Value, constants: Mapping[str, Value]
) -> int:
    """Parse the terms at ``position`` into ``value`` and return the offset to resume lexing at.

    Lexing resumes inside a trailing string literal, since literals such as connection strings
    can contain bindings too.
    """
    block = _TEXT_BLOCK.match(text, position)
    if block and not text.startswith(block[1], text.rfind("\n", 0, position) + 1):
        start, end = _INDENTED_LINES.match(text, block.start(1)).span(2)
        _parse_template(text, start, end, value, constants)
        value.is_quoted = True
        return start

    resume_position = position
    if auth_scheme := _AUTH_SCHEME.match(text, position):
        position = auth_scheme.end()
    if open_paren := _OPEN_PAREN.match(text, position):
        position = open_paren.end()
    while (term := _TERM.match(text, position)) and not term["call"]:
        kind = next(
            name for name in ("long", "short", "bare") if term[name] is not None
        )
        if kind == "bare" and term[kind] in constants:
            value.add_constant(constants[term[kind]])
        else:
            _parse_template(text, *term.span(kind), value, constants)
        value.is_quoted |= kind != "bare"
        resume_position = term.end() if kind == "bare" else term.start(kind)
        concat_match = (
            _CONCAT_OPERATOR.match(text, term.end())
            or open_paren
            and _ADJACENT_STRING.match(text, term.end())
        )
        if not concat_match:
            break
        position = concat_match.end()
    return term.end() if term and term["call"] else resume_position


def _parse_template(
    text: str, start: int, end: int, value: Value, constants: Mapping[str, Value]
) -> None:
    """Append a literal to ``value``, resolving interpolated references.

    Unresolved references are dropped if they use braces or span the whole literal.
    """
    is_full_span = (start, end).__eq__
    for reference in _REFERENCE.finditer(text, start, end):
        name = reference[reference.lastindex]
        if (
            name in constants
            or reference[0].endswith("}")
            or is_full_span(reference.span())
        ):
            value.add_literal(text, start, reference.start())
            value.add_constant(constants.get(name, Value()))
            start = reference.end()
    value.add_literal(text, start, end)
