"""A lexer for assignments in source code and configuration files, including snippets embedded in prose.

It recognizes ``name = value`` with ``=``, ``:``, ``:=`` or ``=>``; quoted, subscripted and type-annotated names;
calls such as ``setPassword(value)`` and ``getenv("NAME", value)``; XML elements; and consecutive ``name`` and
``value`` entries. Values are string literals, bare words, references to earlier variables, or concatenations of
these, with ``${name}`` interpolated.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Longer values are summarized so that exponential expansion of variable references can't exhaust memory.
MAX_VALUE_CHARS = 256

_EDGE_CHARS = 32
_CHAR_PATTERN = re.compile(r"(?s)(.\.{0,2})\.*")
_LATIN_LETTER_PATTERN = re.compile("(?i)[a-z]")
# Caps on distinct characters and per-character counts. At either cap, a value with two or more distinct characters
# already exceeds 64 bits of entropy, so counting further would not change its score.
_COUNTED_SIGNS, _HIGHEST_COUNT = 64, 2**64

_IDENTIFIER_PATTERN = r"[A-Za-z_$][\w.$-]*+"
_ASSIGNMENT_TARGET_PATTERN = re.compile(
    rf"""
      <(?P<element>{_IDENTIFIER_PATTERN})>(?=[^<>]++</)
    | ["'](?P<argument>{_IDENTIFIER_PATTERN})["'],[ \t]*+(?="[^"\n]*+"\)|'[^'\n]*+'\))
    | (?<![\w.$])(?<!\w-)(?P<name>{_IDENTIFIER_PATTERN})
      (?: (?P<call>\()
        | ["']?\]?[ \t]*+ (?::[ \t]*+&?(?:str|[Ss]tring|bytes|Final)\b[ \t]*+)? (?::=|=>|=(?!=)|:(?![:/])) [ \t]*+ )
    """,
    re.VERBOSE,
)
_OPERAND_PATTERN = re.compile(
    r"""
      [bfru]{0,2}(?: \"\"\"(.*?)\"\"\" | '''(.*?)''' | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`\n]*+)` )
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&<>()\[\]{}])++)(?![(\[])
    """,
    re.VERBOSE | re.DOTALL,
)
_ELEMENT_CONTENT_PATTERN = re.compile(r"\s*+(?P<bare>(?:\s*+[^<\s])*+)")
_CONCAT_OPERATOR_PATTERN = re.compile(
    r"[ \t]*+(?:\+|\.\.?|\|\|)[ \t]++|\+|[ \t]++(?=[\"'])"
)
_VARIABLE_REFERENCE_PATTERN = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")
# Fields whose value supplies the name for the following ``value`` entry.
_NAME_FIELDS = {"name", "key"}


class Value(NamedTuple):
    """A resolved constant with its ``text``, the ``spans`` of its own literals and the ``sources`` it references.

    For long values, ``text`` is abbreviated with its structure preserved, and ``tally`` holds the character counts.
    """

    text: str
    spans: list[tuple[int, int]]
    sources: list["Value"]
    quoted: bool
    tally: dict[str, int] | None = None

    @property
    def counts(self) -> dict[str, int]:
        """Character frequencies of the full value."""
        return self.tally or Counter(self.text)


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield each assignment in ``text`` in order, resolving variable references to their last assigned value."""
    constants: dict[str, Value] = {}
    pending_name, position = None, 0
    while target := _ASSIGNMENT_TARGET_PATTERN.search(text, position):
        name = (target["element"] or target["argument"] or target["name"]).lstrip("$")
        operands = (
            [_ELEMENT_CONTENT_PATTERN.match(text, target.end())]
            if target["element"]
            else list(_iter_operands(text, target.end()))
        )
        # Rescan string literals and call arguments, since they may contain nested assignments.
        position = (
            operands[0].end()
            if operands and operands[0]["bare"] and not target["call"]
            else target.end()
        )
        if not operands:
            continue
        value = _evaluate_expression(text, operands, constants)
        if not target["call"]:
            name = pending_name if pending_name and name.lower() == "value" else name
            pending_name = None
            constants[name] = value
        if name.lower() in _NAME_FIELDS:
            pending_name = (
                value.text
                if value.sources
                else "".join(text[start:end] for start, end in value.spans)
            )
        if not target["call"] or re.match(
            "set|with", name.rpartition(".")[2], re.IGNORECASE
        ):
            yield name, value


def _iter_operands(text: str, position: int) -> Iterator[re.Match]:
    while operand := _OPERAND_PATTERN.match(text, position):
        yield operand
        if not (operator := _CONCAT_OPERATOR_PATTERN.match(text, operand.end())):
            return
        position = operator.end()


def _evaluate_expression(
    text: str, operands: list[re.Match], constants: dict[str, Value]
) -> Value:
    parts: list[Value | tuple[int, int]] = []
    for operand in operands:
        if operand["bare"] in constants:
            parts.append(constants[operand["bare"]])
            continue
        start, end = operand.span(operand.lastindex)
        for reference in _VARIABLE_REFERENCE_PATTERN.finditer(text, start, end):
            if constant := constants.get(reference[reference.lastindex]):
                parts += [(start, reference.start()), constant]
                start = reference.end()
        parts.append((start, end))
    sources = [part for part in parts if isinstance(part, Value)]
    spans = [
        part for part in parts if not isinstance(part, Value) and part[0] < part[1]
    ]
    resolved_text = "".join(
        part.text if isinstance(part, Value) else text[slice(*part)] for part in parts
    )
    quoted = any(operand["bare"] is None for operand in operands) or any(
        source.quoted for source in sources
    )
    if len(resolved_text) <= MAX_VALUE_CHARS and not any(
        source.tally for source in sources
    ):
        return Value(resolved_text, spans, sources, quoted)
    counts = Counter()
    for part in parts:
        counts.update(part.counts if isinstance(part, Value) else text[slice(*part)])
    capped_counts = {
        char: min(count, _HIGHEST_COUNT)
        for char, count in counts.most_common(_COUNTED_SIGNS)
    }
    return Value(
        _abbreviate_value(resolved_text), spans, sources, quoted, capped_counts
    )


def _abbreviate_value(text: str) -> str:
    """Drop repeats from the middle of ``text``, keeping what identifies placeholders, plain words and names.

    Preserves the prefix, the trailing letters, the final character, and every character class along with the dots
    that follow it. Concatenating abbreviations gives a valid abbreviation of the concatenated texts.
    """

    def classify_token(token: str) -> str | tuple:
        if (char := token[0]).isascii():
            return token
        matches_first_char = char.lower() == text[0].lower()
        return (
            char.isalnum(),
            char.isdecimal(),
            char.isspace(),
            not _LATIN_LETTER_PATTERN.match(char),
            matches_first_char,
            token[1:],
        )

    output_tokens, seen, letter_count = [], set(), 0
    for token in reversed(_CHAR_PATTERN.findall(text, _EDGE_CHARS)):
        if letter_count < _EDGE_CHARS and token[0] in string.ascii_letters:
            seen, letter_count = set(), letter_count + 1
        if (key := classify_token(token)) not in seen:
            seen.add(key)
            output_tokens.append(token)
    return text[:_EDGE_CHARS] + "".join(reversed(output_tokens))
