"""Detect credentials in text using regex patterns and by tracing literals assigned to sensitive names."""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.assignments import Value, parse_assignments
from shoptide.llm.frames import chunked_text_udf

# Patterns that indicate a secret in any context, as (regex, minimum secret length). The last group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = [*BASE_PATTERNS, "literal"]

# Name suffixes (lowercase, without separators), keyed by how strongly they indicate a secret value.
SENSITIVE_NAMES = {
    1.0: "password passwd passphrase pwd secret apikey secretkey privatekey accesskey passwort motdepasse",
    0.9: "token credential credentials authorization encryptionkey signingkey masterkey authkey connectionstring",
    0.7: "pass auth salt cookie sessionid licensekey dsn",
    0.55: "key",
}
# Placeholder values that are not real secrets.
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)null|none|nil|true|false|undefined|required|optional|changeme|todo|(.)\1*|<.*>|\[.*\]|\$?\{.*\}|\$\w+|%.*%"
    r"|(your|example|dummy|sample)[\W_].*|[a-z_]+(\.[a-z_]+)+"
)
SCORE_THRESHOLD = 0.5
REDACTION_MASK = "[REDACTED]"

_SECRETS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, score: DOUBLE, match_start: LONG>>"
# Any text with a finding matches this pattern. Most prose does not, and can be skipped.
_PREFILTER_PATTERN = r"""[:=(<]|["'],|AKIA|[0-9a-f]{24}"""
_MIN_VALUE_LENGTH = 4
# Total Shannon entropy at which a literal is treated as fully random.
_HIGH_ENTROPY_BITS = 64


def with_secrets(docs: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Add a ``secrets`` array of findings: ``kind``, ``start`` and exclusive ``end`` in code points, and ``score``.

    ``BASE_PATTERNS`` matches are leftmost and non-overlapping within a kind, and score 1. The ``literal`` kind covers
    any other literal that flows into an assignment scoring at least ``threshold``. Findings are sorted by start, then
    in ``KINDS`` order. ``match_start`` is the start of the full match: the variable name for ``assign``, where only
    the value is the secret, and ``start`` for all other kinds.

    Null and empty texts have no findings, long texts are scanned in full, and duplicate rows get identical results.
    Other columns are preserved, but an existing ``secrets`` column is replaced. Empty input produces empty output.
    """

    def find_secrets(texts: pa.Array) -> list[list[tuple]]:
        return [
            _find_secrets(text, threshold) if text else []
            for text in _prefilter_texts(texts)
        ]

    return docs.withColumn(
        "secrets", chunked_text_udf(find_secrets, _SECRETS_SCHEMA)("text")
    )


def redacted(
    text: Column, threshold: float = SCORE_THRESHOLD, mask: str = REDACTION_MASK
) -> Column:
    """Replace each ``with_secrets`` finding with ``mask``, merging adjacent or overlapping spans. Null stays null."""

    def redact(text: str) -> str:
        parts, position = [], 0
        for _, start, end, *_ in _find_secrets(text, threshold):
            if start > position or not parts:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    def redact_secrets(texts: pa.Array) -> list[str | None]:
        return [text and redact(text) for text in _prefilter_texts(texts)]

    return F.coalesce(chunked_text_udf(redact_secrets, "STRING")(text), text)


def score(name: str, value: Value) -> float:
    """Score an assignment from 0 to 1: the sensitivity of ``name`` times how much ``value`` resembles a credential."""
    parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    suffixes = {"".join(parts[-count:]) for count in (1, 2, 3)}
    weight = max(
        (
            weight
            for weight, names in SENSITIVE_NAMES.items()
            if suffixes & set(names.split())
        ),
        default=0,
    )
    if (
        not weight
        or len(value.text) < _MIN_VALUE_LENGTH
        or PLACEHOLDER_PATTERN.fullmatch(value.text)
    ):
        return 0.0
    char_counts = value.counts.values()
    length = sum(char_counts)
    entropy_bits = -sum(count * math.log2(count / length) for count in char_counts)
    is_plain_text = re.fullmatch(r"(?:[^\W\d]|[\s.!?-])+", value.text)
    randomness = min(entropy_bits / _HIGH_ENTROPY_BITS, 1) * (
        0.5 if is_plain_text else 1
    )
    return weight * (
        0.5 * randomness + (0.5 if value.quoted or not is_plain_text else 0)
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_secrets(
    text: str, threshold: float
) -> list[tuple[str, int, int, float, int]]:
    findings = [
        (kind, *match.span(match.lastindex), 1.0, match.start())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    matched_spans = {(start, end) for _, start, end, *_ in findings}
    literals = _score_sensitive_literals(text, threshold)
    findings += [
        ("literal", *span, confidence, span[0])
        for span, confidence in literals
        if span not in matched_spans
    ]
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _score_sensitive_literals(
    text: str, threshold: float
) -> Iterator[tuple[tuple[int, int], float]]:
    """Yield each literal's span with the highest score of any assignment it flows into, visiting each constant once."""
    scored = sorted(
        ((score(name, value), value) for name, value in parse_assignments(text)),
        key=lambda pair: pair[0],
    )
    stack = [pair for pair in scored if pair[0] >= threshold]
    visited = set()
    while stack:
        confidence, value = stack.pop()
        if id(value) not in visited:
            visited.add(id(value))
            yield from ((span, confidence) for span in value.spans)
            stack += [(confidence, source) for source in value.sources]
