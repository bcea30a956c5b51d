"""Finding licence statements with a paragraph classifier, and confirming them against templates.

The classifier is a multinomial logistic regression on the presence of word n-grams. Its classes are the licence
families, ``unknown`` for a grant under any other licence, and ``none`` for prose. It learns from the wording in
``license_texts``, damaged and set into paragraphs of the corpus. Further examples, among them licences that it has
never seen, calibrate its temperature and its readiness to answer ``unknown``.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays, license_texts
from shoptide.llm.frames import chunked_text_udf

BACKGROUND_DOCUMENTS = 500
MAX_NGRAM_LENGTH = 3
# A family is confirmed if the paragraph holds this share of the word pairs of one of its templates.
MIN_SIMILARITY = 0.6
# A line of at most this many bytes that doesn't end a sentence is taken to be wrapped, and its paragraph goes on.
WRAP_BYTES = 100

CLASSES = ["none", "unknown", *license_texts.build_templates()]
_NONE, _UNKNOWN = 0, 1

_FINDINGS_SCHEMA = "ARRAY<STRUCT<family: STRING, start: LONG, end: LONG, probability: DOUBLE, similarity: DOUBLE, confirmed: BOOLEAN>>"
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|permission|redistribut|public domain|spdx"
_BACKGROUND_CHARS = 2000
_BACKGROUND_LINES = 3000
_EXAMPLES_PER_CLASS = 240
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_SENTENCE_END_PATTERN = re.compile(rb"(?<=[.!?])\s++(?!\d)")
# A name of one word, which may as well be a university or a server, cites a licence only beside such words.
_NAME_PREFIX_PATTERN = re.compile(
    rb"\b(?:under|of the|or|and|either|both|licen[sc]e[sd]?|identifier)(?: the| an?)? $"
)
_NAME_SUFFIX_PATTERN = re.compile(rb" (?:licen[sc]e[sd]?(?! under)|or|v?\d)\b")
# The mark left for a name, with the version and the conjunction that lead on to the next in a list.
_MASKED_NAME_PATTERN = re.compile(
    rb"#(?: (?:v?\d+|version|licen[sc]e|clause|only|later|or|and|the)\b)*"
)
# The customary end of a copyright line, which is no licence of its own beside a grant.
_RIGHTS_RESERVED_PATTERN = re.compile("(?i)reserv|réserv|vorbehalten".encode())


@dataclass(frozen=True)
class Grams:
    """The features: n-grams of known ``words``, each coded as a number with a digit per word."""

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Grams":
        """All n-grams of ``texts``."""
        words = _tokenize([text.encode() for text in texts])
        unlisted = cls(words.vocabulary, np.zeros(0))
        return replace(unlisted, codes=arrays.distinct(unlisted._occurrences(words)[1]))

    def find(self, paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The sparse matrix of paragraphs and their features, as rows and columns in order."""
        row, code = self._occurrences(_tokenize(paragraphs))
        column = pc.index_in(code, pa.array(self.codes)).fill_null(-1).to_numpy()
        return np.divmod(
            arrays.distinct((row * len(self.codes) + column)[column >= 0]),
            len(self.codes),
        )

    def _occurrences(
        self, words: arrays.TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        digit = np.append(
            words.spread(pc.index_in(words.vocabulary, self.words).fill_null(-1)) + 1, 0
        )
        owner = np.append(words.owner, -1)
        starts = np.flatnonzero(digit)
        rows = [owner[starts]]
        codes = [digit[starts].astype(np.int64)]
        for shift in range(1, MAX_NGRAM_LENGTH):
            goes_on = (digit[starts + shift] > 0) & (owner[starts + shift] == rows[-1])
            starts = starts[goes_on]
            rows.append(owner[starts])
            codes.append(
                codes[-1][goes_on] * (len(self.words) + 1) + digit[starts + shift]
            )
        return np.concatenate(rows), np.concatenate(codes)


@dataclass(frozen=True)
class LicenseModel:
    """The features, their ``weights`` for each of the ``CLASSES``, and each class's ``bias``."""

    grams: Grams
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """One row per paragraph and one column per class."""
        row, column = self.grams.find(paragraphs)
        starts = arrays.find_run_boundaries(row)[:-1]
        logits = np.tile(self.bias, (len(paragraphs), 1))
        logits[row[starts]] += np.add.reduceat(self.weights[column], starts)
        return logits

    def scan(
        self, docs: DataFrame, least_similarity: float = MIN_SIMILARITY
    ) -> DataFrame:
        """``docs`` with their ``license_findings``, and as ``licenses`` the confirmed families in alphabetical order.

        A finding is a paragraph that is more likely a licence statement than not: its ``family``, ``start`` and
        exclusive ``end`` in code points, ``probability``, ``similarity`` to the family's closest template, and
        whether that ``confirmed`` it. Equal probabilities favour the earlier class, so ``unknown`` before a family.
        A paragraph has one more finding for every other family that is confirmed in one of its sentences.

        Null and empty texts have no findings, long ones are scanned whole, and repeated rows get equal results.
        Other columns stay, unless a result column has their name. No rows give no rows.
        """
        templates = license_texts.build_templates()
        templates = {
            family: [_word_bigrams(text.encode()) for text in texts]
            for family, texts in templates.items()
        }
        names = _build_family_lookup()
        citation = re.compile(
            rb"\b(?:%b)\b" % b"|".join(sorted(names, key=len, reverse=True))
        )

        def find_licenses(texts: pa.Array) -> list[list[tuple]]:
            encoded = arrays.to_utf8_bytes(texts)
            places = [
                (number, *place)
                for number, text in enumerate(encoded)
                for place in _split_paragraphs(text)
            ]
            chances = _softmax(self.logits([paragraph for *_, paragraph in places]))
            findings, readings = [{} for _ in encoded], []
            for found in np.flatnonzero(chances[:, _NONE] < 0.5):
                number, start, end, paragraph = places[found]
                best = _UNKNOWN + chances[found, _UNKNOWN:].argmax()
                similarity = _template_similarity(
                    paragraph, templates.get(CLASSES[best], [])
                )
                confirmed = best != _UNKNOWN and similarity >= least_similarity
                findings[number][start, best] = (
                    CLASSES[best],
                    start,
                    end,
                    chances[found, best],
                    similarity,
                    confirmed,
                )
                readings += [
                    (number, start, end, *reading)
                    for reading in _iter_sentence_variants(paragraph, names, citation)
                ]

            chances = _softmax(self.logits([sentence for *_, sentence in readings]))
            for found in np.flatnonzero(chances[:, _NONE] < 0.5):
                number, start, end, cited, sentence = readings[found]
                best = _UNKNOWN + chances[found, _UNKNOWN:].argmax()
                family, known = CLASSES[best], findings[number].get((start, best))
                if (
                    best == _UNKNOWN
                    or cited not in (None, family)
                    or (known and known[-1])
                ):
                    continue
                notices = (
                    _word_bigrams(text.encode())
                    for text in license_texts.NOTICES.get(family, [])
                )
                similarity = _template_similarity(
                    sentence, templates[family] if cited else notices
                )
                if similarity >= least_similarity and not (
                    family == "proprietary"
                    and _RIGHTS_RESERVED_PATTERN.search(sentence)
                ):
                    findings[number][start, best] = (
                        family,
                        start,
                        end,
                        chances[found, best],
                        similarity,
                        True,
                    )
            return [
                sorted(own.values(), key=lambda finding: finding[1]) for own in findings
            ]

        scanned = docs.withColumn(
            "license_findings",
            chunked_text_udf(find_licenses, _FINDINGS_SCHEMA)("text"),
        )
        confirmed = F.filter("license_findings", lambda finding: finding["confirmed"])
        return scanned.withColumn(
            "licenses", F.array_sort(F.array_distinct(confirmed["family"]))
        )


def fit_license_model(
    docs: DataFrame, background_documents: int = BACKGROUND_DOCUMENTS, seed: int = 0
) -> LicenseModel:
    """Train a classifier that knows the prose of ``docs`` from at most ``background_documents`` of them, or none."""
    chance = random.Random(seed)
    prose = _sample_background_lines(docs, background_documents, seed)
    wording = [
        text for texts in license_texts.build_templates().values() for text in texts
    ]
    seen = license_texts.OTHER_LICENSE_NAMES[::2]
    unseen = license_texts.OTHER_LICENSE_NAMES[1::2]
    grams = Grams.of([*wording, *seen, *license_texts.HARD_NEGATIVES])

    labels, paragraphs = zip(*_generate_training_examples(prose[::2], seen, chance))
    row, column = grams.find(paragraphs)
    features = np.split(column, np.searchsorted(row, np.arange(1, len(labels))))
    vectors = [
        SparseVector(len(grams.codes), present, np.ones(len(present)))
        for present in features
    ]
    examples = docs.sparkSession.createDataFrame(
        zip(labels, vectors), ["label", "features"]
    ).coalesce(1)
    fitted = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=50, family="multinomial"
    ).fit(examples)
    model = LicenseModel(
        grams,
        fitted.coefficientMatrix.toArray().T.copy(),
        fitted.interceptVector.toArray(),
    )

    labels, paragraphs = zip(*_generate_training_examples(prose[1::2], unseen, chance))
    return _calibrate_model(model, model.logits(paragraphs), np.array(labels))


def _sample_background_lines(docs: DataFrame, documents: int, seed: int) -> list[str]:
    """Lines of the corpus that surely state no licence. The ids are drawn first, so that no texts are sorted."""
    drawn = (
        docs.select("doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(documents)
    )
    lines = docs.join(F.broadcast(drawn), "doc_id", "left_semi").select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    plain = lines.filter(
        F.length("line").between(1, _BACKGROUND_CHARS)
        & ~F.col("line").rlike(_LICENSE_KEYWORD_PATTERN)
    )
    return [
        line
        for line, in plain.orderBy(F.xxhash64("line", F.lit(seed)))
        .limit(_BACKGROUND_LINES)
        .collect()
    ]


def _generate_training_examples(
    prose: list[str], other_names: list[str], chance: random.Random
) -> Iterator[tuple[int, bytes]]:
    """Paragraphs with their class numbers."""
    prose = prose or license_texts.HARD_NEGATIVES

    def statement(family: str) -> str:
        names, notices = license_texts.LICENSE_NAMES.get(
            family
        ), license_texts.NOTICES.get(family)
        if family == "unknown":
            kinds = [
                "",
                " License",
                " Public License",
                " License, Version 2.0",
                " Licence 1.0",
                " 4.0",
                " 3.0",
            ]
            names = chance.choice([other_names, [f"Unheard{kind}" for kind in kinds]])
        if notices and (not names or chance.random() < 0.2):
            return " ".join(
                word
                for word in chance.choice(notices).split()
                if not names or chance.random() > 0.15
            )
        holder = chance.choice(
            [
                "",
                "",
                "",
                "Copyright (c) the authors. ",
                "Copyright. All rights reserved. ",
            ]
        )
        return holder + chance.choice(license_texts.GRANT_TEMPLATES).format(
            chance.choice(names)
        )

    def surrounded(text: str) -> bytes:
        before, after = (
            chance.choice(prose) if chance.random() < 0.25 else "" for _ in range(2)
        )
        return f"{before} {text} {after}".encode()

    for number in range(_EXAMPLES_PER_CLASS):
        yield from ((_NONE, chance.choice(prose).encode()) for _ in range(6))
        yield _NONE, surrounded(
            chance.choice(license_texts.HARD_NEGATIVES) if number % 4 else ""
        )
        yield from (
            (label, surrounded(statement(family)))
            for label, family in enumerate(CLASSES)
            if label != _NONE
        )


def _calibrate_model(
    model: LicenseModel, logits: np.ndarray, labels: np.ndarray
) -> LicenseModel:
    """``model`` with the sharpness, and the bonus for ``unknown``, that make held-out ``labels`` most likely."""
    is_unknown = np.arange(len(CLASSES)) == _UNKNOWN

    def likelihood(setting: tuple[float, float]) -> float:
        chances = _softmax(setting[0] * logits + setting[1] * is_unknown)
        return np.log(chances[np.arange(len(labels)), labels]).sum()

    sharpness, bonus = max(
        product(np.geomspace(0.5, 2, 7), np.linspace(-2, 4, 13)), key=likelihood
    )
    weights = (sharpness * model.weights).astype(np.float32)
    return replace(
        model, weights=weights, bias=sharpness * model.bias + bonus * is_unknown
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _tokenize(paragraphs: Sequence[bytes]) -> arrays.TokenizedTexts:
    return arrays.TokenizedTexts(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in paragraphs], pa.binary()
        ).view(pa.string())
    )


def _word_bigrams(text: bytes) -> set[tuple[bytes, bytes]]:
    return set(pairwise(text.translate(_NORMALIZATION_TABLE).split()))


def _template_similarity(text: bytes, templates: Iterable[set]) -> float:
    pairs = _word_bigrams(text)
    return max((len(pairs & own) / len(own) for own in templates), default=0.0)


def _build_family_lookup() -> dict[bytes, str]:
    """The family of each folded name, with and without its version."""
    families = {}
    for family, names in license_texts.LICENSE_NAMES.items():
        for words in (
            name.encode().translate(_NORMALIZATION_TABLE).split() for name in names
        ):
            unversioned = takewhile(
                lambda word: not re.fullmatch(rb"version|v?\d*", word), words
            )
            families |= {
                name: family
                for name in (b" ".join(words), b" ".join(unversioned))
                if name
            }
    return families


def _iter_sentence_variants(
    paragraph: bytes, names: dict[bytes, str], citation: re.Pattern
) -> Iterator[tuple[str | None, bytes]]:
    """Each sentence once per family that it cites, without the names of the others; or as it is, with no family.

    The longest name counts, since related licences share nearly all their words, and so confirm each other.
    """
    for sentence in _SENTENCE_END_PATTERN.split(paragraph):
        words = b" ".join(sentence.translate(_NORMALIZATION_TABLE).split())
        cited, listed_until = set(), None
        for name in citation.finditer(words):
            start, end = name.span()
            introduced = start - 1 == listed_until or _NAME_PREFIX_PATTERN.search(
                words, max(start - 20, 0), start
            )
            if (
                introduced
                or not name[0].isalpha()
                or _NAME_SUFFIX_PATTERN.match(words, end)
                or citation.match(words, end + 1)
            ):
                cited.add(names[name[0]])
                listed_until = end
        for family in sorted(cited):
            marked = citation.sub(
                lambda name, own=family: name[0] if names[name[0]] == own else b"#",
                words,
            )
            yield family, _MASKED_NAME_PATTERN.sub(b"", marked)
        if not cited:
            yield None, sentence


def _split_paragraphs(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start and end in code points, and content. A line without words, such as a bare comment sign, ends one too."""
    start, lines = 0, []
    for line in [*text.split(b"\n"), b""]:
        content = line.rstrip(b" \t\r#*/;-")
        lines += [line] if content else []
        if (
            content
            and len(line) <= WRAP_BYTES
            and not content.endswith((b".", b"!", b"?"))
        ):
            continue
        if paragraph := b"\n".join(lines):
            end = start + len(paragraph.decode())
            yield start, end, paragraph
            start, lines = end + 1, []
        start += 0 if content else len(line) + 1
