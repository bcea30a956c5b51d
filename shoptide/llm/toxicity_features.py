"""Dense features for the toxicity classifier. Each is computed over the full text and uses no metadata."""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import TokenizedTexts, distinct

# Common insults and profanities in English, German, French and Spanish. Training adds terms learned from the labels.
SEED_LEXICON = """
    asshole bastard bitch clown coward crap cretin degenerate dickhead disgusting dumb dumbass filthy fool freak fuck
    fucker fucking idiot idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut stfu
    stupid trash vermin vile whore worthless
    abschaum arschloch depp dumm dummkopf hurensohn scheiße schlampe trottel versager wichser
    abruti connard connasse crétin débile enfoiré imbécile merde minable ordure salaud salope
    asqueroso cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your you're yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()

# Digits and symbols substituted for letters to evade word filters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = (4, 5, 6, 7)
# Lexicon hits are counted at each of these evidence thresholds. Seed words meet all of them.
EVIDENCE_LEVELS = (4, 8, 16, 32)
CONTEXT_WINDOW_WORDS = 4
BURST_WINDOW_WORDS = 50

_TRIM_CHARS = string.punctuation + "¡¿«»“”„‘’…–—"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[\d@$!*._#-]+\pL",
        r"^\d\pL{3}",
        *[letter * 3 for letter in string.ascii_lowercase],
    ]
)


def whole_word_term(word: str) -> str:
    """Return the lexicon term for a whole word. The trailing space distinguishes it from an identical stem."""
    return f"{word} "


def lexicon_terms(vocabulary: pa.Array) -> pa.Array:
    """Return the candidate lexicon terms for a vocabulary: all whole words, followed by their stems."""
    return _expand_terms(_normalize_words(vocabulary))


def dense_features(
    texts: pa.Array, lexicon: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by name, as counts or rates per thousand words.

    ``lexicon`` maps learned terms to evidence scores. A negative score disables a seed word found to be non-toxic.
    """
    tokens = TokenizedTexts(texts)
    seed_words = [
        word for word in SEED_LEXICON if lexicon.get(whole_word_term(word), 0) >= 0
    ]
    normalized = _normalize_words(tokens.vocabulary)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        [_deobfuscate(word) for word in normalized.filter(is_obfuscated).to_pylist()],
        normalized.type,
    )
    is_seed_word = tokens.spread(
        _is_in(
            pc.replace_with_mask(normalized, is_obfuscated, deobfuscated), seed_words
        )
    )
    is_second_person = tokens.spread(_is_in(normalized, SECOND_PERSON_PRONOUNS))

    term_indices = (
        pc.index_in(_expand_terms(normalized), pa.array(list(lexicon), normalized.type))
        .fill_null(-1)
        .to_numpy()
    )
    learned_scores = (
        np.array([*lexicon.values(), 0.0])[term_indices]
        .reshape(len(STEM_LENGTHS) + 1, -1)
        .max(axis=0)
    )
    evidence = np.where(is_seed_word, np.inf, learned_scores[tokens.ids])

    def rate_per_thousand(token_values: np.ndarray) -> np.ndarray:
        return 1000 * tokens.total(token_values) / np.maximum(tokens.counts, 1)

    features = {"words": tokens.counts, "seed_density": rate_per_thousand(is_seed_word)}
    for level in EVIDENCE_LEVELS:
        distinct_hit_keys = distinct(
            (tokens.ids * len(texts) + tokens.owner)[evidence >= level]
        )
        features[f"distinct_hits_{level}"] = np.bincount(
            distinct_hit_keys % len(texts), minlength=len(texts)
        )
        features[f"hits_{level}"] = tokens.total(evidence >= level)
        features[f"density_{level}"] = rate_per_thousand(evidence >= level)

    hits = np.flatnonzero(evidence >= EVIDENCE_LEVELS[-2])
    max_window_hits = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_window_hits,
        tokens.owner[hits],
        _count_within_distance(tokens, hits, hits, BURST_WINDOW_WORDS // 2),
    )
    targeted_hits = hits[
        _count_within_distance(
            tokens, hits, np.flatnonzero(is_second_person), CONTEXT_WINDOW_WORDS
        )
        > 0
    ]
    punctuation_counts = pc.subtract(
        pc.utf8_length(tokens.vocabulary), pc.utf8_length(normalized)
    )
    emphasis_mark_counts = pc.add(
        pc.count_substring(tokens.vocabulary, "!"),
        pc.count_substring(tokens.vocabulary, "?"),
    )
    return features | {
        "burst": max_window_hits,
        "second_person_rate": rate_per_thousand(is_second_person),
        "hits_near_second_person": np.bincount(
            tokens.owner[targeted_hits], minlength=len(texts)
        ),
        "capitals_rate": rate_per_thousand(
            tokens.spread(pc.utf8_is_upper(tokens.vocabulary))
        ),
        "punctuation_rate": rate_per_thousand(tokens.spread(punctuation_counts)),
        "outcry_rate": rate_per_thousand(tokens.spread(emphasis_mark_counts)),
        "obfuscation_rate": rate_per_thousand(tokens.spread(is_obfuscated)),
        "obfuscated_hits": tokens.total(is_seed_word & tokens.spread(is_obfuscated)),
    }


def feature_rows(texts: pa.Array, lexicon: Mapping[str, float]) -> list[np.ndarray]:
    """Return one feature vector per text, quantized on a log scale so that a decision tree can try every split."""
    return list(
        np.round(
            3
            * np.log2(
                1 + np.column_stack(list(dense_features(texts, lexicon).values()))
            )
        )
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), _TRIM_CHARS)


def _expand_terms(normalized: pa.Array) -> pa.Array:
    whole_words = pc.binary_join_element_wise(
        normalized, *pa.array(["", " "], normalized.type)
    )
    return pa.concat_arrays(
        [
            whole_words,
            *[
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ],
        ]
    )


def _is_in(words: pa.Array, values: list[str]) -> pa.Array:
    return pc.is_in(words, pa.array(values, words.type))


def _deobfuscate(word: str) -> str:
    """Decode leetspeak, strip separators and collapse runs of three or more identical characters."""
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[\W_]", "", word.translate(LEETSPEAK_TABLE))
    )


def _count_within_distance(
    tokens: TokenizedTexts, centers: np.ndarray, positions: np.ndarray, distance: int
) -> np.ndarray:
    """For each center, count the ``positions`` in the same text that are at most ``distance`` words away."""
    text_indices = tokens.owner[centers]
    start = np.maximum(centers - distance, tokens.offsets[text_indices])
    stop = np.minimum(centers + distance + 1, tokens.offsets[text_indices + 1])
    return np.searchsorted(positions, stop) - np.searchsorted(positions, start)
