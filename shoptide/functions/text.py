"""Text search helpers. A term is a single Han character or a maximal run of other letters or digits, lowercased."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HAN_PATTERN = r"\p{IsHan}"
WORD_CHAR_PATTERN = rf"[[\p{{L}}\p{{Nd}}]&&[^{HAN_PATTERN}]]"
TERM_PATTERN = rf"{HAN_PATTERN}|{WORD_CHAR_PATTERN}+"

MARK_OPEN, MARK_CLOSE = "<em>", "</em>"

BM25_K1 = 1.2
BM25_B = 0.75
# Compare scores at this precision so floating-point summation order doesn't affect ranking.
SCORE_DECIMALS = 6


def terms(text: Column, pattern: Column | str = TERM_PATTERN) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates. Null yields an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def sorted_distinct_terms(text: Column) -> Column:
    """Return the distinct terms in code point order, giving equivalent keywords the same canonical form."""
    return F.sort_array(F.array_distinct(terms(text)))


def tokenize_keyword(spark: SparkSession, keyword: str | None) -> list[str]:
    """Return a keyword's distinct terms, using the same tokenizer as the names it is matched against."""
    return (
        spark.sql("VALUES (0)")
        .select(sorted_distinct_terms(F.lit(keyword).cast("string")))
        .first()[0]
    )


def might_contain_term(text: Column, term: str) -> Column:
    """Build a cheap prefilter for ``term`` with no false negatives. Supports predicate pushdown for Han terms."""
    if term == term.upper():
        return text.contains(term)
    # Sigma is the only letter whose lowercase form depends on the surrounding characters.
    return text.isNotNull() if "Σ" in term.upper() else F.lower(text).contains(term)


def contains_all_terms(doc_terms: Column, query_terms: Column) -> Column:
    """Check whether ``doc_terms`` contains all of ``query_terms``. An empty query matches nothing."""
    return (F.size(query_terms) > 0) & (
        F.size(F.array_except(query_terms, doc_terms)) == 0
    )


def occurrences(doc_terms: Column, term: Column) -> Column:
    """Count the occurrences of ``term`` in ``doc_terms``."""
    return F.size(doc_terms) - F.size(F.array_remove(doc_terms, term))


def bm25(
    term_freq: Column,
    length: Column,
    doc_freq: Column,
    num_docs: Column,
    avg_length: Column,
) -> Column:
    """Compute one term's contribution to a document's BM25 score."""
    idf = F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * (BM25_K1 + 1)
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * length / avg_length))
    )


def highlight(text: Column, query_terms: Sequence[str]) -> Column:
    """Wrap whole-term matches of ``query_terms`` in highlight tags, leaving the rest of the text unchanged."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"{TERM_PATTERN}|[^\p{{L}}\p{{Nd}}{HAN_PATTERN}]+"), 0
    )

    def highlight_token(token: Column) -> Column:
        tagged = F.concat(F.lit(MARK_OPEN), token, F.lit(MARK_CLOSE))
        return F.when(F.lower(token).isin(list(query_terms)), tagged).otherwise(token)

    return F.array_join(F.transform(tokens, highlight_token), "")
