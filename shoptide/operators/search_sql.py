"""DuckDB expressions for tokenization and BM25 scoring, used in search SQL."""


def tokenize_sql(expr: str) -> str:
    """Build SQL that tokenizes ``expr`` into a list of lowercase terms."""
    spaced = rf"regexp_replace(coalesce({expr}, ''), '(\p{{Han}})', ' \1 ', 'g')"
    return rf"[lower(piece) FOR piece IN regexp_extract_all({spaced}, '[\p{{L}}\p{{Nd}}\p{{Han}}]+')]"


# ``postings``: one row per document and term, with the term's BM25 contribution in ``share``.
# Requires a ``documents`` relation with ``corpus``, ``detail_id`` and ``terms`` columns.
POSTINGS_CTE = """
corpora AS (
    SELECT corpus, count(*) AS size, avg(len(terms)) AS mean_length FROM documents WHERE len(terms) > 0 GROUP BY corpus
),
frequencies AS (
    SELECT corpus, detail_id, length, term, count(*) AS f, count(*) OVER (PARTITION BY corpus, term) AS n
    FROM (SELECT corpus, detail_id, len(terms) AS length, unnest(terms) AS term FROM documents)
    GROUP BY corpus, detail_id, length, term
),
postings AS (
    SELECT *, ln(1 + (size - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length)) AS share
    FROM frequencies JOIN corpora USING (corpus)
)"""
