"""Brute-force DuckDB SQL equivalents of the exact reports in ``queries``, comparing every window and every pair."""

_TOKENIZE_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"


def _build_window_dedup_sql(length: int) -> str:
    return f"""
WITH texts AS ({_TOKENIZE_SQL}), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT doc_id, place, word,
        place + {length - 1} <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again
    FROM windows
), covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS {length - 1} PRECEDING) AS removed
    FROM judged
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (opens) AS n_spans
FROM texts LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""


SUBSTRING_DEDUP = _build_window_dedup_sql(20)

SUFFIX_ARRAY_DEDUP = _build_window_dedup_sql(50)

JACCARD_JOIN = f"""
WITH RECURSIVE texts AS ({_TOKENIZE_SQL}), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT links.doc_id, other FROM reached JOIN links ON partner = reached.doc_id WHERE other < links.doc_id
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
