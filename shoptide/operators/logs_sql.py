"""DuckDB CTE equivalents of the log operators, used in job and report SQL."""

# ``decoded``: all raw records parsed into typed columns, with a rejection ``reason`` for invalid ones.
DECODED_LOG_CTE = """
documents AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc FROM ods_base_log
),
members AS (
    SELECT seq, arrived_at, partition_no, payload, doc IS NULL AS unreadable,
           doc ->> '$.common.mid' AS mid, doc ->> '$.common.uid' AS uid, doc ->> '$.common.ar' AS ar,
           doc ->> '$.common.ch' AS ch, doc ->> '$.common.vc' AS vc,
           doc ->> '$.page.page_id' AS page_id, doc ->> '$.page.last_page_id' AS last_page_id,
           doc ->> '$.page.item' AS item,
           CASE WHEN json_type(doc, '$.page.during_time') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.page.during_time' AS BIGINT) END AS during_time,
           CASE WHEN json_type(doc, '$.ts') LIKE '%BIGINT'
                 AND try_cast(doc ->> '$.ts' AS BIGINT) BETWEEN 0 AND 253402300799999
                THEN (doc ->> '$.ts')::BIGINT END AS ts,
           coalesce(json_type(doc, '$.page') = 'OBJECT', false) AS has_page
    FROM documents
),
decoded AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, strftime(epoch_ms(ts), '%H') AS hr,
           has_page AND last_page_id IS NULL AS is_entry,
           CASE WHEN unreadable THEN 'not_json' WHEN ts IS NULL THEN 'bad_ts' WHEN mid IS NULL THEN 'no_mid' END
               AS reason
    FROM members
)"""

# ``live_entries``: valid decoded records that start a visit.
LIVE_ENTRIES_CTE = f"""{DECODED_LOG_CTE},
live_entries AS (SELECT * FROM decoded WHERE reason IS NULL AND is_entry)"""

# ``views``: page views from the historical log.
PAGE_VIEWS_CTE = """
views AS (
    SELECT seq, arrived_at, mid, uid, ar, ch, vc, page.*, ts, try(epoch_ms(ts))::DATE AS day
    FROM app_log
    WHERE page IS NOT NULL AND mid IS NOT NULL
      AND ts >= epoch_ms(TIMESTAMP '2025-01-01') AND ts < epoch_ms(TIMESTAMP '2026-01-01')
)"""

# ``in_sessions``: page views with a per-device row number (``place``) and ``session`` number.
# ``sessions``: one row per session.
SESSIONS_CTE = f"""{PAGE_VIEWS_CTE},
in_sessions AS (
    SELECT *, row_number() OVER so_far AS place, count(*) FILTER (last_page_id IS NULL) OVER so_far AS session
    FROM views
    WINDOW so_far AS (PARTITION BY mid ORDER BY ts, seq)
),
sessions AS (
    SELECT mid, session, first(seq ORDER BY place) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts,
           min(day) AS day, count(*) AS page_count, coalesce(sum(during_time), 0)::BIGINT AS duration_ms,
           list(page_id ORDER BY place) AS pages, first(ch ORDER BY place) AS ch,
           first(uid ORDER BY place) FILTER (uid IS NOT NULL) AS uid
    FROM in_sessions
    GROUP BY mid, session
)"""
