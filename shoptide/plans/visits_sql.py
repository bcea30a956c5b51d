"""DuckDB equivalents of the ``visits`` plans that can be expressed in SQL, using their default parameters."""

from shoptide.operators.logs_sql import SESSIONS_CTE

VISIT_SESSIONS = f"""
WITH {SESSIONS_CTE}
SELECT first_seq, mid, start_ts, end_ts, page_count, duration_ms, pages[1] AS entry_page, pages[-1] AS exit_page,
       ch, uid
FROM sessions"""

SESSION_FUNNEL = f"""
WITH {SESSIONS_CTE},
trails AS (
    SELECT ch, array_to_string(
               [list_position(['home', 'good_detail', 'cart', 'trade', 'payment'], page) FOR page IN pages], ''
           ) AS trail,
           unnest([1, 2, 3, 4, 5]) AS step, unnest(['%1%', '%1%2%', '%1%2%3%', '%1%2%3%4%', '%1%2%3%4%5%']) AS route
    FROM sessions
)
SELECT ch, step, count(*) AS all_sessions, count(*) FILTER (trail LIKE route) AS reached FROM trails GROUP BY ALL"""

SESSION_PATHS = f"""
WITH {SESSIONS_CTE}
SELECT array_to_string([coalesce(page, '?') FOR page IN pages[1:5]], '>') AS path, count(*) AS sessions,
       count(DISTINCT mid) AS devices, count(*) FILTER (list_contains(pages, 'payment')) AS paid_sessions
FROM sessions GROUP BY path"""
