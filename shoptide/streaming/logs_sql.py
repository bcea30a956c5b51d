"""DuckDB reference queries for ``logs``."""

from shoptide.operators.logs_sql import DECODED_LOG_CTE

LOG_DECODE = f"""
WITH {DECODED_LOG_CTE}
SELECT seq, mid, uid, ar, ch, vc, page_id, last_page_id, item, during_time, ts, dt, hr, has_page, is_entry
FROM decoded WHERE reason IS NULL"""

STREAM_LOG_DEDUP = """
SELECT min(seq) AS seq, mid, page.page_id AS page_id, ts
FROM app_log GROUP BY mid, uid, ar, ch, vc, page, start_entry, err_msg, ts"""
