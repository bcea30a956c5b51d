"""DuckDB SQL reference queries for ``traffic`` with its default parameters."""

from shoptide.operators.logs_sql import PAGE_VIEWS_CTE

STREAM_CHANNEL_TRAFFIC = f"""
WITH {PAGE_VIEWS_CTE},
placed AS (
    SELECT ch, mid, ts // 600000 * 600000 AS window_start_ms,
           epoch_us(arrived_at) > (window_start_ms + 1200000) * 1000 AS late
    FROM views
)
SELECT window_start_ms, ch, count(*) FILTER (NOT late) AS pv_count, count(DISTINCT mid) FILTER (NOT late) AS uv_count,
       count(*) FILTER (late) AS late_count
FROM placed GROUP BY ALL"""

STREAM_IDLE_SESSIONS = f"""
WITH {PAGE_VIEWS_CTE},
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS pause
    FROM views WHERE epoch_us(arrived_at) / 1000 <= ts::DOUBLE + 7200000
),
cut AS (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS session FROM paused)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_count,
       count(*) FILTER (page_id = 'payment') > 0 AS paid
FROM cut GROUP BY mid, session"""
