"""DuckDB reference queries for ``active_devices`` with its default parameters."""

from shoptide.operators.logs_sql import LIVE_ENTRIES_CTE, PAGE_VIEWS_CTE

DAU_REALTIME_ANSWER = f"""
WITH {LIVE_ENTRIES_CTE},
visits AS (SELECT dt, arg_min(hr, seq) AS hr FROM live_entries GROUP BY dt, mid),
hours AS (SELECT printf('%02d', range) AS hr FROM range(24))
SELECT hr, count(*) FILTER (dt = '2025-03-03') AS dau_today, count(*) FILTER (dt = '2025-03-02') AS dau_yesterday,
       (SELECT count(*) FROM visits WHERE dt = '2025-03-03') AS dau_total
FROM hours LEFT JOIN visits USING (hr)
GROUP BY hr"""

DAU_BACKFILL = """
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, mid, uid, ar, ch, vc, strftime(epoch_ms(ts), '%H') AS hr, ts
FROM app_log
WHERE mid IS NOT NULL AND page IS NOT NULL AND page.last_page_id IS NULL AND ts BETWEEN 0 AND 253402300799999
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, seq) = 1"""

DAU_LIVE_DRIFT = f"""
WITH {PAGE_VIEWS_CTE},
entries AS (
    SELECT *, seq = min(seq) OVER visit AS counts_live, min(ts) OVER visit AS earliest_ts
    FROM views WHERE last_page_id IS NULL WINDOW visit AS (PARTITION BY day, mid)
)
SELECT day::VARCHAR AS dt, count(DISTINCT mid) AS devices,
       devices - count(DISTINCT mid) FILTER (arrived_at < day + 1) AS late_devices,
       count(*) FILTER (counts_live AND ts // 3600000 <> earliest_ts // 3600000) AS shifted_devices
FROM entries GROUP BY day"""

DAU_BREAKDOWN = f"""
WITH {PAGE_VIEWS_CTE},
visits AS (
    SELECT day::VARCHAR AS dt, ar, ch, vc FROM views WHERE last_page_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY day, mid ORDER BY ts, seq) = 1
)
SELECT dt, 'all' AS grouped_by, NULL AS ar, NULL AS ch, NULL AS vc, count(*) AS devices FROM visits GROUP BY dt
UNION ALL SELECT dt, 'ar', ar, NULL, NULL, count(*) FROM visits GROUP BY dt, ar
UNION ALL SELECT dt, 'ch', NULL, ch, NULL, count(*) FROM visits GROUP BY dt, ch
UNION ALL SELECT dt, 'vc', NULL, NULL, vc, count(*) FROM visits GROUP BY dt, vc
UNION ALL SELECT dt, 'ch_vc', NULL, ch, vc, count(*) FROM visits GROUP BY dt, ch, vc"""

ROLLING_ACTIVE_DEVICES = f"""
WITH {PAGE_VIEWS_CTE},
active AS (SELECT DISTINCT mid, day FROM views WHERE last_page_id IS NULL),
dates AS (SELECT range::DATE AS last_day FROM range(DATE '2025-01-17', DATE '2025-02-28', INTERVAL 1 DAY))
SELECT last_day::VARCHAR AS dt, count(DISTINCT mid) FILTER (day = last_day) AS dau,
       count(DISTINCT mid) FILTER (day > last_day - 7) AS wau, count(DISTINCT mid) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM dates LEFT JOIN active ON day BETWEEN last_day - 29 AND last_day
GROUP BY last_day"""

DEVICE_RETENTION = f"""
WITH {PAGE_VIEWS_CTE},
active AS (SELECT DISTINCT mid, day FROM views WHERE last_page_id IS NULL),
cohorts AS (
    SELECT mid, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM active GROUP BY mid
)
SELECT cohort::VARCHAR AS cohort_dt, (day - cohort)::INT AS day_offset, cohort_size, count(*) AS retained,
       100 * count(*) / cohort_size AS retention_pct
FROM active JOIN cohorts USING (mid)
GROUP BY cohort, day, cohort_size"""
