"""DuckDB SQL equivalents of the ``traffic_panels`` queries with default parameters."""

from shoptide.operators.logs_sql import PAGE_VIEWS_CTE, SESSIONS_CTE
from shoptide.operators.periods_sql import WINDOWS_CTE

PAGE_VIEWS_DAILY = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE}
SELECT day::VARCHAR AS dt, count(seq) AS pv_count
FROM window_days LEFT JOIN views USING (day) WHERE days = 30 GROUP BY day"""

VISITORS_DAILY = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE}
SELECT day::VARCHAR AS dt, count(DISTINCT mid) AS uv_count
FROM window_days LEFT JOIN views USING (day) WHERE days = 30 GROUP BY day"""

VISIT_TOTALS = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE},
marked AS (SELECT *, day = min(day) OVER (PARTITION BY mid) AS on_first_day FROM views)
SELECT days, count(seq) AS pv_count, count(DISTINCT mid) AS uv_count,
       count(DISTINCT mid) FILTER (on_first_day) AS new_count
FROM window_days LEFT JOIN marked USING (day) GROUP BY days"""

NEW_VISIT_STATS = f"""
WITH {SESSIONS_CTE}, {WINDOWS_CTE},
devices AS (SELECT mid, min(day) AS first_day FROM views GROUP BY mid)
SELECT days, CASE WHEN first_day >= DATE '2025-02-28' - days THEN 'new' ELSE 'old' END AS visitor_type,
       sum(page_count)::BIGINT AS pv_count, count(DISTINCT mid) AS uv_count,
       100 * avg((page_count = 1)::INT) AS bounce_pct, avg(duration_ms) / 1000 AS avg_duration_s,
       avg(page_count) AS avg_pages
FROM sessions JOIN window_days USING (day) JOIN devices USING (mid)
GROUP BY days, visitor_type"""

CHANNEL_PAGE_VIEWS = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE}
SELECT days, ch, count(*) AS pv_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY days) AS share_pct
FROM views JOIN window_days USING (day) GROUP BY days, ch"""

CHANNEL_BOUNCE_RATE = f"""
WITH {SESSIONS_CTE}, {WINDOWS_CTE}
SELECT days, ch, count(*) AS sessions, count(*) FILTER (page_count = 1) AS bounces,
       100 * bounces / count(*) AS bounce_pct
FROM sessions JOIN window_days USING (day) GROUP BY days, ch"""

PAGE_PATH_LINKS = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE}
SELECT days, last_page_id AS source, page_id AS target, count(*) AS value
FROM views JOIN window_days USING (day) WHERE last_page_id <> page_id GROUP BY ALL"""

PAGE_PATH_NODES = f"""
WITH links AS ({PAGE_PATH_LINKS}),
ends AS (
    SELECT days, target AS name, value AS moves_in, 0 AS moves_out FROM links
    UNION ALL SELECT days, source, 0, value FROM links
)
SELECT days, name, sum(moves_in)::BIGINT AS moves_in, sum(moves_out)::BIGINT AS moves_out FROM ends GROUP BY ALL"""

ACTION_FUNNEL = f"""
WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE},
steps AS (
    SELECT days, day, unnest([1, 2, 3, 4, 5]) AS step,
           unnest(['home', 'good_detail', 'cart', 'trade', 'payment']) AS page_id,
           unnest(['首页', '商品详情', '加购物车', '订单', '支付']) AS name
    FROM window_days
),
counts AS (
    SELECT days, step, name, count(DISTINCT mid) AS devices FROM steps LEFT JOIN views USING (day, page_id) GROUP BY ALL
)
SELECT *, 100 * devices / nullif(max(devices) FILTER (step = 1) OVER (PARTITION BY days), 0) AS pct FROM counts"""
