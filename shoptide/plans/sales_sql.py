"""DuckDB SQL equivalents of the ``sales`` queries with default parameters."""

from shoptide.operators.logs_sql import PAGE_VIEWS_CTE
from shoptide.operators.orders_sql import ORDERS_CTE

SALES_ROLLUP = f"""
WITH {ORDERS_CTE}
SELECT (3 - grouping(day) - grouping(province_id) - grouping(category_name))::INT AS level,
       day::VARCHAR AS create_date, province_id, category_name, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(split_total_amount), 0) AS amount
FROM dated_lines LEFT JOIN sku_info s ON s.id = sku_id
GROUP BY ROLLUP (day, province_id, category_name)
HAVING count(*) > 0"""

BRAND_REPURCHASE = f"""
WITH {ORDERS_CTE},
purchases AS (
    SELECT tm_name, count(DISTINCT order_id) AS times
    FROM dated_lines JOIN sku_info s ON s.id = sku_id
    WHERE day BETWEEN DATE '2025-01-29' AND DATE '2025-02-27' AND user_id IS NOT NULL AND tm_name IS NOT NULL
    GROUP BY tm_name, user_id
)
SELECT tm_name, count(*) AS buyers, count(*) FILTER (times > 1) AS repeat_buyers,
       100 * repeat_buyers / buyers AS repurchase_pct
FROM purchases GROUP BY tm_name"""

TOP_SKUS_PER_PROVINCE = f"""
WITH {ORDERS_CTE},
sold AS (
    SELECT province_id, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS units,
           coalesce(sum(split_total_amount), 0) AS amount
    FROM dated_lines
    WHERE day BETWEEN DATE '2025-01-29' AND DATE '2025-02-27' AND province_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY province_id, sku_id
)
SELECT province_id, (row_number() OVER (PARTITION BY province_id ORDER BY units DESC, sku_id))::INT AS rank,
       sku_id, units, amount
FROM sold QUALIFY rank <= 3"""

SKU_VIEW_CONVERSION = f"""
WITH {ORDERS_CTE}, {PAGE_VIEWS_CTE},
viewed AS (
    SELECT day, s.id AS sku_id, uid, ts FROM views JOIN sku_info s ON s.id::VARCHAR = item WHERE page_id = 'good_detail'
),
ordered AS (
    SELECT l.day, sku_id, order_id, l.user_id::VARCHAR AS uid, epoch_ms(try_cast(o.create_time AS TIMESTAMP)) AS ts
    FROM dated_lines l JOIN last_orders o ON o.id = order_id JOIN sku_info s ON s.id = sku_id
),
followed AS (
    SELECT *, EXISTS (
        FROM ordered o WHERE o.day = v.day AND o.sku_id = v.sku_id AND o.uid = v.uid AND o.ts >= v.ts) AS went_on
    FROM viewed v
)
SELECT day::VARCHAR AS dt, sku_id, count(went_on) AS view_count, count(DISTINCT nullif(uid, '')) AS viewers,
       count(DISTINCT order_id) AS order_count, count(DISTINCT uid) FILTER (went_on) AS converted,
       100 * converted / nullif(viewers, 0) AS conversion_pct
FROM (FROM followed UNION ALL BY NAME SELECT day, sku_id, order_id FROM ordered) GROUP BY day, sku_id"""

ORDER_CHANNEL_ATTRIBUTION = f"""
WITH {ORDERS_CTE}, {PAGE_VIEWS_CTE},
placed AS (SELECT *, epoch_ms(try_cast(create_time AS TIMESTAMP)) AS placed_ms FROM last_orders WHERE day IS NOT NULL),
entries AS (SELECT * FROM views WHERE last_page_id IS NULL)
SELECT o.id AS order_id, o.total_amount, e.seq AS entry_seq, e.ch, placed_ms - e.ts AS lag_ms
FROM placed o
LEFT JOIN entries e ON e.uid = o.user_id::VARCHAR AND e.ts BETWEEN placed_ms - 7 * 86400000 AND placed_ms
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY e.ts DESC, e.seq DESC) = 1"""
