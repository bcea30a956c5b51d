"""DuckDB SQL equivalents of the ``trade_panels`` queries with default parameters."""

from shoptide.operators.orders_sql import ORDERS_CTE, parse_timestamp_sql
from shoptide.operators.periods_sql import WINDOWS_CTE

PAYING_USER_SHARE = f"""
WITH {ORDERS_CTE}, {WINDOWS_CTE},
paying AS (
    SELECT days, count(DISTINCT u.id) AS value
    FROM window_days LEFT JOIN last_orders USING (day) LEFT JOIN user_info u ON u.id = user_id GROUP BY days
)
SELECT days, '消费用户' AS name, value FROM paying
UNION ALL SELECT days, '非消费用户', (SELECT count(*) FROM user_info) - value FROM paying"""

USER_TOTALS = f"""
WITH {ORDERS_CTE}, {WINDOWS_CTE},
counted AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id) AS on_first_day
    FROM last_orders WHERE day <= DATE '2025-02-27' AND user_id IS NOT NULL
),
registrations AS (SELECT DATE '2025-02-28' - ({parse_timestamp_sql("create_time")})::DATE AS days_ago FROM user_info)
SELECT days, (SELECT count(*) FROM user_info) AS user_total,
       (SELECT count(DISTINCT user_id) FROM counted) AS order_user_total,
       (SELECT count(*) FROM registrations WHERE days_ago BETWEEN 1 AND days) AS new_user_count,
       count(DISTINCT user_id) FILTER (on_first_day) AS new_order_user_count,
       coalesce(sum(total_amount), 0) / nullif(count(DISTINCT user_id), 0) AS spend_per_buyer
FROM window_days LEFT JOIN counted USING (day) GROUP BY days"""

ORDER_TOTALS = f"""
WITH {ORDERS_CTE}, {WINDOWS_CTE}
SELECT days, count(id) AS order_count, coalesce(sum(total_amount), 0) AS order_amount,
       count(DISTINCT user_id) AS order_user
FROM window_days LEFT JOIN last_orders USING (day) GROUP BY days"""

ORDERS_BY_PROVINCE = f"""
WITH {ORDERS_CTE}, {WINDOWS_CTE}
SELECT days, p.name AS province_name, count(*) AS order_count
FROM last_orders JOIN window_days USING (day) LEFT JOIN base_province p ON p.id = province_id GROUP BY ALL"""

SOLD = f"""{ORDERS_CTE}, {WINDOWS_CTE},
sold AS (SELECT days, s.* FROM dated_lines JOIN window_days USING (day) LEFT JOIN sku_info s ON s.id = sku_id)"""

ORDERS_BY_CATEGORY = f"""
WITH {SOLD},
placed AS (
    SELECT days, category_name, count(*) AS line_count,
           CASE WHEN category_name IS NULL THEN 8 ELSE least(8, row_number() OVER (
               PARTITION BY days ORDER BY category_name IS NULL, count(*) DESC, category_name)) END AS place
    FROM sold GROUP BY days, category_name
)
SELECT days, place::INT AS rank, CASE WHEN place = 8 THEN '其他' ELSE category_name END AS name,
       sum(line_count)::BIGINT AS value
FROM placed GROUP BY ALL"""

TOP_PRODUCTS = f"""
WITH {SOLD}
SELECT days, (row_number() OVER (PARTITION BY days ORDER BY count(*) DESC, spu_id))::INT AS rank, spu_id,
       (SELECT min(spu_name) FROM sku_info s WHERE s.spu_id = sold.spu_id) AS name, count(*) AS line_count
FROM sold WHERE spu_id IS NOT NULL GROUP BY days, spu_id QUALIFY rank <= 7"""

TOP_BRANDS = f"""
WITH {SOLD}
SELECT days, (row_number() OVER (PARTITION BY days ORDER BY count(*) DESC, tm_name))::INT AS rank, tm_name,
       count(*) AS line_count
FROM sold WHERE tm_name IS NOT NULL GROUP BY days, tm_name QUALIFY rank <= 7"""
