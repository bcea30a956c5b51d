"""DuckDB reference queries for ``live_sales`` with its default parameters."""

from shoptide.operators.orders_sql import parse_timestamp_sql

FIRST_ORDERS_CTE = "first_orders AS (SELECT * FROM order_info QUALIFY seq = min(seq) OVER (PARTITION BY id))"

STREAM_PROVINCE_SALES = f"""
WITH {FIRST_ORDERS_CTE}
SELECT create_time[1:10] AS create_date, create_time[12:13] AS create_hour, province_id, p.name AS province_name,
       count(*) AS order_count, coalesce(sum(total_amount), 0) AS order_amount
FROM first_orders LEFT JOIN base_province p ON p.id = province_id
WHERE {parse_timestamp_sql("create_time")} IS NOT NULL
GROUP BY ALL"""

STREAM_TRENDING_SKUS = """
WITH first_lines AS (SELECT * FROM order_detail QUALIFY seq = min(seq) OVER (PARTITION BY id)),
in_windows AS (
    SELECT *, (epoch_us(arrived_at) // 900000000 - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms
    FROM first_lines WHERE sku_id IS NOT NULL
),
sold AS (
    SELECT window_start_ms, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS units, count(*) AS line_count
    FROM in_windows GROUP BY ALL
)
SELECT window_start_ms, (row_number() OVER (PARTITION BY window_start_ms ORDER BY units DESC, sku_id))::INT AS rank,
       sku_id, units, line_count
FROM sold QUALIFY rank <= 3"""

STREAM_FIRST_ORDERS = f"""
WITH {FIRST_ORDERS_CTE}
SELECT id AS order_id, user_id, row_number() OVER so_far AS order_no, row_number() OVER so_far = 1 AS is_first,
       sum(coalesce(total_amount, 0)) OVER so_far AS spend_so_far
FROM first_orders WHERE user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)"""
