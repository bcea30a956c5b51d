"""DuckDB SQL equivalents of the ``order_health`` queries with default parameters."""

from shoptide.operators.changes_sql import CHANGES_CTE
from shoptide.operators.orders_sql import ORDERS_CTE

ORDER_MATCH_WINDOW_LOSS = f"""
WITH {ORDERS_CTE},
gaps AS (
    SELECT l.id, min(abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at))) / 1e6 AS gap
    FROM order_detail l LEFT JOIN order_info o ON o.id = l.order_id GROUP BY l.id
),
choices AS (SELECT unnest([5, 60, 600, 3600, 86400]) AS window_s)
SELECT window_s, count(*) FILTER (gap <= window_s) AS matched_lines, count(*) FILTER (gap > window_s) AS late_lines,
       count(id) FILTER (gap IS NULL) AS orphan_lines,
       coalesce(sum(split_total_amount) FILTER (gap > window_s), 0) AS late_amount
FROM choices LEFT JOIN (gaps JOIN last_lines USING (id)) ON true
GROUP BY window_s"""

ORDER_AMOUNT_CHECK = f"""
WITH {ORDERS_CTE},
compared AS (
    SELECT o.id AS order_id, count(l.id) AS line_count, coalesce(o.total_amount, 0) AS total_amount,
           coalesce(sum(l.split_total_amount), 0) + coalesce(o.feight_fee, 0) - coalesce(o.feight_fee_reduce, 0)
               AS expected_amount
    FROM last_orders o LEFT JOIN last_lines l ON l.order_id = o.id
    GROUP BY o.id, o.total_amount, o.feight_fee, o.feight_fee_reduce
)
SELECT *, CASE WHEN line_count = 0 THEN 'no_lines' ELSE 'mismatch' END AS problem
FROM compared WHERE line_count = 0 OR abs(total_amount - expected_amount) > 0.005"""

ORDER_PAYMENT_CHECK = f"""
WITH {ORDERS_CTE},
last_payments AS (SELECT * FROM payment_info QUALIFY seq = max(seq) OVER (PARTITION BY id)),
paid AS (
    SELECT order_id, count(*) AS payments, coalesce(sum(total_amount), 0) AS paid_amount FROM last_payments GROUP BY ALL
),
due AS (SELECT id AS order_id, coalesce(total_amount, 0) AS total_amount FROM last_orders)
SELECT *, CASE WHEN total_amount IS NULL THEN 'no_order' WHEN paid_amount > total_amount THEN 'overpaid'
               ELSE 'underpaid' END AS problem
FROM paid LEFT JOIN due USING (order_id)
WHERE total_amount IS NULL OR abs(paid_amount - total_amount) > 0.005"""

DIMENSION_LOOKUP_GAPS = f"""
WITH {ORDERS_CTE},
dangling AS (
    SELECT 'user_info' AS dimension, user_id AS missing_id, o.id
    FROM last_orders o ANTI JOIN user_info d ON d.id = user_id
    UNION ALL SELECT 'base_province', province_id, o.id
    FROM last_orders o ANTI JOIN base_province d ON d.id = province_id
    UNION ALL SELECT 'sku_info', sku_id, l.id
    FROM last_lines l ANTI JOIN sku_info d ON d.id = sku_id
)
SELECT dimension, missing_id, count(*) AS fact_rows, min(id) AS first_fact_id
FROM dangling GROUP BY dimension, missing_id"""

ORDER_STATUS_FLOW = f"""
WITH {CHANGES_CTE},
reached AS (
    SELECT id, cells['order_status'] AS status, min(place) AS place, epoch_us(arg_min(arrived_at, place)) AS micros
    FROM changes
    WHERE table_name = 'order_info' AND operation IN ('I', 'U') AND status IS NOT NULL
    GROUP BY id, status
),
steps AS (
    SELECT lag(status) OVER in_turn AS from_status, status AS to_status,
           (micros - lag(micros) OVER in_turn) / 1e6 AS seconds
    FROM reached WINDOW in_turn AS (PARTITION BY id ORDER BY place)
)
SELECT from_status, to_status, count(*) AS moves, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""
