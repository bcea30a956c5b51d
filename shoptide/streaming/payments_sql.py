"""DuckDB SQL equivalents of the ``payments`` jobs."""

from shoptide.operators.orders_sql import parse_timestamp_sql

STREAM_PAYMENT_MATCH = """
WITH p AS (SELECT * FROM payment_info QUALIFY seq = min(seq) OVER (PARTITION BY id)),
o AS (SELECT * FROM order_info QUALIFY seq = min(seq) OVER (PARTITION BY id))
SELECT p.id AS payment_id, p.order_id, p.payment_type, p.total_amount AS paid_amount, o.id IS NOT NULL AS matched,
       o.user_id, o.province_id, o.total_amount AS order_amount,
       (epoch_us(p.arrived_at) - epoch_us(o.arrived_at)) // 1000 AS wait_ms
FROM p LEFT JOIN o ON o.id = p.order_id
    AND p.arrived_at BETWEEN o.arrived_at - INTERVAL 600 SECOND AND o.arrived_at + INTERVAL 1 HOUR"""

STREAM_UNPAID_ORDERS = f"""
WITH o AS (
    SELECT *, {parse_timestamp_sql("expire_time")} AS deadline FROM order_info QUALIFY seq = min(seq) OVER (PARTITION BY id)
)
SELECT id AS order_id, user_id, total_amount, expire_time
FROM o
WHERE deadline IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_info p WHERE p.order_id = o.id AND p.arrived_at <= deadline)"""
