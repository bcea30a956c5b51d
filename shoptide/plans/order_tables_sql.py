"""DuckDB SQL equivalents of the ``order_tables`` jobs with default parameters."""

from shoptide.operators.changes_sql import CHANGES_CTE, integer_in, number_in
from shoptide.operators.orders_sql import (
    BUYERS_CTE,
    ORDERS_CTE,
    WIDE_ROWS_SELECT,
    parse_timestamp_sql,
)

ORDER_WIDE_BACKFILL = f"""
WITH {ORDERS_CTE}, {BUYERS_CTE},
matches AS (
    SELECT l.seq AS line_seq, o.seq AS order_seq
    FROM last_lines l JOIN last_orders o ON o.id = l.order_id WHERE o.day IS NOT NULL
)
{WIDE_ROWS_SELECT}"""

ORDER_TABLE_MERGE = f"""
WITH {ORDERS_CTE}, {CHANGES_CTE},
deciding AS (
    SELECT * FROM changes WHERE table_name = 'order_info' AND operation IN ('I', 'U', 'D')
    QUALIFY place = max(place) OVER (PARTITION BY id)
)
SELECT id, user_id, order_status, total_amount, create_time, operate_time, NULL AS last_seq
FROM last_orders ANTI JOIN deciding USING (id)
UNION ALL
SELECT id, {integer_in("cells['user_id']")}, cells['order_status'], {number_in("cells['total_amount']")},
       cells['create_time'], cells['operate_time'], seq
FROM deciding WHERE operation <> 'D'"""

DAILY_TABLE_UPSERT = f"""
SELECT create_time[1:10] AS create_date, id, seq, order_id, sku_id, sku_name, split_total_amount
FROM order_detail
WHERE {parse_timestamp_sql("create_time")} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY create_date, id ORDER BY arrived_at >= TIMESTAMP '2025-02-22 12:00:00' DESC, seq DESC
) = 1"""
