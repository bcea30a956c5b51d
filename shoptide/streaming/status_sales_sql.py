"""DuckDB SQL reference query for ``status_sales``."""

from shoptide.operators.changes_sql import CHANGES_CTE, integer_in, number_in
from shoptide.operators.orders_sql import ORDERS_CTE, parse_timestamp_sql

STREAM_SALES_BY_STATUS = f"""
WITH {ORDERS_CTE}, {CHANGES_CTE},
final AS (
    SELECT * FROM changes WHERE operation IN ('I', 'U', 'D')
    QUALIFY place = max(place) OVER (PARTITION BY table_name, id)
),
final_orders AS (
    SELECT id, order_status, create_time
    FROM last_orders WHERE id NOT IN (SELECT id FROM final WHERE table_name = 'order_info')
    UNION ALL SELECT id, cells['order_status'], cells['create_time']
    FROM final WHERE table_name = 'order_info' AND operation <> 'D'
),
final_lines AS (
    SELECT order_id, sku_id, sku_num, split_total_amount
    FROM last_lines WHERE id NOT IN (SELECT id FROM final WHERE table_name = 'order_detail')
    UNION ALL SELECT {integer_in("cells['order_id']")}, {integer_in("cells['sku_id']")},
                     {integer_in("cells['sku_num']")}, {number_in("cells['split_total_amount']")}
    FROM final WHERE table_name = 'order_detail' AND operation <> 'D'
)
SELECT create_time[1:10] AS create_date, order_status, sku_id, count(*) AS line_count,
       coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(split_total_amount), 0) AS amount
FROM final_lines JOIN final_orders ON id = order_id
WHERE {parse_timestamp_sql("create_time")} IS NOT NULL
GROUP BY ALL"""
