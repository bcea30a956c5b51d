"""DuckDB SQL equivalents of the ``router`` jobs."""

from shoptide.operators.changes_sql import CHANGED_CELLS_CTE, ROW_KEY_EXPR

CHANGE_ROUTER_JOB = f"""
WITH {CHANGED_CELLS_CTE},
current_cells AS (
    SELECT * FROM changed_cells WHERE table_name IN ('user_info', 'base_province')
    QUALIFY place = max(place) OVER (PARTITION BY table_name, id, name)
)
SELECT 'DWD_' || upper(table_name) || '_' || operation AS destination, seq, row_pos, id AS pk, NULL AS row_key,
       list_sort([{{name: cell.key, value: cell.value}} FOR cell IN map_entries(cells)]) AS fields
FROM changes WHERE table_name IN ('order_info', 'order_detail', 'payment_info')
UNION ALL
SELECT 'DIM_' || upper(table_name), max(seq), arg_max(row_pos, place), id, {ROW_KEY_EXPR},
       list({{name: name, value: value}} ORDER BY name)
FROM current_cells GROUP BY table_name, id"""

ROUTER_TAKEOVER_JOB = f"""
WITH positions AS (SELECT * FROM saved_offsets WHERE topic = 'ods_base_db' AND group_id = 'base_db_group'),
placed AS (
    SELECT *, coalesce(seq >= next_seq, arrived_at >= TIMESTAMP '2025-03-06') AS is_new
    FROM ods_base_db LEFT JOIN positions USING (partition_no)
),
of_new AS (WITH ods_base_db AS (SELECT * FROM placed WHERE is_new) SELECT * FROM ({CHANGE_ROUTER_JOB})),
of_all AS (
    WITH ods_base_db AS (SELECT * FROM placed WHERE is_new OR seq < next_seq) SELECT * FROM ({CHANGE_ROUTER_JOB})
)
SELECT * EXCLUDE (row_key) FROM of_new WHERE row_key IS NULL
UNION ALL
SELECT * EXCLUDE (row_key) FROM of_all SEMI JOIN of_new USING (destination, pk) WHERE row_key IS NOT NULL"""
