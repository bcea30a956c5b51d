"""DuckDB reference queries for ``dimensions``."""

from shoptide.operators.changes_sql import CHANGED_CELLS_CTE, ROW_KEY_EXPR, number_in

DIMENSION_CELL_UPSERT = f"""
WITH {CHANGED_CELLS_CTE},
snapshot_rows AS (
    SELECT 'user_info' AS table_name, id, to_json(u)::MAP(VARCHAR, VARCHAR) AS cells FROM user_info u
    UNION ALL SELECT 'base_province', id, to_json(p)::MAP(VARCHAR, VARCHAR) FROM base_province p
),
all_cells AS (
    SELECT table_name, id, 0 AS place, unnest(map_keys(cells)) AS name, unnest(map_values(cells)) AS value
    FROM snapshot_rows
    UNION ALL SELECT table_name, id, place, name, value FROM changed_cells
)
SELECT 'DIM_' || upper(table_name) AS dim_table, id, name AS column_name, {ROW_KEY_EXPR} AS row_key,
       arg_max(value, place) AS value
FROM all_cells
WHERE value IS NOT NULL AND table_name IN ('user_info', 'base_province')
GROUP BY table_name, id, name"""

SKU_DIMENSION_UPSERT = f"""
WITH {CHANGED_CELLS_CTE},
changed AS (
    SELECT id, max(seq) AS last_seq, arg_max(value, place) FILTER (name = 'sku_name') AS sku_name,
           arg_max(value, place) FILTER (name = 'tm_name') AS tm_name,
           arg_max(value, place) FILTER (name = 'category_name') AS category_name,
           arg_max(value, place) FILTER (name = 'price') AS price
    FROM changed_cells WHERE table_name = 'sku_info' GROUP BY id
)
SELECT id, coalesce(c.sku_name, s.sku_name) AS sku_name, coalesce(c.tm_name, s.tm_name) AS tm_name,
       coalesce(c.category_name, s.category_name) AS category_name,
       CASE WHEN c.price IS NULL THEN s.price ELSE {number_in("c.price")} END AS price, last_seq
FROM sku_info s FULL JOIN changed c USING (id)"""

USER_DIMENSION_HISTORY = f"""
WITH {CHANGED_CELLS_CTE},
writes AS (
    SELECT id, NULL AS from_seq, gender, birthday, user_level FROM user_info
    UNION ALL
    SELECT id, seq, arg_max(value, place) FILTER (name = 'gender'), arg_max(value, place) FILTER (name = 'birthday'),
           arg_max(value, place) FILTER (name = 'user_level')
    FROM changed_cells WHERE table_name = 'user_info' GROUP BY id, seq
),
states AS (
    SELECT id, from_seq, last_value(gender IGNORE NULLS) OVER so_far AS gender,
           last_value(birthday IGNORE NULLS) OVER so_far AS birthday,
           last_value(user_level IGNORE NULLS) OVER so_far AS user_level
    FROM writes WINDOW so_far AS (PARTITION BY id ORDER BY from_seq NULLS FIRST)
),
versions AS (
    SELECT * FROM states
    QUALIFY [gender, birthday, user_level]
        IS DISTINCT FROM lag([gender, birthday, user_level]) OVER (PARTITION BY id ORDER BY from_seq NULLS FIRST)
)
SELECT id, (row_number() OVER in_turn)::INT AS version, gender, birthday, user_level, from_seq,
       lead(from_seq) OVER in_turn AS to_seq
FROM versions WINDOW in_turn AS (PARTITION BY id ORDER BY from_seq NULLS FIRST)"""
