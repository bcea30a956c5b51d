"""DuckDB SQL equivalents of the ``order_wide`` jobs with their default parameters."""

from shoptide.operators.changes_sql import CHANGED_CELLS_CTE, integer_in, number_in
from shoptide.operators.orders_sql import (
    BUYERS_CTE,
    WIDE_ROWS_SELECT,
    parse_timestamp_sql,
)
from shoptide.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS

MATCH_WINDOW_CONDITION = (
    "abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 600000000"
)

ORDER_WIDE_STREAM_JOB = f"""
WITH {BUYERS_CTE},
matches AS (
    SELECT l.seq AS line_seq, o.seq AS order_seq
    FROM order_detail l JOIN order_info o ON o.id = l.order_id
    WHERE {MATCH_WINDOW_CONDITION} AND {parse_timestamp_sql("o.create_time")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, o.seq DESC) = 1
)
{WIDE_ROWS_SELECT}"""

CHANGES_TO_ORDER_WIDE_JOB = f"""
WITH {CHANGED_CELLS_CTE},
inserts AS (SELECT * FROM changes WHERE operation = 'I'),
matches AS (
    SELECT l.id AS detail_id, o.id AS order_id, {integer_in("o.cells['user_id']")} AS user_id,
           o.cells['create_time'][1:10] AS create_date, l.cells['sku_name'] AS sku_name,
           coalesce({number_in("l.cells['split_total_amount']")}, 0) AS split_total_amount,
           {integer_in("o.cells['province_id']")} AS province_id, o.seq AS order_seq
    FROM inserts l JOIN inserts o ON o.id = {integer_in("l.cells['order_id']")}
    WHERE l.table_name = 'order_detail' AND o.table_name = 'order_info'
      AND {MATCH_WINDOW_CONDITION} AND {parse_timestamp_sql("o.cells['create_time']")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.place DESC, o.place DESC) = 1
)
SELECT detail_id, order_id, user_id, create_date, sku_name, split_total_amount,
       coalesce((SELECT arg_max(value, place) FROM changed_cells c
                 WHERE table_name = 'user_info' AND c.id = user_id AND c.name = 'gender' AND seq < order_seq),
                u.gender) AS user_gender,
       coalesce((SELECT arg_max(value, place) FROM changed_cells c
                 WHERE table_name = 'base_province' AND c.id = province_id AND c.name = 'name' AND seq < order_seq),
                p.name) AS province_name
FROM matches LEFT JOIN user_info u ON u.id = user_id LEFT JOIN base_province p ON p.id = province_id"""


def _inserts_cte(table: str, columns: dict[str, str]) -> str:
    cast_by_type = {"STRING": str, "BIGINT": integer_in, "DOUBLE": number_in}
    fields = ", ".join(
        cast_by_type[data_type](f"cells['{name}']") + f" AS {name}"
        for name, data_type in columns.items()
    )
    source = f"changes WHERE table_name = '{table}' AND operation = 'I'"
    return f"{table} AS (SELECT place AS seq, arrived_at, id, {fields} FROM {source})"


def _current_dimension_cte(table: str, *columns: str) -> str:
    latest_values = ", ".join(
        f"arg_max(value, place) FILTER (c.name = '{column}') AS {column}"
        for column in columns
    )
    changes_query = f"SELECT id, {latest_values} FROM changed_cells c WHERE table_name = '{table}' GROUP BY id"
    fields = ", ".join(
        f"coalesce(new.{column}, old.{column}) AS {column}" for column in columns
    )
    return f"{table} AS (SELECT id, {fields} FROM {table} old FULL JOIN ({changes_query}) new USING (id))"


# Shadow the four source tables with CTEs that reproduce the router's output, then reuse the same join query.
ORDER_WIDE_BEHIND_ROUTER = f"""
WITH {CHANGED_CELLS_CTE},
{_inserts_cte("order_info", ORDER_COLUMNS)},
{_inserts_cte("order_detail", LINE_COLUMNS)},
{_current_dimension_cte("user_info", "gender", "birthday")},
{_current_dimension_cte("base_province", "name", "area_code", "iso_code", "iso_3166_2")}
SELECT * FROM ({ORDER_WIDE_STREAM_JOB})"""

ORDER_MATCH_LEFTOVERS = f"""
WITH meetings AS (
    SELECT 'order' AS side, o.id, o.seq, {MATCH_WINDOW_CONDITION} AS in_time
    FROM order_info o LEFT JOIN order_detail l ON l.order_id = o.id
    UNION ALL SELECT 'line', l.id, l.seq, {MATCH_WINDOW_CONDITION}
    FROM order_detail l LEFT JOIN order_info o ON l.order_id = o.id
)
SELECT side, id, min(seq) AS first_seq, CASE WHEN count(in_time) > 0 THEN 'late' ELSE 'missing' END AS reason
FROM meetings GROUP BY side, id HAVING count(*) FILTER (in_time) = 0"""
