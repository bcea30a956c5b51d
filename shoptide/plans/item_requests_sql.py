"""DuckDB SQL equivalents of the ``item_requests`` plans with default parameters."""

from shoptide.operators.orders_sql import BUYERS_CTE, ORDERS_CTE
from shoptide.operators.search_sql import POSTINGS_CTE, tokenize_sql

REQUEST_HITS_CTE = f"""{ORDERS_CTE},
requests AS (SELECT *, list_distinct({tokenize_sql("item_name")}) AS wanted FROM item_requests),
documents AS (
    SELECT day::VARCHAR AS corpus, id AS detail_id, user_id, {tokenize_sql("sku_name")} AS terms FROM dated_lines
),
hits AS (
    SELECT * FROM requests JOIN documents ON corpus = item_date WHERE len(wanted) > 0 AND list_has_all(terms, wanted)
)"""

ITEM_STATS_REQUESTS = f"""
WITH {REQUEST_HITS_CTE}, {BUYERS_CTE},
counts AS (
    SELECT request_id, CASE WHEN t = 'gender' THEN user_gender END AS gender,
           CASE WHEN t = 'age' THEN user_age END AS age, count(*) AS value
    FROM hits JOIN buyers USING (user_id) GROUP BY ALL
),
largest AS (
    SELECT request_id, coalesce(gender, age::VARCHAR) AS group_value, value,
           row_number() OVER (PARTITION BY request_id ORDER BY value DESC, gender, age) AS place
    FROM counts WHERE group_value IS NOT NULL QUALIFY place <= 2
)
SELECT request_id, coalesce(place, 0)::INT AS rank,
       CASE WHEN place IS NOT NULL THEN 'ok' WHEN t IN ('gender', 'age') THEN 'empty' ELSE 'bad_type' END AS status,
       group_value, value
FROM requests LEFT JOIN largest USING (request_id)
WHERE endpoint = 'statsByItem'"""

ITEM_DETAIL_REQUESTS = f"""
WITH {REQUEST_HITS_CTE}, {POSTINGS_CTE},
on_pages AS (
    SELECT request_id, detail_id,
           row_number() OVER (PARTITION BY request_id ORDER BY round(sum(share), 6) DESC, detail_id) AS place
    FROM hits JOIN postings USING (detail_id)
    WHERE list_contains(wanted, term) AND page_no >= 1 AND page_size >= 1
    GROUP BY request_id, detail_id, page_no, page_size
    QUALIFY (place - 1) // page_size + 1 = page_no
),
totals AS (SELECT request_id, count(*) AS hit_count FROM hits GROUP BY request_id)
SELECT request_id, coalesce(place, 0) AS rank,
       CASE WHEN place IS NOT NULL THEN 'ok' WHEN page_no >= 1 AND page_size >= 1 THEN 'empty' ELSE 'bad_page' END
           AS status,
       detail_id, CASE WHEN status <> 'bad_page' THEN coalesce(hit_count, 0) END AS total
FROM requests LEFT JOIN on_pages USING (request_id) LEFT JOIN totals USING (request_id)
WHERE endpoint = 'detailByItem'"""
