"""DuckDB SQL equivalents of the ``item_search`` plans with default parameters."""

from shoptide.operators.logs_sql import PAGE_VIEWS_CTE
from shoptide.operators.orders_sql import ORDERS_CTE
from shoptide.operators.search_sql import POSTINGS_CTE, tokenize_sql
from shoptide.plans.item_answers_sql import HIGHLIGHTED_NAME_EXPR

ITEM_SEARCH_ANY_TERM = f"""
WITH {ORDERS_CTE},
documents AS (SELECT 'all' AS corpus, id AS detail_id, {tokenize_sql("sku_name")} AS terms FROM last_lines), {POSTINGS_CTE}
SELECT detail_id, count(*)::INT AS matched_terms, sum(share) AS score
FROM postings WHERE term IN ('轻', '薄', 'max', '耳', '机') GROUP BY detail_id"""

ITEM_SEARCH_HIGHLIGHT = f"""
WITH {ORDERS_CTE},
documents AS (SELECT *, {tokenize_sql("sku_name")} AS terms FROM last_lines)
SELECT id AS detail_id, order_id, {HIGHLIGHTED_NAME_EXPR} AS highlighted,
       len([term FOR term IN terms IF term IN ('pro', '手', '机')])::INT AS marks
FROM documents WHERE list_has_all(terms, ['pro', '手', '机'])"""

ITEM_TERM_INDEX = f"""
WITH {ORDERS_CTE},
documents AS (SELECT day AS corpus, id AS detail_id, {tokenize_sql("sku_name")} AS terms FROM dated_lines), {POSTINGS_CTE}
SELECT corpus::VARCHAR AS create_date, term, count(*) AS line_count, sum(f)::BIGINT AS occurrences,
       size AS day_lines, mean_length AS day_avg_length
FROM postings GROUP BY corpus, term, size, mean_length"""

SEARCH_KEYWORD_DEMAND = f"""
WITH {ORDERS_CTE}, {PAGE_VIEWS_CTE},
demand AS (
    SELECT list_sort(list_distinct({tokenize_sql("item")})) AS wanted, count(*) AS searches, count(DISTINCT mid) AS devices
    FROM views WHERE page_id = 'search' GROUP BY wanted
),
documents AS (SELECT id, sku_num, {tokenize_sql("sku_name")} AS terms FROM last_lines)
SELECT array_to_string(wanted, ' ') AS keyword, searches, devices, count(id) AS matched_lines,
       coalesce(sum(sku_num), 0)::BIGINT AS matched_units
FROM demand LEFT JOIN documents ON list_has_all(terms, wanted)
WHERE len(wanted) > 0
GROUP BY wanted, searches, devices"""
