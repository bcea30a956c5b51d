"""DuckDB SQL equivalents of the ``item_answers`` plans with default parameters."""

from shoptide.operators.orders_sql import BUYERS_CTE, ORDERS_CTE
from shoptide.operators.search_sql import POSTINGS_CTE, tokenize_sql

HITS_CTE = f"""{ORDERS_CTE}, {BUYERS_CTE},
documents AS (
    SELECT *, day AS corpus, id AS detail_id, {tokenize_sql("sku_name")} AS terms
    FROM dated_lines LEFT JOIN buyers USING (user_id) WHERE day = DATE '2025-02-22'
),
hits AS (SELECT * FROM documents WHERE list_has_all(terms, ['pro', '手', '机']))"""

# Highlights the default keyword's terms in ``sku_name``.
HIGHLIGHTED_NAME_EXPR = r"""array_to_string(
    [CASE WHEN lower(piece) IN ('pro', '手', '机') THEN '<em>' || piece || '</em>' ELSE piece END
     FOR piece IN regexp_extract_all(sku_name, '(?s)(?:[^\P{L}\p{Han}]|\p{Nd})+|.')], '')"""

ITEM_STATS_BY_GENDER = f"""
WITH {HITS_CTE}
SELECT user_gender AS gender, CASE WHEN user_gender = 'M' THEN '男' ELSE '女' END AS name, count(*) AS value
FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender ORDER BY value DESC, gender LIMIT 2"""

ITEM_STATS_BY_AGE = f"""
WITH {HITS_CTE}
SELECT user_age, count(*) AS value
FROM hits WHERE user_age IS NOT NULL GROUP BY user_age ORDER BY value DESC, user_age LIMIT 2"""

ITEM_AGE_BANDS = f"""
WITH {HITS_CTE}
SELECT '20岁以下' AS name, count(*) AS value FROM hits WHERE user_age < 20
UNION ALL SELECT '20岁至29岁', count(*) FROM hits WHERE user_age BETWEEN 20 AND 29
UNION ALL SELECT '30岁以上', count(*) FROM hits WHERE user_age >= 30"""

ITEM_DETAIL_PAGE = f"""
WITH {HITS_CTE}, {POSTINGS_CTE},
scores AS (
    SELECT detail_id, round(sum(share), 6) AS score FROM postings WHERE term IN ('pro', '手', '机') GROUP BY detail_id
)
SELECT (row_number() OVER (ORDER BY score DESC, detail_id))::INT AS rank, detail_id, count(*) OVER () AS total,
       {HIGHLIGHTED_NAME_EXPR} AS sku_name, create_time, coalesce(order_price, 0) AS order_price, p.name AS province_name,
       coalesce(sku_num, 0) AS sku_num, coalesce(total_amount, 0) AS total_amount, user_age,
       CASE WHEN user_gender = 'M' THEN '男' ELSE '女' END AS user_gender
FROM hits JOIN scores USING (detail_id) LEFT JOIN base_province p ON p.id = province_id
QUALIFY rank <= 20"""
