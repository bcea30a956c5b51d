"""Brute-force DuckDB reference queries for ``baskets`` with its default parameters."""

from shoptide.operators.orders_sql import ORDERS_CTE

BASKET_ITEMS_CTE = f"""{ORDERS_CTE},
holdings AS (SELECT DISTINCT order_id, sku_id FROM last_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
all_baskets AS (SELECT count(DISTINCT order_id) AS size FROM holdings)"""

SKU_PAIR_AFFINITY = f"""
WITH {BASKET_ITEMS_CTE},
popularity AS (SELECT sku_id, count(*) AS baskets FROM holdings GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together
    FROM holdings a JOIN holdings b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 2
)
SELECT p.sku_id, (row_number() OVER (PARTITION BY p.sku_id ORDER BY together DESC, other_sku_id))::INT AS rank,
       other_sku_id, together, together / own.baskets AS confidence,
       together / own.baskets / (other.baskets / (SELECT size FROM all_baskets)) AS lift
FROM pairs p JOIN popularity own ON own.sku_id = p.sku_id JOIN popularity other ON other.sku_id = other_sku_id
QUALIFY rank <= 5"""

FREQUENT_SKU_SETS = f"""
WITH RECURSIVE {BASKET_ITEMS_CTE},
held_sets AS (
    SELECT order_id, [sku_id] AS skus FROM holdings
    UNION ALL
    SELECT order_id, list_append(skus, sku_id)
    FROM held_sets JOIN holdings USING (order_id)
    WHERE sku_id > skus[-1] AND len(skus) < 4
    QUALIFY count(*) OVER (PARTITION BY skus, sku_id) >= (SELECT greatest(3, size / 2000) FROM all_baskets)
)
SELECT array_to_string(skus, ',') AS sku_ids, len(skus)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT size FROM all_baskets) AS support
FROM held_sets WHERE len(skus) > 1 GROUP BY skus"""
