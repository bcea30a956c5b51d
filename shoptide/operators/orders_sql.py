"""DuckDB CTEs for orders and order lines, used in job and report SQL."""


def parse_timestamp_sql(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses ``expr`` as a timestamp, yielding null unless it matches ``fmt`` exactly."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


# ``last_orders`` and ``last_lines``: the latest version per id.
# ``dated_lines``: lines joined to their order, for orders with a valid ``day``.
ORDERS_CTE = f"""
last_orders AS (
    SELECT *, ({parse_timestamp_sql("create_time")})::DATE AS day
    FROM order_info QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
last_lines AS (SELECT * FROM order_detail QUALIFY seq = max(seq) OVER (PARTITION BY id)),
dated_lines AS (
    SELECT l.*, o.day, o.user_id, o.province_id, o.total_amount
    FROM last_lines l JOIN last_orders o ON o.id = l.order_id
    WHERE o.day IS NOT NULL
)"""

# ``buyers``: every user's gender and age.
BUYERS_CTE = f"""
births AS (SELECT id, gender, {parse_timestamp_sql("birthday", "%Y-%m-%d")} AS born FROM user_info),
buyers AS (
    SELECT id AS user_id, gender AS user_gender,
           CASE WHEN born <= DATE '2025-02-28' THEN (20250228 - strftime(born, '%Y%m%d')::INT) // 10000 END AS user_age
    FROM births
)"""

# Builds wide rows from ``matches``, which maps each ``line_seq`` to an ``order_seq``. Requires the ``buyers`` CTE.
WIDE_ROWS_SELECT = """
SELECT l.id AS detail_id, l.order_id, l.sku_id, coalesce(l.order_price, 0) AS order_price,
       coalesce(l.sku_num, 0) AS sku_num, l.sku_name, coalesce(l.split_total_amount, 0) AS split_total_amount,
       coalesce(l.split_activity_amount, 0) AS split_activity_amount,
       coalesce(l.split_coupon_amount, 0) AS split_coupon_amount,
       o.province_id, o.order_status, o.user_id, coalesce(o.total_amount, 0) AS total_amount,
       coalesce(o.activity_reduce_amount, 0) AS activity_reduce_amount,
       coalesce(o.coupon_reduce_amount, 0) AS coupon_reduce_amount,
       coalesce(o.original_total_amount, 0) AS original_total_amount, coalesce(o.feight_fee, 0) AS feight_fee,
       coalesce(o.feight_fee_reduce, 0) AS feight_fee_reduce, o.expire_time, o.refundable_time, l.create_time,
       o.operate_time, o.create_time[1:10] AS create_date, o.create_time[12:13] AS create_hour,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_3166_2 AS province_3166_2_code,
       p.iso_code AS province_iso_code, b.user_age, b.user_gender
FROM matches
JOIN order_detail l ON l.seq = line_seq
JOIN order_info o ON o.seq = order_seq
LEFT JOIN base_province p ON p.id = o.province_id
LEFT JOIN buyers b ON b.user_id = o.user_id"""
