"""Schemas for all inputs. The ``feight`` spelling matches the source database."""

# Every message has a sequence number in write order and the timestamp at which it reached its topic.
MESSAGE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP"
RAW_TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, partition_no INT, payload STRING"

# Sentinel sequence number for data that precedes all messages, such as a snapshot.
MIN_SEQ = -(2**63)

DEVICE_SCHEMA = "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING"
PAGE_SCHEMA = "page_id STRING, last_page_id STRING, item STRING, during_time BIGINT"

LOG_PAYLOAD_SCHEMA = (
    f"common STRUCT<{DEVICE_SCHEMA}>, page STRUCT<{PAGE_SCHEMA}>, ts BIGINT"
)
CHANGE_ENVELOPE_SCHEMA = (
    "table STRING, type STRING, pkNames ARRAY<STRING>, data ARRAY<MAP<STRING, STRING>>"
)

ORDER_COLUMNS = {
    "province_id": "BIGINT",
    "order_status": "STRING",
    "user_id": "BIGINT",
    "total_amount": "DOUBLE",
    "activity_reduce_amount": "DOUBLE",
    "coupon_reduce_amount": "DOUBLE",
    "original_total_amount": "DOUBLE",
    "feight_fee": "DOUBLE",
    "feight_fee_reduce": "DOUBLE",
    "expire_time": "STRING",
    "refundable_time": "STRING",
    "create_time": "STRING",
    "operate_time": "STRING",
}
LINE_COLUMNS = {
    "order_id": "BIGINT",
    "sku_id": "BIGINT",
    "order_price": "DOUBLE",
    "sku_num": "BIGINT",
    "sku_name": "STRING",
    "create_time": "STRING",
    "split_total_amount": "DOUBLE",
    "split_activity_amount": "DOUBLE",
    "split_coupon_amount": "DOUBLE",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TABLE_SCHEMAS = {
    "app_log": f"{MESSAGE_SCHEMA}, {DEVICE_SCHEMA}, page STRUCT<{PAGE_SCHEMA}>, start_entry STRING, err_msg STRING, ts BIGINT",
    "ods_base_log": RAW_TOPIC_SCHEMA,
    "ods_base_db": RAW_TOPIC_SCHEMA,
    "order_info": f"{MESSAGE_SCHEMA}, id BIGINT, {to_ddl(ORDER_COLUMNS)}",
    "order_detail": f"{MESSAGE_SCHEMA}, id BIGINT, {to_ddl(LINE_COLUMNS)}",
    "payment_info": (
        f"{MESSAGE_SCHEMA}, id BIGINT, order_id BIGINT, user_id BIGINT, payment_type STRING, total_amount DOUBLE, "
        "create_time STRING"
    ),
    "user_info": (
        "id BIGINT, login_name STRING, nick_name STRING, user_level STRING, gender STRING, birthday STRING, "
        "create_time STRING"
    ),
    "sku_info": (
        "id BIGINT, spu_id BIGINT, spu_name STRING, sku_name STRING, tm_name STRING, category_name STRING, "
        "price DOUBLE, create_time STRING"
    ),
    "base_province": "id BIGINT, name STRING, area_code STRING, iso_code STRING, iso_3166_2 STRING",
    "saved_offsets": "topic STRING, group_id STRING, partition_no INT, next_seq BIGINT",
    "search_words": "id BIGINT, word STRING, frequency BIGINT",
    "item_requests": (
        "request_id BIGINT, endpoint STRING, item_name STRING, item_date STRING, t STRING, page_no INT, page_size INT"
    ),
}
