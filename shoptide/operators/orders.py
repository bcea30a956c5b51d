"""Join orders to their lines and enrich them with buyer and province dimensions for the wide table."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import age_on, day_of, extract_hour
from shoptide.operators.joins import join_dimension, prune_by_batch_keys
from shoptide.operators.ranking import get_latest_messages, filter_latest_candidates
from shoptide.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS

WIDE_COLUMNS = {
    "detail_id": "BIGINT",
    **{name: dtype for name, dtype in LINE_COLUMNS.items() if name != "create_time"},
    **ORDER_COLUMNS,
    "create_date": "STRING",
    "create_hour": "STRING",
    "province_name": "STRING",
    "province_area_code": "STRING",
    "province_3166_2_code": "STRING",
    "province_iso_code": "STRING",
    "user_age": "INT",
    "user_gender": "STRING",
}


class DimensionJoin(NamedTuple):
    """A dimension ``table``, the order's foreign ``key`` into it, and a source-to-output map of column ``names``."""

    table: str
    key: str
    names: Mapping[str, str]


BUYER_JOIN = DimensionJoin(
    "user_info", "user_id", {"gender": "user_gender", "birthday": "user_birthday"}
)
PROVINCE_LOOKUP = DimensionJoin(
    "base_province",
    "province_id",
    {
        "name": "province_name",
        "area_code": "province_area_code",
        "iso_3166_2": "province_3166_2_code",
        "iso_code": "province_iso_code",
    },
)


def filter_valid_create_time(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``create_time`` and derive ``create_date`` and ``create_hour`` from it."""
    create_time = F.col("create_time")
    derived_cols = {
        "create_date": F.substring(create_time, 1, 10),
        "create_hour": extract_hour(create_time),
    }
    return df.filter(day_of(create_time).isNotNull()).withColumns(derived_cols)


def undated(df: DataFrame) -> DataFrame:
    """Return the rows whose ``create_time`` is missing or invalid."""
    return df.filter(day_of(F.col("create_time")).isNull())


def get_latest_dated_orders(order_messages: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each order, then drop those without a valid ``create_time``."""
    return filter_valid_create_time(get_latest_messages(order_messages))


def prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    """Rename order columns for the join with lines, dropping ``create_time`` in favour of the line's."""
    renames = {"id": "order_id", "seq": "order_seq", "arrived_at": "order_arrived_at"}
    return orders.drop("create_time").withColumnsRenamed(renames)


def prepare_lines_for_join(lines: DataFrame) -> DataFrame:
    """Rename line columns for the join with orders."""
    return lines.withColumnsRenamed(
        {"id": "detail_id", "seq": "line_seq", "arrived_at": "line_arrived_at"}
    )


def join_order_lines(orders: DataFrame, line_messages: DataFrame) -> DataFrame:
    """Inner join the latest version of each line to ``orders``."""
    return join_dimension(
        prepare_lines_for_join(get_latest_messages(line_messages)),
        prepare_orders_for_join(orders),
        "order_id",
        "inner",
    )


def dated_lines(order_messages: DataFrame, line_messages: DataFrame) -> DataFrame:
    """Join the latest lines to the latest orders, keeping only orders with a valid ``create_time``."""
    return join_order_lines(get_latest_dated_orders(order_messages), line_messages)


def get_order_lines_for_day(
    order_messages: DataFrame, line_messages: DataFrame, day: date
) -> DataFrame:
    """Return the ``dated_lines`` for one day, filtering before any wide rows are shuffled."""
    day_orders = filter_valid_create_time(
        order_messages.filter(F.col("create_time").startswith(day.isoformat()))
    )
    candidates = prune_by_batch_keys(
        line_messages, prepare_orders_for_join(day_orders), ["order_id"]
    )
    orders = prepare_orders_for_join(
        filter_latest_candidates(day_orders, order_messages)
    )
    return prepare_lines_for_join(
        filter_latest_candidates(
            join_dimension(candidates, orders, "order_id", "inner"), line_messages
        )
    )


def _select_dimension_columns(
    dimension: DataFrame, join_spec: DimensionJoin
) -> DataFrame:
    return dimension.select("id", *join_spec.names).toDF(
        join_spec.key, *join_spec.names.values()
    )


def with_age(df: DataFrame, as_of: date) -> DataFrame:
    """Replace ``user_birthday`` with ``user_age`` on the ``as_of`` date."""
    return df.withColumn("user_age", age_on(F.col("user_birthday"), as_of)).drop(
        "user_birthday"
    )


def with_buyer(df: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Add ``user_gender``, and ``user_age`` on the ``as_of`` date; null for an unknown buyer."""
    return df.join(
        with_age(_select_dimension_columns(users, BUYER_JOIN), as_of),
        BUYER_JOIN.key,
        "left",
    )


def with_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province's name and codes; null for an unknown province."""
    return df.join(
        _select_dimension_columns(provinces, PROVINCE_LOOKUP),
        PROVINCE_LOOKUP.key,
        "left",
    )


def with_product(df: DataFrame, skus: DataFrame, *attributes: str) -> DataFrame:
    """Add the given SKU ``attributes``; null for an unknown SKU."""
    return df.join(
        skus.select(F.col("id").alias("sku_id"), *attributes), "sku_id", "left"
    )


def to_wide_rows(enriched_df: DataFrame) -> DataFrame:
    """Project to the wide table schema. Null measures become 0; ``line_seq`` and ``order_seq`` form the version."""
    measures = {
        "sku_num",
        *(name for name, dtype in WIDE_COLUMNS.items() if dtype == "DOUBLE"),
    }
    columns = [
        F.zeroifnull(name).alias(name) if name in measures else name
        for name in WIDE_COLUMNS
    ]
    return enriched_df.select(
        *columns, "line_seq", "order_seq", F.lit(False).alias("deleted")
    )
