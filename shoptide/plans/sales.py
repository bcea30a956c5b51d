"""Sales reports that are not part of the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF, VALID_DATE_START, VALID_DATE_END
from shoptide.functions.times import DAY_MS, epoch_ms_of
from shoptide.operators.joins import union_by_name
from shoptide.operators.logs import PRODUCT_PAGE, entries, get_page_views
from shoptide.operators.orders import (
    dated_lines,
    get_latest_dated_orders,
    join_order_lines,
    prepare_orders_for_join,
    with_product,
)
from shoptide.operators.periods import Period
from shoptide.operators.ranking import get_latest_messages, top_n_per_group
from shoptide.operators.scans import previous_non_null, scan
from shoptide.sources.tables import read_table, read_tables
from shoptide.workspace import staged

ROLLUP_COLUMNS = ("create_date", "province_id", "category_name")
ATTRIBUTION_DAYS = 7


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, orders, buyers, units and revenue by day, province and category, with subtotals at each level.

    Lines are pre-aggregated by order and then by buyer, so neither count needs a distinct aggregation.
    """
    orders, lines, skus = read_tables(
        spark, data_dir, "order_info", "order_detail", "sku_info"
    )
    lines_with_category = with_product(
        get_latest_messages(lines), skus, "category_name"
    )
    grouped_lines = lines_with_category.groupingSets(
        [["order_id", "category_name"], ["order_id"]], "order_id", "category_name"
    )
    per_order = grouped_lines.agg(
        (F.grouping("category_name") == 0).alias("by_category"),
        F.count("*").alias("line_count"),
        F.sum("sku_num").alias("units"),
        F.sum("split_total_amount").alias("amount"),
    )
    max_level = len(ROLLUP_COLUMNS)
    levels = F.when(F.col("by_category"), F.lit([max_level])).otherwise(
        F.lit(list(range(max_level)))
    )
    orders_by_level = per_order.join(
        prepare_orders_for_join(get_latest_dated_orders(orders)), "order_id"
    ).withColumn("level", F.explode(levels))
    group_keys = {
        name: F.when(F.col("level") > depth, F.col(name))
        for depth, name in enumerate(ROLLUP_COLUMNS)
    }
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("line_count", "order_count", "units", "amount")
    ]
    per_buyer = (
        orders_by_level.withColumns({**group_keys, "order_count": F.lit(1)})
        .groupBy("level", *group_keys, "user_id")
        .agg(*sum_exprs)
    )
    totals = per_buyer.groupBy("level", *group_keys).agg(
        F.count("user_id").alias("buyers"), *sum_exprs
    )
    return totals.select(
        "level", *group_keys, "line_count", "order_count", "buyers", "units", "amount"
    )


def _read_period_lines(
    spark: SparkSession, data_dir: str, period: Period, known: str
) -> DataFrame:
    """Read the lines of orders in ``period`` that have a non-null value in the column named by ``known``."""
    orders, lines = read_tables(spark, data_dir, "order_info", "order_detail")
    return join_order_lines(
        get_latest_dated_orders(orders).filter(
            period.covers("create_date") & F.col(known).isNotNull()
        ),
        lines,
    )


def brand_repurchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = 30
) -> DataFrame:
    """Compute each brand's repurchase rate: the percentage of its buyers who ordered it more than once in the period."""
    lines = _read_period_lines(spark, data_dir, Period.of(as_of, days), "user_id")
    lines_with_brand = with_product(
        lines, read_table(spark, data_dir, "sku_info"), "tm_name"
    ).dropna(subset="tm_name")
    buyers = lines_with_brand.groupBy("tm_name", "user_id").agg(
        (F.min("order_id") < F.max("order_id")).alias("came_back")
    )
    return buyers.groupBy("tm_name").agg(
        F.count("*").alias("buyers"),
        F.count_if("came_back").alias("repeat_buyers"),
        (100 * F.count_if("came_back") / F.count("*")).alias("repurchase_pct"),
    )


def top_skus_per_province(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = 30,
    num: int = 3,
) -> DataFrame:
    """Return the top ``num`` SKUs per province by units sold in the period, with their revenue."""
    lines = _read_period_lines(
        spark, data_dir, Period.of(as_of, days), "province_id"
    ).dropna(subset="sku_id")
    sku_totals = lines.groupBy("province_id", "sku_id").agg(
        F.zeroifnull(F.sum("sku_num")).alias("units"),
        F.zeroifnull(F.sum("split_total_amount")).alias("amount"),
    )
    top_skus = top_n_per_group(
        sku_totals, ["province_id"], [F.desc("units"), "sku_id"], num
    )
    return top_skus.select("province_id", "rank", "sku_id", "units", "amount")


def sku_view_conversion(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Compute daily page views, orders and same-day view-to-order conversion of signed-in viewers for each SKU.

    Views and orders are pre-aggregated by user, so conversion only compares the first view with the last order.
    This avoids a many-to-many join that would fan out for popular SKUs or highly active users.
    """
    log, orders, lines, skus = read_tables(
        spark, data_dir, "app_log", "order_info", "order_detail", "sku_info"
    )
    views = get_page_views(log, since, until).filter(F.col("page_id") == PRODUCT_PAGE)
    view_events = views.select(
        F.col("date").cast("string").alias("dt"),
        "item",
        "uid",
        F.col("ts").alias("viewed_ms"),
    )
    order_events = dated_lines(
        orders.withColumn("ordered_ms", epoch_ms_of(F.col("create_time"))), lines
    ).select(
        F.col("create_date").alias("dt"),
        F.col("sku_id").cast("string").alias("item"),
        F.col("user_id").cast("string").alias("uid"),
        "ordered_ms",
        "order_id",
    )
    per_user = (
        union_by_name([view_events, order_events.distinct()])
        .groupBy("dt", "item", "uid")
        .agg(
            F.count("viewed_ms").alias("views"),
            F.count("order_id").alias("orders"),
            (F.max("ordered_ms") >= F.min("viewed_ms")).alias("went_on"),
        )
    )
    is_viewer = (F.col("uid") != "") & (F.col("views") > 0)
    per_sku = per_user.groupBy("dt", "item").agg(
        F.sum("views").alias("view_count"),
        F.count_if(is_viewer).alias("viewers"),
        F.sum("orders").alias("order_count"),
        F.count_if(is_viewer & F.col("went_on")).alias("converted"),
    )
    matched_skus = per_sku.join(
        skus.select(F.col("id").cast("string"), "id").toDF("item", "sku_id"), "item"
    )
    conversion_pct = F.try_divide(100 * F.col("converted"), "viewers").alias(
        "conversion_pct"
    )
    return matched_skus.select("dt", "sku_id", *per_sku.columns[2:], conversion_pct)


def order_channel_attribution(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = ATTRIBUTION_DAYS,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Attribute each order to its buyer's latest entry page view on any device in the lookback window (last touch).

    Entries and orders are unioned into one timeline per user, which avoids join fan-out for highly active users.
    """
    log, order_messages = read_tables(spark, data_dir, "app_log", "order_info")
    orders = get_latest_dated_orders(order_messages).select(
        F.col("id").alias("order_id"),
        "total_amount",
        F.col("user_id").cast("string").alias("uid"),
        epoch_ms_of(F.col("create_time")).alias("ts"),
        "seq",
    )
    orders = staged(orders, "orders")
    entry_views = entries(get_page_views(log, since, until)).select(
        "uid", "ts", "seq", "ch"
    )
    timeline = (
        union_by_name([orders, entry_views])
        .dropna(subset="uid")
        .withColumn("is_order", F.col("order_id").isNotNull())
    )
    last_entry = previous_non_null(
        F.when(~F.col("is_order"), F.struct("seq", "ch", "ts"))
    )
    orders_with_entry = scan(
        timeline, ["uid"], ["ts", "is_order", "seq"], entry=last_entry
    ).filter("is_order")
    attributed_entry = F.when(
        F.col("ts") - F.col("entry.ts") <= lookback_days * DAY_MS, F.col("entry")
    )
    return union_by_name(
        [orders_with_entry, orders.filter(F.col("uid").isNull())]
    ).select(
        "order_id",
        "total_amount",
        attributed_entry["seq"].alias("entry_seq"),
        attributed_entry["ch"].alias("ch"),
        (F.col("ts") - attributed_entry["ts"]).alias("lag_ms"),
    )
