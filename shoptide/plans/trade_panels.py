"""The dashboard's user and order panels.

Each panel has a transformation that takes prepared DataFrames and a ``Period``, and a wrapper that reads the input
tables from a directory. ``orders`` holds the latest version of each order, limited to those with a valid date;
``sales`` is the output of ``sku_sales`` for their lines.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF, CHART_BARS, REPORT_WINDOW_DAYS
from shoptide.functions.labels import NOT_PAYING, OTHERS, PAYING
from shoptide.functions.times import day_of
from shoptide.operators.joins import union_by_name, zero_fill_counts
from shoptide.operators.orders import (
    get_latest_dated_orders,
    join_order_lines,
    with_product,
    with_province,
)
from shoptide.operators.periods import Days, Period
from shoptide.operators.ranking import top_n_per_group
from shoptide.sources.tables import read_table, read_tables


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_dated_orders(read_table(spark, data_dir, "order_info"))


def _aggregate_buyers(orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate orders before ``as_of`` by buyer and window: first order date, in-window ``orders`` and ``amount``."""
    order_history = orders.filter(F.col("create_date") < period.as_of.isoformat())
    in_window = period.holds("create_date")
    return (
        period.per_window(order_history)
        .groupBy("user_id", "days")
        .agg(
            F.min(F.col("create_date").try_cast("date")).alias("first_date"),
            F.count_if(in_window).alias("orders"),
            F.sum(F.when(in_window, F.col("total_amount"))).alias("amount"),
        )
    )


def count_paying_users(
    orders: DataFrame, users: DataFrame, period: Period
) -> DataFrame:
    """Count registered users with and without an order in each window."""
    orders_by_user = orders.filter(period.covers("create_date")).groupBy(
        F.col("user_id").alias("id")
    )
    last_order_dates = orders_by_user.agg(
        F.max(F.col("create_date").try_cast("date")).alias("last_date")
    )
    user_counts = (
        users.join(last_order_dates, "id", "left")
        .groupBy("last_date")
        .agg(F.count("*").alias("value"))
    )
    segment = (
        F.when(period.holds("last_date"), PAYING).otherwise(NOT_PAYING).alias("name")
    )
    window_segments = period.windows(users.sparkSession).withColumn(
        "name", F.explode(F.lit([PAYING, NOT_PAYING]))
    )
    return zero_fill_counts(
        period.per_window(user_counts).select("days", segment, "value"), window_segments
    )


def paying_user_share(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return pie chart data for registered users with and without orders."""
    return count_paying_users(
        _read_orders(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        Period.of(as_of, days),
    )


def compute_user_metrics(
    orders: DataFrame, users: DataFrame, period: Period
) -> DataFrame:
    """Compute total users and buyers, plus each window's new users, new buyers and spend per buyer."""
    registrations = users.groupBy(day_of(F.col("create_time")).alias("joined")).agg(
        F.count("*").alias("user_total")
    )
    user_metrics = period.per_window(registrations).select(
        "days",
        "user_total",
        F.when(period.holds("joined"), F.col("user_total")).alias("new_user_count"),
    )
    buyer_metrics = _aggregate_buyers(orders.dropna(subset="user_id"), period).select(
        "days",
        F.lit(1).alias("order_user_total"),
        period.holds("first_date").cast("int").alias("new_order_user_count"),
        (F.col("orders") > 0).cast("int").alias("buyers"),
        "amount",
    )
    totals = zero_fill_counts(
        union_by_name([user_metrics, buyer_metrics]), period.windows(users.sparkSession)
    )
    count_columns = [
        "user_total",
        "order_user_total",
        "new_user_count",
        "new_order_user_count",
    ]
    return totals.select(
        "days",
        *count_columns,
        F.try_divide("amount", "buyers").alias("spend_per_buyer")
    )


def user_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return KPI tile data for total users, total buyers, new users, new buyers and spend per buyer."""
    return compute_user_metrics(
        _read_orders(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        Period.of(as_of, days),
    )


def compute_order_metrics(orders: DataFrame, period: Period) -> DataFrame:
    """Compute the order count, order amount and distinct buyer count per window."""
    buyer_metrics = _aggregate_buyers(
        orders.filter(period.covers("create_date")), period
    ).select(
        "days",
        F.col("orders").alias("order_count"),
        F.col("amount").alias("order_amount"),
        (F.col("user_id").isNotNull() & (F.col("orders") > 0))
        .cast("int")
        .alias("order_user"),
    )
    return zero_fill_counts(buyer_metrics, period.windows(orders.sparkSession))


def order_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return KPI tile data for order count, order amount and buyer count."""
    return compute_order_metrics(_read_orders(spark, data_dir), Period.of(as_of, days))


def count_orders_by_province(
    orders: DataFrame, provinces: DataFrame, period: Period
) -> DataFrame:
    """Count orders by window and province name. Orders without a province name are grouped under null."""
    per_day = with_province(
        orders.groupBy("create_date", "province_id").count(), provinces
    )
    per_window = period.spread(per_day, "create_date").groupBy("days", "province_name")
    return per_window.agg(F.sum("count").alias("order_count"))


def orders_by_province(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return map chart data for orders per province."""
    provinces = read_table(spark, data_dir, "base_province")
    return count_orders_by_province(
        _read_orders(spark, data_dir), provinces, Period.of(as_of, days)
    )


def sku_sales(orders: DataFrame, line_messages: DataFrame, period: Period) -> DataFrame:
    """Pre-aggregate ``line_count`` by window and SKU so that popular SKUs don't skew the product join."""
    lines = join_order_lines(orders.filter(period.covers("create_date")), line_messages)
    return (
        period.spread(lines, "create_date")
        .groupBy("days", "sku_id")
        .agg(F.count("*").alias("line_count"))
    )


def _read_sales_and_skus(
    spark: SparkSession, data_dir: str, as_of: date | str, days: Days
) -> tuple[DataFrame, DataFrame]:
    lines, skus = read_tables(spark, data_dir, "order_detail", "sku_info")
    return sku_sales(_read_orders(spark, data_dir), lines, Period.of(as_of, days)), skus


def _count_lines_by(sales: DataFrame, skus: DataFrame, attribute: str) -> DataFrame:
    enriched_sales = with_product(sales, skus, attribute)
    return enriched_sales.groupBy("days", attribute).agg(
        F.sum("line_count").alias("line_count")
    )


def _top_n_by_line_count(counts: DataFrame, attribute: str, num: int) -> DataFrame:
    return top_n_per_group(
        counts.dropna(subset=attribute),
        ["days"],
        [F.desc("line_count"), attribute],
        num,
    )


def compute_category_breakdown(
    sales: DataFrame, skus: DataFrame, num: int
) -> DataFrame:
    """Count order lines for the top ``num`` categories per window, grouping all remaining lines under ``OTHERS``."""
    sales_with_category = with_product(sales, skus, "category_name").withColumnRenamed(
        "category_name", "name"
    )
    is_total = F.col("is_total")
    value = F.col("value")
    counts = sales_with_category.groupingSets(
        [["days", "name"], ["days"]], "days", "name"
    ).agg(
        (F.grouping("name") == 1).alias("is_total"), F.sum("line_count").alias("value")
    )
    # Rank each window's total row first, then subtract the top categories from it to get the trailing OTHERS row.
    candidates = counts.filter(is_total | F.col("name").isNotNull())
    ranked = top_n_per_group(
        candidates,
        ["days"],
        [is_total.desc(), value.desc(), "name"],
        num + 1,
        rank="place",
    )
    others_count = value - F.zeroifnull(
        F.sum(F.when(~is_total, value)).over(Window.partitionBy("days"))
    )
    return ranked.select(
        "days",
        F.when(is_total, num + 1).otherwise(F.col("place") - 1).alias("rank"),
        F.when(is_total, OTHERS).otherwise(F.col("name")).alias("name"),
        F.when(is_total, others_count).otherwise(value).alias("value"),
    ).filter(value > 0)


def orders_by_category(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    num: int = CHART_BARS,
) -> DataFrame:
    """Return pie chart data for order lines in the top categories, with the rest grouped into one slice."""
    return compute_category_breakdown(
        *_read_sales_and_skus(spark, data_dir, as_of, days), num
    )


def rank_products(sales: DataFrame, skus: DataFrame, num: int) -> DataFrame:
    """Return the top ``num`` products per window by line count, each named by the minimum ``spu_name`` of its SKUs."""
    spu_names = skus.groupBy("spu_id").agg(F.min("spu_name").alias("name"))
    top_spus = _top_n_by_line_count(
        _count_lines_by(sales, skus, "spu_id"), "spu_id", num
    )
    return top_spus.join(spu_names, "spu_id").select(
        "days", "rank", "spu_id", "name", "line_count"
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    num: int = CHART_BARS,
) -> DataFrame:
    """Return bar chart data for the most ordered products, aggregated across each product's SKUs."""
    return rank_products(*_read_sales_and_skus(spark, data_dir, as_of, days), num)


def rank_brands(sales: DataFrame, skus: DataFrame, num: int) -> DataFrame:
    """Return the top ``num`` brands per window by line count."""
    return _top_n_by_line_count(
        _count_lines_by(sales, skus, "tm_name"), "tm_name", num
    ).select("days", "rank", "tm_name", "line_count")


def top_brands(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    num: int = CHART_BARS,
) -> DataFrame:
    """Return bar chart data for the most ordered brands."""
    return rank_brands(*_read_sales_and_skus(spark, data_dir, as_of, days), num)
