"""Order data quality checks: streaming join loss, amount reconciliation, referential integrity, status transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.times import SECOND_US
from shoptide.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    INSERT,
    UPDATE,
    parse_valid_changes,
)
from shoptide.operators.joins import union_by_name
from shoptide.operators.matching import (
    LINE_SIDE,
    union_arrivals,
    with_nearest_match_gap,
)
from shoptide.operators.ranking import first_per_key, get_latest_messages
from shoptide.sources.tables import read_table, read_tables

MATCH_WINDOW_CHOICES = (5, 60, 600, 3600, 86400)

# Amounts have two decimals, so anything beyond half a cent is a real difference.
AMOUNT_TOLERANCE = 0.005

# Maps each fact table to its dimension tables and the foreign key column for each.
REFERENCES = {
    "order_info": {"user_info": "user_id", "base_province": "province_id"},
    "order_detail": {"sku_info": "sku_id"},
}


def order_match_window_loss(
    spark: SparkSession,
    data_dir: str,
    window_seconds: Sequence[int] = MATCH_WINDOW_CHOICES,
) -> DataFrame:
    """Return matched, late and orphaned line counts and the lost revenue for each candidate join window."""
    orders, lines = read_tables(spark, data_dir, "order_info", "order_detail")
    messages = with_nearest_match_gap(
        union_arrivals(orders, lines, "split_total_amount")
    ).filter(F.col("side") == LINE_SIDE)
    gaps = messages.groupBy("id").agg(
        F.min("gap_us").alias("gap_us"),
        F.max_by("split_total_amount", "seq").alias("amount"),
    )

    def build_window_metrics(seconds: int) -> Column:
        is_late = F.col("gap_us") > seconds * SECOND_US
        return F.struct(
            F.lit(seconds).alias("window_s"),
            F.count_if(~is_late).alias("matched_lines"),
            F.count_if(is_late).alias("late_lines"),
            F.count_if(F.col("gap_us").isNull()).alias("orphan_lines"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("amount")))).alias("late_amount"),
        )

    return gaps.agg(
        F.array(*map(build_window_metrics, window_seconds)).alias("outcomes")
    ).select(F.inline("outcomes"))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no lines, or whose total differs from the sum of their lines plus net freight."""
    orders, lines = read_tables(spark, data_dir, "order_info", "order_detail")
    line_sums = (
        get_latest_messages(lines)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("split_total_amount").alias("line_amount"),
        )
    )
    expected = (
        F.zeroifnull("line_amount")
        + F.zeroifnull("feight_fee")
        - F.zeroifnull("feight_fee_reduce")
    )
    order_totals = (
        get_latest_messages(orders)
        .withColumnRenamed("id", "order_id")
        .join(line_sums, "order_id", "left")
    )
    order_totals = order_totals.select(
        "order_id",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("total_amount").alias("total_amount"),
        expected.alias("expected_amount"),
    )
    is_mismatch = (
        F.abs(F.col("total_amount") - F.col("expected_amount")) > AMOUNT_TOLERANCE
    )
    problem = F.when(F.col("line_count") == 0, "no_lines").when(is_mismatch, "mismatch")
    return order_totals.withColumn("problem", problem).filter(
        F.col("problem").isNotNull()
    )


def order_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with order totals, and return order ids that are ``underpaid``, ``overpaid`` or unknown."""
    orders, payments = read_tables(spark, data_dir, "order_info", "payment_info")
    payment_totals = (
        get_latest_messages(payments)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            F.zeroifnull(F.sum("total_amount")).alias("paid_amount"),
        )
    )
    order_totals = get_latest_messages(orders).select(
        F.col("id").alias("order_id"),
        F.zeroifnull("total_amount").alias("total_amount"),
    )
    amount_diff = F.col("paid_amount") - F.col("total_amount")
    problem = (
        F.when(amount_diff.isNull(), "no_order")
        .when(amount_diff > AMOUNT_TOLERANCE, "overpaid")
        .when(amount_diff < -AMOUNT_TOLERANCE, "underpaid")
    )
    return (
        payment_totals.join(order_totals, "order_id", "left")
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def dimension_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in orders and order lines, including nulls, that are missing from the dimension tables."""
    missing_key_dfs = []
    for fact_table, dimensions in REFERENCES.items():
        foreign_keys = F.create_map(
            *[
                expr
                for name, key in dimensions.items()
                for expr in (F.lit(name), F.col(key))
            ]
        )
        facts = get_latest_messages(read_table(spark, data_dir, fact_table))
        references = facts.select(
            "id", F.explode(foreign_keys).alias("dimension", "missing_id")
        )
        reference_counts = references.groupBy("dimension", "missing_id").agg(
            F.count("*").alias("fact_rows"), F.min("id").alias("first_fact_id")
        )
        dimension_keys = union_by_name(
            read_table(spark, data_dir, name).select(
                F.lit(name).alias("dimension"), F.col("id").alias("missing_id")
            )
            for name in dimensions
        )
        missing_key_dfs.append(
            reference_counts.join(
                dimension_keys, ["dimension", "missing_id"], "left_anti"
            )
        )
    return union_by_name(missing_key_dfs)


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of each order status transition in the change feed.

    Only the first change to each status counts, so each order is deduplicated to one row per status before sorting.
    """
    changes = parse_valid_changes(
        read_table(spark, data_dir, "ods_base_db"), "order_info"
    )
    statuses = changes.filter(F.col("operation").isin(INSERT, UPDATE)).select(
        "id",
        *CHANGE_ORDER_COLUMNS,
        F.col("row")["order_status"].alias("from_status"),
        F.unix_micros("arrived_at").alias("at")
    )
    first_per_status = first_per_key(
        statuses.filter(F.col("from_status").isNotNull()),
        ["id", "from_status"],
        CHANGE_ORDER_COLUMNS,
    )
    order_window = Window.partitionBy("id").orderBy(*CHANGE_ORDER_COLUMNS)
    transitions = first_per_status.select(
        "from_status",
        F.lead("from_status").over(order_window).alias("to_status"),
        ((F.lead("at").over(order_window) - F.col("at")) / SECOND_US).alias("seconds"),
    )
    return (
        transitions.filter(F.col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("moves"),
            F.avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
