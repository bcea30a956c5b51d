"""Streaming jobs for real-time sales metrics. Each job deduplicates messages, however late a duplicate arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.times import utc_date_string
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.orders import filter_valid_create_time, with_province
from shoptide.operators.ranking import top_n_per_group
from shoptide.operators.scans import scan, sum_preceding
from shoptide.session import together
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table, with_batch_id
from shoptide.sources.streams import stream_table
from shoptide.sources.tables import read_table
from shoptide.streaming.memory import first_copies, seen_messages_table
from shoptide.streaming.runner import Run, start

NUM_TRENDING_SKUS = 3


def province_sales_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of order counts and revenue per hour and province, partitioned by date."""
    keys = ["create_date", "create_hour", "province_id"]
    schema = (
        "create_date STRING, create_hour STRING, province_id BIGINT, province_name STRING, order_count BIGINT, "
        "order_amount DOUBLE, batch BIGINT"
    )
    return KeyedTable(
        spark,
        f"{output}/province_sales",
        schema,
        ["create_date"],
        keys=keys,
        version=["batch"],
    )


def start_province_sales(
    orders: DataFrame, load_dimension: Callable[[str], DataFrame], run: Run
) -> StreamingQuery:
    """Aggregate new orders by creation hour and province. ``load_dimension`` returns a dimension table by name."""
    table = province_sales_table(orders.sparkSession, run.output)
    seen = seen_messages_table(orders.sparkSession, f"{run.output}/counted_orders")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with first_copies(batch, seen, batch_id) as new_orders:
            amount = F.zeroifnull(F.sum("total_amount")).alias("order_amount")
            sales = (
                filter_valid_create_time(new_orders)
                .groupBy(*table.keys)
                .agg(F.count("*").alias("order_count"), amount)
            )
            table.accumulate(
                with_province(sales, load_dimension("base_province")),
                ["order_count", "order_amount"],
                batch_id,
            )

    projected = orders.select("id", "seq", "create_time", "province_id", "total_amount")
    return start(projected, write_batch, run, tables=[table, seen])


def province_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the current sales totals per hour and province."""
    return province_sales_table(spark, output).read().drop("batch")


def stream_province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per hour and province, using the first record received for each order."""
    run = Run.once(spark, "province-sales")
    orders = stream_table(spark, data_dir, "order_info")
    start_province_sales(
        orders, lambda table: read_table(spark, data_dir, table), run
    ).awaitTermination()
    return province_sales(spark, run.output)


def _window_table(spark: SparkSession, path: str, key: str, schema: str) -> KeyedTable:
    schema = f"window_start_ms BIGINT, {schema}, units BIGINT, line_count BIGINT, dt STRING, batch BIGINT"
    return KeyedTable(
        spark, path, schema, ["dt"], keys=["window_start_ms", key], version=["batch"]
    )


def trending_skus_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of best-selling SKUs per one-hour sliding window, partitioned by date."""
    return _window_table(
        spark, f"{output}/trending_skus", "rank", "rank INT, sku_id BIGINT"
    )


def _aggregate_sales_by_window(lines: DataFrame) -> DataFrame:
    sales = (
        lines.dropna(subset="sku_id")
        .groupBy(F.window("arrived_at", "1 hour", "15 minutes"), "sku_id")
        .agg(
            F.zeroifnull(F.sum("sku_num")).alias("units"),
            F.count("*").alias("line_count"),
        )
    )
    start_ms = F.unix_millis("window.start")
    return sales.withColumns(
        {"window_start_ms": start_ms, "dt": utc_date_string(start_ms)}
    ).drop("window")


def start_trending_skus(
    lines: DataFrame, run: Run, top_n: int = NUM_TRENDING_SKUS
) -> StreamingQuery:
    """Sum units per SKU in one-hour windows sliding every 15 minutes, and re-rank the windows each batch updates."""
    spark = lines.sparkSession
    totals = _window_table(spark, f"{run.output}/sku_units", "sku_id", "sku_id BIGINT")
    ranking = trending_skus_table(spark, run.output)
    seen = seen_messages_table(spark, f"{run.output}/counted_lines")
    measures = ["units", "line_count"]

    def update_ranking(increments: DataFrame, batch_id: int) -> None:
        combined = union_by_name(
            [increments, totals.before(batch_id, increments, ["window_start_ms"])]
        )
        sales = combined.groupBy(*totals.keys, "dt").agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        top_skus = top_n_per_group(
            sales, ["window_start_ms"], [F.desc("units"), "sku_id"], top_n
        )
        ranking.append(with_batch_id(top_skus, batch_id))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with first_copies(batch, seen, batch_id) as new_lines:
            sales = _aggregate_sales_by_window(new_lines)
            together(
                spark,
                lambda: update_ranking(sales, batch_id),
                lambda: totals.accumulate(sales, measures, batch_id),
            )

    projected = lines.select("id", "seq", "arrived_at", "sku_id", "sku_num")
    return start(projected, write_batch, run, tables=[totals, ranking, seen])


def trending_skus(spark: SparkSession, output: str) -> DataFrame:
    """Read the current SKU ranking for each window."""
    return trending_skus_table(spark, output).read().drop("dt", "batch")


def stream_trending_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling SKUs per one-hour window, sliding every 15 minutes."""
    run = Run.once(spark, "trending-skus")
    start_trending_skus(
        stream_table(spark, data_dir, "order_detail"), run
    ).awaitTermination()
    return trending_skus(spark, run.output)


def numbered_orders_table(spark: SparkSession, output: str) -> Table:
    """Return the table of orders with their per-buyer sequence number and cumulative spend."""
    schema = "order_id BIGINT, user_id BIGINT, order_no BIGINT, is_first BOOLEAN, spend_so_far DOUBLE"
    return batch_log_table(spark, f"{output}/numbered_orders", schema)


def start_first_orders(orders: DataFrame, run: Run) -> StreamingQuery:
    """Number each buyer's orders as they arrive, continuing from the buyer's stored order count and spend."""
    spark = orders.sparkSession
    path = f"{run.output}/buyer_totals"
    schema = "user_id BIGINT, orders BIGINT, spend DOUBLE, batch BIGINT"
    buyer_totals = KeyedTable(
        spark, path, schema, block_by="user_id", keys=["user_id"], version=["batch"]
    )
    table = numbered_orders_table(spark, run.output)
    seen = seen_messages_table(spark, f"{run.output}/numbered_ids")

    def number_orders(new_orders: DataFrame, batch_id: int) -> DataFrame:
        prefix_sums = {
            "orders_before": sum_preceding(F.lit(1)),
            "spend_before": sum_preceding(F.col("amount")),
        }
        prior_totals = buyer_totals.before(batch_id, new_orders).select(
            "user_id", "orders", "spend"
        )
        order_no = F.zeroifnull("orders") + F.col("orders_before") + 1
        spend = F.zeroifnull("spend") + F.col("spend_before") + F.col("amount")
        columns = {
            "order_id": F.col("id"),
            "order_no": order_no,
            "is_first": order_no == 1,
            "spend_so_far": spend,
        }
        return join_dimension(
            scan(new_orders, ["user_id"], ["seq"], **prefix_sums),
            prior_totals,
            "user_id",
        ).withColumns(columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with first_copies(batch, seen, batch_id) as deduplicated:
            new_orders = deduplicated.dropna(subset="user_id")
            increments = new_orders.groupBy("user_id").agg(
                F.count("*").alias("orders"), F.sum("amount").alias("spend")
            )
            together(
                spark,
                lambda: table.write_batch(
                    number_orders(new_orders, batch_id), batch_id
                ),
                lambda: buyer_totals.accumulate(
                    increments, ["orders", "spend"], batch_id
                ),
            )

    projected = orders.select(
        "id", "seq", "user_id", F.zeroifnull("total_amount").alias("amount")
    )
    return start(projected, write_batch, run, tables=[table, buyer_totals, seen])


def numbered_orders(spark: SparkSession, output: str) -> DataFrame:
    """Read the orders numbered so far."""
    return numbered_orders_table(spark, output).scan().drop("batch")


def stream_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its per-buyer sequence number and the buyer's cumulative spend."""
    run = Run.once(spark, "first-orders")
    start_first_orders(
        stream_table(spark, data_dir, "order_info"), run
    ).awaitTermination()
    return numbered_orders(spark, run.output)
