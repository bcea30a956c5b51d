"""Batch jobs that maintain the order and order line tables."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF
from shoptide.functions.times import as_date
from shoptide.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    DELETE,
    INSERT,
    UPDATE,
    parse_valid_changes,
    cast_row_fields,
)
from shoptide.operators.orders import (
    WIDE_COLUMNS,
    filter_valid_create_time,
    dated_lines,
    get_order_lines_for_day,
    undated,
    to_wide_rows,
    with_buyer,
    with_province,
)
from shoptide.operators.ranking import get_latest_messages, filter_latest_candidates
from shoptide.session import together
from shoptide.sinks.results import order_wide_table, overwrite_wide_partitions
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table, with_batch_id
from shoptide.sources.schemas import ORDER_COLUMNS, TABLE_SCHEMAS, to_ddl
from shoptide.sources.tables import read_table, read_tables
from shoptide.workspace import new_scratch_path

SECOND_LOAD_FROM = datetime(2025, 2, 22, 12, tzinfo=UTC)


def undated_orders_table(spark: SparkSession, output: str) -> Table:
    """Return the backfill's quarantine table for orders without a valid ``create_time``."""
    return Table(
        spark, f"{output}/undated_orders", TABLE_SCHEMAS["order_info"], block_by="id"
    )


def _build_wide_rows(
    spark: SparkSession, data_dir: str, lines: DataFrame, as_of: date
) -> DataFrame:
    users, provinces = read_tables(spark, data_dir, "user_info", "base_province")
    return to_wide_rows(with_province(with_buyer(lines, users, as_of), provinces))


def order_wide_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Backfill and return the wide table, joining orders and lines regardless of their arrival time gap.

    Date partitions absent from the source history are left unchanged.
    """
    orders, lines = read_tables(spark, data_dir, "order_info", "order_detail")
    output_dir = output or new_scratch_path(spark, "order-wide-backfill")
    table = order_wide_table(spark, output_dir)
    together(
        spark,
        lambda: overwrite_wide_partitions(
            _build_wide_rows(spark, data_dir, dated_lines(orders, lines), as_of),
            output_dir,
        ),
        lambda: undated_orders_table(spark, output_dir).replace(
            filter_latest_candidates(undated(orders), orders)
        ),
    )
    # A new table has no superseded rows, so it needs no deduplication on read.
    return (table.read() if output else table.scan()).select(*WIDE_COLUMNS)


def build_wide_table_for_day(
    spark: SparkSession, data_dir: str, day: date | str, as_of: date = AS_OF
) -> str:
    """Build a single-day wide table in the shared scratch directory and return its output path."""
    orders, lines = read_tables(spark, data_dir, "order_info", "order_detail")
    output = new_scratch_path(spark, "order-wide-day")
    table = replace(order_wide_table(spark, output), one_at_a_time=True)
    table.append(
        _build_wide_rows(
            spark, data_dir, get_order_lines_for_day(orders, lines, as_date(day)), as_of
        )
    )
    return output


def orders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the current-state orders table; ``seq`` and ``row_pos`` identify each order's latest change, if any."""
    schema = (
        f"id BIGINT, {to_ddl(ORDER_COLUMNS)}, seq BIGINT, row_pos INT, deleted BOOLEAN"
    )
    return KeyedTable(
        spark,
        f"{output}/orders",
        schema,
        block_by="id",
        keys=["id"],
        version=CHANGE_ORDER_COLUMNS,
    )


def load_orders(order_messages: DataFrame, output: str) -> None:
    """Load the latest message for each order. CDC changes take precedence regardless of when they are merged."""
    cdc_defaults = {
        "seq": F.lit(None).cast("bigint"),
        "row_pos": F.lit(None).cast("int"),
        "deleted": F.lit(False),
    }
    orders_table(order_messages.sparkSession, output).append(
        get_latest_messages(order_messages).withColumns(cdc_defaults)
    )


def merge_order_changes(records: DataFrame, output: str) -> None:
    """Merge order changes from raw CDC ``records``. The latest change per id replaces or deletes the whole row.

    Existing files are never modified, so an interrupted merge is safe to retry.
    """
    changes = parse_valid_changes(records, "order_info").filter(
        F.col("operation").isin(INSERT, UPDATE, DELETE)
    )
    upsert_rows = changes.select(
        "id",
        *cast_row_fields(F.col("row"), ORDER_COLUMNS),
        *CHANGE_ORDER_COLUMNS,
        (F.col("operation") == DELETE).alias("deleted"),
    )
    orders_table(upsert_rows.sparkSession, output).upsert(upsert_rows)


def order_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the order history, merge the CDC feed into it, and return the non-deleted orders."""
    output = output or new_scratch_path(spark, "orders")
    load_orders(read_table(spark, data_dir, "order_info"), output)
    merge_order_changes(read_table(spark, data_dir, "ods_base_db"), output)
    columns = [
        "id",
        "user_id",
        "order_status",
        "total_amount",
        "create_time",
        "operate_time",
    ]
    return (
        orders_table(spark, output)
        .read()
        .select(*columns, F.col("seq").alias("last_seq"))
    )


def daily_lines_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the lines table, partitioned by line creation date and versioned per date by ``batch``, then ``seq``."""
    schema = f"{TABLE_SCHEMAS['order_detail']}, create_date STRING, batch BIGINT"
    keys = ["id", "create_date"]
    version_columns = ["batch", "seq"]
    return KeyedTable(
        spark,
        f"{output}/daily_lines",
        schema,
        ["create_date"],
        keys=keys,
        version=version_columns,
    )


def undated_lines_table(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table for order lines without a valid ``create_time``."""
    return batch_log_table(
        spark, f"{output}/undated_lines", TABLE_SCHEMAS["order_detail"]
    )


def load_lines(line_messages: DataFrame, output: str, batch_id: int) -> None:
    """Upsert a batch of order lines into their date partitions. Reruns with the same ``batch_id`` are idempotent."""
    spark = line_messages.sparkSession
    daily_lines_table(spark, output).append(
        with_batch_id(filter_valid_create_time(line_messages), batch_id)
    )
    undated_lines_table(spark, output).write_batch(undated(line_messages), batch_id)


def daily_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load the order lines in two batches, split by arrival time, and return the resulting table."""
    output = output or new_scratch_path(spark, "daily-lines")
    lines = read_table(spark, data_dir, "order_detail")
    in_first_batch = F.col("arrived_at") < F.lit(second_load_from)
    load_lines(lines.filter(in_first_batch), output, 1)
    load_lines(lines.filter(~in_first_batch), output, 2)
    columns = [
        "create_date",
        "id",
        "seq",
        "order_id",
        "sku_id",
        "sku_name",
        "split_total_amount",
    ]
    return daily_lines_table(spark, output).read().select(*columns)
