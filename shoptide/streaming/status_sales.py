"""Daily sales per product and order status, updated incrementally as orders are paid, cancelled, refunded or deleted.

Current orders and lines are stored by id, and lines are also indexed by order. Each batch looks up the affected lines,
retracts them from their old groups, adds them to their new ones, and applies the deltas to the stored sales.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import files
from shoptide.functions.parsing import is_finite
from shoptide.functions.times import day_of
from shoptide.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    DELETE,
    INSERT,
    UPDATE,
    decode_envelopes,
    cast_row_fields,
    unpack_envelopes,
    filter_valid_changes,
)
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.ranking import last_per_key, get_latest_messages
from shoptide.session import together
from shoptide.sinks.tables import KeyedTable, with_batch_id
from shoptide.sources.streams import stream_table
from shoptide.sources.tables import read_tables
from shoptide.streaming.router import rejected_changes_table
from shoptide.streaming.runner import Run, cached, start
from shoptide.workspace import staged

HISTORY_BATCH = -1

_ORDER_FIELDS = {"order_status": "STRING", "create_time": "STRING"}
_LINE_FIELDS = {
    "order_id": "BIGINT",
    "sku_id": "BIGINT",
    "sku_num": "BIGINT",
    "split_total_amount": "DOUBLE",
}
_GROUP_KEYS = ["create_date", "order_status", "sku_id"]

# Sum amounts as decimals so that retracting a line leaves no rounding error. Amounts too large for a decimal are
# summed separately. Positive and negative infinities are counted, with NaN counting as both.
_MONEY_TYPE = "DECIMAL(37, 9)"
_MAX_MONEY_AMOUNT = 1e15
_MEASURES = [
    "line_count",
    "units",
    "money",
    "outsized",
    "infinitely_high",
    "infinitely_low",
]


class SalesTables(NamedTuple):
    """The sales aggregate table and the state tables needed to maintain it."""

    sales: KeyedTable
    orders: KeyedTable
    lines: KeyedTable
    lines_by_order: KeyedTable

    @classmethod
    def below(cls, spark: SparkSession, output: str) -> "SalesTables":
        """Return the tables under the ``output`` path."""

        def make_table(name: str, schema: str, keys: list[str], **layout) -> KeyedTable:
            schema = f"{schema}, deleted BOOLEAN, batch BIGINT"
            return KeyedTable(
                spark,
                f"{output}/{name}",
                schema,
                keys=keys,
                version=["batch"],
                **layout,
            )

        line_schema = "id BIGINT, order_id BIGINT, sku_id BIGINT, sku_num BIGINT, split_total_amount DOUBLE"
        sales_schema = (
            "create_date STRING, order_status STRING, sku_id BIGINT, line_count BIGINT, units BIGINT, "
            f"money {_MONEY_TYPE}, outsized DOUBLE, infinitely_high BIGINT, infinitely_low BIGINT"
        )
        return cls(
            make_table(
                "sales_by_status",
                sales_schema,
                _GROUP_KEYS,
                partition_by=["create_date"],
            ),
            make_table(
                "order_states",
                "id BIGINT, order_status STRING, create_time STRING",
                ["id"],
                block_by="id",
            ),
            make_table("line_states", line_schema, ["id"], block_by="id"),
            make_table(
                "line_states_by_order",
                line_schema,
                ["order_id", "id"],
                block_by="order_id",
            ),
        )


def _build_signed_lines(lines: DataFrame, orders: DataFrame, sign: int) -> DataFrame:
    order_dim = orders.select(
        F.col("id").alias("order_id"),
        "order_status",
        day_of(F.col("create_time")).alias(_GROUP_KEYS[0]),
    )
    return join_dimension(
        lines, order_dim.dropna(subset=_GROUP_KEYS[0]), "order_id", "inner"
    ).withColumn("sign", F.lit(sign))


def _aggregate_measures(signed_lines: DataFrame) -> DataFrame:
    def signed_sum(value: Column | int, condition: Column | bool = True) -> Column:
        return F.zeroifnull(F.sum(F.when(F.lit(condition), F.col("sign") * value)))

    amount = F.col("split_total_amount")
    fits_decimal = F.abs(amount) < _MAX_MONEY_AMOUNT
    return signed_lines.groupBy(*_GROUP_KEYS).agg(
        signed_sum(1).alias("line_count"),
        signed_sum(F.col("sku_num")).alias("units"),
        signed_sum(amount.try_cast("DECIMAL(25, 9)"), fits_decimal)
        .cast(_MONEY_TYPE)
        .alias("money"),
        signed_sum(amount, is_finite(amount) & ~fits_decimal).alias("outsized"),
        signed_sum(1, F.isnan(amount) | (amount == float("inf"))).alias(
            "infinitely_high"
        ),
        signed_sum(1, F.isnan(amount) | (amount == float("-inf"))).alias(
            "infinitely_low"
        ),
    )


def load_sales_history(
    order_messages: DataFrame, line_messages: DataFrame, output: str
) -> None:
    """Backfill the latest version of each order and line, and their sales, unless a previous run already did."""
    spark = order_messages.sparkSession
    tables = SalesTables.below(spark, output)
    marker_path = f"{output}/_SALES_HISTORY_LOADED"
    if files.exists(spark, marker_path):
        return

    def write_snapshot(table: KeyedTable, df: DataFrame) -> None:
        table.replace(
            with_batch_id(df, HISTORY_BATCH).withColumn("deleted", F.lit(False))
        )

    orders = get_latest_messages(order_messages)
    lines = get_latest_messages(line_messages)
    together(
        spark,
        lambda: write_snapshot(tables.orders, orders),
        lambda: write_snapshot(tables.lines, lines),
    )
    together(
        spark,
        lambda: write_snapshot(
            tables.lines_by_order, tables.lines.scan().dropna(subset="order_id")
        ),
        lambda: write_snapshot(
            tables.sales,
            _aggregate_measures(
                _build_signed_lines(tables.lines.scan(), tables.orders.scan(), 1)
            ),
        ),
    )
    files.touch(spark, marker_path)


def _get_latest_changes(
    changes: DataFrame, table: str, fields: Mapping[str, str]
) -> DataFrame:
    dml_changes = filter_valid_changes(changes, [table]).filter(
        F.col("operation").isin(INSERT, UPDATE, DELETE)
    )
    is_deleted = (F.col("operation") == DELETE).alias("deleted")
    typed_changes = dml_changes.select(
        "id", *cast_row_fields(F.col("row"), fields), is_deleted, *CHANGE_ORDER_COLUMNS
    )
    return last_per_key(typed_changes, ["id"], CHANGE_ORDER_COLUMNS).drop(
        *CHANGE_ORDER_COLUMNS
    )


def _apply_changes(
    orders: DataFrame, lines: DataFrame, batch_id: int, tables: SalesTables
) -> None:
    """Apply a batch's latest change for each order and line to ``tables``."""

    def merge_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return union_by_name(
            [existing.join(changes, "id", "left_anti"), changes.filter("NOT deleted")]
        )

    def stage_replaced_lines() -> DataFrame:
        return staged(
            tables.lines.before(batch_id, lines).join(lines, "id", "left_semi"),
            "replaced-lines",
        )

    def stage_lines_of_changed_orders() -> DataFrame:
        order_ids = orders.select(F.col("id").alias("order_id"))
        unchanged_lines = tables.lines_by_order.before(
            batch_id, order_ids, ["order_id"]
        ).join(lines, "id", "left_anti")
        return staged(
            join_dimension(unchanged_lines, order_ids, "order_id", "left_semi"),
            "moved-lines",
        )

    replaced_lines, moved_lines = together(
        orders.sparkSession, stage_replaced_lines, stage_lines_of_changed_orders
    )
    old_lines = union_by_name([replaced_lines, moved_lines])
    old_orders = tables.orders.before(
        batch_id,
        union_by_name([old_lines, lines]).select("order_id").dropna().toDF("id"),
    )
    signed_lines = [
        _build_signed_lines(old_lines, old_orders, -1),
        _build_signed_lines(
            merge_changes(moved_lines, lines), merge_changes(old_orders, orders), 1
        ),
    ]
    tombstones = replaced_lines.join(lines, ["order_id", "id"], "left_anti").withColumn(
        "deleted", F.lit(True)
    )
    with cached(_aggregate_measures(union_by_name(signed_lines))) as deltas:
        together(
            orders.sparkSession,
            lambda: tables.sales.accumulate(
                deltas, _MEASURES, batch_id, deleted=F.col("line_count") == 0
            ),
            lambda: tables.orders.append(with_batch_id(orders, batch_id)),
            lambda: tables.lines.append(with_batch_id(lines, batch_id)),
            lambda: tables.lines_by_order.append(
                with_batch_id(
                    union_by_name([lines, tombstones]).dropna(subset="order_id"),
                    batch_id,
                )
            ),
        )


def start_sales_by_status(
    records: DataFrame, order_history: DataFrame, line_history: DataFrame, run: Run
) -> StreamingQuery:
    """Backfill historical sales, then start a query that applies order and line changes from raw CDC ``records``."""
    spark = records.sparkSession
    tables = SalesTables.below(spark, run.output)
    rejects = rejected_changes_table(spark, run.output)
    load_sales_history(order_history, line_history, run.output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                unpack_envelopes(
                    decode_envelopes(batch), ["order_info", "order_detail"]
                )
            ) as changes,
            cached(_get_latest_changes(changes, "order_info", _ORDER_FIELDS)) as orders,
            cached(_get_latest_changes(changes, "order_detail", _LINE_FIELDS)) as lines,
        ):
            rejects.write_batch(changes.dropna(subset="reason"), batch_id)
            _apply_changes(
                orders,
                lines,
                batch_id,
                SalesTables.below(batch.sparkSession, run.output),
            )

    return start(records, write_batch, run, tables=[*tables, rejects])


def sales_by_status(spark: SparkSession, output: str) -> DataFrame:
    """Return the current line count, units and amount per day, order status and product."""
    infinities = {"infinitely_high": float("inf"), "infinitely_low": float("-inf")}
    amount = F.col("money").cast("double") + F.col("outsized")
    amount += sum(
        F.when(F.col(count_column) > 0, value).otherwise(0.0)
        for count_column, value in infinities.items()
    )
    return (
        SalesTables.below(spark, output)
        .sales.read()
        .select(*_GROUP_KEYS, "line_count", "units", amount.alias("amount"))
    )


def stream_sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the order history and return sales per day, order status and product."""
    run = Run.once(spark, "sales-by-status")
    history = read_tables(spark, data_dir, "order_info", "order_detail")
    start_sales_by_status(
        stream_table(spark, data_dir, "ods_base_db"), *history, run
    ).awaitTermination()
    return sales_by_status(spark, run.output)
