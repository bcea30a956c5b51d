"""Streaming jobs that reconcile orders with payments. Either stream may lag the other by any amount."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.times import (
    SECOND_US,
    day_of,
    epoch_ms_of,
    floor_div,
    utc_date_string,
)
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.session import together
from shoptide.sinks.tables import KeyedTable, with_batch_id
from shoptide.sources.streams import stream_table
from shoptide.streaming.memory import first_copies, seen_messages_table
from shoptide.streaming.runner import Run, cached, start_two_streams

# A payment matches its order if it arrives within these bounds, relative to the order's arrival time.
EARLIEST_PAYMENT_SECONDS = -600
LATEST_PAYMENT_SECONDS = 3600

_PAYMENT_COLUMNS = ("payment_id", "order_id", "payment_type", "paid_amount", "paid_us")
_OPEN_ORDER_SCHEMA = (
    "order_id BIGINT, user_id BIGINT, total_amount DOUBLE, expire_time STRING"
)


def matched_payments_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table with one row per payment, stored by order id. A matched row supersedes an unmatched one."""
    schema = (
        "payment_id BIGINT, order_id BIGINT, payment_type STRING, paid_amount DOUBLE, matched BOOLEAN, "
        "user_id BIGINT, province_id BIGINT, order_amount DOUBLE, wait_ms BIGINT, paid_us BIGINT"
    )
    path = f"{output}/matched_payments"
    return KeyedTable(
        spark,
        path,
        schema,
        block_by="order_id",
        keys=["payment_id"],
        version=["matched"],
    )


def _match_payments_to_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    order_struct = F.struct(
        "user_id", "province_id", "order_amount", "ordered_us"
    ).alias("order")
    wait_us = F.col("paid_us") - F.col("order.ordered_us")
    is_within_window = wait_us.between(
        EARLIEST_PAYMENT_SECONDS * SECOND_US, LATEST_PAYMENT_SECONDS * SECOND_US
    )
    joined = join_dimension(
        payments, orders.select(F.col("id").alias("order_id"), order_struct), "order_id"
    )
    return joined.withColumn("order", F.when(is_within_window, F.col("order"))).select(
        *_PAYMENT_COLUMNS,
        F.col("order").isNotNull().alias("matched"),
        "order.*",
        (wait_us / 1000).cast("bigint").alias("wait_ms"),
    )


def start_payment_match(
    payments: DataFrame, orders: DataFrame, run: Run
) -> StreamingQuery:
    """Write each payment on arrival, and update it with the order details if the order arrives later.

    A stream-stream outer join would delay every unmatched payment for the whole join window.
    """
    spark = payments.sparkSession
    matches_table = matched_payments_table(spark, run.output)
    seen_payments = seen_messages_table(spark, f"{run.output}/seen_payments")
    order_schema = "id BIGINT, user_id BIGINT, province_id BIGINT, order_amount DOUBLE, ordered_us BIGINT"
    seen_orders = seen_messages_table(
        spark, f"{run.output}/payable_orders", order_schema
    )

    def write_batch(
        payment_batch: DataFrame, order_batch: DataFrame, batch_id: int
    ) -> None:
        with (
            first_copies(payment_batch, seen_payments, batch_id) as new_payments,
            first_copies(order_batch, seen_orders, batch_id) as new_orders,
        ):
            early_payments = matches_table.near(
                new_orders.withColumnRenamed("id", "order_id"), ["order_id"]
            ).filter(~F.col("matched"))
            unmatched_payments = union_by_name(
                [new_payments.withColumnRenamed("id", "payment_id"), early_payments]
            ).select(*_PAYMENT_COLUMNS)
            previous_orders = seen_orders.before(
                batch_id, new_payments.select(F.col("order_id").alias("id"))
            )
            matches_table.append(
                _match_payments_to_orders(
                    unmatched_payments, union_by_name([new_orders, previous_orders])
                )
            )

    amount = F.col("total_amount")
    arrival_us = F.unix_micros("arrived_at")
    return start_two_streams(
        payments.select(
            "id",
            "seq",
            "order_id",
            "payment_type",
            amount.alias("paid_amount"),
            arrival_us.alias("paid_us"),
        ),
        orders.select(
            "id",
            "seq",
            "user_id",
            "province_id",
            amount.alias("order_amount"),
            arrival_us.alias("ordered_us"),
        ),
        write_batch,
        run,
        tables=[matches_table, seen_payments, seen_orders],
    )


def matched_payments(spark: SparkSession, output: str) -> DataFrame:
    """Read the current row for each stored payment."""
    return matched_payments_table(spark, output).read().drop("paid_us")


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment, with its order's buyer, province and amount if it arrived within the join window."""
    run = Run.once(spark, "payment-match")
    payments = stream_table(spark, data_dir, "payment_info")
    orders = stream_table(spark, data_dir, "order_info")
    start_payment_match(payments, orders, run).awaitTermination()
    return matched_payments(spark, run.output)


def expired_orders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of orders that expired unpaid. A row is deleted if an on-time payment is read later."""
    path = f"{output}/expired_orders"
    schema = f"{_OPEN_ORDER_SCHEMA}, deleted BOOLEAN"
    return KeyedTable(
        spark, path, schema, block_by="order_id", keys=["order_id"], version=["deleted"]
    )


def _deadlines_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/deadlines"
    schema = f"{_OPEN_ORDER_SCHEMA}, due_us BIGINT, due_date STRING"
    return KeyedTable(
        spark,
        path,
        schema,
        ["due_date"],
        ["due_us"],
        keys=["order_id"],
        version=["due_us"],
    )


def _checks_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/deadline_checks"
    schema = "until_us BIGINT, until_date STRING, batch BIGINT, stream STRING"
    return KeyedTable(
        spark, path, schema, ["stream"], keys=["stream"], version=["until_us"]
    )


def _first_payments_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/first_payments"
    schema = "order_id BIGINT, paid_us BIGINT"
    return KeyedTable(
        spark,
        path,
        schema,
        block_by="order_id",
        keys=["order_id"],
        version=["paid_us"],
        first_wins=True,
    )


def _deadline_us() -> Column:
    return epoch_ms_of(F.col("expire_time")) * 1000


def _get_orders_due_between(
    deadlines: KeyedTable, start_cutoff: Row | None, end_cutoff: Row | None
) -> DataFrame:
    """Return the stored orders due in ``[start_cutoff, end_cutoff)``. ``None`` leaves that side unbounded."""
    from_us, first_day = (
        (start_cutoff.until_us, start_cutoff.until_date)
        if start_cutoff
        else (-(2**63), "")
    )
    until_us, last_day = (
        (end_cutoff.until_us, end_cutoff.until_date)
        if end_cutoff
        else (2**63 - 1, "9999-12-31")
    )
    stored_orders = deadlines.scan(
        day for day in deadlines.partitions() if first_day <= day <= last_day
    )
    return deadlines.best_versions(
        stored_orders.filter(
            (F.col("due_us") >= from_us) & (F.col("due_us") < until_us)
        )
    )


def _filter_unpaid_orders(orders: DataFrame, first_payments: KeyedTable) -> DataFrame:
    joined = orders.join(
        first_payments.best_versions(first_payments.near(orders)), "order_id", "left"
    )
    return joined.filter(
        F.col("paid_us").isNull() | (F.col("paid_us") > F.col("due_us"))
    )


def start_unpaid_orders(
    orders: DataFrame, payments: DataFrame, run: Run
) -> StreamingQuery:
    """Report each unpaid order once, when the payment stream advances past its deadline.

    Orders are stored by deadline, and each order's first payment by order id. Each batch checks deadlines up to its
    median payment arrival time, so neither a lagging payment stream nor an outlier timestamp causes false positives.
    If an on-time payment is read after that, the report is retracted.
    """
    spark = orders.sparkSession
    expired_orders = expired_orders_table(spark, run.output)
    seen_orders = seen_messages_table(spark, f"{run.output}/watched_orders")
    deadlines = _deadlines_table(spark, run.output)
    deadline_checks = _checks_table(spark, run.output)
    first_payments = _first_payments_table(spark, run.output)

    def retract_paid_orders(payment_batch: DataFrame) -> None:
        paid_on_time = (
            expired_orders.near(payment_batch)
            .join(payment_batch, "order_id")
            .filter(F.col("paid_us") <= _deadline_us())
        )
        expired_orders.upsert(paid_on_time.withColumn("deleted", F.lit(True)))

    def report_expired_orders(
        new_orders: DataFrame, cutoff: Row | None, batch_id: int
    ) -> None:
        previous_cutoff = deadline_checks.best_versions(
            deadline_checks.scan().filter(F.col("batch") < batch_id)
        ).first()
        overdue = new_orders.filter(
            F.col("due_us") < (previous_cutoff.until_us if previous_cutoff else None)
        )
        with cached(
            union_by_name(
                [overdue, _get_orders_due_between(deadlines, previous_cutoff, cutoff)]
            )
            if cutoff
            else overdue
        ) as due_orders:
            with cached(
                _filter_unpaid_orders(due_orders, first_payments).withColumn(
                    "deleted", F.lit(False)
                )
            ) as unpaid:
                expired_orders.insert_new(unpaid, one_per_key=True)

    def write_batch(
        order_batch: DataFrame, payment_batch: DataFrame, batch_id: int
    ) -> None:
        median_paid_us = F.percentile_approx("paid_us", 0.5)
        cutoff = payment_batch.agg(
            median_paid_us.alias("until_us"),
            utc_date_string(floor_div(median_paid_us, 1000)).alias("until_date"),
        ).dropna()
        earliest_in_batch = first_payments.best_versions(
            payment_batch.dropna(subset="order_id")
        )
        with (
            first_copies(order_batch, seen_orders, batch_id) as new_orders,
            cached(cutoff),
        ):
            deadline_columns = {
                "order_id": F.col("id"),
                "due_us": _deadline_us(),
                "due_date": day_of(F.col("expire_time")),
            }
            new_orders = (
                new_orders.withColumns(deadline_columns)
                .dropna(subset="due_us")
                .select(deadlines.columns)
            )
            writes = [
                partial(deadlines.append, new_orders),
                partial(first_payments.append, earliest_in_batch),
                partial(retract_paid_orders, earliest_in_batch),
            ]
            together(payment_batch.sparkSession, *writes)
            report_expired_orders(new_orders, cutoff.first(), batch_id)
            deadline_checks.append(
                with_batch_id(cutoff, batch_id).withColumn("stream", F.lit("payments"))
            )

    return start_two_streams(
        orders.select("id", "seq", "user_id", "total_amount", "expire_time"),
        payments.select("order_id", F.unix_micros("arrived_at").alias("paid_us")),
        write_batch,
        run,
        tables=[
            expired_orders,
            seen_orders,
            first_payments,
            deadlines,
            deadline_checks,
        ],
    )


def unpaid_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the expired orders plus those still awaiting payment after the last batch."""
    expired_orders = expired_orders_table(spark, output).read()
    last_cutoff = _checks_table(spark, output).read().first()
    pending_orders = _get_orders_due_between(
        _deadlines_table(spark, output), last_cutoff, None
    )
    return expired_orders.union(
        _filter_unpaid_orders(
            pending_orders, _first_payments_table(spark, output)
        ).select(expired_orders.columns)
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders for which no payment arrived by their ``expire_time``."""
    run = Run.once(spark, "unpaid-orders")
    orders = stream_table(spark, data_dir, "order_info")
    payments = stream_table(spark, data_dir, "payment_info")
    start_unpaid_orders(orders, payments, run).awaitTermination()
    return unpaid_orders(spark, run.output)
