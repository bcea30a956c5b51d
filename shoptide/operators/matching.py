"""Match orders to order lines by arrival time.

Both sides are unioned into one timeline per order and only neighbouring rows are compared, which avoids a
many-to-many join for orders with many duplicates and many lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.defaults import MATCH_WINDOW_SECONDS
from shoptide.functions.times import SECOND_US, floor_div
from shoptide.operators.joins import union_by_name
from shoptide.operators.scans import next_non_null, highest, previous_non_null, scan

ORDER_SIDE, LINE_SIDE = "order", "line"

# Event types on an order's timeline, in tie-break order for events with the same timestamp.
_WINDOW_OPENS, _LINE_ARRIVES, _WINDOW_CLOSES = range(3)


def union_arrivals(
    order_messages: DataFrame, line_messages: DataFrame, *line_columns: str
) -> DataFrame:
    """Union batch or streaming order and line messages into a narrow schema; lines also keep ``line_columns``."""
    common_cols = ["id", "seq", F.unix_micros("arrived_at").alias("arrived_us")]
    orders = order_messages.select(
        F.lit(ORDER_SIDE).alias("side"), F.col("id").alias("order_id"), *common_cols
    )
    return union_by_name(
        [
            orders,
            line_messages.select(
                F.lit(LINE_SIDE).alias("side"), "order_id", *common_cols, *line_columns
            ),
        ]
    )


def with_nearest_match_gap(arrivals: DataFrame) -> DataFrame:
    """Add ``gap_us`` to ``union_arrivals`` output: time to the order's nearest message on the other side, if any."""
    arrived_us = F.col("arrived_us")
    is_order = F.col("side") == ORDER_SIDE
    order_us = F.when(is_order, arrived_us)
    line_us = F.when(~is_order, arrived_us)
    scanned = scan(
        arrivals,
        ["order_id"],
        ["arrived_us", "side", "seq"],
        order_before=previous_non_null(order_us),
        line_before=previous_non_null(line_us),
        order_after=next_non_null(order_us),
        line_after=next_non_null(line_us),
    )
    gap_to_line = F.least(
        arrived_us - F.col("line_before"), F.col("line_after") - arrived_us
    )
    gap_to_order = F.least(
        arrived_us - F.col("order_before"), F.col("order_after") - arrived_us
    )
    return scanned.select(
        *arrivals.columns,
        F.when(is_order, gap_to_line).otherwise(gap_to_order).alias("gap_us"),
    )


def union_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union full messages into one schema: ``order_id``, ``seq``, ``arrived_us`` and an ``order`` or ``line`` struct.

    Both structs start with ``seq`` and the envelope's ``row_pos`` (0 if absent), so later messages compare greater.
    """

    def pack_messages(messages: DataFrame, order_id_col: str, side: str) -> DataFrame:
        payload_cols = messages.drop(
            order_id_col, "seq", "row_pos", "arrived_at"
        ).columns
        row_pos = F.col("row_pos") if "row_pos" in messages.columns else F.lit(0)
        sort_cols = [F.col("seq").alias(f"{side}_seq"), row_pos.alias(f"{side}_pos")]
        common_cols = [
            F.col(order_id_col).alias("order_id"),
            "seq",
            F.unix_micros("arrived_at").alias("arrived_us"),
        ]
        return messages.select(
            *common_cols, F.struct(*sort_cols, *payload_cols).alias(side)
        )

    keyed_lines = lines.withColumnRenamed("id", "detail_id").dropna(subset="order_id")
    return union_by_name(
        [
            pack_messages(orders.drop("create_time"), "id", ORDER_SIDE),
            pack_messages(keyed_lines, "order_id", LINE_SIDE),
        ]
    )


def match_within_window(
    messages: DataFrame, window_seconds: int = MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Match each ``line`` from ``union_orders_and_lines`` to the latest ``order`` that arrived within the window.

    Time is bucketed into frames the length of an order's full window, so each window opens in one frame and closes
    in the next. A line falls in exactly those windows that open before it or close after it within its own frame.
    """
    window_us = window_seconds * SECOND_US
    event = F.col("event")
    events = F.when(
        F.col("line").isNull(), F.lit([_WINDOW_OPENS, _WINDOW_CLOSES])
    ).otherwise(F.lit([_LINE_ARRIVES]))
    event_us = F.col("arrived_us") + (event - _LINE_ARRIVES).cast("bigint") * window_us
    timeline = messages.withColumn("event", F.explode(events))
    scanned = scan(
        timeline.withColumns(
            {"at": event_us, "frame": floor_div(event_us, 2 * window_us)}
        ),
        ["order_id", "frame"],
        ["at", "event", "seq"],
        opened=highest(F.when(event == _WINDOW_OPENS, F.col("order"))),
        closing=highest(
            F.when(event == _WINDOW_CLOSES, F.col("order")), backwards=True
        ),
    )
    lines = scanned.filter(event == _LINE_ARRIVES).withColumn(
        "order", F.greatest("opened", "closing")
    )
    return lines.filter(F.col("order").isNotNull()).select("order_id", "line", "order")
