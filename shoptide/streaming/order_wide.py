"""Streaming jobs that join orders to their order lines.

A stream-stream join would compare every duplicate of an order with each of its lines in a single task, and its
watermark would drop matches when arrival times are out of order. These jobs keep no messages in streaming state.
Instead, all messages are stored by order id, and each micro-batch is matched together with the stored messages for
the same orders, as a batch operation that can split a skewed order across tasks.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import files
from shoptide.defaults import AS_OF, MATCH_WINDOW_SECONDS
from shoptide.functions.times import SECOND_US, today
from shoptide.operators.changes import (
    DIMENSION_TABLES,
    extract_inserts,
    filter_valid_changes,
)
from shoptide.operators.joins import prune_by_batch_keys, union_by_name
from shoptide.operators.matching import (
    union_arrivals,
    match_within_window,
    union_orders_and_lines,
    with_nearest_match_gap,
)
from shoptide.operators.orders import (
    BUYER_JOIN,
    PROVINCE_LOOKUP,
    WIDE_COLUMNS,
    filter_valid_create_time,
    undated,
    to_wide_rows,
    with_age,
    with_buyer,
    with_province,
)
from shoptide.operators.ranking import last_per_key
from shoptide.session import together
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.results import line_dates_table, order_wide_table, upsert_wide_rows
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table, with_batch_id
from shoptide.sinks.topics import stream_inserts
from shoptide.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS, TABLE_SCHEMAS, to_ddl
from shoptide.sources.streams import Source, stream_table
from shoptide.sources.tables import read_table
from shoptide.streaming.router import (
    route,
    routed_tables,
    start_router,
    default_topics_path,
    parse_change_feed,
)
from shoptide.streaming.runner import (
    Run,
    cached,
    cached_ahead,
    start,
    start_two_streams,
)
from shoptide.workspace import staged

_MATCH_ORDER = ("line_seq", "line_pos", "order_seq", "order_pos")

# Adds buyer and province columns to matches. The second argument holds the ``id`` of every buyer they may reference.
Enrichment = Callable[[DataFrame, DataFrame], DataFrame]


def rejected_orders_table(spark: SparkSession, output: str) -> Table:
    """Return the table of order messages without a valid ``create_time``, stored with all their columns."""
    return batch_log_table(
        spark, f"{output}/rejected_orders", TABLE_SCHEMAS["order_info"]
    )


def _messages_table(orders: DataFrame, lines: DataFrame, output: str) -> KeyedTable:
    """Return the table that stores ``orders`` and ``lines`` messages by order id for matching in later batches."""
    schema = to_ddl(dict(_union_messages(orders, lines, 0).dtypes))
    keys = ["order_id", "seq", "order_pos", "line_pos"]
    path = f"{output}/order_messages"
    return KeyedTable(
        orders.sparkSession,
        path,
        schema,
        block_by="order_id",
        keys=keys,
        version=["batch"],
    )


def _union_messages(orders: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
    batch_col = F.lit(batch_id).cast("bigint")
    messages = union_orders_and_lines(
        filter_valid_create_time(orders).withColumn("order_batch", batch_col),
        lines.withColumn("line_batch", batch_col),
    )
    return messages.select(
        "*", "order.order_pos", "line.line_pos", batch_col.alias("batch")
    )


def _match_batch(
    orders: DataFrame,
    lines: DataFrame,
    batch_id: int,
    enrich: Enrichment,
    earlier: KeyedTable,
    output: str,
) -> None:
    """Match one micro-batch, upsert its wide rows, and quarantine orders without a valid ``create_time``."""
    spark = orders.sparkSession
    new_messages = _union_messages(orders, lines, batch_id)

    def upsert_matches() -> None:
        candidates = (
            union_by_name(
                [
                    new_messages,
                    earlier.near(new_messages, ["order_id"]).filter(
                        F.col("batch") < batch_id
                    ),
                ]
            )
            if batch_id
            else new_messages
        )
        matches = match_within_window(candidates).select(
            "order_id", "line.*", "order.*"
        )
        new_matches = matches.filter(
            F.greatest("order_batch", "line_batch") == batch_id
        )
        buyer_ids = candidates.select(F.col("order.user_id").alias("id")).dropna()
        with cached(
            to_wide_rows(
                enrich(
                    last_per_key(new_matches, ["detail_id"], _MATCH_ORDER), buyer_ids
                )
            )
        ) as wide_rows:
            upsert_wide_rows(wide_rows, output)

    together(
        spark,
        upsert_matches,
        lambda: earlier.append(new_messages),
        lambda: rejected_orders_table(spark, output).write_batch(
            undated(orders), batch_id
        ),
    )


def start_order_wide(
    orders: DataFrame,
    lines: DataFrame,
    read_dimension: Callable[[str], DataFrame],
    run: Run,
    as_of: date | None = None,
) -> StreamingQuery:
    """Maintain the wide order table from the order and line streams, which track their offsets independently.

    ``read_dimension`` returns the current ``user_info`` or ``base_province`` table and is called for every batch.
    Ages are computed as of ``as_of``, which defaults to the date each batch runs.
    """

    def enrich(matches: DataFrame, buyer_ids: DataFrame) -> DataFrame:
        buyers = prune_by_batch_keys(read_dimension("user_info"), buyer_ids, ["id"])
        return with_province(
            with_buyer(matches, buyers, as_of or today()),
            read_dimension("base_province"),
        )

    message_history = _messages_table(orders, lines, run.output)
    write_batch = partial(
        _match_batch, enrich=enrich, earlier=message_history, output=run.output
    )
    return start_two_streams(
        orders,
        lines,
        write_batch,
        run,
        tables=_wide_tables(message_history, run.output),
    )


def _wide_tables(earlier: KeyedTable, output: str) -> list[Table]:
    table_factories = (order_wide_table, line_dates_table, rejected_orders_table)
    return [*(factory(earlier.spark, output) for factory in table_factories), earlier]


def wide_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rows of the wide order table."""
    return order_wide_table(spark, output).read().select(*WIDE_COLUMNS)


def order_wide_stream_job(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a wide row for every order line that arrived within ten minutes of its order."""
    run = Run.once(spark, "order-wide")
    sources = [
        Source.in_folder(data_dir, table).in_bounded_batches()
        for table in ("order_info", "order_detail")
    ]
    orders, lines = (source.stream(spark) for source in sources)
    start_order_wide(
        orders, lines, lambda table: read_table(spark, data_dir, table), run, as_of
    ).awaitTermination()
    return wide_lines(spark, run.output)


def start_behind_router(
    spark: SparkSession,
    router_output: str,
    run: Run,
    as_of: date | None = None,
    topics: str | None = None,
    stream_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Run ``start_order_wide`` downstream of a router, reading its two insert topics and its dimension tables.

    ``topics`` is the directory or ``kafka://servers`` URI that the router was configured with, if any.
    """
    dimensions = DimensionStore(spark, router_output)
    columns_by_table = {
        lookup.table: list(lookup.names) for lookup in (BUYER_JOIN, PROVINCE_LOOKUP)
    }

    def read_inserts(table: str, fields: Mapping[str, str]) -> DataFrame:
        source = Source(
            table, topics or default_topics_path(router_output), stream_options or {}
        )
        return stream_inserts(spark, source.in_bounded_batches(), fields)

    orders, lines, run = run.reading(
        order_info=read_inserts("order_info", ORDER_COLUMNS),
        order_detail=read_inserts("order_detail", LINE_COLUMNS),
    )
    return start_order_wide(
        orders,
        lines,
        lambda table: dimensions.as_table(table, columns_by_table[table]),
        run,
        as_of,
    )


def order_wide_behind_router(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the dimension snapshots, route the whole change feed, then build the wide rows in a separate job."""
    router_run = Run.once(spark, "router")
    wide_run = Run.once(spark, "order-wide-behind-router")
    DimensionStore(spark, router_run.output).load(
        {table: read_table(spark, data_dir, table) for table in DIMENSION_TABLES}
    )
    start_router(
        stream_table(spark, data_dir, "ods_base_db"), router_run
    ).awaitTermination()
    start_behind_router(spark, router_run.output, wide_run, as_of).awaitTermination()
    return wide_lines(spark, wide_run.output)


def start_chain(
    records: DataFrame,
    snapshots: Mapping[str, DataFrame],
    run: Run,
    as_of: date | None = None,
    ordering: str = "seq",
) -> StreamingQuery:
    """Build wide rows from snapshots and raw changes, with buyer and province looked up as of each order's arrival.

    Each micro-batch is routed and its inserts are matched concurrently, under one checkpoint. ``ordering`` is the
    ``clock`` of the ``Source``. Batches follow ``seq``, so with that ordering no later order needs a superseded cell
    version, and compaction drops them. With time ordering, a partition may lag the others, so they are retained.
    """
    spark = records.sparkSession
    dimensions = DimensionStore(spark, run.output)
    if not files.exists(spark, f"{run.progress}/offsets"):
        dimensions.load(snapshots)

    def extract_orders_and_lines(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        return extract_inserts(changes, "order_info", ORDER_COLUMNS), extract_inserts(
            changes, "order_detail", LINE_COLUMNS
        )

    def enrich_with_age(matches: DataFrame, _: DataFrame) -> DataFrame:
        return with_age(matches, as_of or today())

    def match_inserts(changes: DataFrame, batch_id: int) -> None:
        orders, lines = extract_orders_and_lines(changes)
        pending_changes = filter_valid_changes(changes, DIMENSION_TABLES)
        with cached(orders):
            enriched_orders = staged(
                dimensions.as_of(
                    orders, [BUYER_JOIN, PROVINCE_LOOKUP], pending_changes, ordering
                ),
                "orders",
            )
        with cached_ahead(lines):
            _match_batch(
                enriched_orders,
                lines,
                batch_id,
                enrich_with_age,
                message_history,
                run.output,
            )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached_ahead(parse_change_feed(batch)) as changes:
            together(
                batch.sparkSession,
                lambda: route(changes, batch_id, run.output),
                lambda: match_inserts(changes, batch_id),
            )

    order_template, line_template = extract_orders_and_lines(parse_change_feed(records))
    lookup_placeholders = {
        name: F.lit("")
        for lookup in (BUYER_JOIN, PROVINCE_LOOKUP)
        for name in lookup.names.values()
    }
    message_history = _messages_table(
        order_template.withColumns(lookup_placeholders), line_template, run.output
    )
    cells_table = dimensions.cells if ordering == "seq" else dimensions.history
    tables = [
        *_wide_tables(message_history, run.output),
        cells_table,
        *routed_tables(spark, run.output),
    ]
    return start(records, write_batch, run, tables=tables)


def ordered_as_of(spark: SparkSession, output: str) -> DataFrame:
    """Read the order line, buyer and province columns of the wide order table."""
    columns = [
        "detail_id",
        "order_id",
        "user_id",
        "create_date",
        "sku_name",
        "split_total_amount",
    ]
    return wide_lines(spark, output).select(*columns, "user_gender", "province_name")


def changes_to_order_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's order lines with point-in-time buyer gender and province name."""
    run = Run.once(spark, "changes-to-order-wide")
    snapshots = {
        table: read_table(spark, data_dir, table) for table in DIMENSION_TABLES
    }
    start_chain(
        stream_table(spark, data_dir, "ods_base_db"), snapshots, run, AS_OF
    ).awaitTermination()
    return ordered_as_of(spark, run.output)


def unmatched_records_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of unmatched orders and lines with their smallest arrival gap. A match deletes the row."""
    schema = "side STRING, id BIGINT, seq BIGINT, gap_us BIGINT, reason STRING, deleted BOOLEAN, batch BIGINT"
    return KeyedTable(
        spark,
        f"{output}/leftovers",
        schema,
        block_by="id",
        keys=["id", "side"],
        version=["batch"],
    )


def _build_unmatched_updates(match_gaps: DataFrame, table: KeyedTable) -> DataFrame:
    """Build the updated rows of the unmatched records ``table`` for the ids in ``match_gaps``."""
    min_gap_us = F.min("gap_us")
    return (
        union_by_name([match_gaps, table.near(match_gaps)])
        .groupBy("id", "side")
        .agg(
            F.min("seq").alias("seq"),
            min_gap_us.alias("gap_us"),
            F.when(min_gap_us.isNull(), "missing").otherwise("late").alias("reason"),
            (min_gap_us <= MATCH_WINDOW_SECONDS * SECOND_US)
            .eqNullSafe(True)
            .alias("deleted"),
        )
    )


def start_match_audit(orders: DataFrame, lines: DataFrame, run: Run) -> StreamingQuery:
    """Maintain an audit table of the orders and lines that the streaming join drops, with the reason for each.

    A counterpart or duplicate can arrive arbitrarily late, so arrivals are stored by order id instead of in streaming
    state, and each batch re-evaluates the orders it affects.
    """
    spark = orders.sparkSession
    table = unmatched_records_table(spark, run.output)
    schema = "side STRING, order_id BIGINT, id BIGINT, seq BIGINT, arrived_us BIGINT, batch BIGINT"
    path = f"{run.output}/arrivals"
    arrival_history = KeyedTable(
        spark,
        path,
        schema,
        block_by="order_id",
        keys=["seq", "side"],
        version=["batch"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyed_arrivals = batch.dropna(subset="order_id")
        candidates = union_by_name(
            [
                batch,
                arrival_history.near(keyed_arrivals, ["order_id"])
                .filter(F.col("batch") < batch_id)
                .drop("batch"),
            ]
        )
        together(
            spark,
            lambda: table.append(
                with_batch_id(
                    _build_unmatched_updates(with_nearest_match_gap(candidates), table),
                    batch_id,
                )
            ),
            lambda: arrival_history.append(with_batch_id(keyed_arrivals, batch_id)),
        )

    return start(
        union_arrivals(orders, lines), write_batch, run, tables=[table, arrival_history]
    )


def leftovers(spark: SparkSession, output: str) -> DataFrame:
    """Read the unmatched orders and lines, whose counterpart either arrived ``late`` or is still ``missing``."""
    return (
        unmatched_records_table(spark, output)
        .read()
        .select("side", "id", F.col("seq").alias("first_seq"), "reason")
    )


def order_match_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and lines for which no message has a match within ten minutes."""
    run = Run.once(spark, "match-audit")
    orders = stream_table(spark, data_dir, "order_info")
    lines = stream_table(spark, data_dir, "order_detail")
    start_match_audit(orders, lines, run).awaitTermination()
    return leftovers(spark, run.output)
