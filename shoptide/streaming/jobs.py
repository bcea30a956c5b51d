"""Command-line entry points that connect the streaming jobs to their sources.

A source is a file, a landing directory, or ``kafka://servers/topic``. ``snapshots`` is a directory of input
tables or a ``jdbc:`` URL.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.times import UTC_ZONE
from shoptide.operators.changes import DIMENSION_TABLES
from shoptide.sources.snapshots import Snapshots
from shoptide.sources.streams import Source
from shoptide.streaming import (
    daily_active,
    live_sales,
    logs,
    order_wide,
    router,
    status_sales,
    traffic,
)
from shoptide.streaming.daily_active import CONSUMER_GROUP, DAY_OPEN_HOURS
from shoptide.streaming.payments import start_payment_match, start_unpaid_orders
from shoptide.streaming.router import ROUTER_CONSUMER_GROUP
from shoptide.streaming.runner import Run
from shoptide.streaming.takeover import OffsetHandover


@dataclass(frozen=True)
class Jobs:
    """Starts a job configured by ``run``. Passes ``stream_options`` to stream readers and ``database_options`` to JDBC."""

    spark: SparkSession
    run: Run
    stream_options: Mapping[str, str] = field(default_factory=dict)
    database_options: Mapping[str, str] = field(default_factory=dict)

    def daily_active(self, source: str, zone: str = UTC_ZONE) -> StreamingQuery:
        """Maintain the daily active table from the raw log, using dates in the given time zone."""
        return daily_active.start_daily_active(*self._open(ods_base_log=source), zone)

    def daily_active_takeover(
        self,
        source: str,
        offsets: str,
        restart: datetime,
        group: str = CONSUMER_GROUP,
        zone: str = UTC_ZONE,
    ) -> StreamingQuery:
        """Resume another consumer's daily active job from its saved offsets table."""
        takeover = self._takeover("ods_base_log", source, offsets, group, restart)
        return daily_active.start_takeover(takeover, self.run, zone)

    def daily_active_cutover(
        self, source: str, history: str, zone: str = UTC_ZONE
    ) -> StreamingQuery:
        """Backfill the daily active table from the log history in the given time zone, then stream into it."""
        return daily_active.start_cutover(
            self._table("app_log", history), *self._open(ods_base_log=source), zone
        )

    def hourly_visits(
        self, source: str, open_hours: int = DAY_OPEN_HOURS
    ) -> StreamingQuery:
        """Count active devices in the raw log by the hour of their first daily visit."""
        return daily_active.start_hourly_visits(
            *self._open(ods_base_log=source), open_hours
        )

    def new_devices(self, source: str, history: str) -> StreamingQuery:
        """Report devices that appear in the raw log but not in the log history."""
        records, run = self._open(ods_base_log=source)
        return daily_active.start_new_devices(
            records, self._table("app_log", history), run
        )

    def decode_log(self, source: str, zone: str = UTC_ZONE) -> StreamingQuery:
        """Parse the raw log into a typed table partitioned by date in the given time zone."""
        return logs.start_decoding(*self._open(ods_base_log=source), zone)

    def deduplicate_log(self, source: str) -> StreamingQuery:
        """Remove duplicate rows from the typed log."""
        return logs.start_deduplication(*self._open(app_log=source))

    def channel_traffic(self, source: str, since: date, until: date) -> StreamingQuery:
        """Count the typed log's views and visitors per channel in ten-minute windows, within a valid date range."""
        return traffic.start_channel_traffic(*self._open(app_log=source), since, until)

    def idle_sessions(self, source: str, since: date, until: date) -> StreamingQuery:
        """Sessionize the typed log with a 30-minute inactivity timeout, within a valid date range."""
        return traffic.start_idle_sessions(*self._open(app_log=source), since, until)

    def route_changes(
        self,
        source: str,
        topics: str | None = None,
        dimension_tables: Sequence[str] = DIMENSION_TABLES,
    ) -> StreamingQuery:
        """Route the CDC feed to fact topics (in a directory or at kafka://servers) and dimension tables."""
        return router.start_router(
            *self._open(ods_base_db=source), topics, dimension_tables
        )

    def router_takeover(
        self,
        source: str,
        offsets: str,
        restart: datetime,
        group: str = ROUTER_CONSUMER_GROUP,
        topics: str | None = None,
    ) -> StreamingQuery:
        """Resume another consumer's CDC router from its saved offsets table."""
        takeover = self._takeover("ods_base_db", source, offsets, group, restart)
        return router.start_router_takeover(takeover, self.run, topics)

    def order_wide(
        self, orders: str, lines: str, snapshots: str, as_of: date | None = None
    ) -> StreamingQuery:
        """Maintain the wide order table from the order and order line streams."""
        *streams, run = self._open(order_info=orders, order_detail=lines)
        return order_wide.start_order_wide(
            *streams, partial(self._snapshot, snapshots), run, as_of
        )

    def order_wide_behind_router(
        self, router_output: str, topics: str | None = None, as_of: date | None = None
    ) -> StreamingQuery:
        """Maintain the wide order table from a router's insert topics (files or Kafka) and dimension tables."""
        return order_wide.start_behind_router(
            self.spark, router_output, self.run, as_of, topics, self.stream_options
        )

    def changes_to_order_wide(
        self, source: str, snapshots: str, as_of: date | None = None
    ) -> StreamingQuery:
        """Run the end-to-end pipeline from snapshots and raw CDC events to the wide order table."""
        tables = {table: self._snapshot(snapshots, table) for table in DIMENSION_TABLES}
        cdc_source = self._source("ods_base_db", source)
        return order_wide.start_chain(
            cdc_source.stream(self.spark), tables, self.run, as_of, cdc_source.clock
        )

    def match_audit(self, orders: str, lines: str) -> StreamingQuery:
        """Track the orders and order lines dropped by the ten-minute interval join."""
        return order_wide.start_match_audit(
            *self._open(order_info=orders, order_detail=lines)
        )

    def province_sales(self, orders: str, snapshots: str) -> StreamingQuery:
        """Aggregate order counts and revenue by hour and province."""
        stream, run = self._open(order_info=orders)
        return live_sales.start_province_sales(
            stream, partial(self._snapshot, snapshots), run
        )

    def sales_by_status(
        self, source: str, order_history: str, line_history: str
    ) -> StreamingQuery:
        """Aggregate daily sales by product and order status, from the order history and then from the CDC feed."""
        records, run = self._open(ods_base_db=source)
        history = self._table("order_info", order_history), self._table(
            "order_detail", line_history
        )
        return status_sales.start_sales_by_status(records, *history, run)

    def trending_skus(self, lines: str) -> StreamingQuery:
        """Rank the best-selling SKUs in each one-hour sliding window."""
        return live_sales.start_trending_skus(*self._open(order_detail=lines))

    def first_orders(self, orders: str) -> StreamingQuery:
        """Number each buyer's orders as they arrive."""
        return live_sales.start_first_orders(*self._open(order_info=orders))

    def payment_match(self, orders: str, payments: str) -> StreamingQuery:
        """Enrich each payment with its order's buyer, province and amount."""
        return start_payment_match(
            *self._open(payment_info=payments, order_info=orders)
        )

    def unpaid_orders(self, orders: str, payments: str) -> StreamingQuery:
        """Report the orders that expire without a payment."""
        return start_unpaid_orders(
            *self._open(order_info=orders, payment_info=payments)
        )

    def _source(self, table: str, location: str) -> Source:
        return Source(table, location, self.stream_options).in_bounded_batches()

    def _open(self, **locations: str) -> tuple:
        """Return one stream per table, followed by the ``Run`` to start them with."""
        streams = {
            table: self._source(table, location).stream(self.spark)
            for table, location in locations.items()
        }
        return self.run.reading(**streams)

    def _table(self, table: str, location: str) -> DataFrame:
        return Source(table, location).backlog(self.spark)

    def _takeover(
        self, table: str, location: str, offsets: str, group: str, restart: datetime
    ) -> OffsetHandover:
        saved_offsets = self._table("saved_offsets", offsets)
        return OffsetHandover(
            self._source(table, location),
            saved_offsets,
            group,
            restart,
            self.run.output,
        )

    def _snapshot(self, location: str, table: str) -> DataFrame:
        return Snapshots(location, self.database_options).read(self.spark, table)
