"""Check that results are unaffected by batch boundaries, arrival order, restarts, pre-commit crashes and compaction."""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from pathlib import Path

import pytest

from shoptide.defaults import AS_OF, VALID_DATE_START, VALID_DATE_END, SHOP_TIMEZONE
from shoptide.operators.changes import DIMENSION_TABLES
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sources.tables import read_table
from shoptide.streaming import (
    daily_active,
    daily_active_sql,
    live_sales,
    live_sales_sql,
    logs,
    logs_sql,
    order_wide,
    order_wide_sql,
    payments,
    payments_sql,
    router,
    router_sql,
    status_sales,
    status_sales_sql,
    traffic,
    traffic_sql,
)
from shoptide.streaming.jobs import Jobs
from shoptide.streaming.runner import Run
from tests.support import append_to_tables, assert_matches_sql

# Cumulative fraction of a job's first and second input streams available at each run.
SPLIT_FRACTIONS = ((0, 0.3, 0.6, 1), (0, 0.45, 0.5, 1))

RAW_LOG = {"source": "ods_base_log"}
TYPED_LOG = {"source": "app_log"}
CHANGES = {"source": "ods_base_db"}
ORDERS = {"orders": "order_info"}
LINES = {"lines": "order_detail"}
PAYMENTS = {"payments": "payment_info"}
TIME_RANGE = {"since": VALID_DATE_START, "until": VALID_DATE_END}
HANDOVER_CONSUMER_GROUPS = {
    "ods_base_log": daily_active.CONSUMER_GROUP,
    "ods_base_db": router.ROUTER_CONSUMER_GROUP,
}
# In job arguments, ``{}`` is a placeholder for the directory containing the full tables.
SNAPSHOTS = {"snapshots": "{}"}
OFFSETS = {"offsets": "{}/saved_offsets.parquet"}


@dataclass
class StreamJobCase:
    """A job's input ``streams``, additional ``arguments``, output reader and reference SQL."""

    streams: dict[str, str]
    read: Callable
    sql: str
    arguments: dict = field(default_factory=dict)


CASES = {
    "daily_active": StreamJobCase(
        RAW_LOG, daily_active.daily_active_rows, daily_active_sql.DAU_STREAM_JOB
    ),
    "hourly_visits": StreamJobCase(
        RAW_LOG, daily_active.hourly_curve, daily_active_sql.STREAM_DAU_RUNNING_TOTAL
    ),
    "new_devices": StreamJobCase(
        RAW_LOG,
        daily_active.new_devices,
        daily_active_sql.STREAM_NEW_DEVICES,
        {"history": "{}/app_log.parquet"},
    ),
    "decode_log": StreamJobCase(RAW_LOG, logs.decoded_log, logs_sql.LOG_DECODE),
    "deduplicate_log": StreamJobCase(
        TYPED_LOG, logs.distinct_log, logs_sql.STREAM_LOG_DEDUP
    ),
    "channel_traffic": StreamJobCase(
        TYPED_LOG,
        traffic.channel_traffic,
        traffic_sql.STREAM_CHANNEL_TRAFFIC,
        TIME_RANGE,
    ),
    "idle_sessions": StreamJobCase(
        TYPED_LOG, traffic.all_sessions, traffic_sql.STREAM_IDLE_SESSIONS, TIME_RANGE
    ),
    "daily_active_takeover": StreamJobCase(
        RAW_LOG,
        daily_active.daily_active_rows,
        daily_active_sql.DAU_RESUME_FROM_OFFSETS,
        OFFSETS | {"restart": daily_active.TAKEOVER_TIME},
    ),
    "daily_active_cutover": StreamJobCase(
        RAW_LOG,
        daily_active.visits_with_origin,
        daily_active_sql.DAU_LOCAL_DAY_CUTOVER,
        {"history": "{}/app_log.parquet", "zone": SHOP_TIMEZONE},
    ),
    "router_takeover": StreamJobCase(
        CHANGES,
        router.routed_since_takeover,
        router_sql.ROUTER_TAKEOVER_JOB,
        OFFSETS | {"restart": router.ROUTER_TAKEOVER_TIME},
    ),
    "sales_by_status": StreamJobCase(
        CHANGES,
        status_sales.sales_by_status,
        status_sales_sql.STREAM_SALES_BY_STATUS,
        {
            "order_history": "{}/order_info.parquet",
            "line_history": "{}/order_detail.parquet",
        },
    ),
    "route_changes": StreamJobCase(
        CHANGES, router.routed_rows, router_sql.CHANGE_ROUTER_JOB
    ),
    "order_wide": StreamJobCase(
        ORDERS | LINES,
        order_wide.wide_lines,
        order_wide_sql.ORDER_WIDE_STREAM_JOB,
        SNAPSHOTS | {"as_of": AS_OF},
    ),
    "changes_to_order_wide": StreamJobCase(
        CHANGES,
        order_wide.ordered_as_of,
        order_wide_sql.CHANGES_TO_ORDER_WIDE_JOB,
        SNAPSHOTS,
    ),
    "match_audit": StreamJobCase(
        ORDERS | LINES, order_wide.leftovers, order_wide_sql.ORDER_MATCH_LEFTOVERS
    ),
    "province_sales": StreamJobCase(
        ORDERS,
        live_sales.province_sales,
        live_sales_sql.STREAM_PROVINCE_SALES,
        SNAPSHOTS,
    ),
    "trending_skus": StreamJobCase(
        LINES, live_sales.trending_skus, live_sales_sql.STREAM_TRENDING_SKUS
    ),
    "first_orders": StreamJobCase(
        ORDERS, live_sales.numbered_orders, live_sales_sql.STREAM_FIRST_ORDERS
    ),
    "payment_match": StreamJobCase(
        ORDERS | PAYMENTS, payments.matched_payments, payments_sql.STREAM_PAYMENT_MATCH
    ),
    "unpaid_orders": StreamJobCase(
        ORDERS | PAYMENTS, payments.unpaid_orders, payments_sql.STREAM_UNPAID_ORDERS
    ),
}


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(run.progress, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def split_into_batches(
    tables: dict, table: str, fractions: tuple, is_takeover: bool = False
) -> list[list[dict]]:
    """Split a table into three batches in ``seq`` order. For a takeover, all already consumed rows go in the first."""
    rows = sorted(tables[table], key=lambda row: row["seq"])
    if is_takeover:
        saved_offsets = [
            row for row in tables["saved_offsets"] if row["topic"] == table
        ]
        max_offset = max(
            row["next_seq"]
            for row in saved_offsets
            if row["group_id"] == HANDOVER_CONSUMER_GROUPS[table]
        )
        consumed_fraction = sum(row["seq"] < max_offset for row in rows) / len(rows)
        fractions = (
            0,
            *(
                consumed_fraction + (1 - consumed_fraction) * end
                for end in fractions[1:-1]
            ),
            1,
        )
    return [
        rows[ceil(len(rows) * start) : ceil(len(rows) * end)]
        for start, end in pairwise(fractions)
    ]


@pytest.mark.parametrize("shop", ["awkward", "extreme"])
@pytest.mark.parametrize("name", CASES)
def test_resumed_job_matches_reference_sql(
    spark, request, tmp_path_factory, with_siblings, name, shop
):
    datasets = {
        s: [request.getfixturevalue(f"{s}_{suffix}") for suffix in ("tables", "dir")]
        for s in ("awkward", "extreme")
    }

    def check_case(name: str, shop: str) -> None:
        case, (tables, data_dir), work_dir = (
            CASES[name],
            datasets[shop],
            tmp_path_factory.mktemp(f"{name}-{shop}"),
        )
        run = Run(
            f"{work_dir}/output", f"{work_dir}/progress", drain=True, compact_every=2
        )
        job_kwargs = {
            key: v.format(data_dir) if isinstance(v, str) else v
            for key, v in case.arguments.items()
        }
        sources = {
            key: f"{work_dir}/{table}.parquet" for key, table in case.streams.items()
        }
        for run_index in range(3):
            for table, fractions in zip(case.streams.values(), SPLIT_FRACTIONS):
                append_to_tables(
                    work_dir,
                    **{
                        table: split_into_batches(
                            tables, table, fractions, "offsets" in job_kwargs
                        )[run_index]
                    },
                )
            if run_index == 2:
                delete_last_commit(run)
            getattr(Jobs(spark.newSession(), run), name)(
                **sources, **job_kwargs
            ).awaitTermination()
        assert_matches_sql(case.read(spark, run.output), data_dir, case.sql)

    with_siblings(check_case)


def test_router_and_downstream_order_wide_job_resume_independently(
    spark, extreme_tables, extreme_dir, tmp_path
):
    router_run, order_wide_run = (
        Run(f"{tmp_path}/{job}", f"{tmp_path}/{job}-progress", drain=True)
        for job in ("a", "b")
    )
    DimensionStore(spark, router_run.output).load(
        {table: read_table(spark, extreme_dir, table) for table in DIMENSION_TABLES}
    )
    for batch in split_into_batches(extreme_tables, "ods_base_db", SPLIT_FRACTIONS[0]):
        feed_path = (
            f"{append_to_tables(tmp_path, ods_base_db=batch)}/ods_base_db.parquet"
        )
        Jobs(spark, router_run).route_changes(feed_path).awaitTermination()
    for _ in range(2):
        downstream_launcher = Jobs(spark, order_wide_run, {"maxFilesPerTrigger": "2"})
        downstream_launcher.order_wide_behind_router(
            router_run.output, as_of=AS_OF
        ).awaitTermination()
        delete_last_commit(order_wide_run)
    wide_df = order_wide.wide_lines(spark, order_wide_run.output)
    assert_matches_sql(wide_df, extreme_dir, order_wide_sql.ORDER_WIDE_BEHIND_ROUTER)
