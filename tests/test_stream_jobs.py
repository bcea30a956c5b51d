"""Test the operational behavior of streaming jobs. Malformed payloads are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.defaults import VALID_DATE_START, VALID_DATE_END
from shoptide.operators.changes_sql import CHANGES_CTE
from shoptide.plans.active_devices import active_by_hour
from shoptide.plans.dimensions import publish_snapshots
from shoptide.sinks import tables
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.results import daily_active_table, order_wide_table
from shoptide.sinks.topics import FACT_MESSAGE_SCHEMA, publish
from shoptide.sources.snapshots import Snapshots
from shoptide.streaming import (
    daily_active,
    logs,
    order_wide,
    payments,
    router,
    status_sales,
    traffic,
)
from shoptide.streaming.jobs import Jobs
from shoptide.streaming.runner import unreadable_messages_table
from shoptide.streaming.takeover import consumer_offsets_table
from tests.support import (
    append_to_tables,
    assert_rows,
    at,
    make_change_record,
    line,
    make_log_record,
    make_messages,
    to_epoch_ms,
    order,
    sql_rows,
    list_data_files,
    to_utc,
    view,
)

HOUR, DAY = 3600, 86400
TIME_RANGE = VALID_DATE_START, VALID_DATE_END


@pytest.fixture
def send(tmp_path):
    """Return a helper that appends a file of messages to each named table and returns the table paths."""
    sent_count = 0

    def append_messages(**rows_by_table: list[dict]) -> list[str]:
        nonlocal sent_count
        for table, rows in rows_by_table.items():
            append_to_tables(
                tmp_path, **{table: make_messages(*rows, first_seq=sent_count + 1)}
            )
            sent_count += len(rows)
        return [f"{tmp_path}/{table}.parquet" for table in rows_by_table]

    return append_messages


@pytest.fixture
def jobs(spark, run) -> Jobs:
    return Jobs(spark, run)


@pytest.fixture
def looked_up(monkeypatch) -> list:
    """Record the rows looked up in any non-empty keyed table."""
    original_near = tables.KeyedTable.near
    lookup_rows = []

    def spy_near(table, df, *keys):
        lookup_rows.extend(df.collect() if table.partitions() else [])
        return original_near(table, df, *keys)

    monkeypatch.setattr(tables.KeyedTable, "near", spy_near)
    return lookup_rows


def await_query(query):
    query.awaitTermination()
    return query


def test_live_job_triggers_every_five_seconds_and_stores_rejected_records(
    spark, run, send
):
    source = send(ods_base_log=[make_log_record("m", 0), {"payload": "{"}])
    query = Jobs(spark, replace(run, drain=False)).daily_active(*source)
    try:
        query.processAllAvailable()
        assert query.isActive and run.interval == "5 seconds"
    finally:
        query.stop()
    table = daily_active_table(spark, run.output)
    assert_rows(table.read().select("mid"), [("m",)])
    assert_rows(
        logs.rejected_records_table(table).scan().select("reason", "payload"),
        [("not_json", "{")],
    )


def test_batch_is_not_committed_when_write_fails(spark, jobs, send, monkeypatch):
    def fail_write(*_):
        raise OSError("made-up crash")

    source = send(ods_base_log=[make_log_record("m", 0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables.KeyedTable, "insert_new", fail_write)
        await_query(jobs.daily_active(*source))
    await_query(jobs.daily_active(*source))
    assert_rows(
        daily_active_table(spark, jobs.run.output).scan().select("mid"), [("m",)]
    )


def test_stored_counts_reject_a_different_checkpoint(spark, jobs, send):
    source = send(order_info=[order(1, user_id=1)])
    await_query(jobs.first_orders(*source))
    with pytest.raises(ValueError, match="another checkpoint"):
        Jobs(
            spark, replace(jobs.run, progress=f"{jobs.run.progress}-new")
        ).first_orders(*source)


def test_published_topics_reject_a_different_checkpoint(spark, jobs, send):
    source = send(ods_base_db=[make_change_record("order_info", {"id": 1})])
    await_query(jobs.route_changes(*source))
    with pytest.raises(
        ValueError, match="topics counts the batches of another checkpoint"
    ):
        Jobs(
            spark, replace(jobs.run, progress=f"{jobs.run.progress}-new")
        ).route_changes(*source)


def test_scheduled_runs_trigger_compaction(spark, run, send):
    for mid in "abcd":
        await_query(
            Jobs(spark, replace(run, compact_every=2)).daily_active(
                *send(ods_base_log=[make_log_record(mid, 0)])
            )
        )
    assert len(list_data_files(daily_active_table(spark, run.output).path)) == 2


def test_hourly_visits_looks_up_counted_devices_only_for_closed_days(
    spark, jobs, send, looked_up
):
    later_records = [make_log_record("a", 9 * DAY)]
    for batch in (
        [make_log_record("a", 0)],
        [make_log_record("a", 1), *later_records],
        later_records,
        [make_log_record(mid, 2) for mid in "ab"],
    ):
        await_query(jobs.hourly_visits(*send(ods_base_log=batch)))
    assert sorted(row.seq for row in looked_up if "mid" in row) == [5, 6]
    assert_rows(
        daily_active.hourly_curve(spark, jobs.run.output).select("new_devices"),
        [(2,), (1,)],
    )


def test_daily_active_batch_does_not_look_up_stored_rows(spark, jobs, send, looked_up):
    for seconds in (5, 0):
        await_query(
            jobs.daily_active(*send(ods_base_log=[make_log_record("a", seconds)]))
        )
    assert_rows(daily_active_table(spark, jobs.run.output).read().select("seq"), [(1,)])
    assert looked_up == []


def test_on_time_duplicates_are_dropped_on_write_and_late_duplicates_on_read(
    spark, jobs, send, looked_up
):
    for seconds in (0, 60, DAY):
        await_query(
            jobs.deduplicate_log(
                *send(app_log=[view("m", 0) | {"arrived_at": at(seconds)}])
            )
        )
    table = logs.distinct_log_table(spark, jobs.run.output)
    assert [row.seq for row in looked_up] == [2] and table.scan().filter(
        "seq = 2"
    ).isEmpty()
    assert_rows(table.read().select("seq"), [(1,)])
    table.compact(crowded_at=2)
    assert_rows(table.scan().select("seq"), [(1,)])


def test_cutover_counts_each_device_once_per_local_day(spark, jobs, send):
    (history_path,) = send(
        app_log=[
            view("old", 4 * HOUR + 60),
            view("old", 4 * HOUR),
            view("old", 4 * HOUR - 1),
        ]
    )
    source = send(
        ods_base_log=[
            make_log_record("old", 0),
            make_log_record("new", 5 * HOUR),
            make_log_record("new", 4 * HOUR),
        ]
    )
    await_query(jobs.daily_active_cutover(*source, history_path, "Asia/Shanghai"))
    visits_df = daily_active.visits_with_origin(spark, jobs.run.output).select(
        "dt", "hr", "mid", "origin"
    )
    expected_history = [
        ("2025-02-22", "23", "old", "history"),
        ("2025-02-23", "00", "old", "history"),
    ]
    assert_rows(visits_df, [*expected_history, ("2025-02-23", "01", "new", "live")])
    assert daily_active_table(spark, jobs.run.output).scan().count() == 3
    assert_rows(
        active_by_hour(spark, jobs.run.output, "2025-02-23"), [("00", 1), ("01", 1)]
    )
    with pytest.raises(ValueError, match="cut in Asia/Shanghai"):
        jobs.daily_active_cutover(*source, history_path)
    with pytest.raises(ValueError, match="not a time zone"):
        jobs.daily_active(*source, "Asia/Atlantis")


def test_router_takeover_does_not_republish_facts_or_revert_dimensions(
    spark, jobs, send, tmp_path
):
    leading_partition = {"partition_no": 1}
    source = send(
        ods_base_db=[
            make_change_record("order_info", {"id": 1}),
            make_change_record(
                "user_info", {"id": 7, "gender": "stale", "birthday": "new"}
            ),
            make_change_record("order_info", {"id": 2}),
            make_change_record("user_info", {"id": 7, "gender": "done"}, {"id": 8})
            | leading_partition,
        ]
    )
    consumer_group = {"topic": "ods_base_db", "group_id": "base_db_group"}
    saved_offsets = [
        consumer_group | {"partition_no": 0, "next_seq": 2},
        consumer_group | leading_partition | {"next_seq": 5},
    ]
    offsets_path = f"{append_to_tables(tmp_path, saved_offsets=saved_offsets)}/saved_offsets.parquet"
    output_dir = jobs.run.output
    await_query(jobs.router_takeover(*source, offsets_path, restart=to_utc(at(0))))
    files_before = list_data_files(output_dir)
    await_query(jobs.router_takeover(*source, offsets_path, restart=to_utc(at(0))))
    expected_user = (
        "DIM_USER_INFO",
        4,
        0,
        7,
        [("birthday", "new"), ("gender", "done"), ("id", "7")],
    )
    assert_rows(
        router.routed_since_takeover(spark, output_dir),
        [("DWD_ORDER_INFO_I", 3, 0, 2, [("id", "2")]), expected_user],
    )
    assert_rows(
        consumer_offsets_table(spark, output_dir)
        .read()
        .select("partition_no", "next_seq"),
        [(0, 4)],
    )
    assert list_data_files(output_dir) == files_before


def test_sales_by_status_applies_order_changes_without_rewriting_other_partitions(
    spark, jobs, send
):
    old_order_fields = {"create_time": "2025-01-01 00:00:00", "order_status": "done"}
    lines = [
        line(10 * n, n, sku_id=5, sku_num=2, split_total_amount=0.1 * n)
        for n in (1, 2, 3)
    ]
    history_paths = send(
        order_info=[
            order(1, order_status="unpaid"),
            order(2),
            order(3, **old_order_fields),
        ],
        order_detail=lines,
    )
    await_query(jobs.sales_by_status(*send(ods_base_db=[]), *history_paths))
    files_before = list_data_files(
        f"{jobs.run.output}/sales_by_status/create_date=2025-01-01"
    )
    feed = [
        make_change_record(
            "order_info",
            {"id": 1, "order_status": "paid", "create_time": at(0)},
            kind="UPDATE",
        ),
        make_change_record(
            "order_detail",
            {
                "id": 11,
                "order_id": 1,
                "sku_id": 5,
                "sku_num": "x",
                "split_total_amount": 7,
            },
        ),
        make_change_record("order_detail", {"id": 20}, kind="DELETE"),
    ]
    await_query(jobs.sales_by_status(*send(ods_base_db=feed), *history_paths))
    expected_sales = [
        ("2025-02-22", "paid", 5, 2, 2, 7.1),
        ("2025-01-01", "done", 5, 1, 2, 0.3),
    ]
    assert_rows(status_sales.sales_by_status(spark, jobs.run.output), expected_sales)
    assert (
        list_data_files(f"{jobs.run.output}/sales_by_status/create_date=2025-01-01")
        == files_before
    )


def test_running_job_compacts_its_tables(spark, run, send):
    for mid in "abc":
        source = send(ods_base_log=[make_log_record(mid, 0), make_log_record("a", 1)])
    await_query(
        Jobs(
            spark, replace(run, compact_every=2), {"maxFilesPerTrigger": "1"}
        ).daily_active(*source)
    )
    table = daily_active_table(spark, run.output)
    assert_rows(table.read().select("mid", "seq"), [("a", 1), ("b", 3), ("c", 5)])
    assert_rows(table.scan().select("seq"), [(1,), (3,), (5,), (6,)])
    assert len(list_data_files(table.path)) == 2


def test_takeover_skips_known_devices_and_saves_offsets(spark, jobs, send, tmp_path):
    untracked_partition = {"partition_no": 1}
    records = [
        make_log_record("known", 0),
        make_log_record("known", 1),
        make_log_record("new", 2),
    ]
    source = send(
        ods_base_log=[
            *records,
            make_log_record("unread", 3) | untracked_partition,
            make_log_record("after", 5) | untracked_partition,
        ]
    )
    saved_offset = {
        "topic": "ods_base_log",
        "group_id": "dau_group",
        "partition_no": 0,
        "next_seq": 2,
    }
    offsets_path = f"{append_to_tables(tmp_path, saved_offsets=[saved_offset])}/saved_offsets.parquet"
    await_query(
        jobs.daily_active_takeover(*source, offsets_path, restart=to_utc(at(5)))
    )
    send(
        ods_base_log=[
            make_log_record("known", 6),
            make_log_record("new", 7),
            make_log_record("unread", 8),
        ]
    )
    await_query(
        jobs.daily_active_takeover(*source, offsets_path, restart=to_utc(at(5)))
    )
    output_dir = jobs.run.output
    files_before = list_data_files(jobs.run.output)
    await_query(
        jobs.daily_active_takeover(*source, offsets_path, restart=to_utc(at(5)))
    )
    assert list_data_files(output_dir) == files_before
    inserted_df = daily_active_table(spark, output_dir).read()
    assert_rows(
        inserted_df.select("mid", "seq"), [("new", 3), ("after", 5), ("unread", 8)]
    )
    assert_rows(
        consumer_offsets_table(spark, output_dir)
        .read()
        .select("partition_no", "next_seq"),
        [(0, 9), (1, 6)],
    )


def test_state_is_evicted_for_closed_days_but_not_by_future_timestamps(
    spark, jobs, send
):
    future_record = make_log_record("ahead", 3650 * DAY) | {"arrived_at": at(0)}
    batches = [
        [make_log_record("a", 0), future_record],
        [make_log_record("b", 1)],
        [make_log_record("c", 2), make_log_record("a", 5 * DAY)],
        [make_log_record("a", 5 * DAY + 1)],
    ]
    for batch in batches:
        query = await_query(jobs.hourly_visits(*send(ods_base_log=batch)))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_rows(
        daily_active.hourly_curve(spark, jobs.run.output).select("running_total"),
        [(3,), (1,), (1,)],
    )


def test_deduplication_keeps_similar_but_distinct_rows(spark, jobs, send):
    distinct_rows = [
        {},
        {"page": {}},
        {"page": {"page_id": "x"}},
        {"page": {"last_page_id": "x"}},
        {"mid": "x"},
        {"uid": "x"},
        {"mid": "x", "uid": ""},
        {"mid": "", "uid": "x"},
        {"err_msg": "x" * 20_000 + "a"},
        {"err_msg": "x" * 20_000 + "b"},
    ]
    await_query(jobs.deduplicate_log(*send(app_log=distinct_rows * 2)))
    deduped_df = logs.distinct_log_table(spark, jobs.run.output).scan()
    assert_rows(
        deduped_df.select("seq"), [(seq + 1,) for seq in range(len(distinct_rows))]
    )


def test_sessions_close_once_no_late_view_can_extend_them(spark, jobs, send):
    await_query(
        jobs.idle_sessions(*send(app_log=[view("m", 0), view("m", HOUR)]), *TIME_RANGE)
    )
    assert traffic.closed_sessions(spark, jobs.run.output).collect() == []
    late_view = view("m", HOUR / 2, "payment") | {"arrived_at": at(2 * HOUR)}
    await_query(
        jobs.idle_sessions(*send(app_log=[late_view, view("other", DAY)]), *TIME_RANGE)
    )
    assert_rows(
        traffic.closed_sessions(spark, jobs.run.output),
        [("m", to_epoch_ms(at(0)), to_epoch_ms(at(HOUR)), 3, True)],
    )


def test_far_future_arrival_does_not_drop_on_time_visitors(spark, run, send):
    for batch in (
        [view("ahead", 3 * DAY)],
        [view("a", 0)],
        [view("b", 1)],
        [view("a", 2), view("b", 3)],
    ):
        source = send(app_log=batch)
    await_query(
        Jobs(spark, run, {"maxFilesPerTrigger": "1"}).channel_traffic(
            *source, *TIME_RANGE
        )
    )
    counts_df = traffic.channel_traffic(spark, run.output).select(
        "pv_count", "uv_count", "late_count"
    )
    assert_rows(counts_df, [(1, 1, 0), (4, 2, 0)])


def test_router_counts_rejected_records_by_reason(spark, jobs, send):
    feed = [
        {"payload": "["},
        make_change_record("order_info", kind="ALTER"),
        make_change_record("user_info", {"id": None}, {"id": "x"}),
    ]
    await_query(jobs.route_changes(*send(ods_base_db=feed)))
    assert_rows(
        router.rejection_counts(spark, jobs.run.output),
        [("unreadable", 1), ("no_rows", 1), ("no_key", 2)],
    )


def test_topic_suffix_accepts_any_first_character_of_change_type(spark, jobs, send):
    change_types = ["I", "i", " ", "/", "%", "=", "\n", "\0", "插", "😀"]
    await_query(
        jobs.route_changes(
            *send(
                ods_base_db=[
                    make_change_record("order_info", {"id": 1}, kind=change_type)
                    for change_type in change_types
                ]
            )
        )
    )
    topics_df = router.published_messages(spark, jobs.run.output).select("topic")
    assert_rows(
        topics_df, [(f"DWD_ORDER_INFO_{change_type}",) for change_type in change_types]
    )


def test_later_snapshot_overrides_earlier_snapshot_but_not_cdc_changes(
    spark, jobs, send, tmp_path
):
    (feed_path,) = send(
        ods_base_db=[make_change_record("user_info", {"id": 7, "gender": "changed"})]
    )
    for name, user_ids in [("first", [5, 6, 7]), ("second", [7])]:
        users = [
            {"id": user_id, "gender": name, "birthday": name} for user_id in user_ids
        ]
        publish_snapshots(
            spark,
            Snapshots(append_to_tables(tmp_path / name, user_info=users)),
            feed_path,
            ["user_info"],
        )
    await_query(jobs.route_changes(feed_path))
    stored_df = DimensionStore(spark, jobs.run.output).as_table(
        "user_info", ["gender", "birthday"]
    )
    assert_rows(
        stored_df,
        [(5, "first", "first"), (6, "first", "first"), (7, "changed", "second")],
    )


def test_fact_messages_preserve_row_content_and_ordering(spark, awkward_dir):
    sql = f"""
        WITH {CHANGES_CTE}
        SELECT seq, row_pos, id, 'DWD_' || upper(table_name) || '_' || operation,
               cells[if(table_name = 'order_info', 'id', 'order_id')], cells
        FROM changes WHERE table_name IN ('order_info', 'order_detail', 'payment_info') ORDER BY 4, place"""
    stored_messages = sorted(
        router.fact_messages_keyed(spark, awkward_dir).collect(),
        key=lambda message: message.topic,
    )
    assert [
        (*row[:-1], json.loads(row.message)) for row in stored_messages
    ] == sql_rows(awkward_dir, sql)


@pytest.fixture
def match(jobs, send, tmp_path):
    """Return a helper that sends orders and lines, then runs the wide order job on all available input."""
    snapshots_dir = append_to_tables(tmp_path, user_info=[], base_province=[])
    return lambda orders, lines: await_query(
        jobs.order_wide(*send(order_info=orders, order_detail=lines), snapshots_dir)
    )


def test_orders_and_lines_join_within_window_across_restarts_despite_later_arrivals(
    spark, run, match
):
    match(
        [order(1), order(3), order(4, create_time="soon"), order(5, DAY)],
        [line(20, 2), line(60, 6, 3 * DAY)],
    )
    match([order(2, 600), order(7)], [line(10, 1, 600), line(30, 3, 601), line(40, 4)])
    query = match([], [line(50, 5, DAY + 1), line(70, 7, 5)])
    assert (
        len(query.lastProgress.sources) == 2 and not query.lastProgress.stateOperators
    )
    assert_rows(
        order_wide.wide_lines(spark, run.output).select("detail_id"),
        [(10,), (20,), (50,), (70,)],
    )
    assert_rows(
        order_wide.rejected_orders_table(spark, run.output).scan().select("id"), [(4,)]
    )


def test_malformed_topic_messages_are_quarantined(spark, jobs, tmp_path):
    messages = [
        (1, "DWD_ORDER_INFO_I", json.dumps({"create_time": str(at(0))})),
        (10, "DWD_ORDER_DETAIL_I", '{"order_id":"1"}'),
        (11, "DWD_ORDER_DETAIL_I", '{"order_id":'),
    ]
    rows = [
        (row_id, 0, to_utc(at(0)), row_id, None, payload, topic)
        for row_id, topic, payload in messages
    ]
    publish(
        spark.createDataFrame(rows, f"{FACT_MESSAGE_SCHEMA}, topic STRING"),
        f"{tmp_path}/elsewhere",
        0,
    )
    await_query(
        jobs.order_wide_behind_router(str(tmp_path), topics=f"{tmp_path}/elsewhere")
    )
    table = order_wide_table(spark, jobs.run.output)
    assert_rows(table.read().select("detail_id"), [(10,)])
    assert_rows(
        unreadable_messages_table(table).scan(),
        [("order_detail", 11, '{"order_id":', 0)],
    )


def test_line_moves_partition_when_order_date_changes(spark, run, match):
    table = order_wide_table(spark, run.output)
    match([order(1)], [line(10, 1)])
    for new_date, old_date in [
        ("2025-02-23", "2025-02-22"),
        ("2025-02-22", "2025-02-23"),
    ]:
        match([order(1, 1, create_time=f"{new_date} 00:00:00")], [])
        assert_rows(table.read([new_date]).select("detail_id"), [(10,)])
        assert table.read([old_date]).collect() == []
        assert_rows(table.read().select("create_date"), [(new_date,)])


def test_each_batch_joins_current_dimensions(spark, run, send, tmp_path):
    snapshots_dir = append_to_tables(tmp_path, user_info=[], base_province=[])
    sources = send(order_info=[order(1, user_id=7)], order_detail=[line(10, 1)])
    query = Jobs(spark, replace(run, drain=False, interval="0 seconds")).order_wide(
        *sources, snapshots_dir
    )
    try:
        query.processAllAvailable()
        append_to_tables(tmp_path, user_info=[{"id": 7, "gender": "F"}])
        send(order_detail=[line(11, 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        order_wide.wide_lines(spark, run.output).select("detail_id", "user_gender"),
        [(10, None), (11, "F")],
    )


def test_order_expiry_is_driven_by_payment_arrival_time(spark, jobs, send):
    def make_payment(order_id: int, seconds: int) -> dict:
        return {"id": seconds, "order_id": order_id, "arrived_at": at(seconds)}

    expired_table = payments.expired_orders_table(spark, jobs.run.output)
    orders = [order(order_id, expire_time=str(at(900))) for order_id in (1, 2)]
    await_query(
        jobs.unpaid_orders(*send(order_info=[*orders, order(3, DAY)], payment_info=[]))
    )
    assert expired_table.scan().collect() == []
    for payment_batch in (
        [make_payment(1, 900), make_payment(2, HOUR)],
        [make_payment(9, DAY)],
    ):
        await_query(
            jobs.unpaid_orders(*send(order_info=orders, payment_info=payment_batch))
        )
    assert_rows(expired_table.scan().select("order_id"), [(2,)])
    await_query(
        jobs.unpaid_orders(
            *send(
                order_info=[order(4, expire_time=str(at(900)))],
                payment_info=[make_payment(2, 899)],
            )
        )
    )
    assert_rows(expired_table.read().select("order_id"), [(4,)])
    assert_rows(
        payments.unpaid_orders(spark, jobs.run.output).select("order_id"), [(4,)]
    )
