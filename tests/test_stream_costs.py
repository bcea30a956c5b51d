"""Check that streaming jobs avoid redundant computation, scans and shuffles. Edge-case rows are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from shoptide.functions.keys import digest
from shoptide.operators.changes import DIMENSION_TABLES
from shoptide.operators.slices import TimeSlices
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.tables import Table
from shoptide.sources.tables import read_table
from shoptide.streaming import logs, logs_sql, order_wide
from shoptide.streaming.jobs import Jobs
from tests.support import (
    NOON,
    append_to_tables,
    assert_matches_sql,
    assert_rows,
    get_cached_relations,
    make_change_record,
    line,
    make_messages,
    order,
    physical_plan,
    count_scanned_rows,
    splitting,
    list_data_files,
    view,
)


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function, recording ``capture(*args)`` just before each call."""

    def install_spy(target: object, name: str, capture: Callable) -> list:
        original, captured = getattr(target, name), []

        def spy(*args, **kwargs):
            captured.append(capture(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return captured

    return install_spy


def test_changes_to_order_wide_parses_changes_orders_and_lines_once(
    spark, tmp_path, watch
):
    feed = make_messages(
        make_change_record(
            "order_info",
            {"id": 1, "user_id": 7, "create_time": NOON},
            {"id": 2, "create_time": NOON},
            {"id": 3},
        ),
        make_change_record("user_info", {"id": 7, "gender": None}),
        make_change_record(
            "order_info", {"id": 4, "user_id": 7, "create_time": NOON}, {"id": None}
        ),
        make_change_record(
            "order_detail",
            *[{"id": 10 * order_id, "order_id": order_id} for order_id in (1, 2, 3, 4)],
            {"id": 50},
        ),
        {"payload": None},
    )
    data_dir = append_to_tables(
        tmp_path,
        ods_base_db=feed * 2,
        user_info=[{"id": 7, "gender": "F"}] * 2,
        base_province=[],
    )
    cached_changes = watch(
        order_wide, "route", lambda changes_df, *_: get_cached_relations(changes_df)
    )
    cached_orders = watch(
        DimensionStore,
        "as_of",
        lambda _, orders_df, *__: get_cached_relations(orders_df),
    )
    cached_lines = watch(
        order_wide,
        "_match_batch",
        lambda _, lines_df, *__: get_cached_relations(lines_df),
    )
    result_df = order_wide.changes_to_order_wide_job(spark, data_dir)
    assert_rows(
        result_df.select("detail_id", "user_gender"), [(10, "F"), (20, None), (40, "")]
    )
    assert [
        is_materialized for ((_, is_materialized),) in cached_changes + cached_lines
    ] == [True, True]
    assert ["user_id" in columns for ((columns, _),) in cached_orders] == [True]


def test_dimension_column_lookup_skips_cells_of_other_columns(spark, tmp_path):
    users = [
        {"id": n, "login_name": "l", "nick_name": "n", "user_level": "1", "gender": "F"}
        for n in range(20_000)
    ]
    edge_case_users = [users[0], {"id": -1}, {"id": None, "gender": ""}]
    data_dir = append_to_tables(
        tmp_path,
        user_info=users + edge_case_users,
        base_province=[{"id": 1, "name": "p"}],
    )
    store = DimensionStore(spark, data_dir)
    store.load(
        {table: read_table(spark, data_dir, table) for table in DIMENSION_TABLES}
    )
    genders_df = store.stored_cells("user_info").filter("column_name = 'gender'")
    assert_rows(genders_df.groupBy("value").count(), [("F", 20_001), ("", 1)])
    assert count_scanned_rows(genders_df) < 2 * len(users)


def test_order_wide_caches_input_batch_and_output_rows(spark, tmp_path, watch):
    orders = make_messages(
        order(1, user_id=7), order(2), order(3, create_time=None), order(None)
    )
    lines = make_messages(
        line(10, 2),
        line(10, 1),
        line(20, 2),
        line(30, 3),
        line(40, None),
        line(None, 1),
    )
    users = [{"id": 7, "gender": "F"}, {"id": None, "gender": "M"}]
    data_dir = append_to_tables(
        tmp_path,
        order_info=orders * 2,
        order_detail=lines * 2,
        user_info=users,
        base_province=[],
    )
    cached_batches = watch(
        order_wide,
        "_match_batch",
        lambda orders_df, *_: get_cached_relations(orders_df),
    )
    writes = watch(
        Table,
        "append",
        lambda table, df: (table.path.rpartition("/")[2], get_cached_relations(df)),
    )
    result_df = order_wide.order_wide_stream_job(spark, data_dir)
    assert_rows(
        result_df.select("detail_id", "order_id", "user_gender"),
        [(10, 1, "F"), (20, 2, None), (None, 1, "F")],
    )
    assert [
        is_materialized
        for ((_, is_materialized),) in [*cached_batches, dict(writes)["line_dates"]]
    ] == [True, True]


def test_log_dedup_drops_duplicates_before_shuffle_and_does_not_shuffle_digests(
    spark, tmp_path, watch
):
    plans = watch(
        Table, "append", lambda table, df: physical_plan(table._writer(df)._df)
    )
    logs.stream_log_dedup(
        spark, append_to_tables(tmp_path, app_log=make_messages(view("m", 0)))
    )
    (shuffle_plan,) = [plan[plan.index("Exchange") :] for plan in plans]
    assert "digest" not in shuffle_plan
    assert shuffle_plan.rindex("Exchange") < shuffle_plan.index(
        "row_number(), 1, Partial"
    )


def test_edge_case_log_rows_are_deduplicated_and_stored_with_digests(
    spark, run, tmp_path
):
    distinct_rows = [
        {},
        {"page": {}},
        {"mid": ""},
        {"ts": -1},
        view(None, 0),
        view("m", 0),
        view("m ", 0),
        view("M", 0),
    ]
    for batch in (
        make_messages(*distinct_rows * 2) * 2,
        [],
        make_messages(*distinct_rows, first_seq=100),
    ):
        Jobs(spark, run).deduplicate_log(
            f"{append_to_tables(tmp_path, app_log=batch)}/app_log.parquet"
        ).awaitTermination()
    deduped_df = logs.distinct_log_table(spark, run.output).read()
    assert_rows(
        deduped_df.select("seq"), [(seq + 1,) for seq in range(len(distinct_rows))]
    )
    content_columns = [
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        "page",
        "start_entry",
        "err_msg",
        "ts",
    ]
    content_columns += [
        "page.page_id",
        "page.last_page_id",
        "page.item",
        "page.during_time",
    ]
    assert_rows(
        deduped_df.select("digest_high", "digest_low"),
        deduped_df.select(
            digest(content_columns, 0), digest(content_columns, 1)
        ).collect(),
    )


@pytest.mark.parametrize(
    "session, files", [(lambda spark: spark, 4), (splitting, 16 + 3)]
)
def test_log_dedup_shuffles_and_sorts_once_and_limits_file_count(
    spark, run, tmp_path, watch, session, files
):
    plans = watch(
        Table, "append", lambda table, df: physical_plan(table._writer(df)._df)
    )
    views = [view(f"m{i % 7}", i * 500) for i in range(500)]
    data_dir = append_to_tables(tmp_path, app_log=make_messages(*views, *views[::10]))
    Jobs(session(spark), run).deduplicate_log(
        f"{data_dir}/app_log.parquet"
    ).awaitTermination()
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 1)
    ]
    assert len(list_data_files(run.output)) <= files
    assert_rows(
        logs.distinct_log_table(spark, run.output).scan().select("seq"),
        [(seq + 1,) for seq in range(500)],
    )


@pytest.mark.parametrize(
    "hot_time, hot_key",
    [("NULL", "id"), ("7777", "id"), ("NULL", "NULL"), ("7777", "-1")],
)
def test_time_slices_are_not_skewed_by_hot_timestamps_or_duplicates(
    spark, hot_time, hot_key
):
    columns = [
        f"IF(id % 5 = 0, {hot_value}, id) AS {name}"
        for name, hot_value in (("ts", hot_time), ("key", hot_key))
    ]
    df = splitting(spark).range(20_000).selectExpr("id", *columns)
    keys = ["ts", "key"]
    slices = TimeSlices.of(df, "ts")
    candidates_df = slices.thinned(df, keys, ["id"])
    deduped_df = slices.firsts(candidates_df, keys, ["id"])
    partition_sizes = [
        size
        for _, size in deduped_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == candidates_df.count()
        and max(partition_sizes) < 1.2 * 20_000 / 16
    )
    assert_rows(deduped_df.select(*keys, "id"), df.groupBy(*keys).min("id").collect())


def test_edge_case_log_rows_are_deduplicated_across_slices_and_batches(
    spark, run, tmp_path
):
    timestamps = [None, 0, -1, -(2**63), 2**63 - 1, 2**63 - 2]
    edge_case_rows = [
        {"ts": ts, "mid": mid, "page": page}
        for ts in timestamps
        for mid in (None, "")
        for page in (None, {})
    ]
    rows = [*edge_case_rows, *[view("m", i * 500) for i in range(300)]]
    duplicates = make_messages(*rows[::2] * 2, first_seq=1000) * 2
    for batch in (
        duplicates,
        [],
        make_messages(*rows[::3]),
        make_messages(*rows, first_seq=2000),
    ):
        data_dir = append_to_tables(tmp_path, app_log=batch)
        Jobs(splitting(spark), run).deduplicate_log(
            f"{data_dir}/app_log.parquet"
        ).awaitTermination()
    assert_matches_sql(
        logs.distinct_log(spark, run.output), data_dir, logs_sql.STREAM_LOG_DEDUP
    )
