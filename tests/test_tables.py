"""Test table sinks and the batch jobs that write to them."""

import json
from pathlib import Path

import pytest

from shoptide.operators.changes import SNAPSHOT_TABLES
from shoptide.plans import active_devices, dimensions, order_tables
from shoptide.plans.dimensions_sql import DIMENSION_CELL_UPSERT
from shoptide.plans.order_tables_sql import DAILY_TABLE_UPSERT, ORDER_TABLE_MERGE
from shoptide.sinks import tables
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.results import line_dates_table, order_wide_table
from shoptide.sinks.tables import KeyedTable, Table
from shoptide.sources.tables import read_table
from tests.support import (
    append_to_tables,
    assert_matches_sql,
    assert_rows,
    make_change_record,
    line,
    make_messages,
    order,
    list_data_files,
    view,
)

SCHEMA = "key STRING, value BIGINT, batch BIGINT, day STRING"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["day"],
        keys=["day", "key"],
        version=["batch"],
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_unwritten_table_reads_as_empty(table):
    assert table.read().collect() == table.read(["d1"]).collect() == []
    assert table.read().columns == ["key", "value", "batch", "day"]


def test_upsert_keeps_highest_version_regardless_of_write_order(table, rows):
    table.upsert(rows(("a", 2, 2, "d1"), (None, 5, 1, "d1")))
    table.upsert(rows(("a", 1, 1, "d1"), (None, None, 2, "d1"), ("a", 7, 1, "d2")))
    assert_rows(
        table.read(), [("a", 2, 2, "d1"), (None, None, 2, "d1"), ("a", 7, 1, "d2")]
    )


def test_reinserting_batch_writes_no_new_files(table, rows):
    batch_df = rows(("a", 1, 1, "d1"), (None, 1, 1, "d2"))
    table.insert_new(batch_df)
    files_before = list_data_files(table.path)
    table.insert_new(batch_df)
    assert list_data_files(table.path) == files_before


def test_accumulate_counts_replayed_batch_once(table, rows):
    for batch_id in (0, 1, 1):
        table.accumulate(rows((None, 5, None, "d1")), ["value"], batch_id)
    assert_rows(table.read(), [(None, 10, 1, "d1")])


def seed_table(table, make_df) -> list[tuple]:
    table.append(make_df(("a", 0, 0, "d1"), ("b", 0, 0, "d1"), ("a", 0, 0, "d2")))
    table.append(make_df(("a", 1, 1, "d1")))
    return [("a", 1, 1, "d1"), ("b", 0, 0, "d1"), ("a", 0, 0, "d2")]


def test_compaction_drops_superseded_rows_only_in_partitions_at_file_threshold(
    table, rows
):
    expected_rows = seed_table(table, rows)
    untouched_files = list_data_files(f"{table.path}/day=d2")
    table.compact(crowded_at=2)
    assert_rows(table.scan(), expected_rows)
    assert len(list_data_files(table.path)) == 2 and untouched_files < list_data_files(
        table.path
    )


def test_interrupted_compaction_recovers_without_data_loss(table, rows, monkeypatch):
    def fail_after_delete(self, _df):
        for file in list_data_files(f"{self.path}/day=d1"):
            file.unlink()
        raise OSError("made-up crash")

    expected_rows = seed_table(table, rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_after_delete)
        table.compact(crowded_at=2)
    table.recover()
    table.recover()
    assert_rows(table.scan(), expected_rows)


def test_compaction_limits_partitions_rewritten_per_run(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTED_AT_ONCE", 2)
    for batch_id in range(2):
        table.append(rows(*[("a", 0, batch_id, day) for day in ("d1", "d2", "d3")]))
    for expected_file_count in (4, 3):
        table.compact(crowded_at=2)
        assert len(list_data_files(table.path)) == expected_file_count


def test_dimension_compaction_skips_unchanged_blocks(spark, tmp_path):
    users = [{"id": 1, "gender": "M"}, {"id": 10**9, "gender": "F"}]
    feed = make_messages(make_change_record("user_info", {"id": 1}))
    data_dir = append_to_tables(
        tmp_path, user_info=users, base_province=[], ods_base_db=feed
    )
    dimensions.dimension_cell_upsert(spark, data_dir, data_dir)
    cells_table = DimensionStore(spark, data_dir).cells
    files_before = list_data_files(cells_table.path)
    cells_table.compact(crowded_at=2)
    assert {
        file.parent.name for file in files_before & list_data_files(cells_table.path)
    } == {"block=238"}
    assert_rows(
        DimensionStore(spark, data_dir).as_table("user_info", ["gender"]),
        [(1, "M"), (10**9, "F")],
    )


def test_single_day_backfill_moves_redated_line_without_rewriting_other_files(
    spark, tmp_path
):
    def run_backfill(name: str, day: str, *line_ids: int) -> None:
        orders = make_messages(order(1, create_time=f"{day} 00:00:00"))
        lines = make_messages(*[line(n, 1) for n in line_ids])
        data_dir = append_to_tables(
            tmp_path / name,
            user_info=[],
            base_province=[],
            order_info=orders,
            order_detail=lines,
        )
        order_tables.order_wide_backfill(spark, data_dir, str(tmp_path))

    wide_table = order_wide_table(spark, str(tmp_path))
    dates_table = line_dates_table(spark, str(tmp_path))
    run_backfill("old", "2025-01-01", 10, 20)
    files_before = list_data_files(wide_table.path) | list_data_files(dates_table.path)
    run_backfill("new", "2025-01-02", 30, 10)
    assert files_before < list_data_files(wide_table.path) | list_data_files(
        dates_table.path
    )
    assert_rows(wide_table.read(["2025-01-01"]).select("detail_id"), [(20,)])
    assert_rows(wide_table.read().select("detail_id"), [(10,), (20,), (30,)])


def test_dau_backfill_overwrites_only_affected_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    old_dir = append_to_tables(
        tmp_path / "old",
        app_log=make_messages(view("kept", -86400), view("replaced", 0)),
    )
    new_dir = append_to_tables(
        tmp_path / "new",
        app_log=make_messages(
            view("m", 3600, ch="second"), view("m", 0, ch="earliest")
        ),
    )
    active_devices.dau_backfill(spark, old_dir, output_dir)
    for _ in range(2):
        result_df = active_devices.dau_backfill(spark, new_dir, output_dir).select(
            "dt", "mid", "ch", "hr"
        )
        assert_rows(
            result_df,
            [("2025-02-21", "kept", None, "12"), ("2025-02-22", "m", "earliest", "12")],
        )


def test_live_dau_queries_prune_date_partitions(spark, tmp_path):
    visits = [
        view("a", 0),
        view("b", 0),
        view("c", 3600),
        view("a", -86400),
        view("a", -2 * 86400),
    ]
    output_dir = str(tmp_path / "output")
    active_devices.dau_backfill(
        spark, append_to_tables(tmp_path, app_log=make_messages(*visits)), output_dir
    )
    result_df = active_devices.live_answer(spark, output_dir, "2025-02-22")
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "dt=2025-02-21",
        "dt=2025-02-22",
    }
    assert_rows(
        result_df,
        [
            (f"{hour:02}", *{12: (2, 1), 13: (1, 0)}.get(hour, (0, 0)), 3)
            for hour in range(24)
        ],
    )
    assert_rows(
        active_devices.active_by_hour(spark, output_dir, "2025-02-22"),
        [("12", 2), ("13", 1)],
    )
    assert_rows(active_devices.active_total(spark, output_dir, "2025-02-22"), [(3,)])
    assert_rows(active_devices.active_total(spark, output_dir, "2030-01-01"), [(0,)])
    with pytest.raises(ValueError):
        active_devices.live_answer(spark, output_dir, "2025-02-30")


def test_order_wide_backfill_overwrites_affected_partitions_and_quarantines_undated_orders(
    spark, tmp_path
):
    def run_backfill(name: str, orders: list[dict], lines: list[dict]):
        fact_tables = {
            "order_info": make_messages(*orders),
            "order_detail": make_messages(*lines),
        }
        data_dir = append_to_tables(
            tmp_path / name, user_info=[], base_province=[], **fact_tables
        )
        return order_tables.order_wide_backfill(spark, data_dir, str(tmp_path)).select(
            "detail_id", "create_date"
        )

    run_backfill(
        "old",
        [order(1, create_time="2025-01-01 00:00:00"), order(2)],
        [line(10, 1), line(20, 2)],
    )
    for name in ("new", "again"):
        result_df = run_backfill(
            name,
            [order(3), order(4), order(4, create_time="")],
            [line(30, 3, 90_000), line(40, 4)],
        )
        assert_rows(result_df, [(10, "2025-01-01"), (30, "2025-02-22")])
        assert_rows(
            order_tables.undated_orders_table(spark, str(tmp_path))
            .scan()
            .select("id", "seq"),
            [(4, 3)],
        )


@pytest.mark.parametrize(
    "job, sql",
    [
        (dimensions.dimension_cell_upsert, DIMENSION_CELL_UPSERT),
        (order_tables.order_table_merge, ORDER_TABLE_MERGE),
        (order_tables.daily_table_upsert, DAILY_TABLE_UPSERT),
    ],
    ids=["cells", "orders", "lines"],
)
def test_upsert_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), awkward_dir, sql)


def test_load_lines_does_not_rewrite_other_partitions(spark, tmp_path):
    def load_batch(batch_id: int, *lines: dict) -> None:
        data_dir = append_to_tables(
            tmp_path / str(batch_id),
            order_detail=make_messages(*lines, first_seq=10 - batch_id),
        )
        order_tables.load_lines(
            read_table(spark, data_dir, "order_detail"), str(tmp_path), batch_id
        )

    first_day = "2025-01-01 00:00:00"
    second_day = "2025-01-02 00:00:00"
    load_batch(1, line(1, 1, create_time=first_day), line(1, 1, create_time=second_day))
    files_before = list_data_files(tmp_path / "daily_lines" / "create_date=2025-01-01")
    load_batch(2, line(1, None, create_time=second_day), line(2, 1))
    stored_df = order_tables.daily_lines_table(spark, str(tmp_path)).read()
    assert_rows(
        stored_df.select("create_date", "order_id"),
        [("2025-01-01", 1), ("2025-01-02", None)],
    )
    assert (
        list_data_files(tmp_path / "daily_lines" / "create_date=2025-01-01")
        == files_before
    )
    assert_rows(
        order_tables.undated_lines_table(spark, str(tmp_path)).scan().select("id"),
        [(2,)],
    )


def test_dimensions_support_column_level_upserts_and_row_key_lookups(spark, tmp_path):
    feed = make_messages(
        make_change_record(
            "user_info", {"id": 105, "gender": None, "extra": "x"}, kind="DELETE"
        )
    )
    users = [{"id": 105, "gender": "M", "birthday": "2000-01-01"}, {"id": 5}]
    data_dir = append_to_tables(
        tmp_path, user_info=users, base_province=[], ods_base_db=feed
    )
    dimensions.dimension_cell_upsert(spark, data_dir, data_dir)
    (user_row,) = dimensions.dimension_row(
        spark, data_dir, "user_info", "5010000000"
    ).collect()
    assert dict(user_row.fields) == {
        "id": "105",
        "gender": "",
        "birthday": "2000-01-01",
        "extra": "x",
    }
    assert dimensions.dimension_row(spark, data_dir, "user_info", "9").collect() == []
    assert_rows(
        DimensionStore(spark, data_dir).as_table("user_info", ["gender"]),
        [(105, ""), (5, None)],
    )


def test_snapshot_messages_round_trip_source_rows(spark, awkward_dir, awkward_tables):
    published_messages = dimensions.dimension_bootstrap_job(
        spark, awkward_dir
    ).collect()
    snapshot_rows = {
        (table, row["id"]): row
        for table in SNAPSHOT_TABLES
        for row in awkward_tables[table]
    }
    assert sorted(
        (message.table_name, message.id) for message in published_messages
    ) == sorted(snapshot_rows)
    for table, row_id, change_type, field_names, message in published_messages:
        non_null_fields = {
            name: value
            for name, value in snapshot_rows[table, row_id].items()
            if value is not None
        }
        assert json.loads(message) == {
            "table": table,
            "type": "INSERT",
            "pkNames": ["id"],
            "data": [non_null_fields],
        }
        assert (change_type, field_names) == ("INSERT", sorted(non_null_fields))
