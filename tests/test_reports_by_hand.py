"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from shoptide.plans import (
    active_devices,
    dimensions,
    order_health,
    sales,
    traffic_panels,
)
from shoptide.plans.item_search import item_search_listed_words
from shoptide.streaming.order_wide import order_wide_behind_router
from tests.support import (
    NOON,
    append_to_tables,
    assert_rows,
    at,
    make_change_record,
    line,
    make_messages,
    order,
    view,
)

HOUR, DAY = 3600, 86400


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes each table's rows as sequenced messages and returns the data directory."""
    return lambda **rows_by_table: append_to_tables(
        tmp_path,
        **{table: make_messages(*rows) for table, rows in rows_by_table.items()}
    )


def test_sales_rollup(spark, tables):
    orders = [
        order(1, user_id=7, province_id=1),
        order(2, user_id=7, province_id=2),
        order(3, create_time=""),
    ]
    line_values = [
        (10, 1, 1, 2, 9.0),
        (10, 1, 1, 2, 10.0),
        (11, 1, 2, 1, 5.0),
        (20, 2, 1, None, 1.0),
        (30, 3, 1, 9, 99.0),
    ]
    lines = [
        line(*ids, sku_id=sku, sku_num=units, split_total_amount=amount)
        for *ids, sku, units, amount in line_values
    ]
    data_dir = tables(
        order_info=orders,
        order_detail=lines,
        sku_info=[{"id": 1, "category_name": "tea"}],
    )
    day = "2025-02-22"
    expected = [
        (0, None, None, None, 3, 2, 1, 3, 16.0),
        (1, day, None, None, 3, 2, 1, 3, 16.0),
        (2, day, 1, None, 2, 1, 1, 3, 15.0),
        (2, day, 2, None, 1, 1, 1, 0, 1.0),
        (3, day, 1, "tea", 1, 1, 1, 2, 10.0),
        (3, day, 1, None, 1, 1, 1, 1, 5.0),
        (3, day, 2, "tea", 1, 1, 1, 0, 1.0),
    ]
    assert_rows(sales.sales_rollup(spark, data_dir), expected)


def test_user_dimension_history(spark, tables):
    changes = [
        make_change_record("user_info", {"id": 7, "nick_name": "no version"}),
        make_change_record(
            "user_info",
            {"id": 7, "user_level": 2},
            {"id": 7, "user_level": 3},
            {"id": 8, "gender": "F"},
        ),
        make_change_record("user_info", {"id": 7, "gender": None}),
    ]
    data_dir = tables(
        user_info=[{"id": 7, "gender": "M", "user_level": "1"}], ods_base_db=changes
    )
    expected = [
        (7, 1, "M", None, "1", None, 2),
        (7, 2, "M", None, "3", 2, 3),
        (7, 3, "", None, "3", 3, None),
        (8, 1, "F", None, None, 2, None),
    ]
    assert_rows(dimensions.user_dimension_history(spark, data_dir), expected)


def test_order_status_flow(spark, tables):
    status_updates = [
        (1, "unpaid", 0),
        (2, "unpaid", 0),
        (1, "paid", 10),
        (2, "paid", 30),
        (1, "unpaid", 40),
        (1, "done", 100),
    ]
    changes = [
        make_change_record(
            "order_info", {"id": order_id, "order_status": status}, seconds=seconds
        )
        for order_id, status, seconds in status_updates
    ]
    transitions = order_health.order_status_flow(spark, tables(ods_base_db=changes))
    assert_rows(
        transitions,
        [("unpaid", "paid", 2, 20.0, 30.0), ("paid", "done", 1, 90.0, 90.0)],
    )


def test_order_payment_check(spark, tables):
    payment_values = [
        (1, 1, 10.0),
        (1, 1, 10.0),
        (2, 2, 4.0),
        (3, 3, 10.0),
        (4, 3, 10.0),
        (5, 9, 1.0),
    ]
    payments = [
        {"id": payment_id, "order_id": order_id, "total_amount": amount}
        for payment_id, order_id, amount in payment_values
    ]
    data_dir = tables(
        order_info=[order(order_id, total_amount=10.0) for order_id in (1, 2, 3, 4)],
        payment_info=payments,
    )
    expected = [
        (2, 1, 4.0, 10.0, "underpaid"),
        (3, 2, 20.0, 10.0, "overpaid"),
        (9, 1, 1.0, None, "no_order"),
    ]
    assert_rows(order_health.order_payment_check(spark, data_dir), expected)


def test_dau_live_drift(spark, tables):
    out_of_order_views = [
        view("shifted", 0),
        view("shifted", -HOUR) | {"arrived_at": at(60)},
    ]
    data_dir = tables(
        app_log=[
            view("prompt", 0),
            *out_of_order_views,
            view("late", 0) | {"arrived_at": at(12 * HOUR)},
        ]
    )
    assert_rows(
        active_devices.dau_live_drift(spark, data_dir), [("2025-02-22", 3, 1, 1)]
    )


def test_sku_view_conversion(spark, tables):
    view_values = [
        ("7", "5", 0),
        ("7", "5", 0),
        ("8", "5", 1),
        ("", "5", 0),
        ("7", "05", 0),
        ("7", "9", 0),
    ]
    data_dir = tables(
        app_log=[
            view("m", seconds, "good_detail", item=item, uid=uid)
            for uid, item, seconds in view_values
        ],
        order_info=[order(1, user_id=7), order(2, user_id=8)],
        order_detail=[
            line(10, 1, sku_id=5),
            line(11, 1, sku_id=5),
            line(20, 2, sku_id=5),
            line(21, 2, sku_id=6),
        ],
        sku_info=[{"id": 5}, {"id": 6}],
    )
    expected = [
        ("2025-02-22", 5, 4, 2, 2, 1, 50.0),
        ("2025-02-22", 6, 0, 0, 1, 0, None),
    ]
    assert_rows(sales.sku_view_conversion(spark, data_dir), expected)


def test_order_wide_behind_router_applies_all_dimension_changes(spark, tables):
    changes = [
        make_change_record(
            "order_info",
            {
                "id": 1,
                "user_id": 7,
                "province_id": 3,
                "create_time": NOON,
                "total_amount": "x",
            },
        ),
        make_change_record(
            "order_detail",
            {"id": 10, "order_id": 1, "sku_num": 1},
            {"id": 10, "order_id": 1, "sku_num": 2},
        ),
        make_change_record("order_detail", {"id": 11, "order_id": 1}, seconds=601),
        make_change_record(
            "user_info", {"id": 7, "gender": None}, kind="DELETE", seconds=DAY
        ),
    ]
    users = [{"id": 7, "gender": "F", "birthday": "2000-02-29"}]
    provinces = [{"id": 3, "name": "North"}]
    wide_df = order_wide_behind_router(
        spark, tables(ods_base_db=changes, user_info=users, base_province=provinces)
    )
    result = wide_df.select(
        "detail_id",
        "sku_num",
        "total_amount",
        "province_name",
        "user_age",
        "user_gender",
    )
    assert_rows(result, [(10, 2, 0.0, "North", 24, "")])


def test_device_seen_in_previous_year_is_returning_for_any_window(spark, tables):
    def make_view_on(day: date, **kwargs) -> dict:
        return view("m", (day - NOON.date()).days * DAY, **kwargs)

    data_dir = tables(
        app_log=[make_view_on(date(2025, 12, 30)), make_view_on(date(2026, 1, 9))]
    )
    as_of = date(2026, 1, 10)
    for days in (1, (1, 7, 30)):
        assert_rows(
            traffic_panels.visit_totals(spark, data_dir, as_of, days).filter(
                "days = 1"
            ),
            [(1, 1, 1, 0)],
        )
        visitors = traffic_panels.new_visit_stats(spark, data_dir, as_of, days).filter(
            "days = 1"
        )
        assert_rows(visitors.select("visitor_type"), [("old",)])
    for start_date in (date(2025, 12, 1), date(2026, 1, 2)):
        rolling = active_devices.rolling_active_devices(
            spark, data_dir, start_date, as_of
        )
        assert_rows(rolling.filter("dt = '2026-01-02'").select("dau", "wau"), [(0, 1)])
    assert_rows(
        traffic_panels.visit_totals(spark, data_dir, as_of, 1, since=date(2026, 1, 1)),
        [(1, 1, 1, 1)],
    )


def test_dictionary_search_uses_longest_match_of_any_length(spark, tables):
    names = ["轻薄手机", "手冲咖啡机", "新款手机壳"]
    data_dir = tables(
        order_info=[order(1)],
        order_detail=[
            line(detail_id, 1, sku_name=name) for detail_id, name in enumerate(names)
        ],
        search_words=[
            {"word": word}
            for word in ["手机", "手机", "手机壳", "手冲咖啡机", "a|b", "", None]
        ],
    )
    assert_rows(
        item_search_listed_words(spark, data_dir, "手机").select("words"),
        [("轻薄 手机",), ("新款 手机壳",)],
    )
    assert_rows(
        item_search_listed_words(spark, data_dir, "手冲咖啡机").select("words"),
        [("手冲咖啡机",)],
    )
