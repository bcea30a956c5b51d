"""Tests for the nightly dashboard refresh and panel parameters."""

import json
from collections import defaultdict
from datetime import date

import pytest

from shoptide.plans import (
    trade_panels,
    trade_panels_sql,
    traffic_panels,
    traffic_panels_sql,
)
from shoptide.plans.dashboard import dashboard_refresh_job, published_dashboard
from tests.support import (
    append_to_tables,
    assert_rows,
    line,
    make_messages,
    order,
    sql_result,
    view,
)

TRAILING_DAYS_SQL = "SELECT days, t.* FROM ({}) t JOIN (VALUES (1), (7), (30)) w(days) ON dt::DATE >= DATE '2025-02-28' - days"


@pytest.fixture(scope="module")
def output(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    dashboard_refresh_job(spark, awkward_dir, str(output_dir))
    return output_dir


def test_published_snapshot_has_every_metric_of_all_fifteen_panels(
    spark, awkward_dir, output
):
    panels = defaultdict(dict)
    for metric_row in published_dashboard(spark, str(output)).collect():
        labels = {"days": metric_row.days, **json.loads(metric_row.labels)}
        name = (
            "page_path_nodes"
            if metric_row.metric.startswith("moves_")
            else metric_row.panel
        )
        panels[name].setdefault((metric_row.days, metric_row.labels), labels)[
            metric_row.metric
        ] = metric_row.value
    assert len(panels.keys() - {"page_path_nodes"}) == 15
    for name, rows in panels.items():
        sql = (vars(traffic_panels_sql) | vars(trade_panels_sql))[name.upper()]
        expected = sql_result(
            awkward_dir,
            TRAILING_DAYS_SQL.format(sql) if name.endswith("_daily") else sql,
        )
        actual = [[row[column] for column in expected.columns] for row in rows.values()]
        assert_rows(
            map(numbers_as_doubles, actual),
            map(numbers_as_doubles, expected.fetchall()),
        )


def numbers_as_doubles(row) -> list:
    return [float(value) if isinstance(value, int) else value for value in row]


def test_incomplete_snapshot_is_ignored(spark, output, tmp_path):
    published_files = published_dashboard(spark, str(output)).inputFiles()
    (output / "dashboard" / "99990101T000000000000").mkdir()
    assert published_dashboard(spark, str(output)).inputFiles() == published_files
    with pytest.raises(FileNotFoundError):
        published_dashboard(spark, str(tmp_path))


def test_traffic_panels_accept_any_date_and_default_to_seven_days(spark, tmp_path):
    year_seconds = 365 * 86400
    data_dir = append_to_tables(
        tmp_path,
        app_log=make_messages(
            view("a", year_seconds), view("a", year_seconds + 86400), view("b", 0)
        ),
    )
    result = traffic_panels.page_views_daily(
        spark, data_dir, as_of=date(2026, 2, 23), days=None
    )
    assert_rows(result, [(f"2026-02-{day}", int(day == 22)) for day in range(16, 23)])
    assert_rows(
        traffic_panels.visit_totals(spark, data_dir, as_of=date(2026, 2, 24), days=0),
        [(7, 2, 1, 1)],
    )


def test_top_n_categories_is_configurable(spark, tmp_path):
    order_lines = make_messages(
        *[line(line_id, 1, sku_id=sku) for line_id, sku in enumerate([1, 1, 2, 3])]
    )
    skus = [{"id": 1, "category_name": "b"}, {"id": 2, "category_name": "a"}]
    data_dir = append_to_tables(
        tmp_path,
        order_info=make_messages(order(1)),
        order_detail=order_lines,
        sku_info=skus,
    )
    assert_rows(
        trade_panels.orders_by_category(spark, data_dir, days=6, num=1),
        [(6, 1, "b", 2), (6, 2, "其他", 2)],
    )
