"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shoptide.operators.logs_sql import PAGE_VIEWS_CTE
from shoptide.operators.orders_sql import ORDERS_CTE
from shoptide.operators.periods_sql import WINDOWS_CTE
from shoptide.plans import estimates
from tests.support import append_to_tables, assert_rows, make_messages, order, sql_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(result, data_dir: str, sql: str) -> None:
    """Assert that key columns match exactly and the count (last column) is within 5% or 2, whichever is larger."""
    approx_counts = {row[:-1]: row[-1] for row in result.collect()}
    exact_counts = {row[:-1]: row[-1] for row in sql_rows(data_dir, sql)}
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        approx_counts[key] >= 1
        and abs(approx_counts[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def assert_quantiles(
    row, quantiles: dict[str, float], sorted_values: list, rank_error: float
) -> None:
    for name, quantile in quantiles.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        tolerance = rank_error * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_daily_visitors(spark, data_dir):
    sql = f"WITH {PAGE_VIEWS_CTE} SELECT day::VARCHAR, ch, count(*), count(DISTINCT mid) FROM views GROUP BY ALL"
    assert_close_counts(estimates.visitors_daily_approx(spark, data_dir), data_dir, sql)


def test_visitor_rollup_reads_only_stored_summaries(spark, data_dir, tmp_path):
    sql = f"""
        WITH {PAGE_VIEWS_CTE}, {WINDOWS_CTE}
        SELECT days, if(grouping(ch) = 0, 'channel', 'all'), ch, count(DISTINCT day), count(DISTINCT mid)
        FROM views JOIN window_days USING (day) GROUP BY days, ROLLUP (ch)"""
    result = estimates.visitor_summary_rollup(spark, data_dir, str(tmp_path))
    assert all("visitor_summaries" in file for file in result.inputFiles())
    assert_close_counts(result, data_dir, sql)


def test_amount_quantiles(spark, data_dir):
    sql = f"""
        WITH {ORDERS_CTE} SELECT province_id, list(total_amount ORDER BY total_amount)
        FROM last_orders WHERE isfinite(total_amount) GROUP BY ALL"""
    amounts = dict(sql_rows(data_dir, sql))
    result = estimates.order_amount_quantiles(spark, data_dir).collect()
    assert {row.province_id: row.order_count for row in result} == {
        key: len(group) for key, group in amounts.items()
    }
    for row in result:
        assert_quantiles(
            row, estimates.AMOUNT_QUANTILES, amounts[row.province_id], 0.005
        )


def test_amount_quantiles_exclude_null_and_non_finite_values(spark, tmp_path):
    amounts = [1.5, None, float("nan"), float("inf"), float("-inf")]
    orders = make_messages(
        *[
            order(order_id, total_amount=amount)
            for order_id, amount in enumerate(amounts)
        ]
    )
    result = estimates.order_amount_quantiles(
        spark, append_to_tables(tmp_path, order_info=orders)
    )
    assert_rows(result, [(None, 1, 1.5, 1.5, 1.5)])


def test_delay_quantiles(spark, data_dir):
    sql = """
        SELECT vc, list_sort(list(epoch_ms(arrived_at) - ts))
        FROM app_log WHERE year(epoch_ms(ts)) = 2025 GROUP BY ALL"""
    delays = dict(sql_rows(data_dir, sql))
    result = estimates.log_delay_quantiles(spark, data_dir).collect()
    expected = [
        (vc, len(group), sum(delay > 600_000 for delay in group), group[-1])
        for vc, group in delays.items()
    ]
    assert_rows([row[:4] for row in result], expected)
    for row in result:
        assert_quantiles(row, estimates.DELAY_QUANTILES, delays[row.vc], 0.001)


def assert_heavy_hitter_devices(spark, data_dir: str) -> None:
    counts = dict(
        sql_rows(
            data_dir,
            "SELECT mid, count(*) FROM app_log WHERE mid IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    result = estimates.heavy_devices_approx(spark, data_dir).collect()
    assert {row.mid for row in result} >= {
        mid for mid, count in counts.items() if count > 0.002 * total
    }
    for mid, estimate, total_rows in result:
        assert (
            total_rows == total
            and counts[mid] >= 0.001 * total
            and abs(estimate - counts[mid]) <= 0.001 * total
        )


def test_heavy_hitter_devices(spark, data_dir):
    assert_heavy_hitter_devices(spark, data_dir)


def test_heavy_hitter_devices_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    for part in range(3):
        mids = [
            f"heavy{i % 600}" if i % 3 == 0 else f"{part}-{i}" for i in range(45_000)
        ]
        append_to_tables(
            tmp_path, app_log=[{"mid": mid} for mid in mids + ["", "edge"] * 95]
        )
    assert_heavy_hitter_devices(spark, str(tmp_path))
