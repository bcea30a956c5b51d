"""Test models for quality on held-out data, data leakage and edge-case handling."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shoptide.models.buyers import (
    buyer_gender_fill,
    buyer_segments,
    next_week_order_chance,
)
from shoptide.models.forecast import hourly_dau_forecast
from shoptide.models.recommendations import recommend, sku_recommendations
from shoptide.operators.logs_sql import PAGE_VIEWS_CTE
from shoptide.operators.orders_sql import ORDERS_CTE
from tests.support import (
    append_to_tables,
    assert_matches_sql,
    assert_rows,
    make_messages,
    order,
    sql_result,
    sql_rows,
)

CUTOFF = "DATE '2025-02-21'"


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def write_derived_tables(data_dir: str, output_dir: Path, **queries: str) -> str:
    for table, sql in queries.items():
        sql_result(data_dir, sql).write_parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    buyers = buyer_segments(spark, large_dir).toPandas()
    features = pd.concat(
        [
            buyers.recency_days,
            np.log1p(buyers.order_count),
            np.log1p(buyers.amount.clip(0)),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_segment_rfm_features_match_sql(spark, awkward_dir):
    sql = f"""
        WITH {ORDERS_CTE}
        SELECT user_id, DATE '2025-02-28' - max(day) AS recency_days, count(*) AS order_count,
               coalesce(sum(total_amount), 0) AS amount
        FROM last_orders WHERE day < DATE '2025-02-28' AND user_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        buyer_segments(spark, awkward_dir).drop("segment"), awkward_dir, sql
    )


def test_buyers_with_identical_features_form_one_segment(spark, tmp_path):
    amounts = [None, float("nan"), float("inf")]
    orders = make_messages(
        *[order(i, user_id=i, total_amount=amount) for i, amount in enumerate(amounts)]
    )
    assert_rows(
        buyer_segments(spark, append_to_tables(tmp_path, order_info=orders)),
        [(i, 6, 1, 0.0, 0) for i in range(3)],
    )


def test_gender_predictions(spark, data_dir, large_dir):
    sql = f"""
        WITH {ORDERS_CTE}
        SELECT id AS user_id, if(gender IN ('M', 'F'), if(id % 5 = 0, 'test', 'train'), 'unknown') AS role, gender
        FROM user_info WHERE id IN (SELECT user_id FROM last_orders WHERE id IN (SELECT order_id FROM last_lines))"""
    ground_truth = sql_result(data_dir, sql).df()
    result = buyer_gender_fill(spark, data_dir).toPandas()
    buyers = result.merge(ground_truth)
    assert (
        len(buyers) == len(ground_truth) == len(result)
        and buyers.p_male.between(0, 1).all()
    )
    if data_dir == large_dir:
        held_out = buyers[buyers.role == "test"]
        assert area_under_curve(held_out.p_male, held_out.gender == "M") >= 0.72


def test_held_out_gender_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels_sql = "SELECT * REPLACE (if(id % 5 = 0, translate(gender, 'MF', 'FM'), gender) AS gender) FROM user_info"
    passthrough_queries = {
        table: f"FROM {table}" for table in ("order_info", "order_detail", "sku_info")
    }
    flipped_dir = write_derived_tables(
        sample_dir, tmp_path, user_info=flipped_labels_sql, **passthrough_queries
    )
    assert_rows(
        buyer_gender_fill(spark, flipped_dir),
        buyer_gender_fill(spark, sample_dir).collect(),
    )


def test_order_probabilities(spark, data_dir, large_dir):
    sql = f"""
        WITH {ORDERS_CTE}
        SELECT user_id, count(*) FILTER (day < {CUTOFF}) AS past_orders,
               bool_or(day BETWEEN {CUTOFF} AND {CUTOFF} + 6) AS ordered
        FROM last_orders WHERE user_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0"""
    result = next_week_order_chance(spark, data_dir)
    assert_matches_sql(result.drop("chance"), data_dir, sql)
    buyers = result.toPandas()
    assert buyers.chance.between(0, 1).all()
    if data_dir == large_dir:
        assert area_under_curve(buyers.chance, buyers.ordered) >= 0.67


def test_forecast(spark, data_dir, large_dir):
    sql = f"""
        WITH {PAGE_VIEWS_CTE},
        visits AS (SELECT day, epoch_ms(min(ts)) AS first FROM views WHERE last_page_id IS NULL GROUP BY day, mid)
        SELECT day::VARCHAR AS dt, strftime(first, '%H') AS hr, count(*) AS visits FROM visits GROUP BY ALL"""
    ground_truth = sql_result(data_dir, sql).df()
    result = (
        hourly_dau_forecast(spark, data_dir)
        .toPandas()
        .merge(ground_truth, how="left")
        .fillna({"visits": 0})
    )
    assert (
        len(result) == 168
        and (result.actual == result.visits).all()
        and result.forecast.between(0, 1e6).all()
    )
    if data_dir == large_dir:
        baseline = ground_truth[
            ground_truth.dt.between("2025-01-17", "2025-02-20")
        ].visits.sum() / (35 * 24)
        assert (result.forecast - result.actual).abs().sum() <= 0.6 * (
            baseline - result.actual
        ).abs().sum()


def test_future_data_does_not_leak_into_predictions(spark, sample_dir, tmp_path):
    pre_cutoff_dir = write_derived_tables(
        sample_dir,
        tmp_path,
        order_info=f"WITH {ORDERS_CTE} SELECT * EXCLUDE (day) FROM last_orders WHERE day < {CUTOFF}",
        app_log=f"FROM app_log WHERE ts < epoch_ms({CUTOFF})",
    )
    for model, label_col in (
        (next_week_order_chance, "ordered"),
        (hourly_dau_forecast, "actual"),
    ):
        assert_rows(
            model(spark, pre_cutoff_dir).drop(label_col),
            model(spark, sample_dir).drop(label_col).collect(),
        )


def test_recommendations(spark, data_dir, large_dir):
    sql = f"""
        WITH {ORDERS_CTE} SELECT DISTINCT user_id, sku_id, day < {CUTOFF} FROM dated_lines
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND day <= {CUTOFF} + 6"""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    buyers_by_sku = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, sku, is_past in sql_rows(data_dir, sql):
        (past_purchases if is_past else future_purchases)[user].add(sku)
        if is_past:
            buyers_by_sku[sku].add(user)
    for row in sorted(sku_recommendations(spark, data_dir).collect()):
        recs_by_user[row.user_id].append(row)

    best_sellers = sorted(
        buyers_by_sku, key=lambda sku: (-len(buyers_by_sku[sku]), sku)
    )
    hits = baseline_hits = 0
    for user, purchased_skus in past_purchases.items():
        candidates = [sku for sku in best_sellers if sku not in purchased_skus]
        recommended_skus = {row.sku_id for row in recs_by_user[user]}
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_skus) == len(
            recs_by_user[user]
        ) and recommended_skus <= set(candidates)
        assert (
            sorted(recs_by_user[user], key=lambda row: -row.score) == recs_by_user[user]
        )
        hits += bool(future_purchases[user] & recommended_skus)
        baseline_hits += bool(future_purchases[user] & set(candidates[:10]))
    assert recs_by_user.keys() == past_purchases.keys()
    if data_dir == large_dir:
        assert hits >= 1.05 * baseline_hits


def test_recommends_remaining_skus_when_most_are_already_purchased(spark):
    purchases = [(1, sku) for sku in range(300)] + [
        (2, 300),
        (3, 301),
        (3, 301),
        (None, 5),
        (4, None),
    ]
    recommendations = recommend(
        spark.createDataFrame(purchases, "user_id BIGINT, sku_id BIGINT")
    )
    assert_rows(
        recommendations.where("user_id = 1").select("rank", "sku_id"),
        [(1, 300), (2, 301)],
    )
