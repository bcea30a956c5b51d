"""Test operators on heavily skewed keys against brute-force reference results."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.operators import cooccurrence, joins
from shoptide.operators.matching import match_within_window, union_orders_and_lines
from shoptide.operators.ranking import get_latest_messages, ranked
from shoptide.operators.scans import (
    earliest,
    next_non_null,
    highest,
    previous_non_null,
    scan,
    split_hot_keys,
    sum_preceding,
)
from shoptide.plans.baskets import find_frequent_itemsets
from shoptide.sources.tables import read_tables
from tests.support import (
    append_to_tables,
    assert_rows,
    line,
    make_messages,
    order,
    physical_plan,
    splitting,
)


@pytest.fixture(params=["whole keys", "slices"])
def session(request, spark):
    return spark if request.param == "whole keys" else splitting(spark)


def test_scan_computes_running_aggregates(session):
    rng = Random(1)
    keys = [rng.choice(["hot", "hot", None, f"k{seq % 40}"]) for seq in range(300)]
    rows = [(key, seq, rng.choice([None, seq % 7])) for seq, key in enumerate(keys)]
    value = F.col("value")
    result = scan(
        session.createDataFrame(rows, "key STRING, seq INT, value INT"),
        ["key"],
        ["seq"],
        before=previous_non_null(value),
        after=next_non_null(value),
        first=earliest(value),
        peak_to_come=highest(value, backwards=True),
        total=sum_preceding(value),
    )

    def compute_expected_row(key, seq, current_value):
        preceding = [v for k, s, v in rows if k == key and s < seq and v is not None]
        following = [v for k, s, v in rows if k == key and s > seq and v is not None]
        positional_values = [
            values[index] if values else None
            for values, index in ((preceding, -1), (following, 0), (preceding, 0))
        ]
        return (
            key,
            seq,
            current_value,
            *positional_values,
            max(following, default=None),
            sum(preceding),
        )

    assert_rows(result, [compute_expected_row(*row) for row in rows])


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    seq = F.col("id")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(600_000).select(
        F.when(seq % 3 == 0, 0).otherwise(seq).alias("key"), F.lit(1).alias("ts"), seq
    )
    regular_df, hot_df = split_hot_keys(df, ["key"], ["ts", "id"])
    slice_sizes = [size for _, size in hot_df.groupBy("slice").count().collect()]
    assert (regular_df.count(), sum(slice_sizes)) == (400_000, 200_000)
    assert max(slice_sizes) < 50_000


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = physical_plan(
        get_latest_messages(
            spark.range(100).select(
                (F.col("id") % 2).alias("id"), F.col("id").alias("seq")
            )
        )
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_dimension_join_uses_skew_join_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(100_000).withColumn(
        "key", F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(1)
    )
    joined = joins.join_dimension(facts, facts.groupBy("key").count(), "key").agg(
        F.sum("id"), F.max("count")
    )
    assert_rows(joined, [(sum(range(100_000)), 95_000)])
    assert "skew=true" in physical_plan(joined)


def test_key_pruning_broadcasts_only_small_batches(spark, monkeypatch):
    table_df = spark.range(100)
    batch_df = spark.range(10, 60, 10)
    assert_rows(
        joins.prune_by_batch_keys(table_df, batch_df, ["id"]), batch_df.collect()
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 4)
    range_pruned_df = joins.prune_by_batch_keys(table_df, batch_df, ["id"])
    assert_rows(range_pruned_df, spark.range(10, 51).collect())
    assert "Broadcast" not in physical_plan(range_pruned_df)


def test_key_pruning_groups_sparse_ids_into_range_filters(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "KEY_RANGES", 3)
    batch_df = spark.createDataFrame(
        [(5,), (7,), (50_000,), (52_000,), (90_000,), (None,)], "id BIGINT"
    )
    assert (
        joins.prune_by_batch_keys(spark.range(100_000), batch_df, ["id"]).count()
        == 3 + 2001 + 1
    )


def test_ranks_are_consecutive_across_partitions(session):
    rows = [("hot" if i % 3 else f"g{i % 5}", i * 37 % 200) for i in range(200)]
    result = ranked(
        session.createDataFrame(rows, "group STRING, value INT"),
        ["group"],
        [F.desc("value")],
    )
    assert_rows(
        result,
        [
            (g, v, sum(g == group and value >= v for group, value in rows))
            for g, v in rows
        ],
    )


def test_lines_match_latest_order_version_within_window(session, tmp_path):
    rng = Random(2)

    def random_seconds() -> float:
        return rng.randrange(-12, 12) * 300 + rng.choice([0, 0, 0.000001])

    orders = make_messages(
        *[order(rng.choice([1, 1, 2]), random_seconds()) for _ in range(15)]
    )
    lines = make_messages(
        *[
            line(detail_id, rng.choice([1, 1, 1, 2, 3, None]), random_seconds())
            for detail_id in range(300)
        ]
    )
    data_dir = append_to_tables(tmp_path, order_info=orders, order_detail=lines)
    tables = read_tables(session, data_dir, "order_info", "order_detail")
    matches = match_within_window(
        union_orders_and_lines(
            *[table.withColumn("row_pos", F.lit(0)) for table in tables]
        )
    )
    expected = {
        line_msg["id"]: order_msg["seq"]
        for line_msg in lines
        for order_msg in orders
        if order_msg["id"] == line_msg["order_id"]
        and abs(order_msg["arrived_at"] - line_msg["arrived_at"]).total_seconds() <= 600
    }
    assert_rows(matches.select("line.detail_id", "order.order_seq"), expected.items())


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    """Return small baskets skewed toward one SKU, plus three large baskets covering most of the catalogue."""
    rng = Random(3)
    small_baskets = [
        {0, *rng.sample(range(-5, 20), rng.randint(0, 3))} - {i % 2} for i in range(200)
    ]
    return small_baskets + [set(rng.sample(range(-5, 25), 22)) for _ in range(3)]


def holdings(spark, baskets):
    rows = [
        (basket_id, sku) for basket_id, basket in enumerate(baskets) for sku in basket
    ]
    return spark.createDataFrame(rows, "basket BIGINT, sku_id BIGINT")


@pytest.mark.parametrize(
    "cell_work, usual_blocks",
    [(2**22, 16), (30, 16), (30, 2)],
    ids=["few", "blocks", "shards"],
)
def test_top_cooccurrences_are_independent_of_grid_size(
    spark, baskets, monkeypatch, cell_work, usual_blocks
):
    monkeypatch.setattr(cooccurrence, "CELL_WORK", cell_work)
    monkeypatch.setattr(cooccurrence, "USUAL_BLOCKS", usual_blocks)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for sku in set().union(*baskets):
        candidates = sorted(
            (-count, other_sku)
            for (base_sku, other_sku), count in pair_counts.items()
            if base_sku == sku and count >= 2
        )
        expected += [
            (sku, other_sku, -count, rank)
            for rank, (count, other_sku) in enumerate(candidates[:3], start=1)
        ]
    assert_rows(
        cooccurrence.count_cooccurrences(holdings(spark, baskets), at_least=2, best=3),
        expected,
    )


@pytest.mark.parametrize("shards", [1, 7])
def test_count_pairs_by_block_emits_only_fully_aggregated_top_pairs(
    spark, baskets, monkeypatch, shards
):
    monkeypatch.setattr(cooccurrence, "_grid", lambda _: (2, shards))
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rows = cooccurrence.count_pairs_by_block(
        holdings(spark, baskets), at_least=3, best=1
    ).collect()
    assert all(
        count == pair_counts[sku, other_sku] >= 3 for sku, other_sku, count in rows
    )
    assert (
        max(Counter(row.sku_id for row in rows).values()) == 2
        and len(rows) < len(pair_counts) / 10
    )


@pytest.mark.parametrize("largest", [2, 5])
def test_frequent_itemsets_with_large_baskets_split_across_tasks(
    spark, baskets, monkeypatch, largest
):
    monkeypatch.setattr("shoptide.plans.baskets.BRANCHES_PER_TASK", 4)
    sizes = range(2, largest + 1)
    support_counts = Counter(
        skus
        for basket in baskets
        for size in sizes
        for skus in combinations(sorted(basket), size)
    )
    assert_rows(
        find_frequent_itemsets(holdings(spark, baskets), 3, largest),
        [row for row in support_counts.items() if row[1] >= 3],
    )
