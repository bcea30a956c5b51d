"""Test identity resolution, SKU PageRank and payment probabilities against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from shoptide.operators.graphs import connected_components, absorption_probabilities
from shoptide.operators.logs_sql import PAGE_VIEWS_CTE, SESSIONS_CTE
from shoptide.plans.visits import (
    page_payment_chance,
    sku_browse_rank,
    visitor_identity_groups,
)
from tests.support import (
    append_to_tables,
    assert_rows,
    make_messages,
    splitting,
    sql_rows,
    view,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def expected_identity_groups(data_dir: str) -> list[tuple]:
    links = sql_rows(data_dir, "SELECT DISTINCT mid, uid FROM app_log WHERE mid <> ''")
    rows = []
    for group in components(
        [("mid", mid), ("uid", uid)] if uid else [("mid", mid)] for mid, uid in links
    ):
        devices = [node_id for id_type, node_id in group if id_type == "mid"]
        rows += [
            (mid, min(devices), len(devices), len(group) - len(devices))
            for mid in devices
        ]
    return rows


def test_identity_groups(spark, data_dir):
    assert_rows(
        visitor_identity_groups(spark, data_dir), expected_identity_groups(data_dir)
    )


def test_identity_groups_with_graph_contraction_only(spark, sample_dir):
    assert_rows(
        visitor_identity_groups(spark, sample_dir, small_graph_edges=0),
        expected_identity_groups(sample_dir),
    )


def test_device_and_user_with_same_id_are_distinct_nodes(spark, tmp_path):
    sign_ins = [
        ("1", "2"),
        ("2", "3"),
        ("😀", "3"),
        ("￮", "4"),
        ("😀", "4"),
        ("alone", ""),
        ("", "2"),
        (None, "2"),
    ]
    data_dir = append_to_tables(
        tmp_path,
        app_log=make_messages(*[view(mid, 0, uid=uid) for mid, uid in sign_ins]),
    )
    expected = [
        ("1", "1", 1, 1),
        ("2", "2", 3, 2),
        ("😀", "2", 3, 2),
        ("￮", "2", 3, 2),
        ("alone", "alone", 1, 0),
    ]
    assert_rows(visitor_identity_groups(spark, data_dir), expected)


@pytest.mark.parametrize("small_graph_edges", [0, 200, 10_000])
def test_connected_components_handles_long_chains_and_hubs(spark, small_graph_edges):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(1000, spoke) for spoke in range(1001, 1200)],
        (2000, 2001),
        (2001, 2000),
    ]
    groups = defaultdict(set)
    for node, root in connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), small_graph_edges
    ).collect():
        groups[root].add(node)
    assert set(map(frozenset, groups.values())) == components(edges)


@pytest.mark.parametrize("edges", [[], [(1, 2), (2, 3), (3, 4), (8, 9)]])
def test_connected_components_avoids_single_task_pandas_stage(spark, edges, capsys):
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    components_df.explain()
    assert "InPandas" not in capsys.readouterr().out
    groups = defaultdict(set)
    for node, root in components_df.collect():
        groups[root].add(node)
    assert set(map(frozenset, groups.values())) == components(edges)


def test_browse_rank_matches_reference_pagerank(spark, data_dir):
    sql = f"WITH {PAGE_VIEWS_CTE} SELECT mid, ts, seq, item FROM views WHERE page_id = 'good_detail' AND item IS NOT NULL"
    views = sorted(sql_rows(data_dir, sql))
    out_edges = {item: Counter() for *_, item in views}
    for (mid, ts, _, item), (next_mid, next_ts, _, next_item) in pairwise(views):
        if mid == next_mid and item != next_item and next_ts - ts <= 1_800_000:
            out_edges[item][next_item] += 1
    scores = dict.fromkeys(out_edges, 1 / len(out_edges))
    for _ in range(20):
        dangling_mass = sum(scores[item] for item in out_edges if not out_edges[item])
        next_scores = dict.fromkeys(
            out_edges, (0.15 + 0.85 * dangling_mass) / len(out_edges)
        )
        for item, targets in out_edges.items():
            for target, weight in targets.items():
                next_scores[target] += 0.85 * scores[item] * weight / targets.total()
        scores = next_scores
    assert_rows(sku_browse_rank(spark, data_dir), scores.items())


def expected_payment_probabilities(data_dir: str) -> list[tuple]:
    transitions = defaultdict(Counter)
    for ch, pages in sql_rows(
        data_dir, f"WITH {SESSIONS_CTE} SELECT ch, pages FROM sessions"
    ):
        for page, next_page in pairwise(
            [*[page for page in pages if page is not None], None]
        ):
            transitions[ch, page][next_page] += 1
    probabilities = defaultdict(float)
    for _ in range(1000):
        for (ch, page), targets in transitions.items():
            weighted_mean = (
                sum(
                    count * probabilities[ch, target]
                    for target, count in targets.items()
                )
                / targets.total()
            )
            probabilities[ch, page] = 1.0 if page == "payment" else weighted_mean
    return [
        (*state, targets.total(), probabilities[state])
        for state, targets in transitions.items()
    ]


def test_payment_probabilities(spark, data_dir):
    assert_rows(
        page_payment_chance(splitting(spark), data_dir),
        expected_payment_probabilities(data_dir),
    )


def test_payment_probabilities_with_iterative_solver_only(spark, tmp_path):
    page_paths = {
        "a": "home cart payment",
        "b": "home cart home",
        "c": "home",
        "d": "home home",
        "e": "cart",
    }
    views = [
        view(mid, second, page, previous_page, ch=channel)
        for channel in ("web", None)
        for mid, page_path in page_paths.items()
        for second, (previous_page, page) in enumerate(
            pairwise([None, *page_path.split()]), 100 * bool(channel)
        )
    ]
    data_dir = append_to_tables(tmp_path, app_log=make_messages(*views))
    assert_rows(
        page_payment_chance(spark, data_dir, small_chain_states=0),
        expected_payment_probabilities(data_dir),
    )


@pytest.mark.parametrize("small_chain_states", [2, 10])
def test_iterative_and_direct_absorption_probabilities_match(spark, small_chain_states):
    transitions = [
        ("large", "a", "a", 0.1),
        ("large", "a", "goal", 0.45),
        ("large", "a", "stuck", 0.2),
        ("large", "stuck", "stuck", 0.1),
        ("large", "goal", "a", 1.0),
        ("small", "a", None, 0.0),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "chain STRING, state STRING, target STRING, share DOUBLE"
    )
    probabilities = absorption_probabilities(
        transitions_df, "goal", small_chain_states
    ).collect()
    assert_rows(
        probabilities,
        [
            ("large", "a", 0.5),
            ("large", "stuck", 0.0),
            ("large", "goal", 1.0),
            ("small", "a", 0.0),
        ],
    )
    assert [row.chance for row in probabilities].count(0.0) == 2
