"""Test serving queries and item search."""

from random import Random

import pytest

from shoptide.operators.search import aggregate_by_name, match_keywords
from shoptide.operators.words import discover_words, segment_words
from shoptide.plans import item_answers_sql
from shoptide.plans.item_answers import age_bands_by_item, detail_by_item, stats_by_item
from shoptide.plans.item_requests import item_detail_requests
from shoptide.plans.item_search import (
    indexed_hits,
    item_search_word_segmented,
    item_term_index,
)
from shoptide.plans.order_tables import order_wide_backfill
from tests.support import (
    NOON,
    append_to_tables,
    assert_matches_sql,
    assert_rows,
    line,
    make_messages,
    order,
    splitting,
    sql_rows,
)

DAY = "2025-02-22"
ADJECTIVES = ["轻薄", "经典", "新款", "迷你", "静音"]
PRODUCTS = ["手机", "手机壳", "手冲咖啡机", "台灯", "口红", "奶瓶"]


@pytest.fixture(scope="module")
def output(spark, awkward_dir, tmp_path_factory) -> str:
    """Backfill a wide order table with multiple date partitions and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("wide"))
    order_wide_backfill(spark, awkward_dir, output_dir)
    return output_dir


def test_queries_prune_date_partitions_and_normalize_keywords(
    spark, awkward_dir, output
):
    keyword = "机手 PRO pro"
    results_by_sql = {
        item_answers_sql.ITEM_STATS_BY_GENDER: stats_by_item(
            spark, output, keyword, DAY, "gender"
        ),
        item_answers_sql.ITEM_STATS_BY_AGE: stats_by_item(
            spark, output, keyword, DAY, "age"
        ),
        item_answers_sql.ITEM_AGE_BANDS: age_bands_by_item(spark, output, keyword, DAY),
        item_answers_sql.ITEM_DETAIL_PAGE: detail_by_item(spark, output, keyword, DAY),
    }
    for sql, result in results_by_sql.items():
        assert {path.split("/")[-2] for path in result.inputFiles()} == {
            f"create_date={DAY}"
        }
        assert_matches_sql(result, awkward_dir, sql)


def test_pagination_returns_consecutive_results(spark, output):
    all_rows = detail_by_item(spark, output, "max", DAY, page_size=1_000_000).collect()
    assert [row.rank for row in all_rows] == list(range(1, all_rows[0].total + 1))
    assert (
        detail_by_item(spark, output, "max", DAY, page_no=3, page_size=4).collect()
        == all_rows[8:12]
    )
    out_of_range_page = detail_by_item(spark, output, "max", DAY, page_no=2**31 - 1)
    assert_rows(
        out_of_range_page.select("total", "rank", "detail_id"),
        [(len(all_rows), None, None)],
    )


@pytest.mark.parametrize(
    "keyword, day", [("+++", DAY), (None, DAY), ("pro", "1999-01-01")]
)
def test_returns_no_hits_without_terms_or_orders(spark, output, keyword, day):
    assert stats_by_item(spark, output, keyword, day, "age").collect() == []
    assert_rows(
        detail_by_item(spark, output, keyword, day).select("total", "detail_id"),
        [(0, None)],
    )
    assert [
        row.value for row in age_bands_by_item(spark, output, keyword, day).collect()
    ] == [0, 0, 0]


def test_rejects_invalid_requests(spark, output):
    with pytest.raises(ValueError, match="group type"):
        stats_by_item(spark, output, "pro", DAY, "height")
    with pytest.raises(ValueError, match="at least 1"):
        detail_by_item(spark, output, "pro", DAY, page_no=0)
    with pytest.raises(ValueError, match="date"):
        detail_by_item(spark, output, "pro", "22.2.2025")


def test_deep_pagination_with_skewed_sku_name(spark, tmp_path):
    lines = make_messages(
        *[
            line(detail_id, 1, sku_name="pro" if detail_id % 10 else "pro pro")
            for detail_id in range(3000)
        ]
    )
    base_request = {"endpoint": "detailByItem", "item_name": "pro", "item_date": DAY}
    requests = [
        {"request_id": page_no, "page_no": page_no, "page_size": 1100, **base_request}
        for page_no in (2, 3, 4)
    ]
    data_dir = append_to_tables(
        tmp_path,
        order_info=make_messages(order(1)),
        order_detail=lines,
        item_requests=requests,
    )
    ranked_ids = list(
        enumerate(
            sorted(range(3000), key=lambda detail_id: detail_id % 10 > 0), start=1
        )
    )
    expected = [
        ((rank - 1) // 1100 + 1, rank, "ok", detail_id, 3000)
        for rank, detail_id in ranked_ids[1100:]
    ]
    assert_rows(
        item_detail_requests(splitting(spark), data_dir),
        [*expected, (4, 0, "empty", None, 3000)],
    )


@pytest.mark.parametrize("names_per_shard", [3, 1000])
def test_keyword_matches_are_independent_of_shard_count(spark, names_per_shard):
    rng = Random(1)
    names = {" ".join(["a", *rng.sample("bcdefg", 3)]) for _ in range(60)}
    keywords = [["a"], ["a", "b"], ["b", "c", "d"], ["a", "z"], []]
    matches = match_keywords(
        spark.createDataFrame(
            [(keyword,) for keyword in keywords * 2], "keyword ARRAY<STRING>"
        ),
        aggregate_by_name(
            spark.createDataFrame([(name,) for name in names], "sku_name STRING")
        ),
        names_per_shard=names_per_shard,
    )
    expected = [
        (keyword, name)
        for keyword in keywords
        for name in names
        if keyword and set(keyword) <= set(name)
    ]
    assert_rows(matches.select("keyword", "sku_name"), expected)


def test_inverted_index_lookup_matches_full_scan(spark, awkward_dir, tmp_path):
    item_term_index(spark, awkward_dir, str(tmp_path))
    sql = f"WITH {item_answers_sql.HITS_CTE} SELECT detail_id FROM hits"
    assert_matches_sql(
        indexed_hits(spark, str(tmp_path), "Pro 手机", DAY), awkward_dir, sql
    )


def test_segmentation_recovers_original_words(spark):
    words_by_name = {
        f"X1 {adjective}{product}": ["x1", adjective, product]
        for adjective in ADJECTIVES
        for product in PRODUCTS
    }
    names = spark.createDataFrame(
        [(name,) for name in [*words_by_name, "", None]], "name STRING"
    )
    assert_rows(
        segment_words(names, "name", discover_words(names, "name")),
        [*words_by_name.items(), ("", []), (None, [])],
    )


def test_word_search_excludes_noncontiguous_matches_and_ranks_whole_words_higher(
    spark, tmp_path
):
    names = [
        f"{adjective}{product}" for adjective in ADJECTIVES for product in PRODUCTS
    ] + [None, ""]
    lines = make_messages(
        *[line(detail_id, 1, sku_name=name) for detail_id, name in enumerate(names)]
    )
    data_dir = append_to_tables(
        tmp_path, order_info=make_messages(order(1)), order_detail=lines
    )
    hits = (
        item_search_word_segmented(spark, data_dir, "手机轻薄")
        .orderBy("score")
        .collect()
    )
    assert [hit.words for hit in hits] == ["轻薄 手机壳", "轻薄 手机"]
    assert item_search_word_segmented(spark, data_dir, "+").collect() == []


def test_word_search_returns_all_contiguous_matches(spark, large_dir):
    sql = f"WITH {item_answers_sql.HITS_CTE} SELECT detail_id, contains(sku_name, '手机') FROM hits"
    character_hits = sql_rows(large_dir, sql)
    expected = [
        (detail_id,) for detail_id, is_contiguous in character_hits if is_contiguous
    ]
    assert 0 < len(expected) < len(character_hits)
    assert_rows(
        item_search_word_segmented(spark, large_dir, day=NOON.date()).select(
            "detail_id"
        ),
        expected,
    )
