"""Batch processing of dashboard request files. Each distinct search runs only once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF
from shoptide.functions.text import SCORE_DECIMALS, sorted_distinct_terms
from shoptide.functions.times import floor_div
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.orders import (
    get_latest_dated_orders,
    join_order_lines,
    with_buyer,
)
from shoptide.operators.ranking import ranked, top_n_per_group
from shoptide.operators.search import aggregate_by_name, match_keywords, score_keywords
from shoptide.plans.item_answers import GROUP_COLUMNS, TOP_GROUPS
from shoptide.sources.tables import read_table
from shoptide.workspace import staged

_DAY = ["create_date"]
_SEARCH = [*_DAY, "keyword"]
_NAME = ["sku_name", *_DAY]
_RANKS_PER_STRETCH = 1024


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    requests = read_table(spark, data_dir, "item_requests").filter(
        F.col("endpoint") == endpoint
    )
    return requests.withColumns(
        {
            "create_date": F.col("item_date"),
            "keyword": sorted_distinct_terms(F.col("item_name")),
        }
    )


def _read_orders_for_requests(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    orders = get_latest_dated_orders(read_table(spark, data_dir, "order_info"))
    return join_dimension(orders, requests.select(*_DAY).distinct(), _DAY, "left_semi")


def item_stats_requests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the two largest buyer groups for each statistics request.

    A request with no groups yields one row with rank 0 and status ``empty``, or ``bad_type`` if its group type is
    neither ``gender`` nor ``age``.
    """
    requests = _read_requests(spark, data_dir, "statsByItem")
    is_valid = F.col("t").isin(*GROUP_COLUMNS)
    valid_requests = requests.filter(is_valid)
    orders = with_buyer(
        _read_orders_for_requests(spark, data_dir, valid_requests),
        read_table(spark, data_dir, "user_info"),
        as_of,
    )
    lines = join_order_lines(orders, read_table(spark, data_dir, "order_detail"))
    sales = staged(lines.groupBy(*_NAME, *GROUP_COLUMNS.values()).count(), "sales")

    matches = match_keywords(
        valid_requests, staged(aggregate_by_name(sales, _DAY), "names"), _DAY
    ).select(*_NAME, "keyword")
    hits = join_dimension(sales, matches, _NAME, "inner").withColumn(
        "t", F.explode(F.lit(list(GROUP_COLUMNS)))
    )
    group_cols = {
        column: F.when(F.col("t") == group_type, F.col(column))
        for group_type, column in GROUP_COLUMNS.items()
    }
    hits_with_group = hits.withColumns(group_cols).dropna(
        "all", subset=list(group_cols)
    )
    counts = hits_with_group.groupBy(*_SEARCH, "t", *group_cols).agg(
        F.sum("count").alias("value")
    )
    top_groups = top_n_per_group(
        counts, [*_SEARCH, "t"], [F.desc("value"), *group_cols], TOP_GROUPS
    )

    return join_dimension(requests, top_groups, [*_SEARCH, "t"]).select(
        "request_id",
        F.zeroifnull("rank").alias("rank"),
        F.when(F.col("rank").isNotNull(), "ok")
        .when(is_valid, "empty")
        .otherwise("bad_type")
        .alias("status"),
        F.coalesce(*[F.col(column).cast("string") for column in group_cols]).alias(
            "group_value"
        ),
        "value",
    )


def item_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of order lines for each detail request, ranked by relevance, with the total hit count.

    A request with no lines yields one row with rank 0 and status ``empty``, or ``bad_page`` if its page number
    or size is null or less than 1.
    """
    page_no = F.col("page_no").cast("bigint")
    page_size = F.col("page_size")
    is_valid = (page_no >= 1) & (page_size >= 1)
    page_bounds = {"first": (page_no - 1) * page_size + 1, "last": page_no * page_size}
    requests = _read_requests(spark, data_dir, "detailByItem").withColumns(page_bounds)
    valid_requests = requests.filter(is_valid)
    lines = join_order_lines(
        _read_orders_for_requests(spark, data_dir, valid_requests),
        read_table(spark, data_dir, "order_detail"),
    )
    lines = staged(lines.select(*_NAME, "detail_id"), "lines")
    scored_names = score_keywords(
        valid_requests, staged(aggregate_by_name(lines, _DAY), "names"), _DAY
    )
    score = F.round("score", SCORE_DECIMALS).alias("score")
    scored_names = staged(
        scored_names.select(*_SEARCH, "sku_name", "lines", score), "scored-names"
    )

    totals = scored_names.groupBy(*_SEARCH).agg(F.sum("lines").alias("total"))
    total = F.when(is_valid, F.zeroifnull("total"))
    status = (
        F.when(F.col("first") <= total, "ok")
        .when(is_valid, "empty")
        .otherwise("bad_page")
    )
    classified = join_dimension(requests, totals, _SEARCH).withColumns(
        {"total": total, "status": status}
    )
    classified = staged(classified, "requests")
    ok_requests = classified.filter(F.col("status") == "ok")

    hits = join_dimension(
        lines, _prune_names_by_rank(scored_names, ok_requests), _NAME, "inner"
    ).select(*_SEARCH, "score", "detail_id")
    page_hits = _join_page_hits(
        ok_requests, ranked(hits, _SEARCH, [F.desc("score"), "detail_id"])
    )
    responses = union_by_name([page_hits, classified.filter(F.col("status") != "ok")])
    return responses.select(
        "request_id", F.zeroifnull("rank").alias("rank"), "status", "detail_id", "total"
    )


def _prune_names_by_rank(scored_names: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only the ``scored_names`` whose lines can fall within the maximum rank requested for their search."""
    counts_by_score = scored_names.groupBy(*_SEARCH, "score").agg(
        F.sum("lines").alias("lines")
    )
    higher_score_count = F.sum("lines").over(
        Window.partitionBy(*_SEARCH).orderBy(F.desc("score"))
    ) - F.col("lines")
    max_ranks = requests.groupBy(*_SEARCH).agg(F.max("last").alias("deepest"))
    candidate_scores = (
        counts_by_score.withColumn("better", higher_score_count)
        .join(max_ranks, _SEARCH)
        .filter(F.col("better") < F.col("deepest"))
    )
    return join_dimension(
        scored_names, candidate_scores, [*_SEARCH, "score"], "left_semi"
    )


def _join_page_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Range-join each request to the hits on its page, bucketing ranks to avoid comparing every hit of the search."""
    bucket_bounds = [
        floor_div(rank, _RANKS_PER_STRETCH)
        for rank in (F.col("first"), F.least("last", "total"))
    ]
    bucketed_requests = requests.withColumn(
        "stretch", F.explode(F.sequence(*bucket_bounds))
    )
    bucketed_hits = hits.withColumn(
        "stretch", floor_div(F.col("rank"), _RANKS_PER_STRETCH)
    )
    return bucketed_requests.join(bucketed_hits, [*_SEARCH, "stretch"]).filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
