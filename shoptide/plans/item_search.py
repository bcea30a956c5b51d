"""Full-text search over the product names of all order lines, and its inverted index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import VALID_DATE_START, VALID_DATE_END, SEARCH_KEYWORD
from shoptide.functions.parsing import optimization_barrier
from shoptide.functions.text import (
    HAN_PATTERN,
    highlight,
    tokenize_keyword,
    sorted_distinct_terms,
)
from shoptide.functions.times import as_date
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.logs import SEARCH_PAGE, get_page_views
from shoptide.operators.orders import dated_lines, get_order_lines_for_day
from shoptide.operators.ranking import get_latest_messages, filter_latest_candidates
from shoptide.operators.search import (
    aggregate_by_name,
    filter_all_terms,
    filter_any_term,
    match_keywords,
    term_counts,
    explode_terms,
    with_bm25_score,
)
from shoptide.operators.words import (
    MAX_WORD_LENGTH,
    discover_words,
    segment_words,
    weighted_word_count,
)
from shoptide.sinks.tables import Table
from shoptide.sources.tables import read_table, read_tables
from shoptide.workspace import new_scratch_path, staged

ANY_TERM_QUERY = "轻薄 Max 耳机"

# Line ids in one index row differ only in this many low-order bits, which bounds the posting list size.
_POSTING_BITS = 18


def item_search_any_term(
    spark: SparkSession, data_dir: str, keyword: str = ANY_TERM_QUERY
) -> DataFrame:
    """Return lines whose product name contains any keyword term, with BM25 scores over the full order history."""
    lines = get_latest_messages(read_table(spark, data_dir, "order_detail"))
    query_terms = tokenize_keyword(spark, keyword)
    lines = staged(lines.select(F.col("id").alias("detail_id"), "sku_name"), "lines")
    names = aggregate_by_name(lines)
    hits = with_bm25_score(
        filter_any_term(names.drop("terms"), query_terms),
        names,
        term_counts(query_terms),
    )
    return join_dimension(lines, hits, "sku_name", "inner").select(
        "detail_id", "matched_terms", "score"
    )


def item_search_highlight(
    spark: SparkSession, data_dir: str, keyword: str = SEARCH_KEYWORD
) -> DataFrame:
    """Return lines whose product name contains all keyword terms, with the matches highlighted and counted."""
    messages = read_table(spark, data_dir, "order_detail")
    query_terms = tokenize_keyword(spark, keyword)
    return filter_latest_candidates(
        filter_all_terms(messages, query_terms), messages
    ).select(
        F.col("id").alias("detail_id"),
        "order_id",
        highlight(F.col("sku_name"), query_terms).alias("highlighted"),
        sum(term_counts(query_terms), F.lit(0)).alias("marks"),
    )


def term_index_table(spark: SparkSession, output: str) -> Table:
    """Return the inverted index table, partitioned by day and sorted by term.

    Each row lists ``detail_ids`` that share a product name, with the term frequency (``count``) and name ``length``.
    ``is_first`` flags one term per name, so that each line can be counted exactly once.
    """
    schema = "term STRING, detail_ids ARRAY<BIGINT>, lines BIGINT, count INT, length INT, is_first BOOLEAN"
    return Table(
        spark,
        f"{output}/term_index",
        f"{schema}, create_date STRING",
        ["create_date"],
        sort_by=["term"],
    )


def write_term_index(lines: DataFrame, output: str) -> None:
    """Write the inverted index for the days present in ``lines``."""
    blocks = lines.withColumn("block", F.shiftright("detail_id", _POSTING_BITS))
    detail_ids = F.sort_array(F.collect_list("detail_id")).alias("detail_ids")
    names = aggregate_by_name(blocks, ["create_date", "block"], detail_ids)
    postings = explode_terms(names).withColumns(
        {"length": F.size("terms"), "is_first": F.col("place") == 0}
    )
    term_index_table(lines.sparkSession, output).replace(postings)


def term_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Compute ranking statistics from the stored index: line and occurrence counts per term, and daily corpus size."""
    index = term_index_table(spark, output).scan()
    line_count = F.col("lines")
    per_term = index.groupBy("create_date", "term").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(line_count * F.col("count")).alias("occurrences"),
    )
    mean_length = F.sum(line_count * F.col("length")) / F.sum(line_count)
    grouped_by_day = index.filter("is_first").groupBy("create_date")
    per_day = grouped_by_day.agg(
        F.sum(line_count).alias("day_lines"), mean_length.alias("day_avg_length")
    )
    return join_dimension(per_term, per_day, "create_date")


def indexed_hits(
    spark: SparkSession, output: str, keyword: str, day: date | str
) -> DataFrame:
    """Return the ``detail_id`` of the day's lines that contain all keyword terms, using only those terms' postings."""
    query_terms = tokenize_keyword(spark, keyword)
    postings = (
        term_index_table(spark, output)
        .scan([as_date(day)])
        .filter(F.col("term").isin(query_terms))
    )
    matched_terms = (
        postings.select(F.explode("detail_ids").alias("detail_id"))
        .groupBy("detail_id")
        .count()
    )
    return matched_terms.filter(F.col("count") == len(query_terms)).select("detail_id")


def item_term_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily inverted index from the order history, and return its ``term_statistics``."""
    output = output or new_scratch_path(spark, "term-index")
    write_term_index(
        dated_lines(*read_tables(spark, data_dir, "order_info", "order_detail")), output
    )
    return term_statistics(spark, output)


def search_keyword_demand(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Count searches and matching order lines for each normalized search keyword."""
    log, line_messages = read_tables(spark, data_dir, "app_log", "order_detail")
    searches = get_page_views(log, since, until).filter(F.col("page_id") == SEARCH_PAGE)
    searches = searches.withColumn(
        "keyword", optimization_barrier(sorted_distinct_terms(F.col("item")))
    ).filter(F.size("keyword") > 0)
    demand = searches.groupBy("keyword").agg(
        F.count("*").alias("searches"), F.count_distinct("mid").alias("devices")
    )
    demand = staged(demand, "demand")
    names = staged(
        aggregate_by_name(
            get_latest_messages(line_messages), (), F.sum("sku_num").alias("units")
        ),
        "names",
    )
    keyword_sales = (
        match_keywords(demand, names)
        .groupBy("keyword")
        .agg(
            F.sum("lines").alias("matched_lines"), F.sum("units").alias("matched_units")
        )
    )
    return (
        demand.join(keyword_sales, "keyword", "left")
        .fillna(0)
        .withColumn("keyword", F.array_join("keyword", " "))
    )


def item_search_word_segmented(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | None = None,
    longest_word: int = MAX_WORD_LENGTH,
) -> DataFrame:
    """Return lines that contain every *word* of the keyword, with word-level BM25 scores, optionally for one day.

    Character-level search matches 手机 (phone) in 手冲咖啡机 (coffee maker); word segmentation avoids this. Part of a
    longer word, as in 手机壳 (phone case), still matches but has a lower weight. Words of up to ``longest_word``
    characters are learned from the product names of all order lines.
    """
    names = read_table(spark, data_dir, "order_detail").select("sku_name").distinct()
    return _search_by_words(
        spark,
        data_dir,
        keyword,
        day,
        discover_words(names, "sku_name", longest_word),
        longest_word,
    )


def item_search_listed_words(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | None = None,
) -> DataFrame:
    """Search like ``item_search_word_segmented``, using all Han-only entries of ``search_words`` as the dictionary."""
    dictionary = read_table(spark, data_dir, "search_words").filter(
        F.col("word").rlike(rf"\A{HAN_PATTERN}+\z")
    )
    max_word_length = dictionary.agg(F.zeroifnull(F.max(F.length("word")))).first()[0]
    return _search_by_words(
        spark, data_dir, keyword, day, dictionary.select("word"), max_word_length
    )


def _search_by_words(
    spark: SparkSession,
    data_dir: str,
    keyword: str,
    day: date | None,
    dictionary: DataFrame,
    longest_word: int,
) -> DataFrame:
    orders, line_messages = read_tables(spark, data_dir, "order_info", "order_detail")
    corpus = (
        get_order_lines_for_day(orders, line_messages, day)
        if day
        else dated_lines(orders, line_messages)
    )
    lines = staged(
        corpus.select("detail_id", "order_id", "create_date", "sku_name"), "lines"
    )
    # Segment the keyword together with the product names by treating it as a name with no order lines.
    keyword_df = spark.range(1).select(F.lit(keyword or "").alias("sku_name"))
    texts = (
        union_by_name([lines, keyword_df])
        .groupBy("sku_name")
        .agg(F.count("detail_id").alias("lines"))
    )
    texts = staged(segment_words(texts, "sku_name", dictionary, longest_word), "names")
    query_terms = sorted(
        set(texts.filter(F.col("sku_name") == (keyword or "")).first()["terms"])
    )

    names = texts.filter((F.col("lines") > 0) & (F.size("terms") > 0))
    counts = [weighted_word_count(F.col("terms"), word) for word in query_terms]
    hits = with_bm25_score(
        names.filter(F.array_min(F.array(*counts).cast("array<double>")) > 0),
        names,
        counts,
    )
    words = F.array_join("terms", " ").alias("words")
    return join_dimension(lines, hits, "sku_name", "inner").select(
        *lines.columns, words, "score"
    )
