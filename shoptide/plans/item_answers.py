"""Product queries for the dashboard: buyer demographics and order line details for a keyword on one day.

``stats_by_item``, ``age_bands_by_item`` and ``detail_by_item`` query a stored wide table and read only the requested
day's partition. The functions that take ``data_dir`` first compute that day's data from the input tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF, PAGE_SIZE, SEARCH_DATE, SEARCH_KEYWORD
from shoptide.functions.labels import AGE_BANDS, age_band, gender_label
from shoptide.functions.text import SCORE_DECIMALS, highlight, tokenize_keyword
from shoptide.functions.times import as_date
from shoptide.operators.joins import union_by_name
from shoptide.operators.orders import get_order_lines_for_day, with_buyer
from shoptide.operators.ranking import paginate
from shoptide.operators.search import (
    aggregate_by_name,
    filter_all_terms,
    term_counts,
    with_bm25_score,
)
from shoptide.plans.order_tables import build_wide_table_for_day
from shoptide.sinks.results import order_wide_table
from shoptide.sources.tables import read_tables

# Maps each supported group type to its column in the wide table.
GROUP_COLUMNS = {"gender": "user_gender", "age": "user_age"}
TOP_GROUPS = 2

# The columns of the detail list.
DETAIL_COLUMNS = (
    "sku_name",
    "create_time",
    "order_price",
    "province_name",
    "sku_num",
    "total_amount",
    "user_age",
    "user_gender",
)


def _read_wide_partition(
    spark: SparkSession, output: str, day: date | str
) -> DataFrame:
    return order_wide_table(spark, output).read([as_date(day)])


def _read_lines_with_buyers(
    spark: SparkSession, data_dir: str, day: date | str, as_of: date
) -> DataFrame:
    orders, lines, users = read_tables(
        spark, data_dir, "order_info", "order_detail", "user_info"
    )
    return with_buyer(
        get_order_lines_for_day(orders, lines, as_date(day)), users, as_of
    )


def stats_by_item(
    spark: SparkSession,
    output: str,
    keyword: str,
    day: date | str,
    group_type: str,
    groups: int = TOP_GROUPS,
) -> DataFrame:
    """Count the day's matching lines by non-null buyer ``gender`` or ``age``, and return the top ``groups``."""
    return _get_top_buyer_groups(
        _read_wide_partition(spark, output, day), keyword, group_type, groups
    )


def _get_top_buyer_groups(
    lines: DataFrame, keyword: str, group_type: str, groups: int
) -> DataFrame:
    if group_type not in GROUP_COLUMNS:
        raise ValueError(
            f"the group type must be one of {', '.join(GROUP_COLUMNS)}, not {group_type!r}"
        )
    group_col = F.col(GROUP_COLUMNS[group_type])
    hits = filter_all_terms(
        lines.filter(group_col.isNotNull()),
        tokenize_keyword(lines.sparkSession, keyword),
    )
    top_groups = (
        hits.groupBy(group_col)
        .agg(F.count("*").alias("value"))
        .orderBy(F.desc("value"), group_col)
        .limit(groups)
    )
    if group_type == "gender":
        return top_groups.select(
            group_col.alias("gender"), gender_label(group_col).alias("name"), "value"
        )
    return top_groups


def age_bands_by_item(
    spark: SparkSession, output: str, keyword: str, day: date | str
) -> DataFrame:
    """Count the day's matching lines per age band, including empty bands."""
    return _count_by_age_band(_read_wide_partition(spark, output, day), keyword)


def _count_by_age_band(lines: DataFrame, keyword: str) -> DataFrame:
    hits = filter_all_terms(lines, tokenize_keyword(lines.sparkSession, keyword))
    counts = hits.agg(
        *[
            F.count_if(age_band(F.col("user_age")) == band).alias(band)
            for band in AGE_BANDS
        ]
    )
    return counts.unpivot([], list(AGE_BANDS), "name", "value")


def detail_by_item(
    spark: SparkSession,
    output: str,
    keyword: str,
    day: date | str,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the day's matching lines by relevance, with highlighted terms and the ``total`` hit count.

    An empty page is a single row with only the total, so callers can distinguish an out-of-range page from no hits.
    """
    lines = _read_wide_partition(spark, output, day)
    query_terms = tokenize_keyword(spark, keyword)
    total = filter_all_terms(lines, query_terms).agg(F.count("*").alias("total"))
    return union_by_name(
        [
            _build_detail_page(lines, query_terms, page_no, page_size),
            total.filter(F.col("total") <= (page_no - 1) * page_size),
        ]
    )


def _build_detail_page(
    lines: DataFrame, query_terms: Sequence[str], page_no: int, page_size: int
) -> DataFrame:
    if page_no < 1 or page_size < 1:
        raise ValueError(
            f"page number and size must be at least 1, not {page_no} and {page_size}"
        )
    hits = with_bm25_score(
        filter_all_terms(lines, query_terms),
        aggregate_by_name(lines),
        term_counts(query_terms),
    )
    negated_score = F.round(-F.col("score"), SCORE_DECIMALS).alias("distance")
    hits = hits.select(negated_score, "detail_id", "total", *DETAIL_COLUMNS)
    page = paginate(
        hits, ["distance", "detail_id"], (page_no - 1) * page_size, page_size
    ).drop("distance")
    display_cols = {
        "sku_name": highlight(F.col("sku_name"), query_terms),
        "user_gender": gender_label(F.col("user_gender")),
    }
    return page.withColumns(display_cols)


def item_stats_by_gender(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | str = SEARCH_DATE,
) -> DataFrame:
    """Return the top two buyer genders for a day's matching lines, like ``stats_by_item`` but from the input tables."""
    return _get_top_buyer_groups(
        _read_lines_with_buyers(spark, data_dir, day, AS_OF),
        keyword,
        "gender",
        TOP_GROUPS,
    )


def item_stats_by_age(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | str = SEARCH_DATE,
    groups: int = TOP_GROUPS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the top buyer ages for a day's matching lines, like ``stats_by_item`` but from the input tables."""
    return _get_top_buyer_groups(
        _read_lines_with_buyers(spark, data_dir, day, as_of), keyword, "age", groups
    )


def item_age_bands(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | str = SEARCH_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count a day's matching lines in each of the dashboard's three age bands."""
    return _count_by_age_band(
        _read_lines_with_buyers(spark, data_dir, day, as_of), keyword
    )


def item_detail_page(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SEARCH_KEYWORD,
    day: date | str = SEARCH_DATE,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return one page of a day's matching lines by relevance, like ``detail_by_item`` but from the input tables."""
    lines = _read_wide_partition(
        spark, build_wide_table_for_day(spark, data_dir, day, as_of), day
    )
    return _build_detail_page(
        lines, tokenize_keyword(spark, keyword), page_no, page_size
    )
