"""Approximate metrics from fixed-size sketches, for when an exact count or sort of the full log is too expensive."""

from collections.abc import Mapping
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import (
    AS_OF,
    VALID_DATE_START,
    VALID_DATE_END,
    REPORT_WINDOW_DAYS,
)
from shoptide.functions.parsing import is_finite
from shoptide.functions.times import MINUTE_MS, in_date_range
from shoptide.operators.logs import get_page_views
from shoptide.operators.periods import Days, Period
from shoptide.operators.ranking import get_latest_messages
from shoptide.sinks.tables import Table
from shoptide.sources.tables import read_table
from shoptide.workspace import new_scratch_path

# 2^14 HyperLogLog registers: a standard error of 0.8% in a sketch of at most 16 KB.
SKETCH_BITS = 14
# KLL quantile sketch size: ranks have a standard error of 0.015%, in a sketch of at most 200 KB.
QUANTILE_SKETCH_SIZE = 8000

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATE_MS = 10 * MINUTE_MS

# Heavy-hitter threshold as a fraction of log rows. The sketch's count error is less than a sixth of this threshold.
HEAVY_SHARE = 0.0015
_TRACKED_PER_HEAVY_DEVICE = 18
_MERGE_TASKS = 256


def _device_sketch() -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("mid"), SKETCH_BITS)


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add a ``merger`` bucket for two-stage aggregation, so that no single task merges every partial sketch."""
    return df.withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)


def _quantile_columns(
    quantiles: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def visitor_summaries(views: DataFrame) -> DataFrame:
    """Return the page view count and a mergeable ``sketch`` of device ids per day and channel."""
    summaries = views.groupBy("date", "ch").agg(
        F.count("*").alias("pv_count"), _device_sketch().alias("sketch")
    )
    return summaries.select(
        F.col("date").cast("string").alias("dt"), "ch", "pv_count", "sketch"
    )


def visitors_daily_approx(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Return page views and approximate distinct visitors per day and channel."""
    summaries = visitor_summaries(
        get_page_views(read_table(spark, data_dir, "app_log"), since, until)
    )
    return summaries.withColumn("uv_estimate", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def visitor_summaries_table(spark: SparkSession, output: str) -> Table:
    """Return the ``visitor_summaries`` table, partitioned by day."""
    return Table(
        spark,
        f"{output}/visitor_summaries",
        "dt STRING, ch STRING, pv_count BIGINT, sketch BINARY",
        ["dt"],
    )


def estimated_visitors(
    spark: SparkSession, output: str, as_of: date | str, days: Days = None
) -> DataFrame:
    """Estimate distinct visitors for each window, per channel and overall, using only its stored daily summaries."""
    period = Period.of(as_of, days)
    summaries = period.spread(
        visitor_summaries_table(spark, output).scan().filter(period.covers("dt")), "dt"
    )
    estimates = summaries.groupingSets([["days", "ch"], ["days"]], "days", "ch").agg(
        F.when(F.grouping("ch") == 0, "channel").otherwise("all").alias("scope"),
        F.size(F.collect_set("dt")).alias("active_dates"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv_estimate"),
    )
    return estimates.select("days", "scope", "ch", "active_dates", "uv_estimate")


def visitor_summary_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Write visitor summaries for every day in the valid date range, and return ``estimated_visitors``."""
    output = output or new_scratch_path(spark, "visitor-summaries")
    period = Period.of(as_of, days)
    views = get_page_views(
        read_table(spark, data_dir, "app_log"), since, max(until, period.as_of)
    )
    visitor_summaries_table(spark, output).replace(visitor_summaries(views))
    return estimated_visitors(spark, output, as_of, days)


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order amount quantiles per province."""
    orders = get_latest_messages(read_table(spark, data_dir, "order_info")).filter(
        is_finite(F.col("total_amount"))
    )
    partial_aggs = (
        _with_merge_bucket(orders)
        .groupBy("province_id", "merger")
        .agg(
            F.count("*").alias("orders"),
            F.kll_sketch_agg_double("total_amount", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), F.lit(list(AMOUNT_QUANTILES.values()))
    )
    return partial_aggs.groupBy("province_id").agg(
        F.sum("orders").alias("order_count"),
        *_quantile_columns(quantiles, AMOUNT_QUANTILES),
    )


def log_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Return approximate quantiles of the delay between event time and arrival time, per app version."""
    log = read_table(spark, data_dir, "app_log").filter(
        in_date_range(F.col("ts"), since, until)
    )
    delays = log.select(
        "vc", (F.unix_millis("arrived_at") - F.col("ts")).alias("delay")
    )
    partial_aggs = (
        _with_merge_bucket(delays)
        .groupBy("vc", "merger")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("delay") > LATE_MS).alias("late"),
            F.max("delay").alias("longest"),
            F.kll_sketch_agg_bigint("delay", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), F.lit(list(DELAY_QUANTILES.values()))
    )
    return partial_aggs.groupBy("vc").agg(
        F.sum("rows").alias("row_count"),
        F.sum("late").alias("over_10_min"),
        F.max("longest").alias("max_delay_ms"),
        *_quantile_columns(quantiles, DELAY_QUANTILES),
    )


def heavy_devices_approx(
    spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find device ids with more than roughly ``share`` of log rows, using a single-pass frequent-items sketch."""
    max_heavy_hitters = ceil(1 / share)
    max_items_tracked = _TRACKED_PER_HEAVY_DEVICE * max_heavy_hitters
    devices = read_table(spark, data_dir, "app_log").filter(F.col("mid").isNotNull())
    sketches = (
        _with_merge_bucket(devices.select("mid"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(mid, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * max_heavy_hitters})"
    )
    # Group by a constant so that an empty log yields no rows; a global aggregate would fail merging zero sketches.
    merged = sketches.groupBy(F.lit("log")).agg(
        top_k.alias("leaders"), F.sum("rows").alias("total_rows")
    )
    estimates = merged.select(
        F.inline("leaders").alias("mid", "row_estimate"), "total_rows"
    )
    return estimates.filter(F.col("row_estimate") > share * F.col("total_rows"))
