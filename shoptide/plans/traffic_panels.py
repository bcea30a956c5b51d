"""The dashboard's traffic panels.

Each panel has a transformation that takes prepared DataFrames and a ``Period``, and a wrapper that reads the input
tables from a directory. The ``views`` DataFrame is weighted by its ``views`` column, so its rows can be individual
page views or pre-aggregated counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.defaults import (
    AS_OF,
    VALID_DATE_START,
    VALID_DATE_END,
    REPORT_WINDOW_DAYS,
)
from shoptide.functions.labels import FUNNEL_STEPS, funnel_step_number
from shoptide.functions.times import utc_date
from shoptide.operators.joins import join_dimension, zero_fill_counts
from shoptide.operators.logs import get_page_views
from shoptide.operators.periods import Days, Period, build_calendar
from shoptide.operators.sessions import sessions
from shoptide.sources.tables import read_table

CHART_DAYS = 30


def read_weighted_views(
    spark: SparkSession, data_dir: str, since: date, until: date
) -> DataFrame:
    """Read the page views in a date range and assign each a weight of 1."""
    return get_page_views(
        read_table(spark, data_dir, "app_log"), since, until
    ).withColumn("views", F.lit(1))


def read_dated_sessions(
    spark: SparkSession, data_dir: str, period: Period, since: date, until: date
) -> DataFrame:
    """Sessionize the page views in the valid date range and return each session with its start ``date``.

    The valid range runs from ``since`` to ``until`` or the report date, whichever is later.
    """
    visits = sessions(
        read_weighted_views(spark, data_dir, since, max(until, period.as_of))
    )
    return visits.select(
        utc_date(F.col("start_ts")).alias("date"),
        "mid",
        "ch",
        "page_count",
        "duration_ms",
    )


def _read_period_views(
    spark: SparkSession, data_dir: str, as_of: date | str, days: Days
) -> tuple[DataFrame, Period]:
    period = Period.of(as_of, days)
    return read_weighted_views(spark, data_dir, period.first_day, period.as_of), period


def _fill_missing_dates(counts: DataFrame, period: Period) -> DataFrame:
    dates = build_calendar(counts.sparkSession, period.first_day, period.as_of)
    filled = zero_fill_counts(counts.filter(period.covers("date")), dates)
    return filled.withColumn("date", F.col("date").cast("string")).withColumnRenamed(
        "date", "dt"
    )


def count_daily_views(views: DataFrame, period: Period) -> DataFrame:
    """Count page views for each date in the longest window."""
    return _fill_missing_dates(
        views.select("date", F.col("views").alias("pv_count")), period
    )


def page_views_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: Days = CHART_DAYS
) -> DataFrame:
    """Return line chart data for daily page views."""
    return count_daily_views(*_read_period_views(spark, data_dir, as_of, days))


def count_daily_visitors(views: DataFrame, period: Period) -> DataFrame:
    """Count distinct devices for each date in the longest window."""
    return _fill_missing_dates(
        views.select("date", "mid")
        .distinct()
        .select("date", F.lit(1).alias("uv_count")),
        period,
    )


def visitors_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: Days = CHART_DAYS
) -> DataFrame:
    """Return line chart data for daily unique visitors, counted by device."""
    return count_daily_visitors(*_read_period_views(spark, data_dir, as_of, days))


def compute_traffic_totals(views: DataFrame, period: Period) -> DataFrame:
    """Count page views, devices and new devices per window. ``views`` must include history from before the windows."""
    window_sums = [
        F.sum(F.when(period.holds("date", window_days), F.col("views")))
        for window_days in period.spans
    ]
    views_by_window = F.map_from_arrays(
        F.lit(list(period.spans)), F.array(*window_sums)
    )
    per_device = views.groupBy("mid").agg(
        F.min("date").alias("first_date"), views_by_window.alias("by_window")
    )
    counts = per_device.select(
        "first_date", F.explode("by_window").alias("days", "pv_count")
    ).select(
        "days",
        "pv_count",
        F.col("pv_count").isNotNull().cast("int").alias("uv_count"),
        period.holds("first_date").cast("int").alias("new_count"),
    )
    return zero_fill_counts(counts, period.windows(views.sparkSession))


def visit_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    since: date = VALID_DATE_START,
) -> DataFrame:
    """Return KPI tile data for views, visitors and new visitors. Dates before ``since`` are dropped as clock errors."""
    period = Period.of(as_of, days)
    return compute_traffic_totals(
        read_weighted_views(spark, data_dir, since, period.as_of), period
    )


def summarize_new_and_returning_visitors(
    visits: DataFrame, period: Period
) -> DataFrame:
    """Aggregate sessions starting in each window by visitor type. A device is new if first seen in that window."""
    per_day = visits.groupBy("mid", "date").agg(
        F.count("*").alias("sessions"),
        F.sum("page_count").alias("views"),
        F.count_if(F.col("page_count") == 1).alias("bounces"),
        F.sum(F.col("duration_ms") / 1000).alias("seconds"),
    )
    sum_exprs = [
        F.sum(F.when(period.holds("date"), F.col(name))).alias(name)
        for name in per_day.columns[2:]
    ]
    per_device = (
        period.per_window(per_day)
        .groupBy("mid", "days")
        .agg(F.min("date").alias("first_date"), *sum_exprs)
    )
    visitor_type = (
        F.when(period.holds("first_date"), "new").otherwise("old").alias("visitor_type")
    )
    return (
        per_device.filter(F.col("sessions") > 0)
        .groupBy("days", visitor_type)
        .agg(
            F.sum("views").alias("pv_count"),
            F.count("*").alias("uv_count"),
            (100 * F.sum("bounces") / F.sum("sessions")).alias("bounce_pct"),
            (F.sum("seconds") / F.sum("sessions")).alias("avg_duration_s"),
            (F.sum("views") / F.sum("sessions")).alias("avg_pages"),
        )
    )


def new_visit_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Return a table of views, visitors, bounce rate, session duration and page depth for new vs. returning visitors."""
    period = Period.of(as_of, days)
    return summarize_new_and_returning_visitors(
        read_dated_sessions(spark, data_dir, period, since, until), period
    )


def compute_channel_shares(views: DataFrame, period: Period) -> DataFrame:
    """Compute each channel's page views per window and its percentage of the window total."""
    per_day = views.groupBy("date", "ch").agg(F.sum("views").alias("views"))
    per_channel = (
        period.spread(per_day, "date")
        .groupBy("days", "ch")
        .agg(F.sum("views").alias("pv_count"))
    )
    totals = per_channel.groupBy("days").agg(F.sum("pv_count").alias("all_views"))
    share_pct = 100 * F.col("pv_count") / F.col("all_views")
    return join_dimension(per_channel, totals, "days").select(
        *per_channel.columns, share_pct.alias("share_pct")
    )


def channel_page_views(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return pie chart data for page views by channel."""
    return compute_channel_shares(*_read_period_views(spark, data_dir, as_of, days))


def count_channel_bounces(visits: DataFrame, period: Period) -> DataFrame:
    """Count sessions and bounces (single-page sessions) by window and channel, and compute the bounce rate."""
    return (
        period.spread(visits, "date")
        .groupBy("days", "ch")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("page_count") == 1).alias("bounces"),
        )
        .withColumn("bounce_pct", 100 * F.col("bounces") / F.col("sessions"))
    )


def channel_bounce_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Return bar chart data for bounce rate by channel."""
    period = Period.of(as_of, days)
    return count_channel_bounces(
        read_dated_sessions(spark, data_dir, period, since, until), period
    )


def count_page_transitions(views: DataFrame, period: Period) -> DataFrame:
    """Count page-to-page transitions per window, excluding entry page views and reloads."""
    source = F.col("last_page_id").alias("source")
    target = F.col("page_id").alias("target")
    per_day = (
        views.filter(source != target)
        .groupBy("date", source, target)
        .agg(F.sum("views").alias("views"))
    )
    return (
        period.spread(per_day, "date")
        .groupBy("days", "source", "target")
        .agg(F.sum("views").alias("value"))
    )


def page_path_links(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return the page flow chart's edges with their transition counts. See ``page_path_nodes`` for its nodes."""
    return count_page_transitions(*_read_period_views(spark, data_dir, as_of, days))


def build_page_nodes(links: DataFrame) -> DataFrame:
    """Sum inbound and outbound transitions for each page in the output of ``count_page_transitions``."""
    endpoints = links.withColumn("name", F.explode(F.array("source", "target")))
    inbound_count = F.sum(
        F.when(F.col("name") == F.col("target"), F.col("value")).otherwise(0)
    )
    return endpoints.groupBy("days", "name").agg(
        inbound_count.alias("moves_in"),
        (F.sum("value") - inbound_count).alias("moves_out"),
    )


def page_path_nodes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return the page flow chart's nodes: the pages connected by ``page_path_links``."""
    return build_page_nodes(page_path_links(spark, data_dir, as_of, days))


def compute_funnel_reach(views: DataFrame, period: Period) -> DataFrame:
    """Return the devices reaching each funnel step per window, as a count and as a percentage of the first step."""
    funnel_views = views.filter(
        period.covers("date") & F.col("page_id").isin(*FUNNEL_STEPS)
    )
    last_seen = funnel_views.groupBy(
        "mid", funnel_step_number(F.col("page_id")).alias("step")
    ).agg(F.max("date").alias("date"))
    counts = period.spread(last_seen, "date").select(
        "days", "step", F.lit(1).alias("devices")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FUNNEL_STEPS))))
    first_step_devices = F.first("devices").over(
        Window.partitionBy("days").orderBy("step")
    )
    return zero_fill_counts(
        counts, period.windows(views.sparkSession).withColumn("step", steps)
    ).select(
        "days",
        "step",
        F.element_at(F.lit(list(FUNNEL_STEPS.values())), F.col("step")).alias("name"),
        "devices",
        F.try_divide(100 * F.col("devices"), first_step_devices).alias("pct"),
    )


def action_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: Days = REPORT_WINDOW_DAYS,
) -> DataFrame:
    """Return funnel chart data for devices reaching the home, product, cart, order and payment pages, in any order."""
    return compute_funnel_reach(*_read_period_views(spark, data_dir, as_of, days))
