"""Daily active devices (DAU): real-time serving queries, the table backfill, and historical reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.defaults import (
    AS_OF,
    HISTORY_START,
    LIVE_DATE,
    VALID_DATE_START,
    VALID_DATE_END,
)
from shoptide.functions.times import UTC_ZONE, as_date, hours_of_day, utc_date, utc_hour
from shoptide.operators.joins import zero_fill_counts
from shoptide.operators.logs import (
    get_first_daily_visits,
    decode_log,
    entries,
    live_entries,
    extract_page_logs,
    get_page_views,
)
from shoptide.operators.periods import build_calendar
from shoptide.sinks.results import daily_active_table
from shoptide.sources.tables import read_table
from shoptide.workspace import new_scratch_path

# Lookback window, in days, for each rolling metric.
ROLLING_SPANS = {"dau": 1, "wau": 7, "mau": 30}

# Grouping sets for the daily device counts.
BREAKDOWNS = ((), ("ar",), ("ch",), ("vc",), ("ch", "vc"))


def active_total(spark: SparkSession, output: str, day: date | str) -> DataFrame:
    """Return one row with the day's active device count from the stored table, or 0 if there are none."""
    return (
        daily_active_table(spark, output)
        .read([as_date(day)])
        .agg(F.count("*").alias("dau_total"))
    )


def active_by_hour(spark: SparkSession, output: str, day: date | str) -> DataFrame:
    """Count the day's active devices in the stored table by hour of first visit, omitting empty hours."""
    return (
        daily_active_table(spark, output)
        .read([as_date(day)])
        .groupBy("hr")
        .agg(F.count("*").alias("devices"))
    )


def live_answer(spark: SparkSession, output: str, day: date | str) -> DataFrame:
    """Return all 24 hourly counts for ``day`` and the day before, plus the total for ``day``. Reads only those days."""
    today = as_date(day)
    visits = daily_active_table(spark, output).read([today, today - timedelta(days=1)])
    is_today = F.col("dt") == today.isoformat()
    counts = visits.groupBy("hr").agg(
        F.count_if(is_today).alias("dau_today"),
        F.count_if(~is_today).alias("dau_yesterday"),
    )
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hr", F.struct("dau_today", "dau_yesterday")))
    )
    daily_summary = counts.agg(
        counts_by_hour.alias("by_hour"), F.sum("dau_today").alias("dau_total")
    )
    hours = daily_summary.withColumn("hr", F.explode(hours_of_day()))
    hourly_counts = hours.withColumn(
        "counts", F.try_element_at("by_hour", "hr")
    ).select("hr", "counts.*", "dau_total")
    return hourly_counts.fillna(0)


def dau_realtime_answer(
    spark: SparkSession, data_dir: str, day: date | str = LIVE_DATE
) -> DataFrame:
    """Load the raw log into a new daily active table and query it with ``live_answer``."""
    day = as_date(day)
    output = new_scratch_path(spark, "daily-active")
    daily_active_table(spark, output).upsert(
        live_entries(decode_log(read_table(spark, data_dir, "ods_base_log")))
    )
    return live_answer(spark, output, day)


def dau_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, zone: str = UTC_ZONE
) -> DataFrame:
    """Backfill the daily active table from the log history, using dates in time zone ``zone``, and return it.

    Keeps each device's earliest entry per day, regardless of arrival time. Days absent from the history are unchanged.
    """
    table = daily_active_table(spark, output or new_scratch_path(spark, "dau-backfill"))
    table.replace(
        get_first_daily_visits(
            extract_page_logs(read_table(spark, data_dir, "app_log")), zone
        )
    )
    # A new table has no superseded rows to filter out, so a raw scan is enough.
    return (table.read() if output else table.scan()).drop("seq")


def dau_live_drift(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Measure the daily drift between real-time and backfilled DAU, to show when a backfill is worth running.

    Real-time DAU uses each device's first entry to arrive. ``late_devices`` had no entry arrive by the end of the day,
    and ``shifted_devices`` are counted in a different hour from their earliest entry by event time.
    """
    entry_views = entries(
        get_page_views(read_table(spark, data_dir, "app_log"), since, until)
    )
    devices = entry_views.groupBy("date", "mid").agg(
        (utc_date(F.unix_millis(F.min("arrived_at"))) > F.col("date")).alias("is_late"),
        (utc_hour(F.min_by("ts", "seq")) != utc_hour(F.min("ts"))).alias("is_shifted"),
    )
    return devices.groupBy(F.col("date").cast("string").alias("dt")).agg(
        F.count("*").alias("devices"),
        F.count_if("is_late").alias("late_devices"),
        F.count_if("is_shifted").alias("shifted_devices"),
    )


def dau_breakdown(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Count daily active devices overall and by the area, channel and app version of their first entry."""
    attributes = ["ar", "ch", "vc"]
    visits = get_first_daily_visits(
        get_page_views(read_table(spark, data_dir, "app_log"), since, until)
    )
    base_counts = visits.groupBy("dt", *attributes).agg(F.count("*").alias("devices"))
    grouped = base_counts.groupingSets(
        [["dt", *grouping_set] for grouping_set in BREAKDOWNS], "dt", *attributes
    )
    grouping_label = F.concat_ws(
        "_", *[F.when(F.grouping(name) == 0, name) for name in attributes]
    )
    counts = grouped.agg(
        F.when(grouping_label == "", "all")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        F.sum("devices").alias("devices"),
    )
    return counts.select("dt", "grouped_by", *attributes, "devices")


def _get_active_dates(log: DataFrame, since: date, until: date) -> DataFrame:
    """Return the distinct (device, date) pairs with an entry view, so a device has at most one row per day."""
    return entries(get_page_views(log, since, until)).select("mid", "date").distinct()


def rolling_active_devices(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    as_of: date = AS_OF,
    since: date = VALID_DATE_START,
) -> DataFrame:
    """Compute each date's active devices over the trailing 1, 7 and 30 days, plus stickiness (DAU / MAU).

    An active date covers the following days only until the device's next active date. Plain sums therefore count
    each device once per day, without exploding device-level rows into every window.
    """
    max_window_days = max(ROLLING_SPANS.values())
    since = max(since, first_day - timedelta(days=max_window_days))
    active_dates = _get_active_dates(
        read_table(spark, data_dir, "app_log"), since, as_of
    )
    gap_days = F.datediff(
        F.lead("date").over(Window.partitionBy("mid").orderBy("date")), "date"
    )
    coverage_counts = (
        active_dates.withColumn("reach", F.least(gap_days, F.lit(max_window_days)))
        .groupBy("date", "reach")
        .count()
    )
    contributions = coverage_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    ).select(
        F.date_add("date", "age").alias("date"),
        *[
            F.when(F.col("age") < window_days, F.col("count")).alias(name)
            for name, window_days in ROLLING_SPANS.items()
        ],
    )
    in_range = contributions.filter(
        (F.col("date") >= first_day) & (F.col("date") < as_of)
    )
    return zero_fill_counts(in_range, build_calendar(spark, first_day, as_of)).select(
        F.col("date").cast("string").alias("dt"),
        *ROLLING_SPANS,
        F.try_divide("dau", "mau").alias("stickiness"),
    )


def device_retention(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Compute day-N retention for device cohorts defined by first active date."""
    active_dates = _get_active_dates(
        read_table(spark, data_dir, "app_log"), since, until
    )
    cohort_activity = active_dates.withColumn(
        "cohort", F.min("date").over(Window.partitionBy("mid"))
    )
    retained_counts = cohort_activity.groupBy("cohort", "date").agg(
        F.count("*").alias("retained")
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort"))
    return retained_counts.select(
        F.col("cohort").cast("string").alias("cohort_dt"),
        F.datediff("date", "cohort").alias("day_offset"),
        cohort_size.alias("cohort_size"),
        "retained",
        (100 * F.col("retained") / cohort_size).alias("retention_pct"),
    )
