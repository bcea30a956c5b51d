"""Hourly active-device forecast for the coming days, used as a baseline on the live dashboard."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.defaults import HISTORY_START, HORIZON_DAYS, TRAINING_CUTOFF
from shoptide.functions.times import hours_of_day, utc_hour
from shoptide.operators.joins import zero_fill_counts
from shoptide.operators.logs import entries, get_page_views
from shoptide.operators.periods import build_calendar
from shoptide.sources.tables import read_table
from shoptide.workspace import staged


def hourly_visits(log: DataFrame, since: date, until: date) -> DataFrame:
    """Count devices by the ``date`` and ``hr`` of their first visit of the day, as ``actual``. Empty hours get 0."""
    first_visits = (
        entries(get_page_views(log, since, until))
        .groupBy("date", "mid")
        .agg(F.min("ts").alias("ts"))
    )
    visit_hours = first_visits.select(
        "date", utc_hour(F.col("ts")).alias("hr"), F.lit(1).alias("actual")
    )
    return zero_fill_counts(
        visit_hours,
        build_calendar(log.sparkSession, since, until).withColumn(
            "hr", F.explode(hours_of_day())
        ),
    )


def hourly_dau_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return actual and forecast first visits for each hour of the week from ``cutoff``.

    The forecast is a linear trend with multiplicative day-of-week and hour-of-day seasonality, fitted on earlier days.
    """
    hourly = hourly_visits(
        read_table(spark, data_dir, "app_log"),
        first_day,
        cutoff + timedelta(days=horizon_days),
    )
    day_offset = F.datediff("date", F.lit(cutoff))
    hourly = staged(
        hourly.withColumn("past", F.when(day_offset < 0, F.col("actual"))),
        "hourly-visits",
    )

    mean = hourly.agg(F.avg("past")).scalar()
    season_keys = {"weekday_factor": F.weekday("date"), "hour_factor": F.col("hr")}
    seasonal = hourly.withColumns(
        {
            name: F.try_divide(F.avg("past").over(Window.partitionBy(key)), mean)
            for name, key in season_keys.items()
        }
    )
    adjusted = F.try_divide("past", "weekday_factor")
    trend = seasonal.agg(
        F.array(
            F.regr_intercept(adjusted, day_offset), F.regr_slope(adjusted, day_offset)
        )
    ).scalar()
    level = F.coalesce(trend[0] + trend[1] * day_offset, mean)
    forecast = F.greatest(
        level * F.coalesce("weekday_factor", F.lit(1.0)) * F.col("hour_factor"),
        F.lit(0.0),
    )
    forecast_hours = seasonal.filter(day_offset >= 0)
    return forecast_hours.select(
        F.col("date").cast("string").alias("dt"),
        "hr",
        "actual",
        forecast.alias("forecast"),
    )
