"""Decode the behaviour log and extract page views and visit entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.defaults import VALID_DATE_START, VALID_DATE_END
from shoptide.functions.parsing import with_json_object
from shoptide.functions.times import (
    UTC_ZONE,
    in_date_range,
    to_local_ms,
    utc_date,
    utc_date_string,
    utc_hour,
)
from shoptide.operators.ranking import first_per_key
from shoptide.sources.schemas import LOG_PAYLOAD_SCHEMA

DEVICE_COLUMNS = ("mid", "uid", "ar", "ch", "vc")
SEARCH_PAGE = "search"
PRODUCT_PAGE = "good_detail"
CART_PAGE = "cart"
PAYMENT_PAGE = "payment"


def decode_log(records: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Parse raw batch or streaming records into typed rows, adding the date and hour in ``zone``.

    ``reason`` is null for valid records. Otherwise it names the first failed check (``not_json``, ``bad_ts`` or
    ``no_mid``). The raw ``payload`` is kept only for rejected records.
    """
    log, ts = F.col("log"), F.col("log.ts")
    local_ts = to_local_ms(ts, zone)
    reject_reason = (
        F.when(log.isNull(), "not_json")
        .when(local_ts.isNull(), "bad_ts")
        .when(log["common"]["mid"].isNull(), "no_mid")
    )
    return with_json_object(records, "payload", LOG_PAYLOAD_SCHEMA, "log").select(
        "seq",
        "arrived_at",
        "partition_no",
        reject_reason.alias("reason"),
        F.when(reject_reason.isNotNull(), F.col("payload")).alias("payload"),
        "log.common.*",
        "log.page.*",
        ts,
        utc_date_string(local_ts).alias("dt"),
        utc_hour(local_ts).alias("hr"),
        log["page"].isNotNull().alias("has_page"),
        (log["page"].isNotNull() & log["page"]["last_page_id"].isNull()).alias(
            "is_entry"
        ),
    )


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return decoded_df.filter(F.col("reason").isNull())


def filter_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that failed validation."""
    return decoded_df.filter(F.col("reason").isNotNull())


def live_entries(decoded_df: DataFrame) -> DataFrame:
    """Return the valid records that start a visit."""
    return filter_valid_records(decoded_df).filter("is_entry")


def extract_page_logs(log_df: DataFrame) -> DataFrame:
    """Return historical log rows that have a page and a device id, with the page struct flattened."""
    page_logs = log_df.filter(F.col("page").isNotNull() & F.col("mid").isNotNull())
    return page_logs.select("seq", "arrived_at", *DEVICE_COLUMNS, "page.*", "ts")


def get_page_views(
    log_df: DataFrame, since: date = VALID_DATE_START, until: date = VALID_DATE_END
) -> DataFrame:
    """Return the page logs in ``[since, until)`` with a ``date`` column. Duplicates are kept."""
    return (
        extract_page_logs(log_df)
        .filter(in_date_range(F.col("ts"), since, until))
        .withColumn("date", utc_date(F.col("ts")))
    )


def entries(page_views: DataFrame) -> DataFrame:
    """Return the page views that start a visit, i.e. those with no previous page."""
    return page_views.filter(F.col("last_page_id").isNull())


def get_first_daily_visits(page_logs: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return the first visit entry per device and day in ``zone``, with its date and hour as strings."""
    entries_df = (
        entries(page_logs)
        .withColumn("local_ts", to_local_ms(F.col("ts"), zone))
        .dropna(subset="local_ts")
    )
    visits = first_per_key(
        entries_df.withColumn("date", utc_date(F.col("local_ts"))),
        ["date", "mid"],
        ["ts", "seq"],
    )
    return visits.withColumns(
        {"dt": F.col("date").cast("string"), "hr": utc_hour(F.col("local_ts"))}
    )
