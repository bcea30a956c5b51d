"""Stateful transformations shared by streaming jobs, built on Spark's native stateful operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import union_by_name
from shoptide.operators.ranking import first_per_key

# Retain state this long after a period closes, so typical out-of-order data across partitions needs no table lookup.
_WATERMARK_DELAY = "10 minutes"


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first row per key once, in the micro-batch where it arrives. Requires ``update`` output mode.

    ``dropDuplicates`` keeps an arbitrary row within a batch and sends all rows for a key to one task. An aggregation
    keeps the row with the lowest ``seq`` and partially aggregates hot keys before the shuffle.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    key_updates = _aggregate_key_updates(
        stream, keys, F.min_by(F.struct(*value_columns), "seq").alias("first")
    )
    return key_updates.filter("is_new").select(*keys, "first.*")


def with_key_state(
    df: DataFrame, keys: Sequence[str], close_time_ms: Column, messages: DataFrame
) -> DataFrame:
    """Union ``df`` with the state updates for its ``keys``, as input for ``filter_first_occurrences``.

    Each key is scoped to a period, such as a day, and its state is evicted once the arrival times of ``messages`` pass
    ``close_time_ms``. Rows with a null close time pass through untracked. Requires ``update`` output mode.
    """
    with_close_time = df.withColumn("closes_at", F.timestamp_millis(close_time_ms))
    watermarked = _with_safe_watermark(
        with_close_time.dropna(subset="closes_at").select("closes_at", *keys, "seq"),
        messages,
    )
    key_updates = _aggregate_key_updates(
        watermarked, ["closes_at", *keys], F.min("seq").alias("seq")
    )
    return union_by_name(
        [with_close_time, key_updates.select("closes_at", "seq", "is_new")]
    )


def filter_first_occurrences(
    batch: DataFrame,
    keys: Sequence[str],
    lookup_stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter a cached ``with_key_state`` batch to the rows whose ``keys`` occur for the first time.

    Open periods are deduplicated using streaming state. Closed periods have no state, so only their late rows are
    checked against the previously stored first occurrences returned by ``lookup_stored``.
    """
    is_state_row = F.col("is_new").isNotNull()
    period = F.unix_millis("closes_at")
    batch = batch.dropna(subset="closes_at")
    data_rows = batch.filter(~is_state_row).drop("is_new")
    new_open_rows = data_rows.join(batch.filter("is_new"), "seq", "left_semi")
    periods = batch.groupBy(period).agg(F.bool_or(is_state_row).alias("is_open"))
    closed_periods = [
        close_time_ms for close_time_ms, _ in periods.filter("NOT is_open").collect()
    ]
    if not closed_periods:
        return new_open_rows
    late_rows = data_rows.filter(period.isin(closed_periods))
    stored_keys = lookup_stored(late_rows).select(F.struct(*keys).alias("stored_key"))
    new_late_rows = first_per_key(late_rows, keys, ["seq"]).join(
        stored_keys, F.struct(*keys) == F.col("stored_key"), "left_anti"
    )
    return new_open_rows.unionByName(new_late_rows)


def _aggregate_key_updates(
    stream: DataFrame, keys: Sequence[str], first_row_agg: Column
) -> DataFrame:
    # In a stream, current_timestamp() is the micro-batch timestamp, so a key seen with only one timestamp is new.
    by_key = stream.withColumn("batch_time", F.current_timestamp()).groupBy(*keys)
    return by_key.agg(
        first_row_agg, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def _with_safe_watermark(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a watermark on ``closes_at`` that never advances past the arrival times of ``messages``.

    Periods come from device clocks, so one future timestamp would close all other periods. Spark uses the minimum
    of a query's watermarks, so a second watermark is set on the arrival times and all its rows are then filtered out.
    """
    arrival_times = messages.select(
        F.col("arrived_at").alias("closes_at")
    ).withWatermark("closes_at", _WATERMARK_DELAY)
    watermark_only = arrival_times.filter(F.col("closes_at").isNull())
    return df.withWatermark("closes_at", _WATERMARK_DELAY).unionByName(
        watermark_only, allowMissingColumns=True
    )
