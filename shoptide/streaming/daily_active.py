"""Streaming jobs that count active devices from the raw behaviour log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import files
from shoptide.defaults import SHOP_TIMEZONE
from shoptide.functions.times import (
    DAY_MS,
    HOUR_MS,
    UTC_ZONE,
    validate_timezone,
    floor_to_multiple,
)
from shoptide.operators.joins import union_by_name
from shoptide.operators.logs import (
    get_first_daily_visits,
    decode_log,
    live_entries,
    extract_page_logs,
    filter_rejected_records,
)
from shoptide.session import together
from shoptide.sinks.results import daily_active_table
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table
from shoptide.sources.schemas import MIN_SEQ
from shoptide.sources.streams import Source, stream_table
from shoptide.sources.tables import read_table
from shoptide.streaming.logs import rejected_records_table
from shoptide.streaming.memory import counted_once, counted_keys_table
from shoptide.streaming.runner import Run, cached, start
from shoptide.streaming.state import deduplicate_stream, with_key_state
from shoptide.streaming.takeover import OffsetHandover

CONSUMER_GROUP = "dau_group"
TAKEOVER_TIME = datetime(2025, 3, 5, tzinfo=UTC)
DAY_OPEN_HOURS = 48


def _seen_before_takeover_table(spark: SparkSession, output: str) -> KeyedTable:
    return daily_active_table(spark, output, "seen_before_takeover")


def start_daily_active(
    records: DataFrame,
    run: Run,
    zone: str = UTC_ZONE,
    backfilled_days: Sequence[str] = (),
    takeover: OffsetHandover | None = None,
) -> StreamingQuery:
    """Maintain the daily active table: each device's first entry event per day in ``zone``, with no lateness limit.

    The table resolves duplicate keys to the first row, so each batch upserts its first entries without reading it.
    The query is stateless, and a crash cannot mark a device as seen without saving it. Only for ``backfilled_days``,
    which another job has partly populated, are existing devices looked up instead of being written again.
    """
    table = daily_active_table(records.sparkSession, run.output)
    rejects = rejected_records_table(table)
    seen = _seen_before_takeover_table(table.spark, run.output)

    def save_visits(entries: DataFrame) -> None:
        existing = (
            table.near(entries.filter(F.col("dt").isin(*backfilled_days)))
            if backfilled_days
            else table.scan(())
        )
        first_visits = table.best_versions(entries)
        if takeover:
            first_visits = first_visits.join(seen.near(entries), seen.keys, "left_anti")
        table.insert_new(first_visits, one_per_key=True, stored=existing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            decode_log(batch, zone).filter(
                F.col("is_entry") | F.col("reason").isNotNull()
            )
        ) as decoded:
            together(
                batch.sparkSession,
                lambda: save_visits(live_entries(decoded)),
                lambda: rejects.write_batch(filter_rejected_records(decoded), batch_id),
            )
        if takeover:
            takeover.save(batch)

    validate_timezone(zone)
    return start(
        records,
        write_batch,
        run,
        tables=[table, rejects, *([takeover.positions] if takeover else [])],
    )


def daily_active_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rows of the daily active table."""
    return daily_active_table(spark, output).read().drop("seq")


def dau_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily active job on the full raw log and return one row per day and device."""
    run = Run.once(spark, "daily-active")
    start_daily_active(
        stream_table(spark, data_dir, "ods_base_log"), run
    ).awaitTermination()
    return daily_active_rows(spark, run.output)


def start_takeover(
    takeover: OffsetHandover, run: Run, zone: str = UTC_ZONE
) -> StreamingQuery:
    """Resume another consumer's daily active job from its saved offsets.

    Devices it already counted are derived from the records it consumed. New offsets are saved after each batch is written.
    """
    if not takeover.has_begun:
        seen = _seen_before_takeover_table(takeover.offsets.sparkSession, run.output)
        seen.insert_new(live_entries(decode_log(takeover.done_records(), zone)))
    return start_daily_active(takeover.new_records(), run, zone, takeover=takeover)


def dau_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily active rows added after resuming from the saved offsets."""
    run = Run.once(spark, "daily-active-takeover")
    offsets = read_table(spark, data_dir, "saved_offsets")
    source = Source.in_folder(data_dir, "ods_base_log")
    start_takeover(
        OffsetHandover(source, offsets, CONSUMER_GROUP, TAKEOVER_TIME, run.output), run
    ).awaitTermination()
    return daily_active_rows(spark, run.output)


def start_cutover(
    history: DataFrame, records: DataFrame, run: Run, zone: str = UTC_ZONE
) -> StreamingQuery:
    """Backfill a new daily active table in ``zone`` from the log ``history``, then start streaming into it.

    Backfilled rows sort before all live messages, so they take precedence. The backfill runs only on the first
    start, and restarting with a different time zone raises an error.
    """
    spark = history.sparkSession
    table = daily_active_table(spark, run.output)
    metadata_path = f"{run.output}/daily_active_history"
    if not files.exists(spark, f"{metadata_path}/_SUCCESS"):
        if not table.scan().filter(F.col("seq") > MIN_SEQ).isEmpty():
            raise ValueError(
                f"{table.path} is in use, and its days may be cut differently; name a new output"
            )
        table.replace(
            get_first_daily_visits(extract_page_logs(history), zone).withColumn(
                "seq", F.lit(MIN_SEQ)
            )
        )
        metadata_cols = [
            F.lit(zone).alias("zone"),
            F.lit(",".join(table.partitions())).alias("days"),
        ]
        spark.range(1, numPartitions=1).select(metadata_cols).write.mode(
            "append"
        ).parquet(metadata_path)
    metadata = spark.read.parquet(metadata_path).first()
    if metadata.zone != zone:
        raise ValueError(
            f"the days of {table.path} are cut in {metadata.zone}, not in {zone}"
        )
    return start_daily_active(records, run, zone, metadata.days.split(","))


def visits_with_origin(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily active table after a cutover, adding an ``origin`` column of ``history`` or ``live``."""
    origin = F.when(F.col("seq") == MIN_SEQ, "history").otherwise("live")
    return (
        daily_active_table(spark, output)
        .read()
        .withColumn("origin", origin)
        .drop("seq")
    )


def dau_local_day_cutover(
    spark: SparkSession, data_dir: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return daily active rows by the shop's local date, backfilling from history and then streaming the raw log."""
    run = Run.once(spark, "daily-active-cutover")
    history = read_table(spark, data_dir, "app_log")
    start_cutover(
        history, stream_table(spark, data_dir, "ods_base_log"), run, zone
    ).awaitTermination()
    return visits_with_origin(spark, run.output)


def hourly_visits_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that counts devices by the hour of their first daily visit."""
    schema = "dt STRING, hr STRING, new_devices BIGINT, batch BIGINT"
    return KeyedTable(
        spark,
        f"{output}/hourly_visits",
        schema,
        ["dt"],
        keys=["dt", "hr"],
        version=["batch"],
    )


def start_hourly_visits(
    records: DataFrame, run: Run, open_hours: int = DAY_OPEN_HOURS
) -> StreamingQuery:
    """Count first visits by hour. A day closes ``open_hours`` after it starts, and its devices are evicted from state.

    Lateness depends only on an entry's arrival time. Entries that arrive on time but are processed late are
    deduplicated against the counted devices table.
    """
    table = hourly_visits_table(records.sparkSession, run.output)
    counted = counted_keys_table(
        records.sparkSession, f"{run.output}/counted_devices", "mid STRING"
    )
    cutoff_ms = (
        floor_to_multiple(F.when(F.isnotnull("dt"), F.col("ts")), DAY_MS)
        + open_hours * HOUR_MS
    )
    on_time = live_entries(decode_log(records)).filter(
        F.unix_millis("arrived_at") < cutoff_ms
    )
    entries = with_key_state(
        on_time.select("mid", "seq", "ts", "dt", "hr"), ["mid"], cutoff_ms, records
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with counted_once(batch, counted, batch_id) as visits:
            increments = visits.groupBy("dt", "hr").agg(
                F.count("*").alias("new_devices")
            )
            table.accumulate(increments, ["new_devices"], batch_id)

    return start(entries, write_batch, run, mode="update", tables=[table, counted])


def hourly_curve(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly counts and add a running total for each day."""
    running_total = F.sum("new_devices").over(Window.partitionBy("dt").orderBy("hr"))
    return (
        hourly_visits_table(spark, output)
        .read()
        .select("dt", "hr", "new_devices", running_total.alias("running_total"))
    )


def stream_dau_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of active devices by day and hour, excluding entries that arrived after their day closed."""
    run = Run.once(spark, "hourly-visits")
    start_hourly_visits(
        stream_table(spark, data_dir, "ods_base_log"), run
    ).awaitTermination()
    return hourly_curve(spark, run.output)


def new_devices_table(spark: SparkSession, output: str) -> Table:
    """Return the table of first entry events for devices absent from the history."""
    return batch_log_table(
        spark,
        f"{output}/new_devices",
        "mid STRING, seq BIGINT, ts BIGINT, dt STRING, ch STRING",
    )


def start_new_devices(
    records: DataFrame, history: DataFrame, run: Run
) -> StreamingQuery:
    """Emit the first entry event of each device that is not in ``history``.

    State holds one row per device. On the first start, the distinct device IDs in the history seed the state in
    the first batch, ordered before all real entries. Later batches do not read the history.
    """
    spark = records.sparkSession
    known_path = f"{run.output}/known_devices"
    if not files.exists(spark, f"{known_path}/_SUCCESS"):
        history.select("mid").dropna().distinct().write.mode("append").parquet(
            known_path
        )
    known_devices = (
        spark.readStream.schema("mid STRING")
        .parquet(known_path)
        .withColumn("seq", F.lit(MIN_SEQ))
    )
    entries = live_entries(decode_log(records)).select("mid", "seq", "ts", "dt", "ch")
    unseen_devices = deduplicate_stream(
        union_by_name([entries, known_devices]), ["mid"]
    ).filter(F.col("ts").isNotNull())
    table = new_devices_table(spark, run.output)
    return start(unseen_devices, table.write_batch, run, mode="update", tables=[table])


def new_devices(spark: SparkSession, output: str) -> DataFrame:
    """Read the new devices detected so far."""
    return new_devices_table(spark, output).scan().drop("batch")


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that appear in the raw log but not in the log history."""
    run = Run.once(spark, "new-devices")
    records = stream_table(spark, data_dir, "ods_base_log")
    history = read_table(spark, data_dir, "app_log")
    start_new_devices(records, history, run).awaitTermination()
    return new_devices(spark, run.output)
