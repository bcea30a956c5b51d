"""Streaming jobs that clean the behaviour log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptide.functions.keys import digest
from shoptide.functions.times import (
    MINUTE_MS,
    UTC_ZONE,
    is_valid_epoch_ms,
    utc_date_string,
)
from shoptide.operators.logs import (
    decode_log,
    filter_rejected_records,
    filter_valid_records,
)
from shoptide.operators.slices import TimeSlices
from shoptide.session import together
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table
from shoptide.sources.schemas import DEVICE_SCHEMA, PAGE_SCHEMA, TABLE_SCHEMAS, to_ddl
from shoptide.sources.streams import stream_table
from shoptide.streaming.runner import Run, cached, start

# Rows arriving within this margin of their event time are checked against the table on write. Does not affect results.
ON_TIME_THRESHOLD_MINUTES = 60

UNDATED = "undated"
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def rejected_records_table(target: Table) -> Table:
    """Return the dead-letter table for ``target``, holding each rejected log record's reason and raw payload."""
    schema = "seq BIGINT, partition_no INT, reason STRING, payload STRING"
    return batch_log_table(target.spark, f"{target.path}_rejects", schema)


def decoded_log_table(spark: SparkSession, output: str) -> Table:
    """Return the table of valid, typed log records, partitioned by date and batch."""
    schema = f"seq BIGINT, {DEVICE_SCHEMA}, {PAGE_SCHEMA}, ts BIGINT, dt STRING, hr STRING, has_page BOOLEAN, is_entry BOOLEAN"
    return Table(
        spark, f"{output}/decoded_log", f"{schema}, batch BIGINT", ["dt", "batch"]
    )


def start_decoding(
    records: DataFrame, run: Run, zone: str = UTC_ZONE
) -> StreamingQuery:
    """Parse raw log records into a typed table partitioned by date in ``zone``, and quarantine invalid records."""
    table = decoded_log_table(records.sparkSession, run.output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_log(batch, zone)) as decoded:
            together(
                batch.sparkSession,
                lambda: table.write_batch(filter_valid_records(decoded), batch_id),
                lambda: rejected_records_table(table).write_batch(
                    filter_rejected_records(decoded), batch_id
                ),
            )

    return start(
        records, write_batch, run, tables=[table, rejected_records_table(table)]
    )


def decoded_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the records decoded so far."""
    return decoded_log_table(spark, output).scan().drop("batch")


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log as typed rows with date, hour and entry flag, including duplicates."""
    run = Run.once(spark, "log-decode")
    start_decoding(
        stream_table(spark, data_dir, "ods_base_log"), run
    ).awaitTermination()
    return decoded_log(spark, run.output)


def _get_dedup_columns() -> list[str]:
    """Return the columns used to identify duplicate log rows."""
    return [
        name
        for name in StructType.fromDDL(TABLE_SCHEMAS["app_log"]).names
        if name not in ("seq", "arrived_at")
    ]


def distinct_log_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of full, deduplicated log rows, partitioned by event date and keyed by a 128-bit content digest."""
    schema = f"{TABLE_SCHEMAS['app_log']}, {to_ddl(dict.fromkeys(_DIGEST_COLUMNS, 'BIGINT'))}, dt STRING"
    content_cols = [
        *_get_dedup_columns(),
        *[f"page.{name}" for name in StructType.fromDDL(PAGE_SCHEMA).names],
    ]
    digests = {
        name: digest(content_cols, seed) for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    path = f"{output}/distinct_log"
    keys = ["ts", *_DIGEST_COLUMNS]
    return KeyedTable(
        spark,
        path,
        schema,
        ["dt"],
        ["ts"],
        computed=digests,
        keys=keys,
        version=["seq"],
        first_wins=True,
    )


def start_deduplication(log: DataFrame, run: Run) -> StreamingQuery:
    """Deduplicate log rows, however late a duplicate arrives.

    Duplicates have the same ``ts``, so each batch is checked against only the last minutes of the table. Late
    duplicates are stored as superseded versions, which are hidden from readers and removed by compaction. As a
    result, neither per-batch work nor state grows with the log.

    Within a batch, rows are deduplicated by content, since digests would add incompressible data to the shuffle.
    This is done per ``ts`` range, so the same shuffle and sort also produce the table's storage layout.
    """
    table = distinct_log_table(log.sparkSession, run.output)
    dedup_cols = list(dict.fromkeys(["ts", *_get_dedup_columns()]))
    event_date = F.when(
        is_valid_epoch_ms(F.col("ts")), utc_date_string(F.col("ts"))
    ).otherwise(UNDATED)
    derived_cols = {"dt": event_date, **table.computed}
    arrived_ms = F.unix_millis("arrived_at")
    margin_ms = ON_TIME_THRESHOLD_MINUTES * MINUTE_MS
    is_on_time = F.col("ts").between(arrived_ms - margin_ms, arrived_ms + margin_ms)

    def write_batch(batch: DataFrame, _: int) -> None:
        slices = TimeSlices.of(batch, "ts")
        existing = table.near(batch.filter(is_on_time).withColumns(derived_cols))
        dedup_table = table.arranged_by(
            partial(slices.firsts, keys=["dt", *dedup_cols], order=["seq"])
        )
        candidates = slices.thinned(batch, dedup_cols, ["seq"]).withColumns(
            derived_cols
        )
        dedup_table.insert_new(candidates, one_per_key=True, stored=existing)

    return start(log, write_batch, run, tables=[table])


def distinct_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the sequence number, device ID, page ID and timestamp of each deduplicated row."""
    return (
        distinct_log_table(spark, output)
        .read()
        .select("seq", "mid", "page.page_id", "ts")
    )


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of each group of log rows that differ only in ``seq`` and ``arrived_at``."""
    run = Run.once(spark, "log-dedup")
    start_deduplication(
        stream_table(spark, data_dir, "app_log"), run
    ).awaitTermination()
    return distinct_log(spark, run.output)
