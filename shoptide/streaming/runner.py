"""Helpers for starting streaming jobs: triggers, checkpoints, state store settings and table maintenance."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide import files
from shoptide.operators.joins import union_by_name
from shoptide.session import overridden
from shoptide.sinks.tables import CROWDED_FILE_COUNT, KeyedTable, Table, batch_log_table
from shoptide.sources.streams import UNREADABLE
from shoptide.workspace import new_scratch_path, scratch_space

# Defaults that the session can override: keep state on disk with incremental checkpoints, and evict expired state
# in the next batch that has data instead of in a no-data micro-batch.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Spark disables adaptive query execution for stateful queries, but their foreachBatch writes are plain batch queries.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``output`` is the directory for its tables and ``progress`` is its checkpoint location. Keep both to resume,
    or replace both to start from scratch. With ``drain``, the job stops after processing all available data.
    ``unreadable`` holds the streams of malformed messages that ``reading`` has split off for quarantine.
    """

    output: str
    progress: str
    interval: str = "5 seconds"
    drain: bool = False
    compact_every: int = 60
    unreadable: tuple[DataFrame, ...] = ()

    @classmethod
    def once(cls, spark: SparkSession, label: str) -> "Run":
        """Create a run that processes all available data into a new directory in the shared scratch space."""
        run_dir = new_scratch_path(spark, label)
        return cls(f"{run_dir}/output", f"{run_dir}/progress", drain=True)

    def reading(self, **streams: DataFrame) -> tuple:
        """Return the valid messages of each table's stream, followed by a run that quarantines the malformed ones."""
        valid_streams, malformed_streams = [], []
        for table, stream in streams.items():
            if UNREADABLE in stream.columns:
                error_record = F.struct(F.lit(table).alias("topic"), "seq", UNREADABLE)
                malformed_streams.append(
                    stream.dropna(subset=UNREADABLE).select(
                        error_record.alias("_fault")
                    )
                )
                stream = stream.filter(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
            valid_streams.append(stream)
        return *valid_streams, replace(self, unreadable=tuple(malformed_streams))


def unreadable_messages_table(main_table: Table) -> Table:
    """Return the quarantine table for ``main_table``, which holds malformed typed-topic messages as raw text."""
    return batch_log_table(
        main_table.spark,
        f"{main_table.path}_unreadable",
        f"topic STRING, seq BIGINT, {UNREADABLE} STRING",
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    run: Run,
    *,
    tables: Sequence[Table],
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``write_batch``, which writes to ``tables`` (main table listed first).

    Spark commits a batch only after ``write_batch`` returns, and replays it after a failure. Keyed tables are
    compacted before a run's first new batch and periodically after that, but never before a replayed batch, which
    must see the same data as its first attempt. A new checkpoint is rejected if the tables contain batches from
    another checkpoint.
    """
    spark = stream.sparkSession
    if run.unreadable:
        tables = [*tables, unreadable_messages_table(tables[0])]
        stream, write_batch = union_by_name(
            [stream, *run.unreadable]
        ), _with_quarantine(tables[-1], write_batch)
    started_batch_ids = [
        int(path.rpartition("/")[2])
        for path in files.glob_newest_first(spark, f"{run.progress}/offsets/[0-9]*")
    ]
    first_new_batch_id = max(started_batch_ids, default=-1) + 1
    keyed_tables = [table for table in tables if isinstance(table, KeyedTable)]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            batch_id >= max(first_new_batch_id, 1)
            and (batch_id - first_new_batch_id) % run.compact_every == 0
        ):
            for table in keyed_tables:
                table.compact(min(CROWDED_FILE_COUNT, run.compact_every))
        with overridden(batch.sparkSession, _BATCH_SETTINGS), scratch_space(
            batch.sparkSession
        ):
            write_batch(batch, batch_id)

    for table in tables:
        if not started_batch_ids and table.holds_batches():
            raise ValueError(
                f"{table.path} counts the batches of another checkpoint than {run.progress}"
            )
    for table in keyed_tables:
        table.recover()
    trigger = {"availableNow": True} if run.drain else {"processingTime": run.interval}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query_conf = {
        name: spark.conf.get(name, value) for name, value in _QUERY_DEFAULTS.items()
    }
    # A query copies the session config when it starts, so these settings apply only to this query.
    with overridden(spark, query_conf):
        return writer.option("checkpointLocation", run.progress).start()


def _with_quarantine(
    quarantine_table: Table, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    def quarantine_and_write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine_table.write_batch(
                batch.dropna(subset="_fault").select("_fault.*"), batch_id
            )
            write_batch(batch.filter(F.col("_fault").isNull()).drop("_fault"), batch_id)

    return quarantine_and_write


def start_two_streams(
    first: DataFrame,
    second: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, int], None],
    run: Run,
    *,
    tables: Sequence[Table],
) -> StreamingQuery:
    """Run ``start`` on two streams, tracking their offsets independently in a single checkpoint."""

    def split_and_write(batch: DataFrame, batch_id: int) -> None:
        with cached_ahead(batch):
            is_first = F.col("_is_first")
            write_batch(
                batch.filter(is_first)[first.columns],
                batch.filter(~is_first)[second.columns],
                batch_id,
            )

    combined = union_by_name(
        [
            first.withColumn("_is_first", F.lit(True)),
            second.withColumn("_is_first", F.lit(False)),
        ]
    )
    return start(combined, split_and_write, run, tables=tables)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_ahead(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but materialize the cache eagerly so concurrent readers don't each compute the rows."""
    with cached(rows):
        rows.select().write.format("noop").mode("append").save()
        yield rows
