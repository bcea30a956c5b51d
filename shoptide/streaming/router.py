"""Streaming jobs that split the database change feed into fact topics and dimension tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.changes import (
    DIMENSION_TABLES,
    FACT_TABLES,
    lookup_by_table,
    parse_valid_changes,
    decode_envelopes,
    dimension_name,
    fact_messages,
    extract_message_row,
    unpack_envelopes,
    filter_valid_changes,
)
from shoptide.operators.joins import union_by_name
from shoptide.session import together
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.tables import KeyedTable, Table, batch_log_table
from shoptide.sinks.topics import publish, topic_messages_table
from shoptide.sources.streams import KAFKA_SCHEME, Source, stream_table
from shoptide.sources.tables import read_table
from shoptide.streaming.runner import Run, cached, start
from shoptide.streaming.takeover import OffsetHandover

ROUTER_CONSUMER_GROUP = "base_db_group"
ROUTER_TAKEOVER_TIME = datetime(2025, 3, 6, tzinfo=UTC)


def default_topics_path(output: str) -> str:
    """Return the default path for a job's fact topics."""
    return f"{output}/topics"


def rejected_changes_table(spark: SparkSession, output: str) -> Table:
    """Return the table of envelopes and rows that can't be routed, with their rejection reason and payload."""
    return batch_log_table(
        spark,
        f"{output}/rejected_changes",
        "seq BIGINT, row_pos INT, reason STRING, payload STRING",
    )


def rejection_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count the rejected envelopes and rows by reason."""
    return rejected_changes_table(spark, output).scan().groupBy("reason").count()


def parse_change_feed(
    records: DataFrame, dimension_tables: Sequence[str] = DIMENSION_TABLES
) -> DataFrame:
    """Parse raw ``records`` into changes and rejected records for the fact tables and ``dimension_tables``."""
    return unpack_envelopes(
        decode_envelopes(records), [*FACT_TABLES, *dimension_tables]
    )


def route(
    changes: DataFrame,
    batch_id: int,
    output: str,
    topics: str | None = None,
    dimension_tables: Sequence[str] = DIMENSION_TABLES,
) -> None:
    """Write the facts, dimension changes and rejected records from one micro-batch of ``parse_change_feed``."""
    spark = changes.sparkSession
    writes = [
        lambda: publish(
            fact_messages(filter_valid_changes(changes, FACT_TABLES)),
            topics or default_topics_path(output),
            batch_id,
        ),
        lambda: rejected_changes_table(spark, output).write_batch(
            changes.dropna(subset="reason"), batch_id
        ),
    ]
    if dimension_tables:
        writes.append(
            lambda: DimensionStore(spark, output).apply(
                filter_valid_changes(changes, dimension_tables), dimension_tables
            )
        )
    together(spark, *writes)


def routed_tables(
    spark: SparkSession, output: str, topics: str | None = None
) -> list[Table]:
    """Return the tables that ``route`` writes per batch: rejected changes, and the topics unless they are on Kafka."""
    topic_tables = (
        []
        if (topics or "").startswith(KAFKA_SCHEME)
        else [topic_messages_table(spark, topics or default_topics_path(output))]
    )
    return [rejected_changes_table(spark, output), *topic_tables]


def start_router(
    records: DataFrame,
    run: Run,
    topics: str | None = None,
    dimension_tables: Sequence[str] = DIMENSION_TABLES,
) -> StreamingQuery:
    """Publish fact changes to one topic per table and operation, and upsert dimension changes at the cell level."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_change_feed(batch, dimension_tables)) as changes:
            route(changes, batch_id, run.output, topics, dimension_tables)

    spark = records.sparkSession
    tables = [
        DimensionStore(spark, run.output).cells,
        *routed_tables(spark, run.output, topics),
    ]
    return start(records, write_batch, run, tables=tables)


def routed_rows(spark: SparkSession, output: str) -> DataFrame:
    """Return all of the router's stored fact messages and current dimension rows in a common schema."""
    fields = F.sort_array(F.map_entries(extract_message_row(F.col("message"))))
    facts = (
        topic_messages_table(spark, default_topics_path(output))
        .scan()
        .withColumnRenamed("topic", "destination")
    )
    facts = facts.withColumn(
        "fields", fields.cast("ARRAY<STRUCT<name: STRING, value: STRING>>")
    )
    dimensions = (
        DimensionStore(spark, output)
        .scan(*DIMENSION_TABLES)
        .withColumnRenamed("dim_table", "destination")
    )
    combined = union_by_name([facts, dimensions])
    return combined.select(
        "destination", "seq", "row_pos", F.col("id").alias("pk"), "row_key", "fields"
    )


def change_router_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the whole change feed and return the resulting fact messages and dimension rows."""
    run = Run.once(spark, "change-router")
    start_router(stream_table(spark, data_dir, "ods_base_db"), run).awaitTermination()
    return routed_rows(spark, run.output)


def _changed_rows_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of dimension keys with a change since takeover, even one a pre-takeover record supersedes."""
    path = f"{output}/changed_since_takeover"
    schema = "pk BIGINT, destination STRING, seq BIGINT"
    return KeyedTable(
        spark,
        path,
        schema,
        ["destination"],
        keys=["pk", "destination"],
        version=["seq"],
    )


def start_router_takeover(
    handover: OffsetHandover, run: Run, topics: str | None = None
) -> StreamingQuery:
    """Resume from another router's saved offsets, committing new offsets after each batch's output is written.

    The dimension tables are first rebuilt from already processed records, without republishing their facts. Each cell
    is versioned by its change's position, so one partition's backlog can't overwrite newer updates from another.
    """
    spark = handover.offsets.sparkSession
    dimensions = DimensionStore(spark, run.output)
    changed_rows = _changed_rows_table(spark, run.output)
    if not handover.has_begun:
        dimensions.apply(
            parse_valid_changes(handover.done_records(), *DIMENSION_TABLES),
            DIMENSION_TABLES,
        )
    key_columns = {
        "pk": F.col("id"),
        "destination": lookup_by_table(
            {table: dimension_name(table) for table in DIMENSION_TABLES}
        ),
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_change_feed(batch)) as changes:
            together(
                batch.sparkSession,
                lambda: route(changes, batch_id, run.output, topics),
                lambda: changed_rows.upsert(
                    filter_valid_changes(changes, DIMENSION_TABLES).withColumns(
                        key_columns
                    )
                ),
            )
        handover.save(batch)

    tables = [
        dimensions.cells,
        changed_rows,
        handover.positions,
        *routed_tables(spark, run.output, topics),
    ]
    return start(handover.new_records(), write_batch, run, tables=tables)


def routed_since_takeover(spark: SparkSession, output: str) -> DataFrame:
    """Return the fact messages published since a takeover and the current state of the affected dimension rows."""
    rows = routed_rows(spark, output)
    is_fact = F.col("row_key").isNull()
    changed_dimensions = rows.filter(~is_fact).join(
        _changed_rows_table(spark, output).scan(), ["pk", "destination"], "left_semi"
    )
    return rows.filter(is_fact).unionByName(changed_dimensions).drop("row_key")


def router_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the change feed from the saved offsets and return the published facts and changed dimension rows."""
    run = Run.once(spark, "router-takeover")
    offsets = read_table(spark, data_dir, "saved_offsets")
    feed = Source.in_folder(data_dir, "ods_base_db")
    handover = OffsetHandover(
        feed, offsets, ROUTER_CONSUMER_GROUP, ROUTER_TAKEOVER_TIME, run.output
    )
    start_router_takeover(handover, run).awaitTermination()
    return routed_since_takeover(spark, run.output)


def published_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored fact messages with their topics and keys."""
    return (
        topic_messages_table(spark, default_topics_path(output))
        .scan()
        .select("seq", "row_pos", "id", "topic", "msg_key", "message")
    )


def fact_messages_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact change as a message keyed by order id."""
    run = Run.once(spark, "fact-messages")
    start_router(
        stream_table(spark, data_dir, "ods_base_db"), run, dimension_tables=()
    ).awaitTermination()
    return published_messages(spark, run.output)
