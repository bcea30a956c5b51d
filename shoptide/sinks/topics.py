"""Topic sinks for fact messages, backed by Kafka or by one directory per topic."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import files
from shoptide.functions.parsing import as_integer, optimization_barrier
from shoptide.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    INSERT,
    fact_topic,
    extract_message_row,
    cast_row_fields,
)
from shoptide.sinks.tables import Table
from shoptide.sources.streams import KAFKA_SCHEME, Source, unreadable

FACT_MESSAGE_SCHEMA = "seq BIGINT, row_pos INT, arrived_at TIMESTAMP, id BIGINT, msg_key STRING, message STRING"

_SNAPSHOT_BASE_SEQ = -(2**62)


def topic_messages_table(spark: SparkSession, location: str) -> Table:
    """Return the message table, partitioned by topic and micro-batch. Files are sorted by ``seq`` and ``row_pos``."""
    schema = f"{FACT_MESSAGE_SCHEMA}, topic STRING, name STRING, batch BIGINT"
    return Table(spark, location, schema, ["name", "batch"], CHANGE_ORDER_COLUMNS)


def _sanitize_topic_name() -> Column:
    """Make the topic name safe for any storage backend, since its last character comes from the change feed."""
    return F.regexp_replace("topic", r"\W", "_")


def stream_inserts(
    spark: SparkSession, source: Source, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table's insert topic, as written by ``publish``, from ``source`` as a stream of typed messages.

    The topic directory does not need to exist yet. A retried batch overwrites its files, so the stream may skip the
    missing originals and read their replacements instead.
    """
    topic_name = fact_topic(source.table, INSERT)
    if source.is_kafka:
        records = replace(
            source, table="ods_base_db", location=f"{source.location}/{topic_name}"
        ).stream(spark)
        messages = records.select(
            "seq",
            F.lit(0).alias("row_pos"),
            "arrived_at",
            F.col("payload").alias("message"),
        )
        row_id = as_integer(F.col("row")["id"])
    else:
        reader = (
            spark.readStream.schema(FACT_MESSAGE_SCHEMA)
            .options(**source.options)
            .option("ignoreMissingFiles", "true")
        )
        messages = reader.parquet(f"{source.location}/name={topic_name}/batch=*")
        row_id = F.when(F.col("row").isNotNull(), F.col("id"))
    parsed = messages.withColumn(
        "row", optimization_barrier(extract_message_row(F.col("message")))
    ).withColumn("id", row_id)
    fields = cast_row_fields(F.col("row"), columns)
    return parsed.select(
        *CHANGE_ORDER_COLUMNS,
        "arrived_at",
        "id",
        *fields,
        unreadable(F.col("id"), F.col("message")),
    )


def publish(messages: DataFrame, location: str, batch_id: int) -> None:
    """Publish a micro-batch of messages to a directory or ``kafka://servers``, blocking until all are written.

    A retried batch overwrites its own files in a directory, but produces duplicates in Kafka (at-least-once).
    """
    if location.startswith(KAFKA_SCHEME):
        send_to_kafka(to_kafka_records(messages), location.removeprefix(KAFKA_SCHEME))
    else:
        topic_messages_table(messages.sparkSession, location).write_batch(
            messages.withColumn("name", _sanitize_topic_name()), batch_id
        )


def publish_envelopes(envelopes: DataFrame, location: str) -> None:
    """Synchronously publish each ``payload`` to the change feed, either a directory or ``kafka://servers/topic``.

    Kafka assigns its own offsets. In a directory, messages get negative sequence numbers, so they supersede earlier
    snapshots but never a real change.
    """
    if location.startswith(KAFKA_SCHEME):
        bootstrap_servers, _, topic_name = location.removeprefix(
            KAFKA_SCHEME
        ).partition("/")
        send_to_kafka(
            envelopes.select(
                F.lit(topic_name).alias("topic"), F.col("payload").alias("value")
            ),
            bootstrap_servers,
        )
        return
    seq = (
        F.monotonically_increasing_id()
        + _get_last_snapshot_seq(envelopes.sparkSession, location)
        + 1
    ).alias("seq")
    records = envelopes.select(
        seq, F.now().alias("arrived_at"), F.lit(0).alias("partition_no"), "payload"
    )
    records.write.mode("append").parquet(location)


def _get_last_snapshot_seq(spark: SparkSession, path: str) -> int:
    if not files.exists(spark, path):
        return _SNAPSHOT_BASE_SEQ
    snapshot_records = (
        Source("ods_base_db", path).backlog(spark).filter(F.col("seq") < 0)
    )
    return snapshot_records.agg(F.max("seq")).first()[0] or _SNAPSHOT_BASE_SEQ


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Each key is sent in order by one task; null keys are spread across tasks."""
    partition_key = F.coalesce("msg_key", F.col("seq").cast("string"))
    sorted_messages = messages.repartition("topic", partition_key).sortWithinPartitions(
        *CHANGE_ORDER_COLUMNS
    )
    return sorted_messages.select(_sanitize_topic_name(), "msg_key", "message").toDF(
        "topic", "key", "value"
    )


def send_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records with ``topic``, ``value`` and an optional ``key`` to Kafka, and wait for all acknowledgements."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }
    records.write.format("kafka").options(**options).save()
