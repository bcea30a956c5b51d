"""Health checks for the two raw topics: rejected records, routing outcomes and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import utc_date_string
from shoptide.operators.changes import (
    DIMENSION_TABLES,
    FACT_TABLES,
    decode_envelopes,
    primary_key,
)
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.logs import decode_log, filter_rejected_records
from shoptide.sinks.tables import Table
from shoptide.sources.tables import read_table
from shoptide.workspace import new_scratch_path

RAW_TOPICS = ("ods_base_log", "ods_base_db")


def quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the table of rejected log records with their reason and payload, partitioned by arrival day."""
    schema = "seq BIGINT, partition_no INT, reason STRING, payload STRING, arrival_day STRING"
    return Table(spark, f"{output}/quarantine", schema, ["arrival_day"])


def log_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return log records that are not JSON objects or that lack a valid timestamp or device id."""
    table = quarantine_table(spark, output or new_scratch_path(spark, "log-rejects"))
    rejected = filter_rejected_records(
        decode_log(read_table(spark, data_dir, "ods_base_log"))
    )
    table.replace(
        rejected.withColumn("arrival_day", utc_date_string(F.unix_millis("arrived_at")))
    )
    return table.scan().drop("arrival_day")


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all change feed envelopes and rows by table, change type and routing outcome."""
    table = F.col("table_name")
    route = F.when(table.isin(*FACT_TABLES), "fact").when(
        table.isin(*DIMENSION_TABLES), "dimension"
    )
    is_routed = F.col("reason").isNull() & route.isNotNull()
    null_key_rows = F.filter(
        "data", lambda row: primary_key(row, F.col("key_name")).isNull()
    )
    envelopes = decode_envelopes(read_table(spark, data_dir, "ods_base_db"))
    return envelopes.groupBy(
        table,
        "change_type",
        F.coalesce("reason", route, F.lit("ignored")).alias("outcome"),
    ).agg(
        F.count("*").alias("envelopes"),
        F.zeroifnull(F.sum(F.array_size("data"))).alias("data_rows"),
        F.sum(F.when(is_routed, F.size(null_key_rows)).otherwise(0)).alias(
            "keyless_rows"
        ),
    )


def consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved offset, return consumed and pending record counts and the offset to commit after catching up."""
    offsets = read_table(spark, data_dir, "saved_offsets")
    records = union_by_name(
        read_table(spark, data_dir, topic).withColumn("topic", F.lit(topic))
        for topic in RAW_TOPICS
    )
    records_with_offsets = join_dimension(
        records.select("topic", "partition_no", "seq"),
        offsets,
        ["topic", "partition_no"],
        "inner",
    )
    seq, next_seq = F.col("seq"), F.col("next_seq")
    pending_seq = F.when(seq >= next_seq, seq)
    # Union in the offsets to keep partitions without records; an outer join would shuffle the topics.
    return (
        union_by_name([records_with_offsets, offsets])
        .groupBy(*offsets.columns)
        .agg(
            F.count_if(seq < next_seq).alias("done"),
            F.count(pending_seq).alias("pending"),
            F.min(pending_seq).alias("first_pending_seq"),
            F.coalesce(F.max(pending_seq) + 1, next_seq).alias("commit_seq"),
        )
    )
