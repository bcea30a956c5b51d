"""Streaming sources backed by files or a Kafka topic.

Spark tracks each source's progress in the checkpoint, so starting offsets only apply to the first run.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shoptide.files import exists
from shoptide.functions.parsing import with_json_object
from shoptide.sources.schemas import MESSAGE_SCHEMA, RAW_TOPIC_SCHEMA, TABLE_SCHEMAS

KAFKA_SCHEME = "kafka://"
KAFKA_MAX_PARTITIONS = 4096
# Option that specifies a topic's partition count, avoiding a backlog scan to infer it.
PARTITIONS_OPTION = "partitions"

# Corrupt record column: in a typed stream, holds the raw text of messages that fail to parse.
UNREADABLE = "unreadable"

# Default micro-batch size limits, used unless the reader options set one.
MAX_BATCH_BYTES = 64 * 2**30
MAX_BATCH_RECORDS = 100_000_000


@dataclass(frozen=True)
class Source:
    """The message source for one input table.

    ``location`` is a file, a landing directory, or ``kafka://servers/topic``. ``options`` are passed to the Spark
    reader, e.g. ``format`` (Parquet by default), ``maxFilesPerTrigger`` or ``startingOffsets``. Without
    ``startingOffsets``, a Kafka stream starts at the latest offset.
    """

    table: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(cls, data_dir: str, table: str) -> "Source":
        """Create a source for ``table`` in a directory of input tables."""
        return cls(table, f"{data_dir}/{table}.parquet")

    @property
    def is_kafka(self) -> bool:
        """Whether the source is a Kafka topic."""
        return self.location.startswith(KAFKA_SCHEME)

    @property
    def clock(self) -> str:
        """The cross-partition ordering column. Kafka offsets are per partition, so Kafka uses the record timestamp."""
        return "arrived_at" if self.is_kafka else "seq"

    def position(self) -> Column:
        """Return a message's offset within its partition, in the same unit as saved consumer offsets."""
        return (
            F.expr(f"seq DIV {KAFKA_MAX_PARTITIONS}") if self.is_kafka else F.col("seq")
        )

    def in_bounded_batches(self) -> "Source":
        """Return this source with a default micro-batch size limit, unless one is already set."""
        if any(name.lower().endswith("pertrigger") for name in self.options):
            return self
        limit = (
            {"maxOffsetsPerTrigger": MAX_BATCH_RECORDS}
            if self.is_kafka
            else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        )
        return replace(self, options={**self.options, **limit})

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return self._load(spark, spark.readStream)

    def stream_from(
        self, spark: SparkSession, positions: Mapping[int, int]
    ) -> DataFrame:
        """Stream at least the messages from the offsets in ``positions`` onward. Unlisted partitions are read in full."""
        if not self.is_kafka:
            return self.stream(spark)
        num_partitions = (
            self.options.get(PARTITIONS_OPTION)
            or self.backlog(spark).agg(F.max("partition_no") + 1).first()[0]
        )
        partitions = range(max(int(num_partitions or 1), max(positions, default=0) + 1))
        # The Kafka reader requires an offset for every partition; -2 means earliest.
        offsets = {
            self.location.rstrip("/").rpartition("/")[2]: {
                part: positions.get(part, -2) for part in partitions
            }
        }
        return self._load(spark, spark.readStream, startingOffsets=json.dumps(offsets))

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""
        return self._load(spark, spark.read, startingOffsets="earliest")

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        **kafka_options: str,
    ) -> DataFrame:
        reader = reader.options(**self.options)
        parent, _, leaf = self.location.rstrip("/").rpartition("/")
        if self.is_kafka:
            connection = {
                "kafka.bootstrap.servers": parent.removeprefix(KAFKA_SCHEME),
                "subscribe": leaf,
            }
            return from_kafka_records(
                reader.format("kafka").options(**connection, **kafka_options).load(),
                self.table,
            )
        if not exists(spark, self.location):
            raise FileNotFoundError(f"no source at {self.location}")
        # The file stream source requires a directory unless the path is a glob pattern.
        return reader.load(
            f"{parent or '.'}/{{{leaf}}}",
            self.options.get("format", "parquet"),
            TABLE_SCHEMAS[self.table],
        )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return Source.in_folder(data_dir, name).stream(spark)


def from_kafka_records(records: DataFrame, table: str) -> DataFrame:
    """Convert Kafka records to the schema of ``table``.

    ``seq`` is unique and preserves order within a partition, the only ordering Kafka guarantees. For typed topics,
    a record is flagged as ``UNREADABLE`` if it is not a JSON object or is missing an ``id`` that its table requires.
    """
    messages = records.select(
        (F.col("offset") * KAFKA_MAX_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("partition_no"),
        F.col("value").cast("string").alias("payload"),
    )
    if TABLE_SCHEMAS[table] == RAW_TOPIC_SCHEMA:
        return messages
    parsed = with_json_object(
        messages,
        "payload",
        TABLE_SCHEMAS[table].removeprefix(f"{MESSAGE_SCHEMA}, "),
        "row",
        coerce=True,
    )
    required_col = F.col(
        "row.id" if "id" in parsed.schema["row"].dataType.names else "row"
    )
    return parsed.select(
        "seq", "arrived_at", "row.*", unreadable(required_col, F.col("payload"))
    ).drop("seal")


def unreadable(required_col: Column, payload: Column) -> Column:
    """Build the ``UNREADABLE`` column, which holds the raw ``payload`` when ``required_col`` is null."""
    return F.when(required_col.isNull(), F.coalesce(payload, F.lit(""))).alias(
        UNREADABLE
    )
