"""Resume reading a topic from another consumer's committed offsets."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sinks.tables import KeyedTable
from shoptide.sources.offsets import get_partition_offset, get_saved_offsets
from shoptide.sources.schemas import TABLE_SCHEMAS
from shoptide.sources.streams import Source


def consumer_offsets_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the consumer offsets table, which uses the ``saved_offsets`` schema. Offsets never decrease."""
    keys = ["topic", "group_id", "partition_no"]
    return KeyedTable(
        spark,
        f"{output}/positions",
        TABLE_SCHEMAS["saved_offsets"],
        ["topic"],
        keys=keys,
        version=["next_seq"],
    )


@dataclass(frozen=True)
class OffsetHandover:
    """Splits a ``source`` at the ``offsets`` committed by a consumer ``group``: Kafka offsets, or ``seq`` for files.

    A partition with no committed offset has no processed records and is read from the ``restart`` timestamp.
    """

    source: Source
    offsets: DataFrame
    group: str
    restart: datetime
    output: str

    @property
    def positions(self) -> KeyedTable:
        """The table where the new consumer commits its own offsets."""
        return consumer_offsets_table(self.offsets.sparkSession, self.output)

    @property
    def has_begun(self) -> bool:
        """Whether a previous run committed a batch, which implies that it already handled ``done_records``."""
        return bool(self._reached)

    def done_records(self) -> DataFrame:
        """Return the records already processed by the previous consumer."""
        backlog = self.source.backlog(self.offsets.sparkSession)
        return backlog.filter(
            self.source.position()
            < get_partition_offset(F.col("partition_no"), self._inherited)
        )

    def new_records(self) -> DataFrame:
        """Return a stream of the unprocessed records, starting at the committed offsets."""
        start_offsets = self._inherited | self._reached
        is_pending = self.source.position() >= get_partition_offset(
            F.col("partition_no"), start_offsets
        )
        records = self.source.stream_from(self.offsets.sparkSession, start_offsets)
        return records.filter(
            F.coalesce(is_pending, F.col("arrived_at") >= F.lit(self.restart))
        )

    def save(self, batch: DataFrame) -> None:
        """Commit the next offset for each partition in ``batch``. Call this after writing the batch's results."""
        end_offsets = batch.dropna(subset="partition_no").groupBy("partition_no")
        end_offsets = end_offsets.agg(
            (F.max(self.source.position()) + 1).alias("next_seq")
        )
        self.positions.append(
            end_offsets.withColumns(
                {"topic": F.lit(self.source.table), "group_id": F.lit(self.group)}
            )
        )

    @cached_property
    def _inherited(self) -> dict[int, int]:
        return get_saved_offsets(self.offsets, self.source.table, self.group)

    @cached_property
    def _reached(self) -> dict[int, int]:
        return get_saved_offsets(self.positions.scan(), self.source.table, self.group)
