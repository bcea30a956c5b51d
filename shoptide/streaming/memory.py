"""Table-backed deduplication state that persists across micro-batches.

Every row is tagged with its batch ID, and a batch only reads rows from earlier batches. A batch retried after a
failure therefore sees the same state as on its first attempt.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.operators.ranking import first_per_key
from shoptide.sinks.tables import KeyedTable, with_batch_id
from shoptide.streaming.runner import cached
from shoptide.streaming.state import filter_first_occurrences


def seen_messages_table(
    spark: SparkSession, path: str, schema: str = "id BIGINT"
) -> KeyedTable:
    """Return the table of processed messages or their IDs. Rows never expire, as duplicates can arrive at any time."""
    return KeyedTable(
        spark,
        path,
        f"{schema}, batch BIGINT",
        block_by="id",
        keys=["id"],
        version=["batch"],
    )


@contextmanager
def first_copies(
    messages: DataFrame, seen: KeyedTable, batch_id: int
) -> Iterator[DataFrame]:
    """Yield the first message for each ``id`` absent from earlier batches. Append them to ``seen`` on successful exit."""
    previously_seen = seen.near(messages).filter(F.col("batch") < batch_id)
    with cached(
        first_per_key(messages, ["id"], ["seq"]).join(
            previously_seen, "id", "left_anti"
        )
    ) as new_messages:
        yield new_messages
        seen.append(with_batch_id(new_messages, batch_id))


def counted_keys_table(spark: SparkSession, path: str, key_schema: str) -> KeyedTable:
    """Return the table of keys already counted per date ``dt``. It is only read for keys evicted from Spark's state."""
    keys = [*StructType.fromDDL(key_schema).names, "dt"]
    return KeyedTable(
        spark,
        path,
        f"{key_schema}, dt STRING, batch BIGINT",
        ["dt"],
        keys=keys,
        version=["batch"],
    )


@contextmanager
def counted_once(
    batch: DataFrame, counted: KeyedTable, batch_id: int
) -> Iterator[DataFrame]:
    """Cache ``batch`` and yield the rows from ``filter_first_occurrences``. Append them to ``counted`` on successful exit."""

    def lookup_counted_keys(late_rows: DataFrame) -> DataFrame:
        return counted.near(late_rows).filter(F.col("batch") < batch_id)

    with cached(batch), cached(
        filter_first_occurrences(batch, counted.keys, lookup_counted_keys)
    ) as new_rows:
        yield new_rows
        counted.append(with_batch_id(new_rows, batch_id))
