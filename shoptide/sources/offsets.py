"""Consumer offsets stored in a table: the ``seq`` at which a consumer group resumes each partition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_saved_offsets(offsets: DataFrame, topic: str, group_id: str) -> dict[int, int]:
    """Return the consumer group's offsets by partition number, with at most one entry per topic partition."""
    group_offsets = offsets.filter(
        (F.col("topic") == topic) & (F.col("group_id") == group_id)
    )
    return dict(group_offsets.groupBy("partition_no").agg(F.max("next_seq")).collect())


def get_partition_offset(partition_no: Column, offsets: Mapping[int, int]) -> Column:
    """Return the partition's saved offset, or null if it has none."""
    partitions = F.lit(list(offsets)).cast("array<int>")
    next_seqs = F.lit(list(offsets.values())).cast("array<bigint>")
    return F.try_element_at(F.map_from_arrays(partitions, next_seqs), partition_no)
