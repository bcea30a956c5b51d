"""Top-N, deduplication, ranking and pagination helpers.

Spark applies a ``row_number`` limit within each task before the shuffle, so even a heavily skewed group shuffles
only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.joins import join_dimension
from shoptide.workspace import staged

# Pages up to this rank use a per-task top-N instead of ranking every row.
SHALLOW_PAGINATION_LIMIT = 10_000


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``rank`` column."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order``. Nulls sort lowest."""
    return first_per_key(rows, keys, [F.desc(name) for name in order])


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each ``id``."""
    return last_per_key(messages, ["id"], ["seq"])


def filter_latest_candidates(candidates: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the ``candidates`` (a subset of ``messages``) that are the latest message for their ``id``.

    Cheaper than filtering ``get_latest_messages`` for a small subset: only ``id`` and ``seq`` are read from the rest.
    """
    id_stats = messages.groupBy("id").agg(
        F.count("*").alias("copies"), F.max("seq").alias("last_seq")
    )
    joined = join_dimension(candidates, id_stats.filter(F.col("copies") > 1), "id")
    return joined.filter(F.col("seq") == F.coalesce("last_seq", "seq")).select(
        candidates.columns
    )


def ranked(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, scaling to groups of any size. ``order`` must not produce ties.

    Rows are range-partitioned, then sorted and numbered per partition. Only partition statistics go to a single task.
    """
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    key_cols = {
        "_group": F.struct(F.lit(0), *group_cols),
        "_part": F.spark_partition_id(),
    }
    numbered = staged(
        sorted_df.withColumns({**key_cols, "_number": F.monotonically_increasing_id()}),
        "ranked",
    )
    partition_stats = numbered.groupBy(*key_cols).agg(
        F.count("*").alias("size"), F.max("_number").alias("last_number")
    )
    last_rank = F.sum("size").over(Window.partitionBy("_group").orderBy("_part"))
    offsets = partition_stats.select(
        *key_cols, (last_rank - F.col("last_number")).alias("_shift")
    )
    rank = F.col("_number") + F.col("_shift")
    return numbered.join(offsets, list(key_cols)).select(
        *rows.columns, rank.alias("rank")
    )


def paginate(
    rows: DataFrame, order: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Sort by ``order``, skip ``offset`` rows and return the next ``limit``, with ``rank`` as the first column."""
    if offset + limit > SHALLOW_PAGINATION_LIMIT:
        page = ranked(rows, [], order).filter(
            F.col("rank").between(offset + 1, offset + limit)
        )
        return page.select(F.col("rank").cast("int"), *rows.columns).orderBy("rank")
    entry = F.struct(F.struct(*order), F.struct("*").alias("row"))
    page = (
        rows.orderBy(*order)
        .offset(offset)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return page.select(F.posexplode("entries.row")).select(
        (F.col("pos") + offset + 1).alias("rank"), "col.*"
    )
