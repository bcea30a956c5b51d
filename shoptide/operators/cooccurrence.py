"""How many baskets two SKUs share, without a row for every pair.

The counts are the product of the basket-by-SKU matrix with itself, and it is taken block by block. The SKUs are
dealt into a few blocks, which cuts each basket into *segments*, and one cell of the product needs the segments of two
blocks. A huge basket is thus spread over all cells, and the many equal segments of a best-selling SKU are merged
before they travel. More blocks would mean more copies of every basket, so a long history is also dealt into shards
of baskets.

Each shard of a cell gives its counts as sparse arrays, one per *strip* of the cell's SKUs. The shards of a strip are
added up in one task, and only the counts that are asked for leave it as rows.
"""

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import join_dimension
from shoptide.operators.ranking import top_n_per_group

# The number of additions that one shard of a cell is meant to do, which also bounds its input and a strip's.
CELL_WORK = 2**22
# There are only more blocks than this if a single basket is too much work for so many.
USUAL_BLOCKS = 16

_CELL = ["block", "other_block"]
_PAIR = ["sku_id", "other_sku_id"]
_COUNT = "sku_id BIGINT, other_sku_id BIGINT, together BIGINT"


def count_cooccurrences(
    holdings: DataFrame, at_least: int, best: int | None = None
) -> DataFrame:
    """Each ``sku_id`` with every ``other_sku_id`` that it is ``together`` with in ``at_least`` so many baskets.

    ``holdings`` are distinct rows of ``basket`` and ``sku_id``, and are read several times. Given ``best``, only that
    many partners of each SKU are returned, with their ``rank``: the most frequent first, then the smaller id.
    """
    counts = count_pairs_by_block(holdings, at_least, best)
    return (
        top_n_per_group(counts, ["sku_id"], [F.desc("together"), "other_sku_id"], best)
        if best
        else counts
    )


def count_pairs_by_block(
    holdings: DataFrame, at_least: int, best: int | None
) -> DataFrame:
    """The whole counts that reach ``at_least``; given ``best``, only so many for each SKU and block of partners."""
    common = holdings.groupBy("sku_id").count().filter(F.col("count") >= at_least)
    holdings = join_dimension(holdings, common, "sku_id", "left_semi")
    blocks, shards = _grid(holdings)

    def dealt(column: str, hands: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(hands))

    segment = F.sort_array(F.collect_list("sku_id")).alias("skus")
    segments = holdings.groupBy("basket", dealt("sku_id", blocks).alias("block")).agg(
        segment
    )
    facing = segments.join(
        segments.toDF("basket", "other_block", "other_skus"), "basket"
    )
    merged = facing.groupBy(
        *_CELL, dealt("basket", shards).alias("shard"), "skus", "other_skus"
    ).count()
    strip = f"block BIGINT, other_block BIGINT, strip BIGINT, counts ARRAY<STRUCT<{_COUNT}>>"
    strips = merged.groupBy(*_CELL, "shard").applyInArrow(
        _make_shard_counter(shards), strip
    )
    return strips.groupBy(*_CELL, "strip").applyInArrow(
        _make_strip_merger(at_least, best), _COUNT
    )


def _grid(holdings: DataFrame) -> tuple[int, int]:
    """The numbers of blocks and of shards that keep every core busy and no task above ``CELL_WORK``."""
    work = F.pow("count", 2) / CELL_WORK
    in_all, for_largest = (
        holdings.groupBy("basket").count().agg(F.sum(work), F.max(work)).first()
    )
    cells = max(in_all or 0, holdings.sparkSession.sparkContext.defaultParallelism)
    blocks = ceil(sqrt(max(min(cells, USUAL_BLOCKS**2), for_largest or 0)))
    return blocks, ceil(cells / blocks**2)


def _make_shard_counter(strips: int) -> Callable[[pa.Table], pa.Table]:
    def count_shard(shard: pa.Table) -> pa.Table:
        own = shard["skus"].combine_chunks()
        facing = shard["other_skus"].combine_chunks().take(own.value_parent_indices())
        holder = facing.value_parent_indices()
        baskets = shard["count"].take(own.value_parent_indices().take(holder))
        terms = pa.table(
            {
                "sku_id": own.flatten().take(holder),
                "other_sku_id": facing.flatten(),
                "baskets": baskets,
            }
        )
        terms = terms.filter(pc.not_equal(terms["sku_id"], terms["other_sku_id"]))
        sums = terms.group_by(_PAIR, use_threads=False).aggregate([("baskets", "sum")])
        counts = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in sums.columns], [*_PAIR, "together"]
        )

        scrambled = (
            sums["sku_id"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> 32
        )
        strip = (scrambled % strips).astype(np.int64)
        present, sizes = np.unique(strip, return_counts=True)
        packed = pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()), counts.take(np.argsort(strip))
        )
        cell = {name: pa.repeat(shard[name][0], len(present)) for name in _CELL}
        return pa.table(cell | {"strip": present, "counts": packed})

    return count_shard


def _make_strip_merger(
    at_least: int, best: int | None
) -> Callable[[pa.Table], pa.Table]:
    def merge_strip(strip: pa.Table) -> pa.Table:
        parts = pa.Table.from_struct_array(strip["counts"].combine_chunks().flatten())
        sums = parts.group_by(_PAIR, use_threads=False).aggregate([("together", "sum")])
        frequent = sums.filter(
            sums["together_sum"].to_numpy() >= at_least
        ).rename_columns({"together_sum": "together"})
        if not best:
            return frequent
        ranked = frequent.sort_by(
            [
                ("sku_id", "ascending"),
                ("together", "descending"),
                ("other_sku_id", "ascending"),
            ]
        )
        skus = ranked["sku_id"].to_numpy()
        return ranked.filter(np.arange(len(skus)) - np.searchsorted(skus, skus) < best)

    return merge_strip
