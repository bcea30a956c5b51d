"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of key hashes to broadcast (16 MB).
BROADCAST_KEYS = 2_000_000
# Maximum number of id ranges to push down to a scan.
KEY_RANGES = 16

# Ids that differ only in these low bits share a bucket. The bucket count caps the rows collected to the driver.
_STRETCH_BITS = 10
_STRETCHES = 16_381


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise its skew join optimization splits hot keys
    across tasks, but only when both sides come directly from a shuffle, which a dimension just grouped by the join
    key does not. Wrapping the key in a no-op expression hides that partitioning so the optimization still applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        dimension.withColumn(keys[0], F.greatest(keys[0], keys[0])), keys, how
    )


def prune_by_batch_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    key_ranges: list[Row] | None = None,
) -> DataFrame:
    """Prune ``stored`` to the rows whose ``keys`` occur in ``batch``. Best effort: other rows may remain.

    If the first key is a bigint id, its ranges in the batch are pushed down to the scan, which can skip files and
    pages of a table sorted by that key. For a small batch, the key hashes are also broadcast for a semi join, so
    pruning never shuffles the table. Pass ``key_ranges`` to reuse an existing ``collect_key_ranges`` result.
    """
    key_ranges = collect_key_ranges(batch, keys) if key_ranges is None else key_ranges
    if _is_bigint_column(batch, keys[0]):
        merged_ranges = _merge_key_ranges(
            [(row.lowest, row.highest) for row in key_ranges if row.lowest is not None]
        )
        predicates = [
            f"{keys[0]} >= {min_id}L AND {keys[0]} <= {max_id}L"
            for min_id, max_id in merged_ranges
        ]
        stored = stored.filter(" OR ".join([f"{keys[0]} IS NULL", *predicates]))
    if sum(row.size for row in key_ranges) > BROADCAST_KEYS:
        return stored
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_key_hash")))
    return stored.join(key_hashes, F.xxhash64(*keys) == F.col("_key_hash"), "left_semi")


def collect_key_ranges(
    batch: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> list[Row]:
    """Bucket ``batch`` by id and collect each bucket's ``size``, ``lowest`` and ``highest`` id, and ``extra_aggs``."""
    key = (
        F.col(keys[0])
        if _is_bigint_column(batch, keys[0])
        else F.lit(None).cast("bigint")
    )
    buckets = batch.groupBy(
        F.pmod(F.shiftright(key, _STRETCH_BITS), F.lit(_STRETCHES)).alias("stretch")
    )
    range_aggs = [
        F.count("*").alias("size"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    ]
    return buckets.agg(*range_aggs, *extra_aggs).collect()


def _is_bigint_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "bigint"


def _merge_key_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge into at most ``KEY_RANGES`` covering ranges. Each adds a per-row check, so split only at wide gaps."""
    if not ranges:
        return []
    starts, ends = zip(*sorted(ranges))
    ends = list(accumulate(ends, max))
    bounds = [starts[0], ends[-1]]
    total_width = ends[-1] - starts[0]
    for end, start in sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[
        : KEY_RANGES - 1
    ]:
        if start - end > max(2**_STRETCH_BITS, total_width // KEY_RANGES):
            bounds = sorted([*bounds, end, start])
            total_width = total_width - (start - end)
    return list(zip(bounds[::2], bounds[1::2]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def zero_fill_counts(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Sum the measures in ``counts`` by the ``spine`` columns, filling in 0 for spine rows with no data."""
    measures = [name for name in counts.columns if name not in spine.columns]
    return (
        union_by_name([counts, spine])
        .groupBy(*spine.columns)
        .agg(*[F.zeroifnull(F.sum(m)).alias(m) for m in measures])
    )
