"""Skew-tolerant running aggregates per key.

A window partitioned by key sends all rows for a key to one task, which is fine for most keys. Hot keys are
range-partitioned into slices that are scanned independently. Each slice is also aggregated to one summary row, and
only those summaries go to a single task, which computes the value each slice carries over from preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.workspace import staged

# A key is hot if its estimated row count reaches this threshold and exceeds that of an average shuffle partition.
HOT_KEY_THRESHOLD_CONF = "spark.shoptide.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
_SAMPLES_PER_HOT_KEY = 50


def _find_hot_key_hashes(
    df: DataFrame, key_hash: Column, num_partitions: int
) -> list[int]:
    """Detect hot keys by sampling and return their hashes. There are always fewer than ``num_partitions``."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
    )
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    counts_df = (
        df.select(key_hash.alias("key"))
        .sample(min_samples / threshold, seed=0)
        .rollup("key")
        .count()
    )
    counts = dict(
        counts_df.filter(F.col("count") >= min_samples)
        .orderBy(F.desc("count"), "key")
        .take(num_partitions + 1)
    )
    return [
        key
        for key, count in counts.items()
        if key is not None and count * num_partitions > counts[None]
    ]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

    Hot-key rows get a ``slice`` number that is non-decreasing in ``order``. Hot key detection affects only how work
    is distributed, never the result. ``df`` is read several times, so stage it first if it is expensive to compute.
    """
    key_hash = F.xxhash64(*keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_hot_key_hashes(df, key_hash, num_partitions)
    if not hot_hashes:
        return df, None
    is_hot = key_hash.isin(hot_hashes)
    hot_df = (
        df.filter(is_hot)
        .repartitionByRange(*keys, *order)
        .withColumn("slice", F.spark_partition_id())
    )
    return df.filter(~is_hot).repartition(num_partitions, *keys), staged(
        hot_df, "hot-keys"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or the following rows if ``backwards``. Null inputs are ignored."""

    value: Column
    of_slice: Callable[[Column, Column], Column]
    of_frame: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Compute the running aggregate of ``value`` within each window partition, excluding the current row."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )
        return self.of_frame(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _last_non_null_by(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


def _first_non_null_by(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _merge_nearest(carried: Column, local: Column) -> Column:
    return F.coalesce(local, carried)


def _merge_sums(carried: Column, local: Column) -> Column:
    return F.zeroifnull(carried) + F.zeroifnull(local)


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null_by, _last_non_null, _merge_nearest)


def next_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(
        value, _first_non_null_by, _last_non_null, _merge_nearest, backwards=True
    )


def earliest(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value among the preceding rows."""
    return RunningAggregate(
        value,
        _first_non_null_by,
        lambda column: F.first(column, ignorenulls=True),
        F.coalesce,
    )


def highest(value: Column, backwards: bool = False) -> RunningAggregate:
    """Build a running maximum over the preceding rows, or the following rows if ``backwards``."""
    return RunningAggregate(
        value, lambda column, _: F.max(column), F.max, F.greatest, backwards
    )


def sum_preceding(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(value, lambda column, _: F.sum(column), F.sum, _merge_sums)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by ``keys`` (including null keys) and sorted by ``order``."""
    regular_df, hot_df = split_hot_keys(df, keys, order)
    specs = aggregates.items()
    regular_cols = {
        name: spec.combine(F.lit(None), spec.over(spec.value, keys, order))
        for name, spec in specs
    }
    regular_result = regular_df.withColumns(regular_cols)
    if hot_df is None:
        return regular_result
    slice_key = F.struct(*keys, "slice").alias("_place")
    summary = F.struct(
        *[
            spec.of_slice(spec.value, F.struct(*order)).alias(name)
            for name, spec in specs
        ]
    )
    summaries = hot_df.groupBy(*keys, "slice").agg(summary.alias("_summary"))
    carried = F.struct(
        *[
            spec.over(F.col("_summary")[name], keys, ["slice"]).alias(name)
            for name, spec in specs
        ]
    )
    joined = hot_df.select("*", slice_key).join(
        summaries.select(slice_key, carried.alias("_carried")), "_place"
    )
    hot_cols = {
        name: spec.combine(
            F.col("_carried")[name], spec.over(spec.value, ["_place"], order)
        )
        for name, spec in specs
    }
    return regular_result.union(
        joined.withColumns(hot_cols).select(regular_result.columns)
    )
