"""Skew-aware range partitioning: one shuffle co-locates each key's rows and gives every task one time range.

The tasks can then write a date-partitioned table directly, producing few files. ``repartitionByRange`` also needs a
pass over the data, but doesn't identify hot timestamps, so it would send a burst of duplicates to a single task.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import union_by_name
from shoptide.operators.ranking import first_per_key
from shoptide.operators.scans import DEFAULT_HOT_KEY_THRESHOLD, HOT_KEY_THRESHOLD_CONF

# A timestamp is hot if at least two quantiles equal it, so any other holds less than a quarter of a slice's rows.
_QUANTILES_PER_PARTITION = 8


@dataclass(frozen=True)
class TimeSlices:
    """Roughly equal-sized slices: ranges of ``time`` split at ``borders``, plus hash buckets for ``hot`` timestamps.

    Slices only affect how work is distributed, never the result.
    """

    time: Column
    borders: Sequence[float]
    hot: Sequence[float]
    hot_slices: int

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "TimeSlices":
        """Plan one slice of ``df`` per shuffle partition, or fewer if they would fall below the hot key threshold."""
        conf = df.sparkSession.conf
        time = F.zeroifnull(time_col).cast("double")
        num_quantiles = _QUANTILES_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        probabilities = F.expr(
            f"array({', '.join(f'{i / num_quantiles}D' for i in range(num_quantiles))})"
        )
        row_count, quantiles = df.agg(
            F.count("*"),
            F.percentile_approx(time, probabilities, accuracy=4 * num_quantiles),
        ).first()
        min_slice_rows = int(
            conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
        )
        quantiles_per_slice = max(
            _QUANTILES_PER_PARTITION,
            ceil(num_quantiles * min_slice_rows / max(row_count, 1)),
        )
        counts = Counter(quantiles)
        regular_times = [ts for ts in counts if counts[ts] == 1]
        hot_times = [ts for ts in counts if counts[ts] > 1]
        return cls(
            time,
            regular_times[quantiles_per_slice::quantiles_per_slice],
            hot_times,
            ceil(sum(counts[ts] for ts in hot_times) / quantiles_per_slice),
        )

    def thinned(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Keep the first row per key at hot timestamps, deduplicating map-side first. Other rows pass through."""
        if not self.hot:
            return df
        is_hot = self.time.isin(self.hot)
        return union_by_name(
            [df.filter(~is_hot), first_per_key(df.filter(is_hot), keys, order)]
        )

    def firsts(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Run ``first_per_key`` with one task per slice, sorted by ``keys``. A key's rows must share a timestamp."""
        num_ranges = len(self.borders) + 1
        if self.borders:
            bucketizer = Bucketizer(
                splits=[-inf, *self.borders, inf],
                inputCol="_time",
                outputCol="_stretch",
            )
            bucketed = bucketizer.transform(df.withColumn("_time", self.time))
            slice_id = F.col("_stretch").cast("int")
        else:
            bucketed, slice_id = df, F.lit(0)
        if self.hot:
            hot_slice_id = num_ranges + F.pmod(F.hash(*keys), F.lit(self.hot_slices))
            slice_id = F.when(self.time.isin(self.hot), hot_slice_id).otherwise(
                slice_id
            )
        partitioned = bucketed.withColumn("_slice", slice_id).repartitionById(
            num_ranges + self.hot_slices, "_slice"
        )
        return first_per_key(partitioned, [*keys, "_slice"], order).select(df.columns)
