"""Partitioned Parquet tables for results."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.functions.keys import id_block
from shoptide.operators.joins import collect_key_ranges, prune_by_batch_keys
from shoptide.operators.ranking import first_per_key, last_per_key

# A partition needs compaction when it has at least this many files and their average size is below this threshold.
CROWDED_FILE_COUNT = 16
SMALL_FILE_BYTES = 8 * 2**20
# Limits per compaction run: how many recently written partitions to inspect, and how many of them to rewrite.
RECENT_PARTITIONS = 32
COMPACTED_AT_ONCE = 4

# Lookups by id read whole Parquet pages, so tables that serve them use small pages.
LOOKUP_PAGE_ROWS = 2048

# Number of salt buckets. Lets up to this many tasks share even a moderate write that targets only a few partitions.
WRITE_LANES = 8


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, partitioned by the ``partition_by`` columns.

    For lookups by id, set ``block_by`` to the id column instead. The table is then partitioned by ``id_block`` and
    sorted by id unless ``sort_by`` is given. ``one_at_a_time`` hints that a write usually targets a single
    partition. ``computed`` holds derived columns, which are evaluated at write time to keep them out of the shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ("block",)
    sort_by: Sequence[str] = ()
    block_by: str | None = None
    one_at_a_time: bool = False
    computed: dict[str, Column] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def partitions(self) -> list[str]:
        """Return the values of the first partition column as strings, without listing any data files."""
        return [
            path.rpartition("=")[2]
            for path in files.glob_newest_first(self.spark, self._folder("*"))
        ]

    def scan(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the stored rows. ``partitions`` limits listing and reading to those values of the first partition column."""
        paths = (
            [self.path]
            if partitions is None
            else [self._folder(value) for value in set(partitions)]
        )
        return self._rows_in([path for path in paths if files.exists(self.spark, path)])

    def holds_batches(self) -> bool:
        """Return whether any row has a micro-batch id. These ids are only meaningful within a single checkpoint."""
        may_have_batches = "batch" in self.columns and files.exists(
            self.spark, self.path
        )
        return (
            may_have_batches and not self.scan().filter(F.col("batch") >= 0).isEmpty()
        )

    def near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all stored rows that match ``df`` on partition and ``keys``. Rows with other keys may be included.

        Reads only the partitions present in ``df``, and skips the lookup if the table does not exist yet.
        """
        if not files.exists(self.spark, self.path):
            return self.scan(())
        key_ranges = collect_key_ranges(
            self._placed(df),
            keys,
            F.collect_set(self.partition_by[0]).alias("partitions"),
        )
        return prune_by_batch_keys(
            self.scan(
                value for key_range in key_ranges for value in key_range.partitions
            ),
            df,
            keys,
            key_ranges,
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to a table partitioned by ``batch``. A retry overwrites the earlier attempt."""
        self.replace(with_batch_id(df, batch_id))

    def _folder(self, partition: object) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{self.schema}>>")))
                .limit(0)
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(self.columns)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("block", id_block(F.zeroifnull(self.block_by)))
            if self.block_by
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        columns = self.columns
        salt_buckets = WRITE_LANES if self.block_by or self.one_at_a_time else 1
        salted_df = self._placed(df.select(columns)).withColumn(
            "lane", F.pmod(F.hash(*columns[:2]), F.lit(salt_buckets))
        )
        # Rebalancing gives small partitions one file each and splits large partitions across tasks.
        rebalanced_df = salted_df.hint("rebalance", *self.partition_by, "lane").drop(
            "lane"
        )
        sort_columns = self.sort_by or [self.block_by] * bool(self.block_by)
        sorted_df = rebalanced_df.sortWithinPartitions(
            *self.partition_by, *sort_columns
        )
        writer = sorted_df.withColumns(self.computed).write.partitionBy(
            *self.partition_by
        )
        return (
            writer.option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS)
            if self.block_by
            else writer
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table. The current row per key has the highest ``version``, or the lowest if ``first_wins``.

    Upserts only append files, so their cost depends on the batch size rather than the table size, and they are
    safe to retry or interrupt. ``read`` filters out superseded rows, and ``compact`` removes them permanently.
    If the schema has a ``deleted`` column, a current row where it is true acts as a tombstone for its key.
    """

    keys: Sequence[str]
    version: Sequence[str]
    first_wins: bool = False

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        return self._visible(self.scan(partitions))

    def near(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Look up rows as in ``Table.near``, defaulting to the table's keys. Superseded rows are included."""
        return super().near(df, keys or self.keys)

    def before(
        self, batch_id: int, df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows from ``near`` that were current before ``batch_id`` first ran. Requires versioning by ``batch``."""
        return self._visible(self.near(df, keys).filter(F.col("batch") < batch_id))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Each row becomes current unless another version of its key takes precedence."""
        self.append(self.best_versions(df))

    def insert_new(
        self, df: DataFrame, one_per_key: bool = False, stored: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, skipping versions already present or superseded in ``stored`` (default: ``near(df)``)."""
        stored = (self.near(df) if stored is None else stored).alias("stored")
        incoming = (df if one_per_key else self.best_versions(df)).alias("offered")
        old, new = (
            F.struct(*[f"{alias}.{name}" for name in self.version])
            for alias in ("stored", "offered")
        )
        key_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"offered.{key}"))
            for key in self.keys
        ]
        self.append(
            incoming.join(
                stored,
                [*key_conditions, old <= new if self.first_wins else old >= new],
                "left_anti",
            )
        )

    def arranged_by(self, arrange: Callable[[DataFrame], DataFrame]) -> "KeyedTable":
        """Return the same table with writes repartitioned by ``arrange`` instead of the default rebalance."""
        return _SortedTable(**vars(self), arrange=arrange)

    def accumulate(
        self,
        increments: DataFrame,
        measures: Sequence[str],
        batch_id: int,
        **derived: Column,
    ) -> None:
        """Add a micro-batch's ``increments``, one row per key, to the stored ``measures``, exactly once.

        The ``derived`` columns are computed from the updated totals.
        """
        previous = self.before(batch_id, increments).select(
            F.struct("*").alias("before")
        )
        dtypes = dict(increments.dtypes)
        joined = increments.join(
            previous,
            [F.col(key).eqNullSafe(F.col(f"before.{key}")) for key in self.keys],
            "left",
        )
        totals = {
            name: (F.col(name) + F.zeroifnull(f"before.{name}")).cast(dtypes[name])
            for name in measures
        }
        self.append(
            with_batch_id(joined.withColumns(totals).withColumns(derived), batch_id)
        )

    def best_versions(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Deduplicate ``df`` by the table's keys and the ``within`` columns, keeping the version that takes precedence."""
        keys = list(dict.fromkeys([*self.keys, *within]))
        return (first_per_key if self.first_wins else last_per_key)(
            df, keys, self.version
        )

    def compact(self, crowded_at: int = CROWDED_FILE_COUNT) -> None:
        """Compact a few recently written leaf partitions that have too many small files, using a staging copy.

        A partition is only rewritten while its average file size is small, which keeps the cost proportional to the
        number of writes since the last compaction. Only the table's single writer may call this.
        """
        leaf_glob = "/".join([self.path, *[f"{name}=*" for name in self.partition_by]])
        if not (
            recent_paths := files.glob_newest_first(self.spark, leaf_glob)[
                :RECENT_PARTITIONS
            ]
        ):
            return
        listing = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load(recent_paths)
        )
        file_stats = listing.groupBy(F.regexp_extract("path", "(.*)/", 1)).agg(
            F.count("*").alias("files"), F.avg("length")
        )
        candidate_paths = [
            path
            for path, file_count, avg_bytes in sorted(
                file_stats.collect(), key=lambda row: -row.files
            )
            if file_count >= crowded_at and avg_bytes < SMALL_FILE_BYTES
        ]
        if candidate_paths:
            with files.folder_until_success(
                self.spark, self._spare_copies
            ) as staging_path:
                stored = self._placed(
                    self._rows_in(candidate_paths[:COMPACTED_AT_ONCE])
                )
                self.best_versions(stored, within=self.partition_by).write.mode(
                    "append"
                ).parquet(staging_path)
                self.replace(self.spark.read.schema(self.schema).parquet(staging_path))

    def recover(self) -> None:
        """Restore rows from the staging copy of any compaction that was interrupted while overwriting partitions."""
        committed_paths = files.list_dirs_with_marker(
            self.spark, self._spare_copies, "_SUCCESS"
        )
        for staging_path in committed_paths - files.list_dirs_with_marker(
            self.spark, self._spare_copies, "_RESTORED"
        ):
            self.append(self.spark.read.schema(self.schema).parquet(staging_path))
            files.touch(self.spark, f"{staging_path}/_RESTORED")

    @property
    def _spare_copies(self) -> str:
        return f"{self.path}/_compacting"

    def _visible(self, stored: DataFrame) -> DataFrame:
        current = self.best_versions(stored)
        return (
            current.filter(~F.col("deleted")).drop("deleted")
            if "deleted" in current.columns
            else current
        )


@dataclass(frozen=True, kw_only=True)
class _SortedTable(KeyedTable):
    arrange: Callable[[DataFrame], DataFrame]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        repartitioned_df = self.arrange(self._placed(df.select(self.columns)))
        sorted_df = repartitioned_df.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        return sorted_df.withColumns(self.computed).write.partitionBy(
            *self.partition_by
        )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id to ``df`` as the ``batch`` column."""
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))


def batch_log_table(spark: SparkSession, path: str, schema: str) -> Table:
    """Return an append-only table for a streaming job, with one partition per micro-batch."""
    return Table(spark, path, f"{schema}, batch BIGINT", ["batch"], one_at_a_time=True)
