"""Result tables shared by multiple jobs, each in its own directory under an output path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.joins import union_by_name
from shoptide.operators.orders import WIDE_COLUMNS
from shoptide.sinks.tables import KeyedTable
from shoptide.sources.schemas import DEVICE_SCHEMA, to_ddl

WIDE_VERSION_COLUMNS = ("line_seq", "order_seq")


def daily_active_table(
    spark: SparkSession, output: str, name: str = "daily_active"
) -> KeyedTable:
    """Return the daily active table, which keeps the first row to arrive per date and device, partitioned by date."""
    schema = f"dt STRING, {DEVICE_SCHEMA}, hr STRING, ts BIGINT, seq BIGINT"
    return KeyedTable(
        spark,
        f"{output}/{name}",
        schema,
        ["dt"],
        keys=["dt", "mid"],
        version=["seq"],
        first_wins=True,
    )


def order_wide_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the wide table: one row per order line with its order, buyer and province, partitioned by order date."""
    schema = (
        f"{to_ddl(WIDE_COLUMNS)}, line_seq BIGINT, order_seq BIGINT, deleted BOOLEAN"
    )
    version_columns = [*WIDE_VERSION_COLUMNS, "deleted"]
    return KeyedTable(
        spark,
        f"{output}/order_wide",
        schema,
        ["create_date"],
        keys=["detail_id"],
        version=version_columns,
    )


def line_dates_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the index that maps each order line to its date in the wide table, partitioned by id block."""
    schema = "detail_id BIGINT, line_seq BIGINT, order_seq BIGINT, create_date STRING"
    path = f"{output}/line_dates"
    return KeyedTable(
        spark,
        path,
        schema,
        block_by="detail_id",
        keys=["detail_id"],
        version=WIDE_VERSION_COLUMNS,
    )


def upsert_wide_rows(df: DataFrame, output: str) -> None:
    """Upsert wide rows by ``detail_id``. ``df`` must have at most one row per order line and is read several times.

    A redelivered message can move a line to another date. The line dates index identifies the old partition, so
    the stale row can be deleted without scanning the wide table. The two tables are written sequentially because
    concurrent writers would each compute the partitions of ``df`` that are not cached yet.
    """
    spark = df.sparkSession
    line_dates = line_dates_table(spark, output)
    order_wide_table(spark, output).append(
        union_by_name([df, _build_moved_line_tombstones(df, line_dates)])
    )
    line_dates.append(df)


def overwrite_wide_partitions(df: DataFrame, output: str) -> None:
    """Overwrite the date partitions present in ``df`` and update the line dates index. No other dates are read."""
    spark = df.sparkSession
    table = order_wide_table(spark, output)
    line_dates = line_dates_table(spark, output)
    dates = (
        [date for (date,) in df.select("create_date").distinct().collect()]
        if table.partitions()
        else None
    )
    table.replace(df)
    written_rows = table.scan(dates)
    if dates:
        table.append(
            union_by_name(
                [table.scan(()), _build_moved_line_tombstones(written_rows, line_dates)]
            )
        )
    line_dates.append(written_rows)


def _build_moved_line_tombstones(df: DataFrame, line_dates: KeyedTable) -> DataFrame:
    """Build a tombstone for the older version of each line in ``df`` that is indexed under a different date."""
    versioned_date = F.struct(*WIDE_VERSION_COLUMNS, "create_date")
    indexed_dates = line_dates.near(df).select(
        "detail_id", versioned_date.alias("known")
    )
    moved_lines = df.join(indexed_dates, "detail_id").filter(
        F.col("known.create_date") != F.col("create_date")
    )
    stale_versions = moved_lines.select(
        "detail_id", F.least("known", versioned_date).alias("older")
    )
    return stale_versions.select("detail_id", "older.*", F.lit(True).alias("deleted"))
