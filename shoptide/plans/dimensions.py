"""Jobs that load the dimension tables and update them from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.parsing import as_number
from shoptide.operators.changes import (
    DIMENSION_TABLES,
    SNAPSHOT_TABLES,
    parse_valid_changes,
    decode_envelopes,
    snapshot_to_envelopes,
    latest_written_value,
)
from shoptide.operators.joins import union_by_name
from shoptide.operators.scans import (
    next_non_null,
    previous_non_null,
    scan,
    sum_preceding,
)
from shoptide.sinks.dimensions import DimensionStore, latest_cell
from shoptide.sinks.tables import Table
from shoptide.sinks.topics import publish_envelopes
from shoptide.sources.schemas import MIN_SEQ
from shoptide.sources.snapshots import Snapshots
from shoptide.sources.streams import Source
from shoptide.sources.tables import read_table, read_tables
from shoptide.workspace import new_scratch_path, staged

# User columns tracked in the history table.
USER_STATE = ("gender", "birthday", "user_level")


def publish_snapshots(
    spark: SparkSession,
    snapshots: Snapshots,
    topic: str,
    tables: Sequence[str] = SNAPSHOT_TABLES,
) -> None:
    """Publish every row of ``tables`` to the CDC ``topic`` as an insert, blocking until all are written."""
    publish_envelopes(
        union_by_name(
            snapshot_to_envelopes(snapshots.read(spark, table), table)
            for table in tables
        ),
        topic,
    )


def dimension_bootstrap_job(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Publish the snapshots to a new CDC directory and return its messages, decoded as they are for the router."""
    topic = new_scratch_path(spark, "bootstrap")
    publish_snapshots(spark, Snapshots(data_dir), topic, tables)
    row = F.col("data")[0]
    return decode_envelopes(Source("ods_base_db", topic).backlog(spark)).select(
        "table_name",
        row["id"].cast("bigint").alias("id"),
        "change_type",
        F.sort_array(F.map_keys(row)).alias("field_names"),
        F.col("payload").alias("message"),
    )


def _build_current_dimensions(
    spark: SparkSession, data_dir: str, output: str | None, tables: Sequence[str]
) -> DimensionStore:
    store = DimensionStore(spark, output or new_scratch_path(spark, "dimensions"))
    store.load({table: read_table(spark, data_dir, table) for table in tables})
    store.apply(
        parse_valid_changes(read_table(spark, data_dir, "ods_base_db"), *tables), tables
    )
    return store


def dimension_cell_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the user and province snapshots, apply changes as column-level upserts, and return all current cells."""
    cells = _build_current_dimensions(
        spark, data_dir, output, DIMENSION_TABLES
    ).current_cells(*DIMENSION_TABLES)
    return cells.select("dim_table", "id", "column_name", "row_key", "value")


def dimension_row(
    spark: SparkSession, output: str, table: str, row_key: str
) -> DataFrame:
    """Look up a stored dimension row by its row key, which is the id padded to ten digits and reversed."""
    return DimensionStore(spark, output).get(table, row_key)


def sku_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the SKU snapshot, upsert its changes, and return the columns used by the reports."""
    value = F.col("value")
    is_change = F.col("seq") != MIN_SEQ
    price = F.when(is_change, as_number(value)).otherwise(value.try_cast("double"))
    return (
        _build_current_dimensions(spark, data_dir, output, ["sku_info"])
        .stored_cells("sku_info")
        .groupBy("id")
        .agg(
            *[
                latest_cell(column)
                for column in ("sku_name", "tm_name", "category_name")
            ],
            latest_cell("price", price),
            F.max(F.when(is_change, F.col("seq"))).alias("last_seq"),
        )
    )


def user_history_table(spark: SparkSession, output: str) -> Table:
    """Return the SCD Type 2 user table, with each version's validity range given as change feed sequence numbers."""
    tracked_columns_ddl = ", ".join(f"{column} STRING" for column in USER_STATE)
    schema = (
        f"id BIGINT, version INT, {tracked_columns_ddl}, from_seq BIGINT, to_seq BIGINT"
    )
    return Table(
        spark,
        f"{output}/user_history",
        schema,
        block_by="id",
        sort_by=["id", "version"],
    )


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history per id: the snapshot version, then one per CDC envelope that changes ``columns``."""
    updates = changes.groupBy("id", "seq").agg(
        *[latest_written_value(column).alias(column) for column in columns]
    )
    writes = union_by_name(
        [
            snapshot.select("id", F.lit(MIN_SEQ).alias("seq"), *columns),
            staged(updates, "writes"),
        ]
    )
    old_values = {
        f"old_{column}": previous_non_null(F.col(column)) for column in columns
    }
    new_values = {column: F.coalesce(column, f"old_{column}") for column in columns}
    states = scan(
        writes, ["id"], ["seq"], old_seq=previous_non_null(F.col("seq")), **old_values
    ).withColumns(new_values)
    is_new_version = F.col("old_seq").isNull() | (
        F.array(*new_values) != F.array(*old_values)
    )
    versions = staged(
        states.filter(is_new_version).select("id", "seq", *columns), "states"
    )
    numbered_versions = scan(
        versions,
        ["id"],
        ["seq"],
        earlier=sum_preceding(F.lit(1)),
        to_seq=next_non_null(F.col("seq")),
    )
    return numbered_versions.select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *columns,
        F.nullif("seq", F.lit(MIN_SEQ)).alias("from_seq"),
        "to_seq",
    )


def user_dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each user's gender, birthday and level."""
    users, cdc_records = read_tables(spark, data_dir, "user_info", "ods_base_db")
    table = user_history_table(spark, output or new_scratch_path(spark, "user-history"))
    table.replace(
        build_version_history(
            users, parse_valid_changes(cdc_records, "user_info"), USER_STATE
        )
    )
    return table.scan()
