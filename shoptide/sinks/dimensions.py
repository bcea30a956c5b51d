"""Dimension tables with no fixed schema, stored as one record per cell.

A change updates only the columns it contains, so upserts work at the cell level. Each cell is versioned by the
sequence position of its change. Batches can therefore be replayed or arrive out of order, and point-in-time
lookups are possible until the table is compacted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.keys import row_key
from shoptide.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    lookup_by_table,
    dimension_name,
)
from shoptide.operators.joins import prune_by_batch_keys, union_by_name
from shoptide.operators.orders import DimensionJoin
from shoptide.operators.scans import previous_non_null, scan
from shoptide.sinks.tables import KeyedTable
from shoptide.sources.schemas import MIN_SEQ
from shoptide.workspace import staged

_CELL_SCHEMA = (
    "dim_table STRING, id BIGINT, column_name STRING, row_key STRING, value STRING, seq BIGINT, row_pos INT, "
    "arrived_at TIMESTAMP"
)
_ROW_KEYS = ["id", "dim_table"]


class DimensionStore:
    """Store for the dimension tables under an output path, partitioned by table.

    Files are sorted by column name and then by id, so a lookup can skip the Parquet pages of both other columns
    and other ids.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.cells = KeyedTable(
            spark,
            f"{output}/dimensions",
            _CELL_SCHEMA,
            partition_by=["dim_table", "block"],
            sort_by=["column_name", "id"],
            block_by="id",
            keys=[*_ROW_KEYS, "column_name"],
            version=CHANGE_ORDER_COLUMNS,
        )
        # The same table with the version columns added to the key, so compaction merges files but keeps every version.
        self.history = replace(
            self.cells, keys=[*self.cells.keys, *CHANGE_ORDER_COLUMNS]
        )

    def load(self, snapshots: Mapping[str, DataFrame]) -> None:
        """Load the non-null values of each table's snapshot without overwriting existing cells."""
        changes = union_by_name(
            _snapshot_to_changes(snapshot, table)
            for table, snapshot in snapshots.items()
        )
        self.cells.insert_new(
            _explode_cells(changes, list(snapshots)).dropna(subset="value"),
            one_per_key=True,
        )

    def apply(self, changes: DataFrame, tables: Sequence[str]) -> None:
        """Upsert the cells in ``changes`` for ``tables``, regardless of change type. Nulls are stored as ``''``."""
        self.cells.append(_prepare_cells_for_write(changes, tables))

    def stored_cells(self, *tables: str) -> DataFrame:
        """Return all stored versions of each cell in ``tables``."""
        return self.cells.scan(map(dimension_name, tables))

    def current_cells(self, *tables: str) -> DataFrame:
        """Return the latest version of each cell in ``tables``."""
        return self.cells.read(map(dimension_name, tables))

    def scan(self, *tables: str) -> DataFrame:
        """Return each row of ``tables`` with its ``fields`` sorted by name and the position of its latest change."""
        return _cells_to_rows(self.current_cells(*tables))

    def get(self, table: str, key: str) -> DataFrame:
        """Return the row with row key ``key``, if any. The key is the reversed id, so the scan can filter on id."""
        matches_id = F.col("id") == F.lit(key[::-1]).try_cast("bigint")
        row_cells = (
            self.stored_cells(table)
            .filter(matches_id | (F.col("id") < 0))
            .filter(F.col("row_key") == key)
        )
        return _cells_to_rows(self.cells.best_versions(row_cells))

    def as_table(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Pivot the latest cells into snapshot format: ``id`` plus ``columns`` as strings."""
        return (
            _filter_cells_by_column(self.stored_cells(table), ["id", *columns])
            .groupBy("id")
            .agg(*map(latest_cell, columns))
        )

    def as_of(
        self,
        facts: DataFrame,
        joins: Sequence[DimensionJoin],
        pending_changes: DataFrame,
        order_column: str = "seq",
    ) -> DataFrame:
        """Enrich change feed ``facts`` with the dimension columns in ``joins``, using a point-in-time join.

        Each fact gets the values in effect before its envelope, as ordered by ``order_column``. The dimension
        changes in ``pending_changes`` are included whether or not they have been applied yet.
        """
        join_keys = F.map_from_arrays(
            F.lit([dimension_name(join.table) for join in joins]),
            F.array(*[join.key for join in joins]),
        )
        lookups = facts.select(
            *CHANGE_ORDER_COLUMNS,
            "arrived_at",
            F.explode(join_keys).alias("dim_table", "id"),
        )
        tables = [join.table for join in joins]
        columns = [name for join in joins for name in join.names]
        cells = union_by_name(
            [
                self.stored_cells(*tables),
                _prepare_cells_for_write(pending_changes, tables),
            ]
        )
        updates = staged(
            prune_by_batch_keys(
                _filter_cells_by_column(cells, columns), lookups, _ROW_KEYS
            ).drop("row_key"),
            "cells",
        )
        updated_column = F.col("column_name")
        timeline = union_by_name([lookups, updates]).withColumn(
            "is_write", updated_column.isNotNull()
        )
        column_sources = {
            alias: (dimension_name(join.table), column)
            for join in joins
            for column, alias in join.names.items()
        }
        as_of_exprs = {
            alias: previous_non_null(
                F.when(
                    (F.col("dim_table") == table) & (updated_column == column),
                    F.col("value"),
                )
            )
            for alias, (table, column) in column_sources.items()
        }
        sort_columns = list(dict.fromkeys([order_column, "seq", "is_write", "row_pos"]))
        resolved_lookups = scan(
            timeline, _ROW_KEYS, sort_columns, **as_of_exprs
        ).filter(~F.col("is_write"))
        dim_values = resolved_lookups.groupBy(*CHANGE_ORDER_COLUMNS).agg(
            *[F.max(name).alias(name) for name in as_of_exprs]
        )
        return facts.join(dim_values, list(CHANGE_ORDER_COLUMNS))


def _filter_cells_by_column(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    return cells.filter(F.col("column_name").isin(*columns))


def _snapshot_to_changes(snapshot: DataFrame, table: str) -> DataFrame:
    values = F.array(*[F.col(name).cast("string") for name in snapshot.columns])
    return snapshot.select(
        F.lit(table).alias("table_name"),
        "id",
        F.lit(MIN_SEQ).alias("seq"),
        F.lit(0).alias("row_pos"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.map_from_arrays(F.lit(snapshot.columns), values).alias("row"),
    )


def _explode_cells(changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    dim_table = lookup_by_table({table: dimension_name(table) for table in tables})
    keyed_changes = changes.withColumns(
        {"dim_table": dim_table, "row_key": row_key(F.col("id"))}
    )
    cell = F.explode("row").alias("column_name", "value")
    return keyed_changes.select(
        "dim_table", "id", "row_key", *CHANGE_ORDER_COLUMNS, "arrived_at", cell
    )


def _prepare_cells_for_write(changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    return _explode_cells(changes, tables).fillna({"value": ""})


def latest_cell(column: str, value: Column | str = "value") -> Column:
    """Build an aggregate over a row's stored cells that returns the latest ``value`` for ``column``."""
    return F.max_by(
        value, F.when(F.col("column_name") == column, F.struct(*CHANGE_ORDER_COLUMNS))
    ).alias(column)


def _cells_to_rows(cells: DataFrame) -> DataFrame:
    rows = cells.groupBy("id", "dim_table", "row_key").agg(
        F.max(F.struct(*CHANGE_ORDER_COLUMNS)).alias("changed"),
        F.sort_array(
            F.collect_list(F.struct(F.col("column_name").alias("name"), "value"))
        ).alias("fields"),
    )
    return rows.select("dim_table", "id", "row_key", "changed.*", "fields")
