"""Full snapshots of dimension tables, read from the source database or from files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources.schemas import TABLE_SCHEMAS
from shoptide.sources.tables import read_table


@dataclass(frozen=True)
class Snapshots:
    """Snapshot reader. ``location`` is an input directory, or a ``jdbc:`` URL with ``options`` such as the username."""

    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full snapshot of ``table``."""
        if not table.isidentifier():
            raise ValueError(f"not a table name: {table!r}")
        if self.location.startswith("jdbc:"):
            return _format_temporal_columns(self._read_in_id_ranges(spark, table))
        if table in TABLE_SCHEMAS:
            return read_table(spark, self.location, table)
        return spark.read.parquet(f"{self.location}/{table}.parquet")

    def _read_in_id_ranges(self, spark: SparkSession, table: str) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", **self.options}
        bounds_query = (
            f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {table}) id_range"
        )
        min_id, max_id = (
            int(bound or 0)
            for bound in spark.read.jdbc(
                self.location, bounds_query, properties=properties
            ).first()
        )
        return spark.read.jdbc(
            self.location,
            table,
            "id",
            min_id,
            max_id,
            self.connections,
            properties=properties,
        )


def _format_temporal_columns(df: DataFrame) -> DataFrame:
    """Cast date and timestamp columns to strings to match the change feed format."""
    temporal_columns = [
        name for name, dtype in df.dtypes if dtype in ("date", "timestamp_ntz")
    ]
    return df.withColumns(
        {name: F.col(name).cast("string") for name in temporal_columns}
    )
