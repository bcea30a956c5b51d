"""Schemas and reader for corpus input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.frames import limit_arrow_batch_size

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "benchmark": "item_id LONG, text STRING",
    "conversations": "conv_id LONG, turn LONG, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and conform it to its schema. Also limits the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns in the table's schema and cast them to their declared types."""
    return df.select(
        *[
            F.col(column).cast(dtype)
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
