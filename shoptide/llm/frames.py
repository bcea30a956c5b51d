"""DataFrame helpers that let an operator add its result to documents, whatever other columns they have."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptide.files import folder_until_success
from shoptide.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from shoptide.operators.joins import join_dimension
from shoptide.session import overridden
from shoptide.workspace import new_scratch_path, get_shared_root

StageFn = Callable[[DataFrame, str], DataFrame]
MaterializeFn = Callable[[DataFrame], DataFrame]

# More rows than this under one id, or under none, are a crowd: they may be one row repeated without end.
HOT_KEY_ROW_THRESHOLD = 8

# Once a step's table is written nothing reads its shuffle files, which would otherwise wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has its own limit, send texts to Python a few megabytes at a time.

    Both sides hold several copies of a batch outside the heap, and a worker keeps that memory between tasks.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(4 * CHUNK_BYTES)),
    )


def chunked_text_udf(
    compute: Callable, result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function of a text and any further columns, computed for a chunk of whole texts at a time.

    ``compute`` gets Arrow arrays, in which a null text is empty and broken UTF-8 is replaced. It returns one value
    per text, or for a struct a mapping from field to values.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def typed(values) -> pa.Array:
        if isinstance(values, Mapping):
            fields = list(arrow_type)
            return pa.StructArray.from_arrays(
                [pa.array(values[f.name], f.type) for f in fields], fields=fields
            )
        return pa.array(values, arrow_type)

    def in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        texts = texts.fill_null("")
        parts = [
            compute(texts[part], *[other[part] for other in others])
            for part in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays([typed(part) for part in parts or [[]]])

    in_chunks.__name__ = getattr(compute, "func", compute).__name__.lstrip("_")
    # The mark keeps the optimiser from copying the call into a later filter, which would run it twice.
    function = F.arrow_udf(in_chunks, spark_type).asNondeterministic()
    return lambda text, *others: function(F.make_valid_utf8(text), *others)


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A column name that ``rows`` doesn't use."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """``rows`` with the fields of ``struct`` as columns, which replace columns of the same names."""
    name = unique_column_name(rows, "result")
    widened = rows.withColumn(name, struct)
    return widened.withColumns(
        {field: F.col(name)[field] for field in widened.schema[name].dataType.names}
    ).drop(name)


def left_join_as_struct(
    rows: DataFrame, table: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """``rows`` with their row of ``table`` as one new struct column, null if there is none, and that column's name.

    ``keys`` says what each key column of ``table`` must equal. Nulls equal each other.
    """
    key = unique_column_name(rows, "key")
    name = unique_column_name(rows, "attached")
    values = [column for column in table.columns if column not in keys]
    packed = table.select(F.struct(*keys).alias(key), F.struct(*values).alias(name))
    keyed = rows.withColumn(
        key, F.struct(*[value.alias(column) for column, value in keys.items()])
    )
    return join_dimension(keyed, packed, key).drop(key), name


def transform_hot_keys(
    docs: DataFrame, treat: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``docs`` with the rows of each ``doc_id`` that has more than ``CROWD_ROWS`` replaced by what ``treat`` gives.

    No hash of their content spreads identical rows over tasks. Looking for them reads nothing but the ids.
    """
    crowds = (
        docs.groupBy("doc_id").count().where(F.col("count") > HOT_KEY_ROW_THRESHOLD)
    )
    if crowds.isEmpty():
        return docs
    marked, name = left_join_as_struct(
        docs, stored(crowds, "crowds"), doc_id=F.col("doc_id")
    )
    in_crowd = F.col(name).isNotNull()
    return (
        marked.where(~in_crowd)
        .drop(name)
        .unionByName(treat(marked.where(in_crowd).drop(name)))
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` computed once and read back from the shared folder, where a returned DataFrame can rely on them."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[StageFn]:
    """A function like ``stored``, whose tables are removed when the block succeeds."""
    with folder_until_success(spark, get_shared_root(spark)) as folder:
        yield lambda rows, label: _materialize_to_parquet(rows, f"{folder}/{label}")


@contextmanager
def cached_tables() -> Iterator[MaterializeFn]:
    """A function that caches narrow rows, which are cheap to work out again, until the block ends."""
    with ExitStack() as cleanup:

        def keep(rows: DataFrame) -> DataFrame:
            cleanup.callback(rows.unpersist)
            return rows.persist()

        yield keep


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    limit_arrow_batch_size(rows.sparkSession)
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
