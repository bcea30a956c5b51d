"""Helpers that build small input tables and compare results."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.operators.scans import HOT_KEY_THRESHOLD_CONF
from shoptide.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 2, 22, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon on the default test date."""
    return NOON + timedelta(seconds=seconds)


def to_utc(timestamp: datetime) -> datetime:
    """Attach the shop's time zone (UTC) to a naive timestamp."""
    return timestamp.replace(tzinfo=UTC)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a naive timestamp in the shop's time zone (UTC) to epoch milliseconds."""
    return round(to_utc(timestamp).timestamp() * 1000)


def make_messages(*rows: Mapping, first_seq: int = 1) -> list[dict]:
    """Build sequentially numbered messages from ``rows``. ``arrived_at`` defaults to noon."""
    return [
        {"seq": seq, "arrived_at": NOON, "partition_no": 0, **row}
        for seq, row in enumerate(rows, first_seq)
    ]


def view(
    mid: str, seconds: float, page: str | None = "home", last: str | None = None, **more
) -> dict:
    """Build a page view row for the log history table."""
    page_fields = {
        "page_id": page,
        "last_page_id": last,
        "item": more.pop("item", None),
        "during_time": 1000,
    }
    return {
        "mid": mid,
        "ts": to_epoch_ms(at(seconds)),
        "arrived_at": at(seconds),
        "page": page_fields,
        **more,
    }


def make_log_record(mid: str, seconds: float, **common) -> dict:
    """Build a raw log record for the entry page of a visit."""
    payload = {
        "common": {"mid": mid, **common},
        "page": {"page_id": "home"},
        "ts": to_epoch_ms(at(seconds)),
    }
    return {"arrived_at": at(seconds), "payload": json.dumps(payload)}


def make_change_record(
    table: str, *rows: Mapping, kind: str = "INSERT", seconds: float = 0
) -> dict:
    """Build a raw change data capture (CDC) record."""
    data = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    payload = {"table": table, "type": kind, "pkNames": ["id"], "data": data}
    return {"arrived_at": at(seconds), "payload": json.dumps(payload)}


def order(order_id: int, seconds: float = 0, **more) -> dict:
    """Build an order message. ``create_time`` defaults to noon."""
    return {"id": order_id, "arrived_at": at(seconds), "create_time": str(NOON), **more}


def line(line_id: int, order_id: int | None, seconds: float = 0, **more) -> dict:
    """Build an order line message."""
    return {"id": line_id, "order_id": order_id, "arrived_at": at(seconds), **more}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of ``table``, filling missing columns with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS[table].replace("TIMESTAMP", "TIMESTAMP_NTZ"))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def append_to_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        table_path = data_dir / f"{table}.parquet"
        write_rows(
            table_path / f"{len(list(table_path.glob('*'))):04}.parquet", table, rows
        )
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet part files under ``directory``."""
    return set(Path(directory).rglob("part-*.parquet"))


def splitting(spark: SparkSession) -> SparkSession:
    """Create a session with a hot-key threshold low enough to trigger skew handling on tiny tables."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, "2")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    kind: str = "STRING",
) -> list:
    """Apply ``column_fn`` to ``values`` of SQL type ``kind`` and collect the results."""
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {kind}")
    return [result for (result,) in df.select(column_fn(df["value"])).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its scan nodes. The query must not require a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in map(leaves.apply, range(leaves.size()))
    )


def get_cached_relations(df: DataFrame) -> list[tuple[set[str], bool]]:
    """Return ``(columns, is_materialized)`` for each cached relation that ``df`` would currently read."""
    leaves = df.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
    relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "InMemoryRelation"
    ]
    return [
        (
            set(relation.schema().names()),
            relation.cacheBuilder().isCachedColumnBuffersLoaded(),
        )
        for relation in relations
    ]


def sql_result(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Return the DuckDB relation for ``sql`` over the input tables in ``data_dir``."""
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        table_path = Path(data_dir, f"{table}.parquet")
        if table_path.exists():
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table)
    return conn.sql(sql)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Fetch all rows from ``sql_result``."""
    return sql_result(data_dir, sql).fetchall()


def _normalize_value(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(_normalize_value, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that ``result`` has exactly the ``expected`` rows, ignoring order and floating-point rounding."""
    actual = _sort_rows(result.collect() if isinstance(result, DataFrame) else result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unexpected {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as the reference query ``sql``."""
    expected = sql_result(data_dir, sql)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
