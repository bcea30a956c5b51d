"""Change data capture (CDC): envelope parsing, row change extraction and routing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.parsing import as_integer, as_number, with_json_object
from shoptide.sources.schemas import CHANGE_ENVELOPE_SCHEMA

# Source tables that are routed as facts, routed as dimensions, or published as snapshots.
FACT_TABLES = ("order_info", "order_detail", "payment_info")
DIMENSION_TABLES = ("user_info", "base_province")
SNAPSHOT_TABLES = ("base_province", "user_info", "sku_info")

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort key for changes: later changes have higher values.
CHANGE_ORDER_COLUMNS = ("seq", "row_pos")


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Parse each raw batch or streaming record into one row with ``table_name``, ``change_type`` and ``data``.

    ``reason`` is null for a valid envelope, otherwise ``unreadable``, ``no_rows`` or ``bad_envelope``.
    """
    envelope = F.col("envelope")

    def is_empty(size: Column) -> Column:
        return F.zeroifnull(size) == 0

    is_missing_metadata = is_empty(F.length(envelope["type"])) | is_empty(
        F.array_size(envelope["pkNames"])
    )
    reason = (
        F.when(envelope.isNull(), "unreadable")
        .when(is_empty(F.array_size(envelope["data"])), "no_rows")
        .when(envelope["table"].isNull() | is_missing_metadata, "bad_envelope")
    )
    return with_json_object(
        records, "payload", CHANGE_ENVELOPE_SCHEMA, "envelope", coerce=True
    ).select(
        "seq",
        "arrived_at",
        "payload",
        reason.alias("reason"),
        envelope["table"].alias("table_name"),
        envelope["type"].alias("change_type"),
        F.get(envelope["pkNames"], 0).alias("key_name"),
        envelope["data"].alias("data"),
    )


def primary_key(row: Column, key_name: Column) -> Column:
    """Return the row's primary key as a bigint, or null unless the key column holds 1 to 18 digits."""
    raw_key = F.try_element_at(row, key_name)
    return F.when(raw_key.rlike(r"\A\d{1,18}\z"), raw_key.try_cast("bigint"))


def unpack_envelopes(envelopes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Explode envelopes into one row per changed row of ``tables``, plus one per invalid envelope of any table.

    ``row`` maps column names to string values. Rows without a valid primary key have ``reason`` set to ``no_key``.
    Every rejected row or envelope keeps its text in ``payload``.
    """
    is_valid = F.col("reason").isNull()
    rows = envelopes.filter(~is_valid | F.col("table_name").isin(*tables)).select(
        "seq",
        "arrived_at",
        "table_name",
        "key_name",
        "reason",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        F.substring("change_type", 1, 1).alias("operation"),
        F.posexplode_outer(F.when(is_valid, F.col("data"))).alias("row_pos", "row"),
    )
    is_missing_key = is_valid & F.col("id").isNull()
    error_columns = {
        "payload": F.when(is_missing_key, F.to_json("row")).otherwise(F.col("payload")),
        "reason": F.when(is_missing_key, "no_key").otherwise(F.col("reason")),
    }
    return (
        rows.withColumn("id", primary_key(F.col("row"), F.col("key_name")))
        .withColumns(error_columns)
        .drop("key_name")
    )


def filter_valid_changes(changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the valid changes to ``tables``."""
    return changes.filter(
        F.col("id").isNotNull() & F.col("table_name").isin(*tables)
    ).drop("reason", "payload")


def parse_valid_changes(records: DataFrame, *tables: str) -> DataFrame:
    """Parse raw records and return the valid changes to ``tables``.

    A table name can only appear in a payload literally or with ``\\u`` escapes, so records containing neither are
    filtered out before parsing.
    """
    may_match = F.col("payload").contains("\\u")
    for table in tables:
        may_match |= F.col("payload").contains(table)
    return filter_valid_changes(
        unpack_envelopes(decode_envelopes(records.filter(may_match)), tables), tables
    )


def cast_row_fields(row: Column, column_types: Mapping[str, str]) -> list[Column]:
    """Cast the fields of a changed row to ``column_types``. Missing or malformed values become null."""
    converters = {
        "STRING": lambda text: text,
        "BIGINT": as_integer,
        "DOUBLE": as_number,
    }
    return [
        converters[data_type](row[name]).alias(name)
        for name, data_type in column_types.items()
    ]


def extract_inserts(
    changes: DataFrame, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Return the valid inserts into ``table`` as messages with fields cast to ``column_types``."""
    inserts = filter_valid_changes(changes, [table]).filter(
        F.col("operation") == INSERT
    )
    return inserts.select(
        *CHANGE_ORDER_COLUMNS,
        "arrived_at",
        "id",
        *cast_row_fields(F.col("row"), column_types),
    )


def written_value(row: Column, column: str) -> Column:
    """Return the value a change writes to a dimension column: ``''`` for an explicit null, or null if it is absent."""
    return F.when(F.map_contains_key(row, column), F.coalesce(row[column], F.lit("")))


def latest_written_value(column: str) -> Column:
    """Return an aggregate expression for the latest value written to ``column``, ignoring changes that omit it."""
    value = written_value(F.col("row"), column)
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*CHANGE_ORDER_COLUMNS)))


def fact_topic(table: str, operation: str = "") -> str:
    """Return the topic name for a fact table and operation."""
    return f"DWD_{table.upper()}_{operation}"


def dimension_name(table: str) -> str:
    """Return the dimension table name for a source table."""
    return f"DIM_{table.upper()}"


def lookup_by_table(values: Mapping[str, str]) -> Column:
    """Look up each change's ``table_name`` in ``values``."""
    return F.coalesce(
        *[
            F.when(F.col("table_name") == table, value)
            for table, value in values.items()
        ]
    )


def fact_messages(changes: DataFrame) -> DataFrame:
    """Serialize fact changes as JSON messages, keyed by order id to co-partition orders, lines and payments."""
    row = F.col("row")
    return changes.select(
        *CHANGE_ORDER_COLUMNS,
        "arrived_at",
        "id",
        F.concat(
            lookup_by_table({table: fact_topic(table) for table in FACT_TABLES}),
            "operation",
        ).alias("topic"),
        F.when(F.col("table_name") == "order_info", row["id"])
        .otherwise(row["order_id"])
        .alias("msg_key"),
        F.to_json(row).alias("message"),
    )


def extract_message_row(message: Column) -> Column:
    """Parse the changed row from a fact message."""
    return F.from_json(message, "MAP<STRING, STRING>")


def snapshot_to_envelopes(snapshot: DataFrame, table: str) -> DataFrame:
    """Serialize each snapshot row as an insert envelope in ``payload``, omitting null columns."""
    envelope = F.struct(
        F.lit(table).alias("table"),
        F.lit("INSERT").alias("type"),
        F.array(F.lit("id")).alias("pkNames"),
        F.array(F.struct("*")).alias("data"),
    )
    return snapshot.select(
        F.to_json(envelope, {"ignoreNullFields": "true"}).alias("payload")
    )
