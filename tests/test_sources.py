"""Test sources, message sinks and shared storage. All addresses are fake; no external connections are opened."""

import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shoptide import files
from shoptide.operators.changes import (
    parse_valid_changes,
    extract_inserts,
    filter_valid_changes,
)
from shoptide.operators.orders import BUYER_JOIN
from shoptide.plans.traffic_panels import page_views_daily
from shoptide.sinks.dimensions import DimensionStore
from shoptide.sinks.topics import to_kafka_records, stream_inserts
from shoptide.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS, TABLE_SCHEMAS
from shoptide.sources.snapshots import Snapshots
from shoptide.sources.streams import Source, from_kafka_records
from shoptide.streaming.takeover import OffsetHandover
from shoptide.workspace import scratch_space, get_shared_root, staged
from tests.support import assert_rows, at, make_change_record, physical_plan, to_utc

KAFKA_RECORD_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


def create_kafka_df(spark, *records: tuple[int, int, str]):
    """Build a Kafka DataFrame from ``(partition, offset, payload)`` tuples, with timestamps one second apart."""
    rows = [
        (partition, offset, to_utc(at(second)), payload.encode())
        for second, (partition, offset, payload) in enumerate(records)
    ]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


@pytest.fixture
def broker(spark, monkeypatch):
    """Return a function that stubs Kafka readers to load the given records and returns the captured reader options."""

    def stub_readers(*records: tuple[int, int, str]) -> dict:
        reader_options = {}
        for reader in (DataFrameReader, DataStreamReader):
            monkeypatch.setattr(
                reader,
                "options",
                lambda self, **options: reader_options.update(options) or self,
            )
            monkeypatch.setattr(
                reader, "load", lambda self: create_kafka_df(spark, *records)
            )
        return reader_options

    return stub_readers


def test_kafka_sequence_numbers_are_unique_and_preserve_partition_order(spark):
    raw_df = from_kafka_records(
        create_kafka_df(spark, (1, 0, "b"), (0, 0, "a"), (0, 1, "c")), "ods_base_log"
    )
    assert [
        (row.partition_no, row.payload) for row in raw_df.orderBy("seq").collect()
    ] == [(0, "a"), (1, "b"), (0, "c")]


def test_kafka_messages_are_parsed_or_quarantined(spark, run, broker):
    valid_payload = '{"id":"5","order_id":"x","sku_num":2,"order_price":"1.50"}'
    reader_options = broker((0, 0, valid_payload), (0, 1, "{"), (1, 0, "{}"))
    source = Source("order_detail", "kafka://one:9092")
    for stream in (source.stream(spark), stream_inserts(spark, source, LINE_COLUMNS)):
        lines, configured_run = run.reading(order_detail=stream)
        assert_rows(
            lines.select("id", "order_id", "sku_num", "order_price"),
            [(5, None, 2, 1.5)],
        )
        assert_rows(
            configured_run.unreadable[0].select("_fault.*"),
            [("order_detail", 4096, "{"), ("order_detail", 1, "{}")],
        )
    assert reader_options["subscribe"] == "DWD_ORDER_DETAIL_I"


def test_kafka_uri_sets_bootstrap_servers_and_topic(spark, broker):
    reader_options = broker()
    Source(
        "ods_base_log", "kafka://one:9092,two:9092/log", {"maxOffsetsPerTrigger": "9"}
    ).stream(spark)
    assert reader_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "log",
        "maxOffsetsPerTrigger": "9",
    }


def test_handover_resumes_from_saved_kafka_offsets_and_commits_new_offsets(
    spark, broker, tmp_path
):
    records = [
        (0, 1, "done"),
        (0, 99, "done"),
        (0, 100, "new"),
        (2, 7, "unread"),
        (2, 8, "new"),
        (1, 0, "new"),
    ]
    reader_options = broker(*records)
    saved_offsets = spark.createDataFrame(
        [("ods_base_log", "g", 0, 100), ("ods_base_log", "g", 1, 0)],
        TABLE_SCHEMAS["saved_offsets"],
    )
    handover = OffsetHandover(
        Source("ods_base_log", "kafka://one:9092/log"),
        saved_offsets,
        "g",
        to_utc(at(4)),
        str(tmp_path),
    )
    assert_rows(handover.done_records().select("payload"), [("done",)] * 2)
    new_records = handover.new_records()
    assert json.loads(reader_options["startingOffsets"]) == {
        "log": {"0": 100, "1": 0, "2": -2}
    }
    assert_rows(new_records.select("payload"), [("new",)] * 3)
    handover.save(new_records)
    assert_rows(
        handover.positions.read().select("partition_no", "next_seq"),
        [(0, 101), (1, 1), (2, 9)],
    )


def test_as_of_join_orders_changes_by_timestamp_across_partitions(
    spark, broker, tmp_path
):
    def make_payload(table: str, **row) -> str:
        return make_change_record(table, row)["payload"]

    earlier_change = make_payload("user_info", id=7, gender="before")
    later_change = make_payload("user_info", id=7, gender="after")
    broker(
        (0, 900, earlier_change),
        (1, 5, make_payload("order_info", id=1, user_id=7)),
        (2, 0, later_change),
    )
    cdc_source = Source("ods_base_db", "kafka://one:9092/changes")
    changes = parse_valid_changes(cdc_source.stream(spark), "user_info", "order_info")
    orders = extract_inserts(changes, "order_info", ORDER_COLUMNS)
    users = filter_valid_changes(changes, ["user_info"])
    assert (
        DimensionStore(spark, str(tmp_path))
        .as_of(orders, [BUYER_JOIN], users, cdc_source.clock)
        .first()
        .user_gender
        == "before"
    )


def test_kafka_sink_preserves_order_per_key(spark):
    rows = [(seq, 0, "topic", str(seq % 3), str(seq)) for seq in range(30, 0, -1)]
    messages_df = spark.createDataFrame(
        rows, "seq BIGINT, row_pos INT, topic STRING, msg_key STRING, message STRING"
    )
    assert [
        int(row.value)
        for row in to_kafka_records(messages_df).collect()
        if row.key == "0"
    ] == list(range(3, 31, 3))


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Source("ods_base_log", str(tmp_path / "nowhere")).stream(spark)


def test_jdbc_read_partitions_by_id_and_casts_temporal_columns_to_strings(spark):
    session = MagicMock()
    table = spark.sql(
        "SELECT 3 AS id, DATE '2000-02-29' AS birthday, TIMESTAMP_NTZ '2025-01-01 08:00:00' AS joined"
    )
    session.read.jdbc.side_effect = [spark.sql("SELECT 3, 900"), table]
    users = Snapshots("jdbc:shop", {"user": "reader"}, connections=4).read(
        session, "user_info"
    )
    assert_rows(users, [(3, "2000-02-29", "2025-01-01 08:00:00")])
    assert session.read.jdbc.call_args.args == (
        "jdbc:shop",
        "user_info",
        "id",
        3,
        900,
        4,
    )
    assert session.read.jdbc.call_args.kwargs["properties"]["user"] == "reader"
    with pytest.raises(ValueError):
        Snapshots("jdbc:shop").read(session, "user_info; --")


def test_report_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(page_views_daily(session, sample_dir))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "err_msg" not in plan and "uid" not in plan


def test_shared_root_must_be_configured_on_cluster():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_root(session) == "hdfs:///shared"
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_scratch_space_deletes_only_data_staged_in_its_scope(spark):
    retained_df = staged(spark.range(3), "kept")
    with scratch_space(spark):
        temp_file = staged(spark.range(3), "passing").inputFiles()[0]
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == 3 and Path(get_shared_root(spark)).name in temp_file
