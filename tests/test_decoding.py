"""Tests for decoding raw log records and CDC envelopes. The malformed payloads are synthetic test data."""

import json
from random import Random

from shoptide.operators.changes import (
    FACT_TABLES,
    parse_valid_changes,
    decode_envelopes,
    fact_messages,
    unpack_envelopes,
)
from shoptide.operators.logs import decode_log
from shoptide.sources.tables import read_table
from tests.support import (
    append_to_tables,
    assert_rows,
    make_change_record,
    make_messages,
)


def create_log_df(spark, tmp_path, *rows):
    rows = [row if isinstance(row, dict) else {"payload": row} for row in rows]
    return read_table(
        spark,
        append_to_tables(tmp_path, ods_base_log=make_messages(*rows)),
        "ods_base_log",
    )


def decode_payloads(spark, tmp_path, payloads, column):
    return dict(
        zip(
            payloads,
            [
                row[column]
                for row in decode_log(
                    create_log_df(spark, tmp_path, *payloads)
                ).collect()
            ],
        )
    )


def test_is_entry_requires_page_without_last_page_id(spark, tmp_path):
    pages = {
        "{}": True,
        '{"last_page_id":null}': True,
        '{"last_page_id":""}': False,
        "null": False,
        '"home"': False,
    }
    expected = {
        f'{{"common":{{"mid":"m"}},"page":{page},"ts":1}}': is_entry
        for page, is_entry in pages.items()
    }
    assert decode_payloads(spark, tmp_path, expected, "is_entry") == expected


def test_reports_first_validation_error_per_record(spark, tmp_path):
    valid = '{"common":{"mid":""},"ts":1}'
    expected = {
        valid: None,
        f" {valid}\n": None,
        '{"page":{"during_time":"long"},"common":{"mid":7},"ts":1}': None,
        '{"TS":1,"common":{"mid":"m"}}': "bad_ts",
        '{"ts":"1"}': "bad_ts",
        '{"ts":1.0,"common":{"mid":"m"}}': "bad_ts",
        '{"ts":253402300800000,"common":{"mid":"m"}}': "bad_ts",
        '{"common":["mid"],"ts":1}': "no_mid",
        '{"common":"","ts":1}': "no_mid",
        '{"ts":1,"common":{"mid":null}}': "no_mid",
    }
    malformed = [
        None,
        "",
        f"[{valid}]",
        valid + valid,
        valid + "}",
        f"{valid},{valid}",
        valid + ',"x":1',
    ]
    malformed += [
        valid[:-1] + ",}",
        valid[:-1] + ',"x":NaN}',
        valid.replace('"', "'"),
        valid + ',"closed":true}',
    ]
    expected |= dict.fromkeys(malformed, "not_json")
    assert decode_payloads(spark, tmp_path, expected, "reason") == expected


def test_record_truncated_at_any_offset_is_invalid_json(spark, tmp_path):
    payload = json.dumps(
        {
            "ts": 1,
            "common": {"mid": "设备"},
            "page": {"item": 'a"}'},
            "more": [1, {"x": None}],
        }
    )
    assert set(
        decode_payloads(
            spark, tmp_path, [payload[:end] for end in range(len(payload))], "reason"
        ).values()
    ) == {"not_json"}


def mutate_json(record: dict) -> list[str]:
    """Generate thousands of fuzzed payloads, each by applying one or two random edits to the JSON of ``record``."""
    rng = Random(1)
    replacements = ["", "", "null", "[]", "{}", "\\u", "\t", *'{}[]",:\\ 0-.e']
    payloads = set()
    for _ in range(20_000):
        payload = json.dumps(record, separators=(",", ":"))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(replacements)
                + payload[pos + rng.choice([0, 1, 1, 3, 9, 20]) :]
            )
        payloads.add(payload)
    return sorted(payloads)


def parse_json_object(payload: str) -> dict | None:
    try:
        parsed = json.loads(payload)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_fuzzed_log_decoding_matches_python_json_parser(spark, tmp_path):
    def reference_decode(payload: str) -> tuple:
        if (record := parse_json_object(payload)) is None:
            return "not_json", False
        ts, common, page = (record.get(name) for name in ("ts", "common", "page"))
        is_entry = isinstance(page, dict) and page.get("last_page_id") is None
        if not isinstance(ts, int) or ts < 0:
            return "bad_ts", is_entry
        return (
            None
            if isinstance(common, dict) and common.get("mid") is not None
            else "no_mid"
        ), is_entry

    payloads = mutate_json(
        {
            "common": {"mid": "m"},
            "x": [1, {"y": "z"}],
            "page": {"during_time": 10},
            "ts": 17000,
        }
    )
    actual = (
        decode_log(create_log_df(spark, tmp_path, *payloads))
        .select("reason", "is_entry")
        .collect()
    )
    assert [
        (payload, row)
        for payload, row in zip(payloads, actual)
        if row != reference_decode(payload)
    ] == []


def test_fuzzed_envelope_decoding_matches_python_json_parser(spark, tmp_path):
    def reference_decode(payload: str) -> tuple:
        envelope = parse_json_object(payload)
        data = (envelope or {}).get("data")
        return envelope is None, len(data) if isinstance(data, list) else None

    payloads = mutate_json(
        {
            "data": [{"id": "1", "a": None}, {"id": 20}],
            "pkNames": ["id"],
            "table": "t",
            "type": "I",
        }
    )
    envelopes_df = decode_envelopes(create_log_df(spark, tmp_path, *payloads))
    actual = envelopes_df.selectExpr(
        "reason <=> 'unreadable'", "array_size(data)"
    ).collect()
    assert [
        (payload, row)
        for payload, row in zip(payloads, actual)
        if row != reference_decode(payload)
    ] == []


def test_pathological_records_are_rejected_without_failing(spark, tmp_path):
    values = [
        "[" * 5000 + "]" * 5000,
        "9" * 5000,
        "1e999999",
        '"\\ud800"',
        '{"a":1,"a":2}',
        f'"{"x" * 10**6}"',
    ]
    payloads = [
        f'{{"{name}":{value}}}'
        for name in ("ts", "page", "data", "table", "other")
        for value in values
    ]
    pathological_df = create_log_df(spark, tmp_path, *payloads)
    for decode in (decode_log, decode_envelopes):
        assert [
            row.reason is not None for row in decode(pathological_df).collect()
        ] == [True] * len(payloads)


def test_envelopes_unpack_into_changes_or_rejected_rows(spark, tmp_path):
    feed_df = create_log_df(
        spark,
        tmp_path,
        make_change_record("order_info", {"id": 1}, {"id": "x"}, {"id": "007"}),
        make_change_record("order_info", kind="ALTER"),
        make_change_record("ORDER_INFO", {"id": 2}),
        make_change_record("order_info", {"id": 3}, kind=""),
        "{",
    )
    assert_rows(
        unpack_envelopes(decode_envelopes(feed_df), FACT_TABLES).select(
            "seq", "row_pos", "id", "reason"
        ),
        [
            (1, 0, 1, None),
            (1, 1, None, "no_key"),
            (1, 2, 7, None),
            (2, None, None, "no_rows"),
            (4, None, None, "bad_envelope"),
            (5, None, None, "unreadable"),
        ],
    )


def test_matches_unicode_escaped_table_name(spark, tmp_path):
    escaped_payload = make_change_record("user_info", {"id": 1})["payload"].replace(
        "user_info", "\\u0075ser_info"
    )
    assert_rows(
        parse_valid_changes(
            create_log_df(spark, tmp_path, escaped_payload), "user_info"
        ).select("id"),
        [(1,)],
    )


def test_fact_messages_are_keyed_by_order_id(spark, tmp_path):
    rows = [
        {"id": "5", "note": 'a "b"\n😀'},
        {"id": "6", "order_id": "5"},
        {"id": "7", "order_id": None},
    ]
    feed_df = create_log_df(
        spark,
        tmp_path,
        *[
            make_change_record(table, row, kind="UPDATE")
            for table, row in zip(FACT_TABLES, rows)
        ],
    )
    messages = fact_messages(parse_valid_changes(feed_df, *FACT_TABLES)).collect()
    assert [(message.topic, message.msg_key) for message in messages] == [
        ("DWD_ORDER_INFO_U", "5"),
        ("DWD_ORDER_DETAIL_U", "5"),
        ("DWD_PAYMENT_INFO_U", None),
    ]
    assert [json.loads(message.message) for message in messages] == rows
