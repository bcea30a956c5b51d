"""Tests for the command-line interface."""

import json

import pytest

from shoptide.cli import build_parser, main
from tests.support import (
    NOON,
    append_to_tables,
    assert_rows,
    make_change_record,
    make_log_record,
    make_messages,
    order,
)


@pytest.fixture
def shoptide(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the command's stdout lines."""

    def run_command(command: str) -> list[str]:
        main(command.replace("@", str(tmp_path)).split())
        return capsys.readouterr().out.splitlines()

    return run_command


def test_streams_raw_log_to_live_query_and_export(spark, shoptide, tmp_path):
    append_to_tables(
        tmp_path,
        ods_base_log=make_messages(
            make_log_record("a", 0), make_log_record("a", 1), make_log_record("b", 2)
        ),
    )
    shoptide(
        "stream daily_active --source @/ods_base_log.parquet --output @/out --progress @/progress --drain"
    )
    assert shoptide("answer active_total --output @/out --day 2025-02-22") == [
        '{"dau_total": 2}'
    ]
    shoptide("export daily_active_rows --output @/out --save @/exported")
    assert_rows(
        spark.read.parquet(str(tmp_path / "exported")).select("mid"), [("a",), ("b",)]
    )


def test_reads_json_lines_source_with_options_file(shoptide, tmp_path):
    (record,) = make_messages(make_log_record("a", 0))
    (tmp_path / "log.json").write_text(json.dumps(record, default=str))
    options = [
        f"--source={tmp_path}/log.json",
        "--stream-option=format=json",
        f"--progress={tmp_path}/progress",
    ]
    (tmp_path / "options").write_text("\n".join(options))
    main(
        [
            "stream",
            "daily_active",
            f"@{tmp_path}/options",
            f"--output={tmp_path}/out",
            "--drain",
        ]
    )
    assert shoptide("answer active_by_hour --output @/out --day 2025-02-22") == [
        '{"hr": "12", "devices": 1}'
    ]


def test_multi_job_pipeline_serves_product_search_from_snapshots_and_cdc(
    shoptide, tmp_path
):
    change_feed = make_messages(
        make_change_record("user_info", {"id": 7, "gender": "M"}, kind="UPDATE"),
        make_change_record(
            "order_info", {"id": 1, "user_id": 7, "province_id": 3, "create_time": NOON}
        ),
        make_change_record(
            "order_detail",
            {"id": 10, "order_id": 1, "sku_name": "Pro 手机", "sku_num": 2},
        ),
    )
    users = [{"id": 7, "gender": "F", "birthday": "2000-01-01"}]
    provinces = [{"id": 3, "name": "North"}]
    append_to_tables(
        tmp_path, ods_base_db=change_feed, user_info=users, base_province=provinces
    )
    shoptide(
        "bootstrap --snapshots @ --topic @/ods_base_db.parquet --tables user_info base_province"
    )
    shoptide(
        "stream route_changes --source @/ods_base_db.parquet --output @/routed --progress @/p1 --drain"
    )
    order_wide_command = (
        "stream order_wide_behind_router --router-output @/routed --as-of 2025-02-28"
    )
    shoptide(f"{order_wide_command} --output @/wide --progress @/p2 --drain")
    (hit,) = map(
        json.loads,
        shoptide(
            "answer detail_by_item --output @/wide --keyword pro --day 2025-02-22"
        ),
    )
    actual = [
        hit[name]
        for name in ("sku_name", "sku_num", "province_name", "user_age", "user_gender")
    ]
    assert actual == ["<em>Pro</em> 手机", 2, "North", 25, "男"]


def test_report_defaults_to_seven_days(spark, shoptide, tmp_path):
    append_to_tables(
        tmp_path, order_info=make_messages(order(1, user_id=1, total_amount=2.5))
    )
    shoptide("batch order_totals --data-dir @ --as-of 2025-03-01 --save @/saved")
    assert_rows(spark.read.parquet(str(tmp_path / "saved")), [(7, 1, 2.5, 1)])
    assert "order_count" in shoptide("batch order_totals --data-dir @ --days 1 30")[1]


@pytest.mark.parametrize(
    "command",
    [
        "",
        "batch",
        "batch no_such_job",
        "stream daily_active",
        "answer live_answer --output x --day today",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())


@pytest.mark.parametrize(
    "command, complaint",
    [
        (
            "answer live_answer --output @/mistyped --day 2025-02-22",
            "no job has written",
        ),
        (
            "answer stats_by_item --output @ --keyword x --day 2025-02-22 --group-type height",
            "group type",
        ),
        (
            "stream daily_active --source @/mistyped --output @/out --progress @/progress",
            "no source",
        ),
    ],
)
def test_prints_single_line_error_message(shoptide, capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        shoptide(command)
    (error_line,) = capsys.readouterr().err.splitlines()
    assert complaint in error_line
