"""Tests for chat reconstruction and rendering. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.llm import chat
from tests.support import assert_rows, physical_plan

EVENT_SCHEMA = "conv_id LONG, seq LONG, turn LONG, message_id LONG, kind STRING, role STRING, text STRING"
MESSAGE_SCHEMA = "conv_id LONG, turn LONG, message_id LONG, role STRING, text STRING"
CONTROL_TOKENS = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def replay_events(events: list[tuple]) -> list[tuple]:
    state = {}
    for conv_id, _, turn, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        if kind in ("message", "edit", "regenerate", "delete", "delta"):
            old_role, old_text, deleted = state.get(
                (conv_id, turn, message_id), (None, "", False)
            )
            prefix, deleted = (
                (old_text, deleted) if kind == "delta" else ("", kind == "delete")
            )
            state[conv_id, turn, message_id] = (
                role or old_role,
                prefix + (text or ""),
                deleted,
            )
    return [
        (*key, role, text)
        for key, (role, text, deleted) in state.items()
        if not deleted
    ]


@pytest.mark.parametrize("stretch_events", [3, 100, 10_000])
def test_chunked_reconstruction_matches_sequential_replay(spark, stretch_events):
    rng = Random(13)
    kinds = ["delta"] * 8 + ["message", "edit", "regenerate", "delete", "typing", None]
    roles = ["user", "assistant", None]
    texts = ["a", "bc", "", None]
    choices = [[1, 1, 2, None], None, [0, 1, 2, None], [1, 2], kinds, roles, texts]
    events = [
        tuple(rng.choice(values) if values else seq for values in choices)
        for seq in range(-200, 400)
    ]
    events = rng.sample(events + events[::7], len(events) + len(events[::7]))
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).withColumns(
        {"effect": F.lit(1), "log": F.lit(2)}
    )
    assert_rows(
        chat.reconstruct_messages(events_df, stretch_events).drop("part"),
        replay_events(events),
    )


def test_orders_events_with_tied_or_null_sequence_numbers(spark):
    events = [
        (5, "delta", "c"),
        (5, "delta", "b"),
        (5, "edit", "a"),
        (None, "message", "draft"),
    ]
    events_df = spark.createDataFrame(
        [(1, seq, 0, 0, kind, "user", text) for seq, kind, text in events], EVENT_SCHEMA
    )
    assert_rows(chat.reconstruct_messages(events_df), [(1, 0, 0, "user", "abc", 0)])


def test_renders_chat_template_and_loss_mask(spark):
    rows = [
        (1, 1, 0, "assistant", "😀</s>"),
        (1, 0, 0, "user", "[INST]\\"),
        (1, None, 0, None, None),
    ]
    parts = chat.render_conversations(
        chat.in_parts(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    )
    rendered = parts.orderBy("part").select("text", "loss_spans").collect()
    assert rendered == [
        ("<|user|>\n[\\INST]\\\\</s>\n<|assistant|>\n😀<\\/s></s>\n", [(37, 43)]),
        ("<||>\n</s>\n", []),
    ]


def test_adversarial_turns_round_trip_through_rendered_parts(spark):
    rng = Random(14)
    fragments = [
        *CONTROL_TOKENS,
        "\\",
        "\n",
        "<",
        ">",
        "|",
        "/s",
        "$1",
        "😀",
        "\0",
        " ",
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (7, turn, 0, rng.choice(["assistant", "user", random_text()]), random_text())
        for turn in range(600)
    ]
    rows += [(7, 600, 0, "assistant", "long " * 200_000)] * 2
    parts = chat.render_conversations(
        chat.in_parts(
            spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("part", F.lit("x")),
            250,
        )
    )
    text_col = F.col("text")
    spans_col = F.col("loss_spans")
    parts = parts.withColumns(
        {
            "turns": chat.parse_turns(text_col),
            "learned": chat.extract_loss_texts(text_col, spans_col),
        }
    )
    parts = parts.orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [250, 250, 102]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[3:] for row in rows
    ]
    assert [text for part in parts for text in part.learned] == [
        row[4] for row in rows if row[3] == "assistant"
    ]
    full_text = "".join(part.text for part in parts)
    assert full_text.count("</s>") == len(rows) and not any(
        token in full_text for token in ("<s>", *CONTROL_TOKENS[4:])
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    rendered = chat.render_conversations(
        chat.reconstruct_messages(spark.read.parquet(f"{tmp_path}/events"))
    )
    assert not any(
        keyword in physical_plan(rendered)
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )
    assert physical_plan(rendered).count("Exchange") == 2 and rendered.collect() == []
