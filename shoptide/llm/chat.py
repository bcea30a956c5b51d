"""From a log of chat events to training texts with a loss mask, in built-in functions only.

An event has its ``conv_id``, its place ``seq`` in the conversation's log, the ``turn`` and ``message_id`` of the
message that it is about, a ``kind``, a ``role`` and a ``text``:

- ``message`` and ``edit`` set the message's text, and ``regenerate`` starts it again with the event's text;
- ``delta`` appends to it, as a model streams its answer;
- ``delete`` removes the message, unless a later event sets it again.

A turn is rendered as ``<|role|>``, a line break, the text, ``</s>`` and a line break.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
LOSS_ROLE = "assistant"
# A conversation's log is folded in stretches of so many sequence numbers, and rendered in parts of so many turns.
EVENTS_PER_CHUNK = 4096
TURNS_PER_PART = 1024

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
# A backslash, or the first character of <|, |>, <s>, </s>, [INST], [/INST], <<SYS>> or <</SYS>>.
_CONTROL_TOKEN_PATTERN = r"\\|<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\])"


def in_parts(rows: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """``rows`` with their ``part``: part ``n`` has the turns from ``n * part_turns`` on, and the last those of none."""
    return rows.withColumn(
        "part", F.coalesce(F.expr(f"turn DIV {part_turns}"), F.lit((1 << 63) - 1))
    )


def reconstruct_messages(
    events: DataFrame,
    stretch_events: int = EVENTS_PER_CHUNK,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Each message as its events leave it: ``conv_id``, ``turn``, ``message_id``, ``role``, ``text`` and ``part``.

    The events of a stretch of the log fold into one event with the same effect, and these fold again. So no task
    gathers all events of a conversation, or even of one endlessly streamed message.

    A null text is empty, and the role is the last one given, or null. Null ids and turns are values like any other.
    A redelivered event counts once, different events of one ``seq`` apply in the order of their content with deltas
    last, and a null ``seq`` comes first. Unknown kinds and other columns are ignored. No rows give no rows.
    """
    kind = F.col("kind")
    effect = _build_effect_struct(
        F.col("seq").cast("long"),
        kind == "delta",
        kind == "delete",
        F.col("role"),
        F.col("text"),
    )
    message = ["conv_id", "turn", "message_id"]
    known = events.filter(kind.isin("delta", *_RESET_EVENT_TYPES)).select(
        *message, effect.alias("effect")
    )
    stretches = _merge_effects(
        known.withColumn("stretch", F.expr(f"effect.seq DIV {stretch_events}")),
        *message,
        "stretch",
    )
    # Dealt out by part, the messages need no further shuffle to be rendered.
    folded = _merge_effects(
        in_parts(stretches, part_turns).repartition("conv_id", "part"), *message, "part"
    )
    return folded.filter(~F.col("effect.removes")).select(
        *message, "effect.role", "effect.text", "part"
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """The training ``text`` of each ``part`` of each conversation, with the ``loss_spans`` of the assistant's texts.

    ``messages`` are ``final_messages``, or any others ``in_parts``. An endless conversation thus becomes many rows,
    whose texts join to the whole. Spans are in code points from 0, end exclusive. Control strings are escaped.

    Messages follow each other by turn, then ``message_id``, role and text, and those without a turn come last.
    Repeated rows are all rendered, and a null role or text is empty. Other columns are ignored. No rows give no rows.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(
        F.lit(ROLE_START), escape_control_tokens(role), F.lit(ROLE_END)
    ).alias("header")
    turn = F.struct(
        "turn",
        "message_id",
        header,
        escape_control_tokens(text).alias("body"),
        (role == LOSS_ROLE).alias("learned"),
    )
    parts = messages.select("conv_id", "part", turn.alias("turn")).groupBy(
        "conv_id", "part"
    )
    parts = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def after(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        with_span = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["learned"], with_span).otherwise(state["spans"])
        return F.struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    nothing = F.expr(
        "struct(0L AS length, CAST(array() AS ARRAY<STRUCT<start: LONG, end: LONG>>) AS spans)"
    )
    rendered = F.array_join(
        F.transform(
            "turns", lambda t: F.concat(t["header"], t["body"], F.lit(TURN_END))
        ),
        "",
    )
    loss_spans = F.aggregate("turns", nothing, after)["spans"]
    return parts.select(
        "conv_id", "part", rendered.alias("text"), loss_spans.alias("loss_spans")
    )


def escape_control_tokens(text: Column) -> Column:
    """``text`` without any control string: each is broken by a backslash, and backslashes are doubled."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$0\\")


def unescape_control_tokens(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(rendered: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered text."""

    def parse(turn: Column) -> Column:
        end = F.instr(turn, ROLE_END)
        role = F.substr(turn, F.lit(len(ROLE_START) + 1), end - len(ROLE_START) - 1)
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(F.substr(turn, end + len(ROLE_END))).alias("text"),
        )

    return F.transform(
        F.filter(F.split(rendered, TURN_END), lambda turn: turn != ""), parse
    )


def extract_loss_texts(rendered: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""

    def cut(span: Column) -> Column:
        return F.substr(
            rendered,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    return F.transform(loss_spans, lambda span: unescape_control_tokens(cut(span)))


def _build_effect_struct(
    seq: Column, appends: Column, removes: Column, role: Column, text: Column
) -> Column:
    fields = {
        "seq": seq,
        "appends": appends,
        "removes": removes,
        "role": role,
        "text": text,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _merge_effects(effects: DataFrame, *keys: str) -> DataFrame:
    """One ``effect`` per group, equal to all of the group's in sequence: the last reset and the deltas after it."""
    log = effects.groupBy(*keys).agg(F.sort_array(F.collect_set("effect")).alias("log"))
    log = log.withColumn(
        "since_reset", F.array_position(F.reverse("log.appends"), False).cast("int")
    )
    since_reset = F.col("since_reset")
    live = F.when(since_reset > 0, F.slice("log", -since_reset, since_reset)).otherwise(
        F.col("log")
    )
    first = F.col("live")[0]
    role = F.try_element_at(F.array_compact("log.role"), F.lit(-1))
    effect = _build_effect_struct(
        first["seq"],
        first["appends"],
        first["removes"],
        role,
        F.array_join("live.text", ""),
    )
    return log.withColumn("live", live).select(*keys, effect.alias("effect"))
