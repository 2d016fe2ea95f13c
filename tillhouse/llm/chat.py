"""Turning multi-party dialogues into training examples by rotating the perspective, in built-in functions only.

A dialogue is rendered once for each participant. That speaker is the assistant, everyone else is a
named user, and the loss mask covers only what the assistant says::

    <|im_start|>user name=ann
    Lunch?<|im_end|>
    <|im_start|>assistant
    At noon.<|im_end|>
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.operators.keys import join_null_safe
from tillhouse.operators.ordered import add_running_aggregates
from tillhouse.workspace import pin

# The markers of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_NAME = "unknown"


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``text`` and the column ``speaker`` from each participant's side.

    Returns one row per ``conv_id``, ``part`` and ``perspective`` with the rendered ``text``, its ``messages``
    (``turn``, ``role``, ``name``, ``start``, ``end``) and the ``loss_spans`` (``start``, ``end``) of the
    assistant's messages. A span counts characters from 0, excludes its end, and covers a message's content
    and closing marker. A dialogue of over ``max_turns`` turns continues in further parts, each rendered for
    those who speak in it, so no row or task holds an unbounded dialogue. No turn or text is cut.

    ``system_speakers`` keep the role ``system`` and get no perspective. Nor does a null speaker, who is the
    user ``unknown``; a dialogue without any participant gives no row. A null text is empty and a null
    ``conv_id`` is one dialogue. Turns are ordered by number, nulls first, then by speaker and text. Repeated
    rows count once. Markers inside a text or name are broken up with a space, so they cannot forge a turn.
    """
    said = turns.select(
        "conv_id",
        "turn",
        col(speaker).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    dialogues = (
        _split_conversations(said, max_turns)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns"))
    )
    participants = F.filter(
        array_distinct("turns.speaker"),
        lambda name: name.isNotNull() & ~name.isin(*system_speakers),
    )
    views = dialogues.withColumn("perspective", explode(participants)).withColumn(
        "turns",
        transform(
            "turns",
            lambda turn: _build_message(turn, col("perspective"), system_speakers),
        ),
    )
    pieces = views.withColumn("pieces", transform("turns", _render_message))
    ends = aggregate(
        "pieces",
        array(lit(0)),
        lambda sums, piece: array_append(sums, element_at(sums, -1) + length(piece)),
    )
    located = pieces.withColumn("ends", ends).withColumn(
        "messages",
        zip_with(
            "turns", F.slice("ends", 2, size("turns")), _replace_content_with_span
        ),
    )
    own = F.filter("messages", lambda message: message["role"] == "assistant")
    return located.select(
        "conv_id",
        "part",
        "perspective",
        array_join("pieces", "").alias("text"),
        "messages",
        transform(
            own, lambda message: message.dropFields("turn", "role", "name")
        ).alias("loss_spans"),
    )


def _split_conversations(said: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``. Only overlong dialogues have their turns counted, in blocks that spread over many tasks."""
    overlong = pin(
        said.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id")
    )
    if overlong.isEmpty():
        return said.selectExpr("*", "0L AS part")
    whole = join_null_safe(said, overlong, ["conv_id"], "left_anti").selectExpr(
        "*", "0L AS part"
    )
    to_cut = join_null_safe(said, overlong, ["conv_id"], "left_semi").distinct()
    counted = add_running_aggregates(
        to_cut, ["conv_id"], ["turn", "speaker", "text"], totals={"place": "1"}
    )
    return whole.unionByName(
        counted.selectExpr(*said.columns, f"(place - 1) div {max_turns} AS part")
    )


def _build_message(
    turn: Column, perspective: Column, system_speakers: Sequence[str]
) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == perspective, "assistant")
        .when(speaker.isin(*system_speakers), "system")
        .otherwise("user")
    )
    name = regexp_replace(
        _sanitize_special_tokens(coalesce(speaker, lit(UNKNOWN_NAME))), r"\R", " "
    )
    return struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        when(role == "user", name).alias("name"),
        _sanitize_special_tokens(turn["text"]).alias("content"),
    )


def _sanitize_special_tokens(text: Column) -> Column:
    for marker in (TURN_START, TURN_END):
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_message(message: Column) -> Column:
    header = concat_ws(" name=", message["role"], message["name"])
    return concat(
        lit(TURN_START), header, lit("\n"), message["content"], lit(f"{TURN_END}\n")
    )


def _replace_content_with_span(message: Column, piece_end: Column) -> Column:
    """Swap a message's content for its span, which stops short of the line break that ends the piece."""
    end = piece_end - 1
    start = end - len(TURN_END) - length(message["content"])
    return struct(
        *(message[field].alias(field) for field in ("turn", "role", "name")),
        start.alias("start"),
        end.alias("end"),
    )
