"""Chat formatting: one training example for each assistant turn.

A turn is written ``<|turn|>role<|text|>text<|end|>``. An example holds all
turns before a reply, then the reply, which alone is trained on. Turns that
follow the last reply form an example without a trained part, so the examples
hold every conversation whole. Control strings inside roles and texts get a
backslash after their first character, which reading takes out again. Only
built-in functions are used.

The turns of a conversation are gathered in one row, since an example holds
them all; conversations must fit in memory, as their examples do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Control strings of this and other common templates: <|...|>, <s>, </s>,
# [INST] and [/INST]. The group between their first character and the rest
# holds backslashes already there.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Training examples: ``conv_id``, ``position`` of the last turn (from 1),
    ``text``, and the trained part as ``loss_start`` (from 0) and
    ``loss_length`` in code points of ``text``.

    ``conversations`` has a row for each turn with ``conv_id``, ``turn``,
    ``role`` and ``text``; other columns are ignored. Rows with equal or null
    ``turn`` are ordered by role and text, null turns first; repeated rows are
    turns of their own. Null roles and texts are empty. An empty table gives no
    examples.
    """
    fields = F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == F.size("turns")) | (F.element_at("turns", i)["role"] == trained_role),
    )
    exploded = whole.select("conv_id", "turns", written.alias("written"), F.explode(ends).alias("position"))
    last = F.element_at("turns", F.col("position"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("position")), "")
    length = F.when(last["role"] == trained_role, F.length(last["text"])).otherwise(0)
    return exploded.select("conv_id", "position", text.alias("text"), length.alias("loss_length")).select(
        "conv_id",
        "position",
        "text",
        (F.length("text") - F.length(F.lit(END)) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example, as structs of ``role`` and ``text``."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescaped(F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(part, TEXT, -1)).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the examples back, and digest what they
    hold: all turns of each conversation, and the text that is trained on."""
    made = examples(conversations)
    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    read = made.groupBy("conv_id").agg(
        F.max_by("text", "position").alias("whole"),
        F.sort_array(F.collect_list(F.struct("position", trained.alias("text")))).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    replies = F.array_join(F.transform("replies", lambda r: unescaped(r["text"])), "")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"), replies.alias("trained")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
