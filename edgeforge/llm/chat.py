"""Chat logs rebuilt into final conversations and rendered as training text.

A log holds events: a message, parts streamed onto it, edits that replace it
and regenerations that start it anew. Each event belongs to a turn of a
conversation. A turn's final text is what its last fresh start (message, edit
or regeneration) and the deltas after it say, so turns are folded
independently of each other, and only finished turns are brought together.

The rendered form of a turn is ``<turn role>text</turn>`` and a new line. A
backslash inside a text's markers keeps them from being read as markers, and
backslashes are doubled, so parsing gives back exactly what was rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STARTS = ("message", "edit", "regenerate")
LEARNED_ROLE = "assistant"
TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without any marker in it: ``<turn`` and ``</turn`` get a backslash after their ``<``."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "<(?=/?turn)", r"<\\")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`: each backslash goes, and the character after it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_turns(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` from events ``(conv_id, turn, seq, kind, role, text)``.

    ``kind`` is ``message``, ``edit``, ``regenerate`` or ``delta``. Events of
    one turn apply in the order of ``seq``, ties by kind, role and text. Deltas
    before any start count from the beginning. A turn's role is that of its
    first event that names one. Null texts are empty; other columns are ignored.
    """
    place = F.struct("seq", "kind", "role", "text")
    starts = F.col("kind").isin(*STARTS)
    ordered = events.groupBy("conv_id", "turn").agg(
        F.max(F.when(starts, place)).alias("start"),
        F.array_sort(F.collect_list(place)).alias("all"))
    live = F.filter("all", lambda e: F.col("start").isNull() | (e >= F.col("start")))
    roles = F.filter("all", lambda e: e["role"].isNotNull())
    return ordered.select(
        "conv_id", "turn", F.get(roles, F.lit(0))["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with a column ``rendered``: the marked-up form of each ``(role, text)``."""
    role = F.replace(escaped(F.col("role")), F.lit(">"), F.lit("\\>"))
    return turns.withColumn("rendered", F.concat(F.lit("<turn "), role, F.lit(">"), escaped(F.col("text")), F.lit(TURN_END)))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted)``: each conversation's turns in order, as one training text.

    ``turns`` has ``(conv_id, turn, role, text)``. Turns with equal numbers are
    ordered by role and text and all stay; a null turn number comes first; rows
    without a conversation id form one conversation. Null roles and texts are
    empty.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "rendered")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(one)), lambda t: t["rendered"]), "")
    return render_turns(turns).groupBy("conv_id").agg(joined.alias("formatted"))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``(role, text)``."""
    parts = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    # The role ends at the first > that no backslash hides.
    head = r"(?s)^<turn ((?:[^\\>]|\\.)*+)>(.*)$"
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, head, 1)).alias("role"), unescaped(F.regexp_extract(p, head, 2)).alias("text")))


def learned_text(turns: Column) -> Column:
    """What the loss is taken over: the assistant's texts, one after the other."""
    mine = F.filter(turns, lambda t: t["role"] == LEARNED_ROLE)
    return F.array_join(F.transform(mine, lambda t: t["text"]), "")
