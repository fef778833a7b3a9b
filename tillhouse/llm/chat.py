"""Turning chat event logs into training text with a loss mask, with built-in functions only.

An event has ``conv_id``, ``turn`` (the place of its message in the conversation), ``seq``,
``kind``, ``role`` and ``text``. By kind:

- ``message``, ``edit`` and ``regenerate`` replace the message's text by the event's;
- ``delta`` adds the event's text to the end;
- ``delete`` removes the message, unless a later event replaces it.

Conversations are handled in *parts* of ``turns_per_part`` turns. That spreads a huge one over many
tasks and bounds the size of a row. Folding and rendering share one shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 512

DELTA, DELETE = "delta", "delete"
REPLACE_EVENT_KINDS = ("message", "edit", "regenerate")

_PART_KEYS = ["conv_id", "part"]


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Fold a log into its final messages and render them; see `fold_events` and `render`."""
    return render(fold_events(events, turns_per_part), loss_role)


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id``, ``part``, ``turn``, ``role`` and ``text`` of each message as the log leaves it.

    Events apply by ``seq``, nulls first. At one ``seq``, deltas come last, and other ties go by
    kind and text. An event delivered twice applies once, and one of an unknown or null kind not at
    all. A null text is empty. The role is the last one given, or empty. A null ``conv_id`` or
    ``turn`` is a value like any other, which sorts first.
    """
    message = [*_PART_KEYS, "turn"]
    log = events.filter(F.col("kind").isin(DELTA, DELETE, *REPLACE_EVENT_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "role",
        F.struct(
            "seq",
            (F.col("kind") == DELTA).alias("adds"),
            "kind",
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("event"),
    )
    # Walking back from the newest event finds what is superseded without gathering it.
    newest_first = Window.partitionBy(message).orderBy(F.desc("event"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    stands = F.count_if(~F.col("event.adds")).over(later) == 0
    standing = F.sort_array(F.collect_set(F.when(F.col("stands"), F.col("event"))))
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("event.seq", "role")))
    return (
        log.distinct()
        .repartition(*_PART_KEYS)
        .withColumn("stands", stands)
        .groupBy(message)
        .agg(
            F.coalesce(last_role.role, F.lit("")).alias("role"),
            standing.alias("events"),
        )
        .filter(F.get("events", 0).kind != DELETE)
        .select(*message, "role", F.array_join("events.text", "").alias("text"))
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``part``, the ``formatted`` text of the part, and its ``loss_spans``.

    ``messages`` are as `fold_events` gives them. Each span is the ``start``, from 0, and the
    ``length``, in code points, of one text of ``loss_role``; markers and roles are never inside.
    """
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    turns = messages.withColumns({"head": head, "body": escape("text")})
    size = F.length("head") + F.length("body") + len(TURN_END)
    so_far = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct(
        (F.sum(size).over(so_far) - size + F.length("head")).alias("start"),
        F.length("body").alias("length"),
    )
    written = F.struct("turn", F.concat("head", "body", F.lit(TURN_END)).alias("text"))
    return (
        turns.withColumn("span", F.when(F.col("role") == loss_role, span))
        .groupBy(_PART_KEYS)
        .agg(
            F.array_join(F.sort_array(F.collect_list(written)).text, "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: str | Column) -> Column:
    """Read rendered text back into an array of ``role`` and ``text``."""

    def as_turn(written: Column) -> Column:
        body_start = F.instr(written, "\n") + 1
        body = F.substring(
            written, body_start, F.length(written) - len(TURN_END) - body_start + 1
        )
        role = _unescape_role(F.substring_index(written, "\n", 1))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), as_turn
    )


def masked_text(formatted: str | Column, loss_spans: str | Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def under(span: Column) -> Column:
        return unescape(
            F.substring(formatted, (span["start"] + 1).cast("int"), span["length"])
        )

    return F.array_join(F.transform(loss_spans, under), "")


def escape(text: str | Column) -> Column:
    r"""Break up every ``<|`` as ``<\|``, so that no text can hold a marker, reversibly."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: str | Column) -> Column:
    return _replace(text, "<\\", "<")


def _escape_role(role: Column) -> Column:
    """A newline ends the role, so one within it is escaped too."""
    return _replace(escape(role), "\n", "<\\n")


def _unescape_role(role: Column) -> Column:
    return unescape(_replace(role, "<\\n", "\n"))


def _replace(text: str | Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
