"""Convert a chat service's event log into training text with a loss mask.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a sequence
number ``seq`` and a ``kind``. Depending on the kind, it also has a ``role``, a ``text``, and a
zero-based ``start`` and a ``length`` in code points. The kinds are:

- ``message``: starts the message with the text.
- ``delta``: appends the text.
- ``edit``: replaces ``length`` code points from ``start``, or the whole message if start is null.
- ``regenerate``: discards the current content and restarts the message with the text.
- ``delete``: removes the message until it is restarted.

The log is shuffled once, by conversation and part. A part is a range of consecutive turns, so a
conversation never has to fit in one task or one row. Nearly all conversations have a single part.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    overlay,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rosterflow.functions.times import floor_div
from rosterflow.llm.chat_template import TURN_END, escape, header
from rosterflow.llm.columns import null_to_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 1024

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
_FIRST, _LAST = -(1 << 63), (1 << 63) - 1


def format_chats(
    events: DataFrame,
    trainable_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Rebuild and render a log's conversations; see ``replay_events`` and ``render_conversations``."""
    return render_conversations(replay_events(events, turns_per_part), trainable_roles)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events may arrive in any order, and redelivered events are deduplicated. Null sequence numbers
    sort first, and ties are broken by event content. Unknown event kinds and extra columns are
    ignored. A message takes its latest non-null role; null roles and texts become empty strings.
    Null ids are treated as regular ids, and messages with a null turn form the last part of their
    conversation.
    """
    kind = col("kind")
    event_log = events.filter(
        kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        "conv_id",
        _part_index(turns_per_part).alias("part"),
        "turn",
        "message_id",
        "role",
        struct(
            coalesce("seq", lit(_FIRST)).alias("seq"),
            ((kind == DELTA) | (kind == EDIT) & col("start").isNotNull()).alias(
                "continues"
            ),
            "kind",
            null_to_empty("text").alias("text"),
            "start",
            "length",
        ).alias("event"),
    )
    seq, role = col("event.seq"), col("role")
    restart_seq = F.max(when(~col("event.continues"), seq)).over(
        Window.partitionBy(*_MESSAGE_KEYS)
    )
    # Skip superseded drafts so that each message collects only the events of its latest version.
    current_event = when(seq >= coalesce("restart", seq), col("event"))
    return (
        event_log.repartition(*_PART_KEYS)
        .withColumn("restart", restart_seq)
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            null_to_empty(
                F.max(when(role.isNotNull(), struct(seq, role)))["role"]
            ).alias("role"),
            aggregate(
                sort_array(collect_set(current_event)), lit(""), _apply_event
            ).alias("text"),
        )
        .filter(col("text").isNotNull())
    )


def render_conversations(
    messages: DataFrame, trainable_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return ``n_turns``, the ``formatted`` text and its ``loss_mask`` per ``conv_id`` and ``part``.

    The mask lists the zero-based ``start`` and the ``length``, in code points, of each message text
    from the ``trainable_roles``. Messages in the same turn are ordered by role and text.
    """
    preceding_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        (col("offset") + length("header")).cast("int").alias("start"),
        length("body").alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("offset", "written")))
    trainable_span = when(col("role").isin(list(trainable_roles)), span)
    return (
        messages.select(*_PART_KEYS, "turn", "role", "text")
        .withColumns({"header": header("role"), "body": escape("text")})
        .withColumn("size", length("header") + length("body") + len(TURN_END))
        .withColumn("offset", zeroifnull(F.sum("size").over(preceding_window)))
        .withColumn("written", concat("header", "body", lit(TURN_END)))
        .groupBy(*_PART_KEYS)
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["written"], "").alias("formatted"),
            sort_array(collect_list(trainable_span)).alias("loss_mask"),
        )
    )


def find_multipart_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation with events outside part 0.

    All other conversations render as one row, so callers that need complete conversations only have
    to reassemble these few. The text column is not read.
    """
    return events.filter(_part_index(turns_per_part) != 0).select("conv_id").distinct()


def _part_index(turns_per_part: int) -> Column:
    return coalesce(floor_div(col("turn"), turns_per_part), lit(_LAST))


def _apply_event(text: Column, event: Column) -> Column:
    """Return a message's text after an event, or null if deleted. Edits are clamped to the text."""

    def clamp(position: Column) -> Column:
        return least(greatest(position, lit(0)), length(text)).cast("int")

    edited = overlay(
        text, event["text"], clamp(event["start"]) + 1, clamp(event["length"])
    )
    return (
        when(event["kind"] == DELETE, None)
        .when(~event["continues"], event["text"])
        .when(event["kind"] == DELTA, concat(text, event["text"]))
        .otherwise(edited)
    )
