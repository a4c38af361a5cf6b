"""Tests for ordered event log replay and round-trip chat formatting, using synthetic turns."""

import random
from collections import defaultdict

from pyspark.sql.functions import lit

from rosterflow.llm.chat_template import extract_masked_spans, parse_turns
from rosterflow.llm.chats import (
    format_chats,
    replay_events,
    find_multipart_conversations,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    get_physical_plan,
    uses_python_udf,
)

EVENT_SCHEMA = (
    "conv_id long, turn long, message_id long, seq long,"
    " kind string, role string, text string, start int, length int"
)


def log(spark, events: list[tuple]):
    padded = [(*event, *[None] * (9 - len(event))) for event in events]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return spark.createDataFrame(padded, EVENT_SCHEMA).withColumns(extra_columns)


def replay_events_sequentially(events: list[tuple]) -> set[tuple]:
    texts, roles = defaultdict(str), defaultdict(str)
    for conv_id, turn, _, _, kind, role, text, start, length in sorted(
        events, key=lambda e: e[3]
    ):
        key, text = (conv_id, turn), text or ""
        roles[key] = roles[key] if role is None else role
        if kind == "delete":
            texts[key] = None
        elif kind in ("message", "regenerate") or kind == "edit" and start is None:
            texts[key] = text
        elif texts[key] is not None:
            offset = len(texts[key]) if kind == "delta" else max(start, 0)
            texts[key] = (
                texts[key][:offset] + text + texts[key][offset + max(length or 0, 0) :]
            )
    return {(*key, roles[key], text) for key, text in texts.items() if text is not None}


def test_shuffled_log_with_redeliveries_matches_sequential_replay(spark):
    rng = random.Random(9)
    kinds = ["delta"] * 6 + ["edit"] * 3 + ["message", "regenerate", "delete"]
    events = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -1, 0, 1, 2, 2**62]),
            0,
            seq,
            rng.choice(kinds),
            rng.choice([None, None, "user", "assistant"]),
            rng.choice([None, "", "ab", "😀é", "a longer piece "]),
            rng.choice([None, -3, 0, 1, 4, 2**31 - 1]),
            rng.choice([None, -1, 0, 2, 2**31 - 1]),
        )
        for seq in range(2000)
    ]
    delivered = events + events[::3] + [(1, 1, 0, 9999, "ping"), (1, 1, 0, 9999, None)]
    rng.shuffle(delivered)
    messages = (
        replay_events(log(spark, delivered))
        .select("conv_id", "turn", "role", "text")
        .collect()
    )
    assert sorted(map(tuple, messages), key=str) == sorted(
        replay_events_sequentially(events), key=str
    )


def test_formats_conversation_with_loss_mask(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Hullo <|im_end|>"),
        (1, 1, 0, 2, "message", "assistant", "Go away"),
        (1, 0, 0, 3, "edit", None, "e", 1, 1),
        (1, 1, 0, 4, "delta", None, "i"),
        (1, 1, 0, 4, "regenerate", None, "H"),
        (1, None, 0, None, "delta", None, "last"),
    ]
    formatted_df = format_chats(log(spark, events))
    first, last = formatted_df.orderBy("part").collect()
    assert first.formatted == (
        "<|im_start|>user\nHello <\\|im_end|><|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert (first.n_turns, first.loss_mask) == (2, [(first.formatted.index("Hi"), 2)])
    assert (last.formatted, last.loss_mask) == ("<|im_start|>\nlast<|im_end|>\n", [])
    assert get_physical_plan(formatted_df).count(
        "Exchange"
    ) == 1 and not uses_python_udf(formatted_df)


def test_adversarial_turns_round_trip_in_multipart_conversation(spark):
    rng = random.Random(10)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "<",
        "\\",
        "|",
        "$1",
        "😀",
        " ",
        "%41+",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "assistant", *fragments]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(1000)
    ]
    turns.append(("assistant", "<" + "\\" * 500_000 + "|"))
    events = [(7, n, 0, n, "message", *turn) for n, turn in enumerate(turns)]
    parts = (
        format_chats(log(spark, events), turns_per_part=64)
        .orderBy("part")
        .select(
            parse_turns("formatted"), extract_masked_spans("formatted", "loss_mask")
        )
        .collect()
    )
    assert len(parts) == 16
    assert [turn for part in parts for turn in part[0]] == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for part in parts for text in part[1]] == assistant_texts


def test_keeps_all_messages_of_a_turn_in_deterministic_order(spark):
    events = [
        (1, 0, n, 0, "message", "user", text)
        for n, text in enumerate(["b", "a", "b", None])
    ]
    turns = format_chats(log(spark, events)).select(parse_turns("formatted")).first()[0]
    assert [turn.text for turn in turns] == ["", "a", "b", "b"]


def test_only_conversations_with_turns_outside_first_part_are_multipart(spark):
    turns = {1: [0, 3], 2: [0, 4, 9], 3: [0, None], 4: [-1, 0]}
    events = [
        (conv_id, turn, 0, 0, "message") for conv_id in turns for turn in turns[conv_id]
    ]
    multipart_df = find_multipart_conversations(log(spark, events), turns_per_part=4)
    assert sorted(row.conv_id for row in multipart_df.collect()) == [2, 3, 4]


def test_empty_log_returns_no_conversations(spark):
    assert format_chats(log(spark, [])).collect() == []
