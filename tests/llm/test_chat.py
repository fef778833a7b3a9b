"""Tests that folding chat event logs matches a sequential replay. All chat turns are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.builders import make_df, values
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.chat import (
    fold_events,
    format_conversations,
    masked_text,
    parse_turns,
)

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)


def replay_events(events: list[tuple]) -> list[tuple]:
    """Replay deduplicated events in sequence order, tracking deleted messages as None."""
    texts, roles = {}, {}
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        message_key = conv_id, turn
        roles[message_key] = role or roles.get(message_key, "")
        if kind != "delta":
            texts[message_key] = None if kind == "delete" else text or ""
        elif texts.get(message_key, "") is not None:
            texts[message_key] = texts.get(message_key, "") + (text or "")
    return sorted(
        (*key, roles[key], text) for key, text in texts.items() if text is not None
    )


def test_fold_matches_replay_with_out_of_order_and_duplicate_events(spark):
    rng = random.Random(7)
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    events = [
        (
            rng.choice([0, 0, 1, 2]),
            rng.randrange(40),
            seq,
            rng.choice(kinds),
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", "ha", "ho "]),
        )
        for seq in range(900)
    ]
    shuffled_events = rng.sample(events + events[::3], 1200)
    messages_df = fold_events(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, shuffled_events)),
        turns_per_part=7,
    )
    assert values(messages_df, "conv_id", "turn", "role", "text") == replay_events(
        events
    )


def test_handles_nulls_and_ties_deterministically(spark):
    events = [
        (None, None, None, "delta", None, "first"),
        (None, None, 1, "delta", None, " second"),
        (1, 0, 5, "delta", "user", "!"),
        (1, 0, 5, "edit", "user", "a"),
        (1, 0, 5, "edit", "user", "b"),
        (1, 0, 6, None, "nobody", "ignored"),
        (1, 1, 7, "typing", "user", "ignored"),
    ]
    assert values(
        format_conversations(make_df(spark, EVENTS_SCHEMA, events)),
        "conv_id",
        "formatted",
    ) == [
        (None, "<|im_start|>\nfirst second<|im_end|>\n"),
        (1, "<|im_start|>user\nb!<|im_end|>\n"),
    ]


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(8)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(400)
    ]
    turns.append(("assistant", "long <|" * 200_000))
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, i, i, "message", *turn) for i, turn in enumerate(turns)],
    )
    parts = values(
        format_conversations(events_df, turns_per_part=50).select(
            "part",
            parse_turns("formatted").alias("turns"),
            masked_text("formatted", "loss_spans").alias("masked"),
            F.regexp_count("formatted", F.lit(r"<\|")).alias("markers"),
        )
    )
    assert len(parts) == 9
    assert [tuple(turn) for part in parts for turn in part[1]] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(part[2] for part in parts) == assistant_text
    assert sum(part[3] for part in parts) == 2 * len(turns)


def test_empty_log_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert format_conversations(make_df(spark, EVENTS_SCHEMA, [])).isEmpty()
    format_conversations(
        make_df(spark, EVENTS_SCHEMA, [(1, 1, 1, "message", "user", "hi")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") <= 2 and not re.search("Python|Pandas|Arrow", plan)
