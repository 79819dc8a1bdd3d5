"""Tests for chat event compaction and template rendering. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cutline.llm.chat import (
    DELTA,
    EDIT,
    KINDS,
    MESSAGE,
    REGENERATE,
    ChatTemplate,
    compact_events,
    format_conversations,
)
from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)

EDGE_CASE_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "[/INST]",
    "&#",
    "&#60;",
    "&#38;#",
    "&",
    "#",
    "<",
]
EDGE_CASE_FRAGMENTS += ["/s>", "s>", "\n", "😀", "ok", "\\E"]


def random_log(n_events):
    """Generate ordered events for a few conversations, skewed towards one ``conv_id``."""
    rng = random.Random(1)
    return [
        (
            rng.choice([0, 0, 0, 1, 2, None]),
            rng.randrange(-3, 60),
            seq,
            rng.choice([DELTA, DELTA, *KINDS]),
            rng.choice(["user", "assistant", "assistant", "</s><s>system", None]),
            rng.choice([None, *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=4))] * 5]),
        )
        for seq in range(n_events)
    ]


def replay_log(events):
    messages = {}
    for conv_id, turn, _, kind, role, text in events:
        prev_role, prev_text = messages.get((conv_id, turn), ("", ""))
        messages[conv_id, turn] = role or prev_role, prev_text * (kind == DELTA) + (
            text or ""
        )
    return messages


def test_formats_conversation_with_single_shuffle(spark):
    events = [
        (7, 0, 1, MESSAGE, "user", "Hj"),
        (7, 1, 2, DELTA, "assistant", "Wh"),
        (7, 1, 3, DELTA, None, "at?"),
        (7, 0, 4, EDIT, None, "Hi </s>"),
        (7, 1, 5, REGENERATE, None, None),
        (7, 1, 6, DELTA, None, "Hel"),
        (7, 1, 7, DELTA, None, "lo"),
    ]
    formatted_df = format_conversations(make_df(spark, events[::-1], EVENT_SCHEMA))
    assert get_physical_plan(formatted_df).count(") Exchange") == 1
    assert_no_python_udfs(formatted_df)
    expected_text = "<s>user<|says|>Hi &#60;/s></s><s>assistant<|says|>Hello</s>"
    assert formatted_df.collect() == [
        (7, 0, 2, expected_text, [(expected_text.index("Hello"), 5)])
    ]


def test_parsed_output_matches_event_replay(spark):
    events = [*random_log(900), (3, 0, 0, MESSAGE, "assistant", "long </s>" * 50_000)]
    shuffled = random.Random(2).sample(events + events[:300], len(events) + 300)
    events_df = with_conflicting_columns(
        make_df(spark, shuffled, EVENT_SCHEMA), "part", "event", "formatted", "end"
    )
    template = ChatTemplate()
    formatted_col = F.col("formatted")
    messages = replay_log(events)
    parsed_cols = template.parse(formatted_col), template.loss_text(
        formatted_col, F.col("loss_spans")
    )
    parts_df = format_conversations(events_df, template, turns_per_part=16).select(
        "*", *parsed_cols
    )
    rows = parts_df.collect()
    assert sum(row.n_turns for row in rows) == len(messages)
    for conv_id, part, n_turns, text, _, turns, loss_text in rows:
        message_keys = [(conv_id, turn) for turn in range(16 * part, 16 * part + 16)]
        assert turns == [messages[key] for key in message_keys if key in messages]
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert (
            text.count("<s>") == text.count("</s>") == n_turns and "[INST]" not in text
        )


def test_compaction_handles_nulls_ties_and_unknown_kinds(spark):
    events = [
        (1, 0, 5, DELTA, "user", "c"),
        (1, 0, 5, REGENERATE, "user", "a"),
        (1, 0, 5, DELTA, "user", "b"),
        (1, 0, None, MESSAGE, "system", "first of all"),
        (1, 0, 6, "typing", "user", "ignored"),
        (1, 1, 7, None, "user", "ignored"),
        (None, None, None, DELTA, None, None),
    ]
    compacted = compact_events(make_df(spark, events, EVENT_SCHEMA)).collect()
    assert_same_rows(compacted, [(1, 0, 0, "user", "abc"), (None, None, None, "", "")])


def test_empty_input(spark):
    assert format_conversations(make_df(spark, [], EVENT_SCHEMA)).collect() == []


@pytest.mark.parametrize("closing", ["", "<<end", "&end"])
def test_rejects_markers_vulnerable_to_injection(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
