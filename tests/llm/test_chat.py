"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from wardline.llm.chat import ChatTemplate, resolve_final_messages, format_conversations

COLUMNS = "conv_id long, turn long, message_id long, seq int, kind string, role string, text string"
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def make_event_log(spark, events):
    return spark.createDataFrame(random.Random(0).sample(events, len(events)), COLUMNS)


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "Go "),
        (1, 1, 11, 4, "delta", None, "away"),
        (1, 0, 10, 5, "edit", None, "Hello </s>"),
        (1, 1, 11, 6, "regenerate", None, None),
        (1, 1, 11, 7, "delta", None, "😀 ha"),
        (1, 1, 11, 7, "delta", None, "😀 ha"),
        (1, 1, 11, 8, "delta", None, " ha"),
        (1, 1, 11, 10, "delta", None, " ha"),
        (1, 2, 12, 11, "message", "user", "never mind"),
        (1, 2, 12, 12, "delete", None, None),
        (1, 2, 12, 13, "delta", None, "late"),
    ]
    (row,) = format_conversations(make_event_log(spark, events)).collect()
    assert (
        row.formatted
        == "<|user|>\nHello &#60;/s></s>\n<|assistant|>\n😀 ha ha ha</s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀 ha ha ha"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        *"<|>&#;\n\\$[😀 s/",
        "&#60;",
        "&#38;",
        "60;",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(6)]
        for _ in range(150)
    ]
    events = [
        (c, t, t, 0, "message", *chats[c][t])
        for c in range(len(chats))
        for t in range(6)
    ]
    text_col = F.col("formatted")
    result_df = format_conversations(make_event_log(spark, events), template).select(
        "conv_id",
        text_col,
        template.turns(text_col),
        template.masked(text_col, F.col("loss_spans")),
    )
    assert result_df.count() == len(chats)
    for conv_id, formatted, turns, masked in result_df.collect():
        assert list(map(tuple, turns)) == chats[conv_id]
        assert masked == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert (
            formatted.count(template.turn_end.strip()) == 6
            and "[INST]" not in formatted
        )


def test_splits_long_conversation_into_parts_with_one_shuffle(spark):
    events_df = make_event_log(
        spark,
        [(1, turn, turn, turn, "message", "user", str(turn)) for turn in range(50)],
    )
    parts_df = format_conversations(events_df, turns_per_part=8)
    plan = parts_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange ", plan)) == 1
    parts = parts_df.orderBy("part").collect()
    assert [part.n_turns for part in parts] == [8] * 6 + [2]
    unsplit = format_conversations(events_df).first()
    assert "".join(part.formatted for part in parts) == unsplit.formatted


def test_edge_case_events_and_empty_log(spark):
    long_text = "<s>é" * 300_000
    events = [
        (None, None, None, None, "message", None, None),
        (2, 0, 1, 5, "delta", "assistant", "orphan"),
        (2, 0, 1, 6, None, "user", "no kind"),
        (2, 0, 1, 7, "typing", "user", "unknown kind"),
        (2, 1, 2, 8, "edit", "user", "tied"),
        (2, 1, 2, 8, "delta", None, "!"),
        (2, 1, 2, None, "message", "user", "earliest"),
        (2, 1, 3, 9, "message", "user", "same turn"),
        (3, 0, 1, 0, "message", "assistant", long_text),
    ]
    events_df = with_conflicting_columns(make_event_log(spark, events))
    expected = [(None, "", ""), (2, "assistant", "orphan"), (2, "user", "same turn")]
    expected += [(2, "user", "tied!"), (3, "assistant", long_text)]
    assert_same_rows(
        resolve_final_messages(events_df).select("conv_id", "role", "text"), expected
    )
    formatted_df = format_conversations(events_df).orderBy("conv_id")
    parsed = formatted_df.select(
        "conv_id", ChatTemplate().turns(F.col("formatted"))
    ).collect()
    assert [(conv_id, *turn) for conv_id, turns in parsed for turn in turns] == expected
    assert format_conversations(make_event_log(spark, [])).collect() == []


def test_rejects_template_vulnerable_to_delimiter_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="END")
