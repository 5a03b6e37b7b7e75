"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cylmart.llm.chat import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    TURNS_PER_BLOCK,
    Role,
    ChatTemplate,
    format_conversations,
    format_turns,
    parse_conversation,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_conversations(formatted, template=INSTRUCT_TEMPLATE) -> dict:
    parsed = formatted.select(
        "conv_id", parse_conversation(F.col("text"), template)
    ).collect()
    return {conv_id: [tuple(turn) for turn in turns] for conv_id, turns in parsed}


def test_loss_applies_only_to_assistant_text_and_markers_are_escaped(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a\\")]
    )
    example = format_conversations(turns).first()
    assert example.text == r"<s>[INST]a\\[/INST][ANSWER]b<\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [r"b<\/s>"]
    assert example.fault is None


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice([*INSTRUCT_TEMPLATE.roles, random_text()]), random_text())
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    conversations[200] = [("user", generate_text(1, 200_000))]
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    assert (
        parse_conversations(format_conversations(table(spark, TURNS_SCHEMA, rows)))
        == conversations
    )


def test_reports_first_role_sequence_error(spark):
    expected_errors = {
        "system user assistant tool tool assistant": None,
        "user assistant user": "unfinished",
        "assistant": "out_of_order",
        "user user assistant": "out_of_order",
        "user assistant system user": "out_of_order",
        "user critic assistant": "unknown_role",
    }
    rows = [
        (conv_id, position, role, "hi")
        for conv_id, roles in enumerate(expected_errors)
        for position, role in enumerate(roles.split())
    ]
    assert collect_sorted_rows(
        format_conversations(table(spark, TURNS_SCHEMA, rows)), "conv_id", "fault"
    ) == [*enumerate(expected_errors.values())]


def test_state_and_position_carry_across_blocks(spark):
    roles = ["user", "assistant"] * 4 + ["assistant"]
    rows = [
        (1, (position - 2) * TURNS_PER_BLOCK * 2 // 3, role, "hi")
        for position, role in enumerate(roles)
    ]
    expected = [
        (position, role, "out_of_order" if position == 8 else None)
        for position, role in enumerate(roles)
    ]
    assert (
        collect_sorted_rows(
            format_turns(table(spark, TURNS_SCHEMA, rows)), "position", "role", "fault"
        )
        == expected
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    tied_rows = [(1, 0, "user", text) for text in "baa"]
    rows = [
        (1, None, "user", "last"),
        *tied_rows,
        (1, 1, None, None),
        (None, 0, "user", "stray"),
    ]
    assert parse_conversations(
        format_conversations(table(spark, TURNS_SCHEMA, rows))
    ) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "stray")],
    }
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).count() == 0


def test_custom_template_can_include_end_marker_in_loss(spark):
    bot = Role(
        "<|bot|>",
        "<|end|>",
        follows=("human",),
        may_end=True,
        loss=True,
        closing_loss=True,
    )
    template = ChatTemplate(
        {
            "human": Role("<|human|>", "<|end|>", follows=(START_STATE, "bot")),
            "bot": bot,
        }
    )
    formatted = format_conversations(
        table(spark, TURNS_SCHEMA, [(1, 0, "human", "<|end|>"), (1, 1, "bot", "no")]),
        template,
    )
    assert [segment.text for segment in formatted.first().segments if segment.loss] == [
        "no",
        "<|end|>",
    ]
    assert parse_conversations(formatted, template) == {
        1: [("human", "<|end|>"), ("bot", "no")]
    }


@pytest.mark.parametrize("beginning", ["[INST]", "INST", "aba", "x", "a\\b", "x["])
def test_rejects_ambiguous_markers(beginning):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT_TEMPLATE, beginning=beginning)
