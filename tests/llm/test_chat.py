"""Tests for formatting, validating and parsing conversations. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fareline.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from fareline.settings import SLICE_ROWS
from tests.llm.corpus import NO_BROADCASTS, table

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "-": None,
}
BRACKET_TEMPLATE = ChatTemplate(
    turn_start="(*", text_start="^.", turn_end="$]", reserved=(), learn_turn_end=True
)


def make_turns(spark, rows):
    turns_df = table(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return turns_df.withColumns(
        dict.fromkeys(("part", "turns", "segments", "conversation"), F.lit("mine"))
    )


def make_conversation(conv_id, roles):
    return [
        (conv_id, 10 * index, ROLES[role], f"line {index}")
        for index, role in enumerate(roles)
    ]


def test_builds_segments_with_loss_flags(spark):
    rows = [(1, 5, "assistant", "Tom & Jerry</s>"), (1, 2, "user", "[INST] hi")]
    (formatted,) = format_conversations(make_turns(spark, rows)).collect()
    assert formatted.segments == [
        *(("<s>user<|text|>", False), ("&3; hi", False), ("</s>", False)),
        *(
            ("<s>assistant<|text|>", False),
            ("Tom &amp; Jerry&2;", True),
            ("</s>", False),
        ),
    ]
    assert formatted.text == "".join(segment.text for segment in formatted.segments)


def test_state_machine_flags_misplaced_turns_and_incomplete_conversations(spark):
    expected = {
        "suaua": ([], True),
        "uatta": ([], True),
        "uau": ([], False),
        "aua": ([0], True),
        "uuaa": ([1, 3], True),
        "uasua": ([2], True),
        "uxa": ([1, 2], True),
        "-": ([0], False),
    }
    rows = [
        turn
        for conv_id, roles in enumerate(expected)
        for turn in make_conversation(conv_id, roles)
    ]
    validation_df = (
        format_conversations(make_turns(spark, rows[::-1]))
        .orderBy("conv_id")
        .select("misplaced", "complete")
    )
    assert validation_df.collect() == list(expected.values())


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_turns_containing_control_strings_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        fragment
        for control in template.controls
        for fragment in (control[:1], control[1:], control[:-1], control[-1:])
    ]
    tokens = [
        *template.controls,
        *fragments,
        "&",
        "&amp;",
        "&0;",
        "amp;",
        "2;",
        "\n",
        "\\",
        "🚋",
    ]

    def random_string():
        return "".join(rng.choices(tokens, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["assistant", random_string()]), random_string())
            for _ in range(5)
        ]
        for _ in range(100)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(make_turns(spark, rows), template).orderBy(
        "conv_id"
    )
    parsed_df = formatted_df.select(
        "text",
        parse_turns(F.col("text"), template),
        extract_loss_text(F.col("segments"), template),
    )
    loss_suffix = template.turn_end * template.learn_turn_end
    for turns, (text, parsed_turns, loss_text) in zip(
        conversations, parsed_df.collect(), strict=True
    ):
        assert parsed_turns == turns
        assert loss_text == "".join(
            content + loss_suffix for role, content in turns if role == "assistant"
        )
        assert [text.count(control) for control in template.controls] == [5, 5, 5] + [
            0
        ] * len(template.reserved)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word </s> " * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
        (None, 1, None, None),
    ]
    formatted_df = format_conversations(
        make_turns(spark, [*rows, (7, 0, "user", long_text)])
    )
    assert dict(
        formatted_df.select("conv_id", parse_turns(F.col("text"))).collect()
    ) == {
        None: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        7: [("user", long_text)],
    }


def test_splits_long_conversation_and_carries_state_across_parts(spark, configure):
    configure({SLICE_ROWS.key: 7, **NO_BROADCASTS})
    rows = make_conversation(1, "ua" * 5 + "a" + "ua" * 12) + make_conversation(2, "ua")
    turns_df = make_turns(spark, rows + rows[20:21])
    unsplit_long, unsplit_short = (
        format_conversations(turns_df).orderBy("conv_id").collect()
    )
    *parts, short_part = (
        format_conversations(turns_df, part_turns=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert (
        short_part == unsplit_short
        and "".join(part.text for part in parts) == unsplit_long.text
        and unsplit_long.misplaced == [10, 21]
    )
    assert [
        (part.part, part.parts, part.misplaced, part.complete) for part in parts
    ] == [
        (0, 4, [], False),
        (1, 4, [10], False),
        (2, 4, [21], False),
        (3, 4, [], True),
    ]


@pytest.mark.parametrize("control", ["", "a&b", "12", "mp", "s>", "<<", ">x", "<s>"])
def test_rejects_control_strings_that_cannot_be_escaped(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=[control])


def test_handles_empty_input(spark):
    assert format_conversations(make_turns(spark, [])).collect() == []
