"""Chat formatting tests. All conversations are synthetic."""

import random
import re

import pytest

from pricetide.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.frames import make_df, rows_of

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_turns_are_sorted_merged_and_masked(spark):
    turns = [
        (3, "assistant", "😀"),
        (0, "user", "Hi"),
        (1, "user", "</s>"),
        (2, "assistant", "Yes"),
        (4, "user", "Bye"),
    ]
    row = format_conversations(
        make_df(spark, TURNS, [(1, *turn) for turn in turns])
    ).first()
    assert row.formatted == (
        r"<|begin|>user<|body|>Hi<|more|><\/s><|end|>"
        "<|begin|>assistant<|body|>Yes<|more|>😀<|end|>"
        "<|begin|>user<|body|>Bye<|end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Yes", "😀"]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("[INST]", "[/INST]", "$1", "</s>", reserved=("<s>",)),
    ],
)
def test_arbitrary_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(10)
    markers = [
        template.begin,
        template.body,
        template.more,
        template.end,
        *template.reserved,
    ]
    fragments = [
        "\\",
        "\\\\",
        "a",
        "\n",
        "é",
        *markers,
        *(part for marker in markers for part in (marker[0], marker[1:])),
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(8)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    parsed_rows = parse_conversations(
        format_conversations(make_df(spark, TURNS, rows), template), template
    ).collect()
    assert len(parsed_rows) == len(conversations)
    for row in parsed_rows:
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert not any(marker in row.formatted for marker in template.reserved)


def test_long_conversation_is_split_into_parts_without_python_udfs(spark, capsys):
    turns_df = spark.range(2500).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "STRING(id) AS text"
    )
    parts_df = parse_conversations(format_conversations(turns_df))
    part_summaries = rows_of(parts_df, "part", "size(turns)", "turns[0].text")
    assert part_summaries == [(0, 1024, "0"), (1, 1024, "1024"), (2, 452, "2048")]
    parts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("turns_per_part", [1, 7])
def test_part_boundaries_do_not_affect_text_or_loss_mask(spark, turns_per_part):
    rng = random.Random(11)
    roles = ["user", "assistant", None]
    rows = [
        (rng.choice([1, 2, None]), rng.randrange(90), rng.choice(roles), f"<s>{n}")
        for n in range(200)
    ]
    turns_df = make_df(spark, TURNS, rows)
    parts = (
        parse_conversations(
            format_conversations(turns_df, turns_per_part=turns_per_part)
        )
        .orderBy("part")
        .collect()
    )
    assert any(part.open_role is not None for part in parts)
    for unsplit in parse_conversations(format_conversations(turns_df)).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert "".join(part.formatted for part in conv_parts) == unsplit.formatted
        assert "".join(part.loss_text for part in conv_parts) == unsplit.loss_text
        assert [turn for part in conv_parts for turn in part.turns] == unsplit.turns


@pytest.mark.parametrize("end", ["", "<|more|>", "<|a<|", r"<\n>"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


def test_handles_edge_case_rows(spark, long_text, with_clashing_columns):
    turns = [
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, None, None),
        (2, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(
        make_df(spark, TURNS, [(None, *turn) for turn in turns])
    )
    (row,) = parse_conversations(format_conversations(turns_df)).collect()
    assert list(map(tuple, row.turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        turns[-1][1:],
    ]
    assert format_conversations(turns_df.limit(0)).isEmpty()
