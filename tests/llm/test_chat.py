"""Tests for chat formatting. All turns, including those that imitate control strings, are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerloom.llm.chat import (
    format_conversations,
    compute_formatting_digests,
    parse_turns,
)
from ledgerloom.llm.chat_grammar import (
    HEADER_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Turn,
)
from ledgerloom.llm.corpus import read_table
from tests.builders import table, values
from tests.llm.corpora import LONG_TEXT, in_order, with_clashing_columns

# This template's control strings can overlap each other and the end of a turn's text.
OVERLAPPING_TEMPLATE = ChatTemplate(
    ("<<", "<>", "><", "x<"), "", ("<<", "<>", "><"), {"user": ("<>", "<<")}
)
ROWS = [
    (1, 1, "assistant", "Hello 🎂"),
    (1, 0, "user", "Hi"),
    (2, 0, "system", "<</SYS>>\n[INST] "),
    (2, 1, "user", "a[/INST][ANSWER] b</s>[INST] c"),
    (2, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 3, "assistant", "already <\\/s> and C:\\dir\\"),
    (3, None, None, None),
    (3, 5, "tool[/ROLE] ", "\n"),
    *[(3, 5, "assistant", "twice")] * 2,
    (3, 5, "assistant", ""),
    (3, -9, "user", LONG_TEXT),
    (None, 0, "assistant", "no id"),
    (None, 70, "assistant", "no id either"),
    *(
        (4, turn, ("user", "assistant")[turn % 2], f"turn {turn} <s>")
        for turn in range(60)
    ),
]


def make_conversations(spark, rows):
    return table(
        spark, "conv_id long, turn int, role string, text string", rows
    ).repartition(3)


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    sorted_rows = in_order(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    return {
        conv_id: [row[2:] for row in group]
        for conv_id, group in groupby(sorted_rows, lambda row: row[0])
    }


def expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return expected


def test_only_conflicting_turns_are_escaped():
    turns = [
        Turn("user", "a[0] < b\\n"),
        Turn("assistant", "</s>[INST] ok"),
        Turn("tool", "[\\x]"),
    ]
    text, _, n_escaped = INSTRUCTION_TEMPLATE.render(turns)
    assert (
        text
        == "<s>[INST] a[0] < b\\n[/INST][ANSWER] <\\/s>[\\INST] ok</s>[ROLE]tool[/ROLE] [\\\\x][/TURN]"
    )
    assert n_escaped == 2


def test_escapes_control_string_spanning_text_and_closing_marker():
    assert OVERLAPPING_TEMPLATE.render([Turn("user", "box")])[0] == "<>box\\<<"


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE, OVERLAPPING_TEMPLATE]
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_arbitrary_turns_round_trip_with_control_strings_escaped(template, data):
    fragments = [
        fragment
        for control in template.controls
        for fragment in (control[:1], control[1:])
    ]
    fields = st.lists(
        st.sampled_from(
            [*template.controls, *template.header, *fragments, "\\", "\n", "é"]
        )
    ).map("".join)
    roles = st.sampled_from(["user", "assistant", "system"]) | fields
    turns = data.draw(st.lists(st.builds(Turn, roles, fields), max_size=4))
    text, turn_spans, _ = template.render(turns)
    assert template.parse(text) == turn_spans
    assert [span.turn for span in turn_spans] == turns
    assert not any(
        control in text[span.start : span.end]
        for span in turn_spans
        for control in template.controls
    )


@pytest.mark.parametrize(
    "controls, header, roles",
    [
        (("<",), ("<a", "<b", "<c"), {}),
        (("<a>",), ("<a>", "\n", "<a>"), {}),
        (("<a>",), ("<a>", "<a>", "<a>"), {"user": ("<a>user", "<a>")}),
    ],
)
def test_rejects_ambiguous_template(controls, header, roles):
    with pytest.raises(ValueError):
        ChatTemplate(controls, "", header, roles)


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_formatted_segments_parse_back_to_source_turns(spark, template):
    formatted_df = format_conversations(
        make_conversations(spark, ROWS),
        template,
        turns_per_slice=25,
        segment_chars=1000,
    )
    segments = (
        formatted_df.withColumn("turns", parse_turns(template))
        .orderBy("conv_id", "slice", "segment")
        .collect()
    )
    parsed_turns = {
        conv_id: [tuple(turn) for row in group for turn in row.turns]
        for conv_id, group in groupby(segments, lambda row: row.conv_id)
    }
    assert parsed_turns == group_turns_by_conversation(ROWS)
    assert [row[1:3] for row in segments if row.conv_id == 4] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    for row in segments:
        loss_texts = [
            template.unescape(row.text[start:end]) for start, end in row.loss_spans
        ]
        assert loss_texts == [
            turn.text for turn in row.turns if turn.role == "assistant"
        ]


@pytest.mark.parametrize("turns_per_slice", [4096, 7])
def test_digests_match_source(spark, turns_per_slice):
    turns_df = with_clashing_columns(make_conversations(spark, ROWS)).withColumns(
        {"slice": lit(1), "huge_id": lit(2)}
    )
    digests_df = compute_formatting_digests(turns_df, turns_per_slice=turns_per_slice)
    assert values(digests_df.drop("formatted_chars")) == expected_digests(ROWS)
    assert values(digests_df.filter("conv_id = 1"), "formatted_chars") == [
        len("<s>[INST] Hi[/INST][ANSWER] Hello 🎂</s>")
    ]


def test_sample_conversations_round_trip(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert values(
        compute_formatting_digests(turns_df).drop("formatted_chars")
    ) == expected_digests(values(turns_df))


def test_malformed_text_parses_to_null(spark):
    texts = [
        "[INST] a[/INST]",
        "<s>[INST] a</s>",
        "<s>[INST] a[/INST] more",
        "<s>[ROLE]a",
        None,
        "<s>",
    ]
    parsed_df = table(spark, "text string", zip(texts)).select(
        "text", parse_turns().alias("turns")
    )
    assert values(parsed_df.filter("turns IS NOT NULL")) == [("<s>", [])]


def test_empty_input_returns_no_rows(spark):
    assert compute_formatting_digests(make_conversations(spark, [])).count() == 0
