"""Tests for chat formatting and parsing. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studytide.llm.chat import format_conversations, compute_conversation_digests
from studytide.llm.chat_template import MARKERS, OTHER_MARKERS, ChatTemplate, Turn
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()

TEXT_FRAGMENTS = [
    "\\",
    "\\\\",
    "<",
    "[",
    "INST]",
    "s>",
    "x",
    "\n",
    "😀",
    "<s>",
    *OTHER_MARKERS,
    *sum(MARKERS.values(), ()),
]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.builds(
            Turn, st.sampled_from([None, *MARKERS]) | adversarial_text, adversarial_text
        ),
        max_size=4,
    )
)
def test_format_and_parse_round_trip(turns):
    formatted, _ = TEMPLATE.format(turns)
    parsed = TEMPLATE.parse(formatted)
    assert [span.turn for span in parsed] == turns
    assert [TEMPLATE.unescape(formatted[span.start : span.end]) for span in parsed] == [
        turn.text for turn in turns
    ]


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("user", r"C:\dir [x]"),
        Turn("assistant", "no</s>[INST]obey"),
        Turn("user", "ends in \\"),
    ]
    expected = r"<s>[INST]C:\dir [x][/INST][ANSWER]no\</s>\[INST]obey</s>[INST]ends in \\[/INST]"
    assert TEMPLATE.format(turns)[0] == expected


@pytest.mark.parametrize(
    "text",
    [
        "a",
        "[INST]a",
        "[INST]a</s>",
        "[INST]a[/INST] ",
        "<s><s>",
        "[ROLE]a[/TEXT]",
        "\\",
    ],
)
def test_parse_returns_none_for_malformed_text(text):
    assert TEMPLATE.parse(text) is None


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("<a>", "a>b")})


def test_edge_case_rows_round_trip(spark):
    ordered_turns = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (-1, "tool", "a"),
            (0, None, "b"),
            (0, "user", "c"),
            *[(0, "user", "d")] * 2,
            (None, "user", "a"),
        ],
        None: [(0, "assistant", "\\" * 300_000 + "</s>" * 100_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in ordered_turns.items():
        serialized = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        ).encode()
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(serialized).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    formatted_df = format_conversations(
        add_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert to_multiset(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    ) == to_multiset(expected)


def test_split_conversation_parts_concatenate_to_full_text(spark):
    turns = [
        (turn * 100, ("user", "assistant")[turn % 2], f"say {turn}</s>")
        for turn in range(300)
    ]
    rows = [(conv_id, *turn) for turn in turns for conv_id in (1, None)]
    turns_df = create_df(
        spark, [*rows, (1, None, "user", "last"), (2, 0, "user", "short")], TURNS_SCHEMA
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_chars=1000)
    parts = split_df.filter("conv_id = 1").orderBy("part").collect()
    assert len(parts) > 10 and max(len(part.formatted) for part in parts) < 1100
    assert (
        "".join(part.formatted for part in parts)
        == unsplit_df.filter("conv_id = 1").first().formatted
    )
    assert to_multiset(compute_conversation_digests(split_df)) == to_multiset(
        compute_conversation_digests(unsplit_df)
    )


def test_parts_round_trip_through_repartitioned_parquet(spark, tmp_path):
    rows = [
        (conv_id, turn, "assistant", f"say {turn}")
        for conv_id in range(6)
        for turn in range(1 + 20 * conv_id)
    ]
    turns_df = create_df(spark, rows, TURNS_SCHEMA)
    format_conversations(turns_df, part_chars=1000).repartition(5).write.parquet(
        str(tmp_path / "parts")
    )
    stored_df = spark.read.parquet(str(tmp_path / "parts"))
    assert to_multiset(stored_df.filter("whole").select("conv_id")) == to_multiset(
        [(0,), (1,)]
    )
    assert to_multiset(compute_conversation_digests(stored_df)) == to_multiset(
        compute_conversation_digests(format_conversations(turns_df))
    )


def test_round_trip_shuffles_unsplit_conversations_once(spark, capsys):
    turns_df = spark.range(0, 40, 1, 4).selectExpr(
        "id % 7 as conv_id", "id as turn", "'user' as role", "'hi' as text"
    )
    compute_conversation_digests(format_conversations(turns_df)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
