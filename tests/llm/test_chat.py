"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coinstrata.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate()


def make_conversations_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def parse_formatted_conversations(formatted_df, template=TEMPLATE):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", template.parse(text), template.masked_text(text, spans)
    )
    return {conv_id: (turns, masked) for conv_id, turns, masked in parsed_df.collect()}


def test_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "user", "&#60; <s>"),
        (1, 0, "user", "a & [b]"),
        (1, 1, "assistant", "é&</s>"),
    ]
    formatted_df = format_conversations(make_conversations_df(spark, rows))
    expected_text = (
        "[INST]a & [b][/INST][ANSWER]é&&#60;/s></s>[INST]&#38;#60; &#60;s>[/INST]"
    )
    assert formatted_df.collect() == [(1, 0, expected_text, [(28, 10)])]
    assert "Python" not in get_physical_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [
        TEMPLATE,
        ChatTemplate({"user": ("<|u|>", "<|end|>"), "assistant": ("<|a|>", "<|end|>")}),
    ],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        "&#38;",
        "&#60;",
        "&#91;",
        "#60;",
        "INST]",
        "</",
        *"&[\n🙂",
    ]
    roles = ["user", "assistant", "system", "tool", "[/ROLE]", "&#91;"]
    rows = [
        (n // 5, n % 5, rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(1_000)
    ]
    actual = parse_formatted_conversations(
        format_conversations(make_conversations_df(spark, rows), template), template
    )
    for conv_id in range(200):
        turns = [row[2:] for row in rows[5 * conv_id : 5 * conv_id + 5]]
        assert actual[conv_id] == (
            turns,
            "".join(t for role, t in turns if role == "assistant"),
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "long </s> " * 200_000
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, None, "first"),
    ]
    rows += [(2, 0, "assistant", long_text)] * 2
    actual = parse_formatted_conversations(
        format_conversations(
            with_conflicting_columns(make_conversations_df(spark, rows))
        )
    )

    expected_texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert actual[1] == (
        [("assistant", text) for text in expected_texts],
        "".join(expected_texts),
    )
    assert actual[None] == ([("", "first"), ("user", "a"), ("user", "b")], "")
    assert actual[2] == ([("assistant", long_text)] * 2, long_text * 2)


def test_parser_rejects_malformed_input(spark):
    malformed_texts = [
        "x[INST]a[/INST]",
        "[INST]a",
        "[INST]a</s>",
        "[INST]a[/INST]b",
        "[INST]<s>[/INST]",
    ]
    parsed = (
        spark.range(1)
        .select(*[TEMPLATE.parse(F.lit(text)) for text in malformed_texts])
        .first()
    )
    assert all(None in turns for turns in parsed)


def test_audit_aggregates_all_conversation_parts(spark):
    rows = [(1, n, ["user", "assistant"][n % 2], f"é{n}") for n in range(10)]
    formatted_df = format_conversations(
        make_conversations_df(spark, rows), turns_per_part=4
    )
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, "é1é3é5é7é9")]
    assert formatted_df.count() == 3
    assert audit_conversations(formatted_df).collect() == [
        (1, 10, digests[0], 10, digests[1], 145)
    ]


def test_part_size_is_bounded_regardless_of_turn_numbering(spark):
    texts = [f"t{n:02}" for n in range(10)]
    turn_numbers = {
        None: [0, 1] * 5,
        1: [None] * 10,
        2: range(-10, 0),
        3: range(0, 10_000, 1_000),
    }
    conversations = {
        conv_id: list(zip(numbers, texts)) for conv_id, numbers in turn_numbers.items()
    }
    conversations |= {
        4: [(0, "same")] * 41,
        5: [(0, "a"), (9, "b"), (99, "c"), (999, "d")],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, turns in conversations.items()
        for n, text in turns
    ]
    random.Random(2).shuffle(rows)
    formatted_df = format_conversations(
        make_conversations_df(spark, rows), turns_per_part=4
    )

    assert {
        (row.conv_id, row.part): row.formatted for row in formatted_df.collect()
    } == {
        (conv_id, start // 4): "".join(
            f"[INST]{t}[/INST]" for _, t in sorted(turns)[start : start + 4]
        )
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 4)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )
