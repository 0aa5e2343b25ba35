"""Tests for chat layout parsing and chat template round trips. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from guildhall.llm.chat import (
    ChatTemplate,
    audit_formatting,
    format_chats,
    collect_turns,
)
from guildhall.llm.chat_layouts import LAYOUTS, Layout, Turn, parse_canonical_turns
from tests.llm.support import uses_python_udf, stored
from tests.support import values

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def create_records(spark, payloads):
    rows = [
        (conv_id, json.dumps(p) if isinstance(p, dict) else p)
        for conv_id, p in enumerate(payloads)
    ]
    return stored(spark, {"conv_id": pa.int64(), "record": pa.string()}, rows)


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def read(spark, payloads, layouts=LAYOUTS):
    return [
        row[1:]
        for row in values(
            parse_canonical_turns(create_records(spark, payloads), layouts),
            "conv_id",
            "layout",
            "turns",
        )
    ]


def test_all_layouts_parse_to_same_turns(spark):
    multipart_turns = [
        ("user", [{"type": "text", "text": "Q"}, {"type": "image"}]),
        ("assistant", "A"),
    ]
    cases = [
        (
            "messages",
            messages(EXCHANGE)
            | {"prompt": "Q", "meta": {"question": [1, {"deep": None}]}},
        ),
        ("messages", messages(multipart_turns)),
        (
            "conversations",
            {
                "conversations": [
                    {"value": "Q", "from": "human"},
                    {"from": "gpt", "value": "A"},
                ]
            },
        ),
        (
            "instruction_output",
            {"output": "A", "instruction": "Q", "input": "", "system": None},
        ),
        ("instruction_response", {"instruction": "Q", "response": "A"}),
        ("prompt_completion", {"prompt": "Q", "completion": "A"}),
        ("prompt_response", {"prompt": "Q", "response": "A"}),
        ("question_answer", {"question": "Q", "answer": "A"}),
    ]
    assert read(spark, [payload for _, payload in cases]) == [
        (name, EXCHANGE) for name, _ in cases
    ]


def test_handles_optional_fields_nulls_and_unrecognized_records(spark):
    full_payload = {"system": "S", "instruction": "Q", "input": "I", "output": None}
    unrecognized = [None, "", "{not json", "[]", "7", {"prompt": "Q"}, {"messages": []}]
    assert read(spark, [full_payload, messages([(None, 42)]), *unrecognized]) == [
        (
            "instruction_output",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")],
        ),
        ("messages", [("", "42")]),
        *[(None, None)] * len(unrecognized),
    ]
    assert values(
        audit_formatting(format_chats(create_records(spark, [None]))),
        "n_turns",
        "loss_chars",
    ) == [(None, None)]


def test_parses_custom_layout_and_rejects_conflicting_layouts(spark):
    nested_layout = Layout(
        "nested",
        [Turn("user", ["request.body.text"]), Turn("assistant", ["reply.text"])],
    )
    payload = {"request": {"body": {"text": "Q"}}, "reply": {"text": "A"}}
    assert read(spark, [payload], [*LAYOUTS, nested_layout]) == [("nested", EXCHANGE)]
    with pytest.raises(ValueError, match="both claim"):
        read(spark, [], [nested_layout, Layout("twin", nested_layout.parts)])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_round_trip_preserves_adversarial_text(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "<|im_",
        "[",
        "$1",
        "\n",
        "\r",
        "😀",
        "é",
        " ",
        "",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + n % 6)
        ]
        for n in range(200)
    ]
    chats += [[("assistant", "é</s>\\" * 300_000)], EXCHANGE * 500]
    formatted_df = format_chats(create_records(spark, map(messages, chats)), template)
    text_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        template.read(text_col),
        template.masked_text(text_col, spans_col),
    )
    assert not uses_python_udf(parsed_df)
    for turns, (_, formatted_text, parsed_turns, masked_text) in zip(
        chats, values(parsed_df), strict=True
    ):
        assert parsed_turns == turns
        assert masked_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        for special_token in [*markers, *template.reserved]:
            assert formatted_text.count(special_token) == len(turns) * (
                special_token in markers
            )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(opening="###")


def test_collect_turns_handles_nulls_ties_and_duplicates(spark):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "", ""),
    ]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert values(collect_turns(stored(spark, schema, [*rows, rows[1]]))) == [
        (1, expected_turns)
    ]


def test_handles_empty_input(spark):
    assert audit_formatting(format_chats(create_records(spark, []))).collect() == []


def test_loss_mask_covers_assistant_turns_in_short_and_long_conversations(spark):
    def generate_turns(count):
        return [
            (("user", "assistant")[i % 2], f"\ufeff😀 {'é' * (i % 50)}")
            for i in range(count)
        ]

    turn_counts = [*range(1, 19), 30_000]
    chats_df = format_chats(
        create_records(
            spark, [messages(generate_turns(count)) for count in turn_counts]
        )
    )
    chats_df = chats_df.withColumn(
        "masked", ChatTemplate().masked_text(col("formatted"), col("loss_spans"))
    )
    for count, chat in zip(turn_counts, sorted(chats_df.collect()), strict=True):
        assistant_texts = [
            text for role, text in generate_turns(count) if role == "assistant"
        ]
        assert [
            chat.formatted[start:end] for start, end in chat.loss_spans
        ] == assistant_texts
        assert chat.masked == "".join(assistant_texts)
