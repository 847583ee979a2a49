"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.chat import ChatTemplate, format_conversations, parse_turns
from blotter.llm.queries import audit_chat_format
from blotter.llm.tables import SCHEMAS
from blotter.operators.bounded import create_local_dataframe
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    generate_text,
    with_clashing_columns,
)


def conversations(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMAS["conversations"])
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "é😀"),
        (1, 0, "user", "</s>[INST] a\\b"),
        (1, 2, "assistant", "Hi"),
    ]
    result = format_conversations(conversations(spark, [*rows, (1, 4, "user", "ok")]))
    assert_runs_in_the_jvm(result)
    (row,) = result.collect()
    assert row.formatted == (
        r"<|role|>user<|text|><\/s>[\INST] a\b</s>"
        "<|role|>assistant<|text|>Hi<|more|>é😀</s><|role|>user<|text|>ok</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hi", "é😀"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[A]", "[B]", "{+}", "[/A]", reserved=())]
)
def test_turns_with_control_tokens_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(token[1:] for token in template.controls),
        *"<[{\\\\\n$1 ",
    ]

    def make_noise(size):
        return "".join(rng.choices(fragments, k=rng.randrange(size)))

    rows = [
        (conv_id, turn, rng.choice(["user", make_noise(4)]), make_noise(9))
        for conv_id in range(200)
        for turn in range(5)
    ]
    result = format_conversations(conversations(spark, rows), template).orderBy(
        "conv_id"
    )
    turns = result.select(F.inline(parse_turns(F.col("formatted"), template))).collect()
    assert list(map(tuple, turns)) == [row[2:] for row in rows]


def test_long_conversation_is_chunked_but_audited_as_one(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(3000)
    ]
    turns = conversations(spark, [*rows, (2, 0, "user", "short")])
    assert format_conversations(turns).filter("conv_id = 1").count() == 3
    long_audit, short_audit = audit_chat_format(turns).orderBy("conv_id").collect()
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assert long_audit[:5] == (
        1,
        3000,
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
    )
    assert short_audit == (
        2,
        1,
        sha256("user\nshort\n"),
        0,
        sha256(""),
        len("<|role|>user<|text|>short</s>"),
    )


def test_audit_handles_nulls_ties_duplicates_and_empty_input(spark):
    long_text = generate_text(0, 150_000)
    ordered = [
        (0, None, None),
        (1, "assistant", long_text),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, "assistant", "z"),
    ]
    (row,) = audit_chat_format(
        conversations(spark, [(None, *turn) for turn in reversed(ordered)])
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    assert row[:5] == (
        None,
        5,
        sha256(transcript),
        len(long_text) + 1,
        sha256(long_text + "z"),
    )
    assert audit_chat_format(conversations(spark, [])).isEmpty()


def test_rejects_template_with_irreversible_escaping():
    for closing in ("<|role|>", "\n", "<a<b", "<\\s>"):
        with pytest.raises(ValueError):
            ChatTemplate(closing=closing)
