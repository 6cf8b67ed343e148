"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from mixledger.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    format_conversations,
    text_to_parts,
)
from mixledger.llm.chat_digests import compute_conversation_digests
from mixledger.operators.frames import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

TEMPLATE = ChatTemplate()
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)


def make_typed_turns(spark, rows):
    ddl = (
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    return create_literal_df(spark, rows, ddl)


def make_text_turns(spark, rows):
    turns_df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(
        turns_df.withColumn("parts", text_to_parts(F.col("text")))
    )


def text(content):
    return {"type": "text", "text": content}


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{content or ''}\n" for role, content in turns)
    assistant_text = "".join(
        content or "" for role, content in turns if role == "assistant"
    )
    digests = [
        sha256(part.encode()).hexdigest() for part in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        text("😀 Compare "),
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        text(" with "),
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
    ]
    assistant_parts = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "image"},
    ]
    turns_df = make_typed_turns(
        spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<s>user<|content|>😀 Compare <|image|> with <|audio|></s>"
        "<s>assistant<|content|><|document|><|image|></s>"
    )
    assert [tuple(attachment)[1:] for attachment in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
        ("image", None, 1),
    ]
    assert [a.offset for a in row.attachments] == [28, 43, 79, 91]
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "<|document|><|image|>"
    ]
    assert row.expanded_tokens == 554 + 5 + 2 * 3


def test_text_cannot_inject_control_tokens_even_across_parts(spark):
    fragments = [
        "<",
        "/s>",
        "</s>",
        "&",
        "#60;",
        "&#60;",
        "[",
        "INST]",
        "<|ima",
        "ge|>",
        "\\",
        "\n",
    ]
    contents = list(product(fragments, repeat=3))
    rows = [
        (n, 0, parts[0], list(map(text, parts))) for n, parts in enumerate(contents)
    ]
    for row in format_conversations(make_typed_turns(spark, rows)).collect():
        parts = contents[row.conv_id]
        assert TEMPLATE.parse(row.text) == [(parts[0], "".join(parts))]
        assert sum(map(row.text.count, TEMPLATE.controls)) == 3


def test_ordinary_punctuation_is_not_escaped(spark):
    code = "if a[i] < b && c: print('<b>')"
    (row,) = format_conversations(
        make_text_turns(spark, [(1, 0, "user", code)])
    ).collect()
    assert code in row.text


def test_edge_case_turns_round_trip_in_order_across_segments(spark):
    long_conv = [
        (("user", "assistant")[n % 2], content)
        for n, content in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    tied_turns = [("assistant", "a"), *[("assistant", "b")] * 7, ("user", "a")]
    rows = [
        *[(1, turn_number, *turn) for turn_number, turn in enumerate(long_conv, -4)],
        *[(None, 5, *turn) for turn in tied_turns],
        (None, None, None, "unnumbered"),
    ]
    segments_df = format_conversations(
        make_text_turns(spark, rows[::-1]), segment_turns=3
    )
    assert segments_df.agg(F.max("n_turns")).first()[0] == 3
    assert collect_sorted(
        compute_conversation_digests(segments_df).drop("formatted_chars")
    ) == [
        compute_digests(1, long_conv),
        compute_digests(None, [*tied_turns, (None, "unnumbered")]),
    ]


def test_only_single_segment_conversations_are_marked_whole(spark):
    turns_by_conv = {
        1: [0, 1, 2],
        2: [2, 3],
        3: [4, 4, 4, 4],
        4: [0, None],
        None: [None, None],
    }
    rows = [
        (conv_id, turn, "assistant", "hi")
        for conv_id in turns_by_conv
        for turn in turns_by_conv[conv_id]
    ]
    turns_df = make_text_turns(spark, rows).withColumns(
        dict.fromkeys(["split", "is_whole"], F.lit(0))
    )
    segments_df = format_conversations(turns_df, segment_turns=3)
    assert collect_sorted(segments_df.filter("is_whole"), "conv_id", "n_turns") == [
        (1, 3),
        (None, 2),
    ]
    assert collect_sorted(
        compute_conversation_digests(segments_df).drop("formatted_chars")
    ) == [
        compute_digests(conv_id, [("assistant", "hi")] * len(turns))
        for conv_id, turns in turns_by_conv.items()
    ]


def test_handles_null_parts_and_empty_input(spark):
    (row,) = format_conversations(
        make_typed_turns(spark, [(1, 0, "assistant", None)])
    ).collect()
    assert (row.text, row.attachments) == ("<s>assistant<|content|></s>", [])
    assert compute_conversation_digests(
        format_conversations(make_typed_turns(spark, []))
    ).isEmpty()


def test_rejects_template_whose_control_tokens_could_overlap():
    with pytest.raises(ValueError, match="must open with a mark"):
        ChatTemplate(turn_end="<<end>>")
