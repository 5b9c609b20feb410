"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_text, table
from wayline.llm import plans
from wayline.llm.chat import (
    ChatFormat,
    ChatTemplate,
    assembler,
    format_conversations,
    decode_conversations,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_FORMAT = ChatFormat.load()

edge_case_texts = st.lists(
    st.sampled_from(
        [
            *ChatTemplate().markers,
            "\\",
            "<",
            "[",
            "/s>",
            "INST]",
            " ",
            "\n",
            "é🙂",
            "\x00",
        ]
    )
).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", "", "tool</s>"]),
            edge_case_texts,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    builder = assembler(CHAT_FORMAT)
    ids, mask = builder.assemble(turns, is_first=True, learn_end=False)
    assert builder.turns(ids) == turns
    assert builder.masked_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    decoded = builder.encoding.decode(ids.tolist())
    assert all(
        decoded.count(marker) == np.count_nonzero(ids == token)
        for marker, token in builder.reserved.items()
    )


def test_conversation_follows_chat_template():
    builder = assembler(CHAT_FORMAT)
    ids, mask = builder.assemble(
        [("user", "say </s> C:\\x"), ("assistant", "ok")], is_first=True, learn_end=True
    )
    assert (
        builder.encoding.decode(ids.tolist())
        == "<s>[INST]say <\\/s> C:\\x[/INST][REPLY]ok</s>"
    )
    assert builder.encoding.decode(ids[mask].tolist()) == "ok</s>"


def test_preserves_tokens_of_long_texts():
    builder = assembler(CHAT_FORMAT)
    text = generate_text(30_000, 1)
    ids, mask = builder.assemble(
        [("assistant", text), ("user", " " * 10**6 + "a" * 10**5)],
        is_first=True,
        learn_end=False,
    )
    assert ids[mask].tolist() == builder.encoding.encode_ordinary(text)
    assert builder.turns(ids)[1] == ("user", " " * 10**6 + "a" * 10**5)


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(begin="[[BEGIN]]")


def test_splits_long_conversation_into_parts_losslessly(strained):
    turns = [(("user", "assistant")[i % 2], generate_text(5, i)) for i in range(200)]
    turns_df = table(
        strained, [(1, i, *turn) for i, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    parts = sorted(
        format_conversations(turns_df, CHAT_FORMAT, part_bytes=500).collect(),
        key=lambda row: row.part,
    )
    ids, mask = assembler(CHAT_FORMAT).assemble(turns, is_first=True, learn_end=False)
    assert len(parts) > 10
    assert [token for part in parts for token in part.token_ids] == ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()


def test_digests_handle_nulls_and_duplicate_turns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 1, None, "b"),
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "é"),
        (None, 0, "user", "x"),
    ]
    digests = {
        row.conv_id: row
        for row in plans.chat_digests(table(spark, rows, TURNS_SCHEMA)).collect()
    }
    transcript = "user\n\n\nb\nassistant\né\nassistant\né\nassistant\nlast\n"
    assert digests[1][1:5] == (
        5,
        hashlib.sha256(transcript.encode()).hexdigest(),
        6,
        hashlib.sha256("éélast".encode()).hexdigest(),
    )
    assert (digests[None].n_turns, digests[None].formatted_chars) == (
        1,
        len("<s>[INST]x[/INST]"),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA), CHAT_FORMAT),
            CHAT_FORMAT,
        ).collect()
        == []
    )


def test_long_text_token_ids_match_unchunked_encoding():
    builder = assembler(CHAT_FORMAT)

    def encode_text(text):
        return builder.assemble([("user", text)], is_first=False, learn_end=False)[0][
            1:-1
        ].tolist()

    for text in (
        "abcdef\n" * 6_000,
        "中文字" * 20_000,
        f"a{' ' * 30_000}b{'\n' * 30_001}c{'\n' * 30_000}",
    ):
        assert encode_text(text) == builder.encoding.encode_ordinary(text)
    long_whitespace_text = f"a{' ' * 1_200_000}b"
    assert (
        builder.encoding.decode(encode_text(long_whitespace_text))
        == long_whitespace_text
    )
