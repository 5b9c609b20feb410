"""Test token counting via lookup table and cache against the reference tokenizers. All texts are synthetic."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import documents, generate_text, stored
from wayline.llm import plans
from wayline.llm.frequent import MAX_KEY_BYTES, StringHashTable, pack_string_keys
from wayline.llm.pieces import DEFAULT_MODEL_NAME
from wayline.llm.token_counts import (
    DEFAULT_TOKENIZER_NAME,
    TokenCounter,
    count_tokens,
    pre_tokenize,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "'S",
    "l",
    "e",
    "a",
    "1",
    "²",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "\x85",
    "!",
    "é",
    "中",
    "😀",
    "\0",
    "́",
    "\U0002ebf0",
    "\U00010940",
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_NAME}"
    )


def n_tokens(text: str | None) -> int:
    return len(library().encode(text or "", add_special_tokens=False))


def keys(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    return pack_string_keys(b"".join(strings), np.cumsum(lengths) - lengths, lengths)


@given(
    st.sets(st.binary(max_size=MAX_KEY_BYTES), max_size=60),
    st.lists(st.binary(max_size=20)),
)
def test_hash_table_finds_exactly_the_inserted_strings(inserted, other_strings):
    inserted = sorted(inserted)
    hash_table = StringHashTable.of(keys(inserted))
    probes = [*inserted, *other_strings, *(string + b"\0" for string in inserted)]
    assert hash_table.strings() == inserted
    assert hash_table.find(keys(probes)).tolist() == [
        inserted.index(string) if string in inserted else -1 for string in probes
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_pre_tokenize_matches_reference(texts):
    result = pre_tokenize([text.encode() for text in texts])
    pre_tokens = [
        result.data[start:end].decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert [
        pre_tokens[first:stop] for first, stop in zip(result.bounds, result.bounds[1:])
    ] == [
        [
            text[start:end]
            for _, (start, end) in library().pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]


@pytest.mark.parametrize("capacity", [0, 30, 10_000])
def test_edge_case_counts_are_independent_of_table_capacity(spark, capacity):
    special_token_texts = [
        "<|endoftext|>",
        "a <|endoftext|><|endoftext|>'s  <|endoftext|",
        "x  <|endoftext|> y",
    ]
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS) * 3,
        *special_token_texts,
        "ab" * 40_000,
        generate_text(300_000, 1),
        *[generate_text(50, 2)] * 3,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = documents(spark, rows)
    counts = count_tokens(
        docs,
        TokenCounter.for_corpus(docs, capacity=capacity),
        keep=["doc_id", "n_tokens"],
    )
    expected = [
        (doc_id, len((text or "").encode()), n_tokens(text)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(expected, key=repr)


def test_frequent_words_skip_encoding_and_rare_words_are_cached(spark):
    counter = TokenCounter.for_corpus(documents(spark, [(1, " often" * 5 + " once")]))
    assert counter.table.strings() == [b" often"]
    assert counter.count([b" often zyxt often zyxt", b" zyxt"]).tolist() == [
        2 + 2 * n_tokens(" zyxt"),
        n_tokens(" zyxt"),
    ]
    assert counter.encoder.remembered.cache_info()[:2] == (2, 1)


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark, capsys):
    docs = documents(spark, [])
    counts = count_tokens(docs, TokenCounter.for_corpus(docs))
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out and counts.collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.for_corpus(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_rejects_unsupported_tokenizer_file_format(spark):
    with pytest.raises(ValueError, match="json or .model"):
        TokenCounter.for_corpus(documents(spark, []), "ranks.tiktoken")


def test_sentencepiece_counts_match_reference(spark, tiny_dir):
    path = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_NAME}"
    encode = SentencePieceProcessor(model_file=path).encode
    edge_cases = [
        None,
        "",
        " ",
        " " * 70 + "a  b ",
        "▁a ▁▁b▁",
        "<s> a</s>",
        "".join(EDGE_CASE_FRAGMENTS) * 3,
        "ab" * 40_000,
    ]
    texts = [*edge_cases, *(row["text"] for row in stored(tiny_dir, "documents"))]
    docs = documents(spark, list(enumerate(texts)))
    counter = TokenCounter.for_corpus(docs, path)
    counts = {row.doc_id: row.n_tokens for row in count_tokens(docs, counter).collect()}
    assert counts == {
        doc_id: len(encode(text or "")) for doc_id, text in enumerate(texts)
    }

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "▁"]), max_size=12).map(
                "".join
            )
            | st.text(),
            max_size=5,
        )
    )
    def assert_counts_match(batch):
        assert counter.count([text.encode() for text in batch]).tolist() == [
            len(encode(text)) for text in batch
        ]

    assert_counts_match()


def test_plan_matches_reference_counts(spark, small_dir):
    rows = stored(small_dir, "documents")
    expected = {
        (row["doc_id"], len(row["text"].encode()), n := n_tokens(row["text"]), n > 1024)
        for row in rows
    }
    assert set(plans.document_token_counts(spark, small_dir).collect()) == expected
