"""Test vectorized word tokenization, n-gram hashing and winnowing."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from wayline.llm.batches import chunk_ranges_by_size
from wayline.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts

texts = st.lists(
    st.text("aAb é.\n\x00", max_size=60).map(str.encode), min_size=1, max_size=4
)


def to_word_lists(tokenized: TokenizedTexts) -> list[list[bytes]]:
    return [
        [tokenized.between(i, i + 1) for i in range(start, end)]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(texts)
def test_tokenization_matches_split_and_regex(batch):
    assert to_word_lists(TokenizedTexts.of(batch, NON_SPACE)) == [
        text.lower().split() for text in batch
    ]
    assert to_word_lists(TokenizedTexts.of(batch, ALPHANUMERIC)) == [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in batch
    ]


@given(
    st.lists(
        st.sampled_from(["a", "b", "a" * 8, "a" * 9, "a" * 16 + "b", "a" * 17, "a\x00"])
    ),
    st.integers(1, 7),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(tokens, ngram_size):
    hashes = TokenizedTexts.of([" ".join(tokens).encode()], NON_SPACE).gram_hashes(
        ngram_size
    )
    ngrams = [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(zip(ngrams, hashes)))
        == len(set(hashes[: len(ngrams)]))
    )


@given(texts, st.integers(1, 3), st.integers(0, 4))
def test_winnowing_selects_exactly_the_minimum_hashes_per_window(
    batch, ngram_size, extra_words
):
    tokenized = TokenizedTexts.of(batch, NON_SPACE)
    hashes = tokenized.gram_hashes(ngram_size) | np.uint64(1)
    windows = [
        range(i, i + extra_words + 1)
        for i in np.flatnonzero(tokenized.n_left >= ngram_size + extra_words)
    ]
    expected = {
        i for window in windows for i in window if hashes[i] == hashes[window].min()
    }
    assert set(tokenized.winnow(ngram_size, ngram_size + extra_words)[0]) == expected


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_ranges_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
