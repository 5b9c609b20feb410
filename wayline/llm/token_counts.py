"""Count tokens for a byte-level or SentencePiece BPE vocabulary without encoding most of the text.

These tokenizers split a text into pre-tokens, roughly words, and never merge across them. A text's token
count is therefore the sum of its pre-tokens' counts, which are resolved map-side with a two-tier lookup.
A broadcast hash table covers the frequent pre-tokens. The rest go through a per-worker LRU cache and are
encoded only on a cache miss. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import os
import re
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from wayline.llm import frequent
from wayline.llm.batches import BatchColumns, map_texts
from wayline.llm.frequent import PackedKeys, StringHashTable

DEFAULT_TOKENIZER_NAME = "byte_bpe_50k.json"
MAX_CACHE_ENTRIES = 400_000

_MAX_CACHED_BYTES = 64
_SPACE_MARK = "▁"
_NEVER_MATCH = b"(?!)"
_LETTER, _NUMBER, _OTHER, _SPACE, _EDGE, _UNKNOWN = range(6)

# Contraction suffixes that the byte-level pre-tokenizer splits into separate pre-tokens.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# A byte-level vocabulary maps bytes that are not visible Latin-1 characters to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points by probing the tokenizer once for each, since classes depend on its Unicode version."""
    pre_tokenize_str = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ).tolist():
        class_matches = [
            len(pre_tokenize_str(probe_char + chr(code_point))) == 1
            for probe_char in "a1!"
        ]
        _char_class_cache[code_point] = (
            class_matches.index(True) if any(class_matches) else _SPACE
        )
    return _char_class_cache[code_points]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = _classify_characters(np.arange(256))[data]
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _classify_characters(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


class PreTokens(NamedTuple):
    """Pre-token `i` is `data[starts[i]:ends[i]]`, and text `t` consists of pre-tokens `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def keys(self) -> PackedKeys:
        return frequent.pack_string_keys(
            self.data, self.starts, self.ends - self.starts
        )


def pre_tokenize(texts: Sequence[bytes]) -> PreTokens:
    """Split `texts` into contractions and runs of letters, numbers, other symbols or whitespace.

    The last whitespace character before non-whitespace is its own pre-token, or prefixes the next one if it is a space.
    """
    joined = b"\0".join([b"", *texts, b"\0\0"])
    data = np.frombuffer(joined, np.uint8)
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    classes = _classify_bytes(data)
    classes[offsets - 1] = classes[offsets[-1] :] = _EDGE
    is_start = np.concatenate([[True], classes[1:] != classes[:-1]])

    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        byte_matches = data[
            apostrophes[:, None] + np.arange(len(suffix))
        ] == np.frombuffer(suffix, np.uint8)
        match_starts = apostrophes[byte_matches.all(axis=1)]
        is_start[match_starts + 1], is_start[match_starts + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_start)
    is_text = classes[boundaries[:-1]] != _EDGE
    starts = boundaries[:-1][is_text]
    return PreTokens(
        joined, starts, boundaries[1:][is_text], np.searchsorted(starts, offsets)
    )


def cut_before_spaces(texts: Sequence[bytes], prefix: bytes) -> PreTokens:
    """Split `texts` into words that keep their leading spaces, after prepending `prefix` to each non-empty text."""
    texts = [
        text and prefix + text.replace(_SPACE_MARK.encode(), b" ") for text in texts
    ]
    joined = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return PreTokens(
        joined, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class Encoder(ABC):
    """The second lookup tier: the tokenizer's own BPE encoding, behind an LRU cache keyed by pre-token.

    Each match of `added_tokens` counts as one token, and `self.cut` pre-tokenizes the text between matches.
    """

    def __init__(
        self,
        pre_tokenizer: Callable[[Sequence[bytes]], PreTokens],
        added_tokens: Sequence[bytes] = (),
    ) -> None:
        self.cut = pre_tokenizer
        self.remembered = lru_cache(MAX_CACHE_ENTRIES)(self.encoded_length)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added_tokens = re.compile(
            b"|".join(map(re.escape, longest_first)) or _NEVER_MATCH
        )

    @abstractmethod
    def encoded_length(self, pre_token: bytes) -> int: ...

    def lengths(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        cached_length = self.remembered
        uncached_length = self.encoded_length
        spans = zip(starts.tolist(), ends.tolist())
        return [
            (cached_length if end - start <= _MAX_CACHED_BYTES else uncached_length)(
                data[start:end]
            )
            for start, end in spans
        ]


class ByteLevelEncoder(Encoder):
    """Encoder for byte-level `.json` files from the `tokenizers` library."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config["added_tokens"]
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        has_unsupported_flags = any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            not is_byte_level
            or has_unsupported_flags
            or config.get("normalizer")
            or config["model"].get("dropout")
        ):
            raise ValueError("This is not a plain byte-level tokenizer.")
        super().__init__(
            pre_tokenize, [token["content"].encode() for token in added_tokens]
        )
        self._tokenize = Tokenizer.from_buffer(definition).model.tokenize

    def encoded_length(self, pre_token: bytes) -> int:
        return len(
            self._tokenize(pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
        )


class SentencePieceEncoder(Encoder):
    """Encoder for `sentencepiece` BPE `.model` files that neither normalize text nor merge across words."""

    def __init__(self, definition: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = ModelProto.FromString(definition)
        normalizer = model.normalizer_spec
        normalizes_text = (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.escape_whitespaces
        )
        merges_across_words = any(
            _SPACE_MARK in entry.piece.lstrip(_SPACE_MARK) for entry in model.pieces
        )
        if (
            model.trainer_spec.model_type != TrainerSpec.BPE
            or normalizes_text
            or merges_across_words
        ):
            raise ValueError(
                "This is not a merging SentencePiece model that keeps texts unchanged and words apart."
            )
        super().__init__(
            partial(
                cut_before_spaces, prefix=b" " if normalizer.add_dummy_prefix else b""
            )
        )
        # The dummy prefix applies once per text, so it must not be added again for each word.
        normalizer.add_dummy_prefix = False
        self._encode = SentencePieceProcessor(
            model_proto=model.SerializeToString()
        ).encode

    def encoded_length(self, pre_token: bytes) -> int:
        return len(self._encode(pre_token.decode()))


_ENCODERS = {".json": ByteLevelEncoder, ".model": SentencePieceEncoder}


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer `definition` and the first lookup tier: token counts (`lengths`) for the pre-tokens in `table`."""

    kind: Callable[[bytes], Encoder]
    definition: bytes
    table: StringHashTable
    lengths: np.ndarray

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        capacity: int = frequent.DEFAULT_CAPACITY,
        sample_texts: int = frequent.SAMPLE_TEXTS,
    ) -> TokenCounter:
        """Build a counter tuned to `docs` from the tokenizer at `path`, or the default one in `TOKENIZER_DIR`.

        The lookup table holds at most `capacity` pre-tokens, about 33 bytes each. Counts are exact for any text.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_NAME))
        if file.suffix not in _ENCODERS:
            raise ValueError(
                f"Expected a {' or '.join(_ENCODERS)} file, not {file.name}."
            )
        encoder_cls = _ENCODERS[file.suffix]
        definition = file.read_bytes()
        encoder = encoder_cls(definition)
        pre_tokenizer = encoder.cut
        table = frequent.find_frequent_strings(
            docs, lambda texts: pre_tokenizer(texts).keys(), capacity, sample_texts
        )
        return cls(
            encoder_cls,
            definition,
            table,
            np.array([*map(encoder.encoded_length, table.strings()), 0], np.uint8),
        )

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, created lazily once per worker and reused across tasks."""
        return self.kind(self.definition)

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        segments_by_text = [self.encoder.added_tokens.split(text) for text in texts]
        pre_tokens = self.encoder.cut(
            [segment for segments in segments_by_text for segment in segments]
        )
        table_indices = self.table.find(pre_tokens.keys())
        lengths = self.lengths[table_indices].astype(np.int64)
        misses = np.flatnonzero(table_indices < 0)
        lengths[misses] = self.encoder.lengths(
            pre_tokens.data, pre_tokens.starts[misses], pre_tokens.ends[misses]
        )
        segment_offsets = np.cumsum([0, *map(len, segments_by_text)])
        cumulative_counts = np.concatenate([[0], np.cumsum(lengths)])[
            pre_tokens.bounds[segment_offsets]
        ]
        return np.diff(cumulative_counts) + np.diff(segment_offsets) - 1


def count_tokens(
    docs: DataFrame, counter: TokenCounter, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns with the UTF-8 size (`n_bytes`) and token count (`n_tokens`) of its `text`.

    Counts match the tokenizer's own library without BOS/EOS tokens, truncation or padding. A special token
    appearing in a text counts as one token with `tokenizers`, and as plain text with `sentencepiece`.
    A null text is treated as empty, and invalid UTF-8 as U+FFFD. Texts and words are never truncated.
    Every row is counted independently, including duplicates and rows with a null ID; empty input yields no rows.
    Other columns are ignored, and an output column replaces a `keep` column of the same name.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(replace(counter))

    def count_batch(texts: list[bytes]) -> BatchColumns:
        return {
            "n_bytes": [len(text) for text in texts],
            "n_tokens": broadcast_counter.value.count(texts),
        }

    return map_texts(docs, count_batch, "n_bytes bigint, n_tokens bigint", keep)
