"""Encode and decode text with a SentencePiece BPE model, matching that library's output exactly.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
concatenated text. The encoder therefore takes the longest token at each position, found by an Aho-Corasick
automaton, and backtracks to shorter ones when it is incompatible with the previous token. Dead-end positions
are marked in a bitfield and never revisited, which makes the search linear in the length of the text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayline.llm.batches import (
    BatchColumns,
    to_list_array,
    map_batches,
    map_texts,
    quote_identifier,
)

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

# Piece types in a SentencePiece model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_SPACE_MARK = "▁"
_NO_TOKEN = -1
_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_LENGTH = 64

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


@dataclass(frozen=True)
class SentencePieceModel:
    """The contents of a model file, indexed by token id, with whitespace markers converted to spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    adds_space: bool
    unknown_text: str

    @classmethod
    def load(cls, path: str | None = None) -> SentencePieceModel:
        """Load the model at `path`, or the default model in the `TOKENIZER_DIR` directory."""
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = ModelProto.FromString(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
            ).read_bytes()
        )
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        pieces = tuple(piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces)
        kinds = tuple(piece.type for piece in model.pieces)
        normal_pieces = {piece for piece, kind in zip(pieces, kinds) if kind == _NORMAL}
        requirements = {
            "the BPE type with byte fallback": trainer.model_type == TrainerSpec.BPE
            and trainer.byte_fallback,
            "no normalization": not (
                normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            ),
            "no user-defined or unused pieces": set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "spaces only at the start of a piece": not any(
                " " in piece.lstrip(" ") for piece in normal_pieces
            ),
            "a piece for every character of a piece": set("".join(normal_pieces))
            <= normal_pieces,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model must have {' and '.join(unmet)}.")
        scores = tuple(piece.score for piece in model.pieces)
        bos_eos_ids = (trainer.bos_id, trainer.eos_id)
        return cls(
            pieces,
            scores,
            kinds,
            *bos_eos_ids,
            normalizer.add_dummy_prefix,
            trainer.unk_surface,
        )


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text at boundaries no piece can span: before spaces and around punctuation runs.

    Punctuation is the period, the newline, and every character transitively adjacent to them within pieces.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece.lstrip(" "))}
    punctuation = set(".\n")
    while (
        new_chars := {
            char
            for pair in bigrams
            if not punctuation.isdisjoint(pair)
            for char in pair
        }
        - punctuation
    ):
        punctuation |= new_chars
    char_class = re.escape("".join(sorted(punctuation)))
    return re.compile(f" *+(?:[^ {char_class}]+|[{char_class}]+)| +")


class _BoundedCache(dict):
    """Memoizes a function for short keys, and clears all entries when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: Sequence) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self._function(key)
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = value
        return value


class SentencePieceCodec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model
        vocab = {
            piece: token
            for token, piece in enumerate(model.pieces)
            if model.kinds[token] == _NORMAL
        }
        self._scores = {piece: model.scores[token] for piece, token in vocab.items()}
        self._characters = frozenset(piece for piece in vocab if len(piece) == 1)
        self._lengths = [len(piece) for piece in model.pieces]
        self._shorter = [
            next(
                (
                    vocab[piece[:n]]
                    for n in range(len(piece) - 1, 0, -1)
                    if piece[:n] in vocab
                ),
                _NO_TOKEN,
            )
            for piece in model.pieces
        ]
        self._automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            self._automaton.add_word(piece, (len(piece) - 1, token))
        self._automaton.make_automaton()

        byte_values = {
            t: int(piece[1:-1], 16)
            for t, piece in enumerate(model.pieces)
            if model.kinds[t] == _BYTE
        }
        self._byte_ids = {value: token for token, value in byte_values.items()}
        special_surfaces = {_CONTROL: "", _UNKNOWN: model.unknown_text}
        surfaces = [
            special_surfaces.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surfaces = pa.array(
            [
                bytes([byte_values[t]]) if t in byte_values else s
                for t, s in enumerate(surfaces)
            ]
        )
        self._kinds = np.array(model.kinds, np.uint8)
        self._word = _build_pretokenizer_pattern(vocab)
        self._fits = _BoundedCache(self._remerges)
        self._words = _BoundedCache(self._encode_word)

    def merge(self, text: str) -> list[str]:
        """Run reference BPE: merge the highest-scoring adjacent pair, leftmost first, until no merges remain."""
        symbols = list(text)
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            merges = [
                (-self._scores[pair], pos)
                for pos, pair in pairs
                if pair in self._scores
            ]
            if not merges:
                return symbols
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _remerges(self, token_pair: tuple[int, int]) -> bool:
        pieces = [
            self._model.pieces[token] for token in token_pair if token != _NO_TOKEN
        ]
        return self.merge("".join(pieces)) == pieces

    def _backtrack(self, text: str) -> list[int]:
        """Tokenize a `text` whose characters are all in the vocabulary."""
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._fits
        longest_match = [_NO_TOKEN] * (len(text) + 1)
        for last_pos, (offset, token) in self._automaton.iter(text):
            longest_match[last_pos - offset] = token

        dead_ends = bytearray(len(text) // 8 + 1)
        tokens = [_NO_TOKEN]
        pos = 0
        token = longest_match[0]
        while pos < len(text):
            if token == _NO_TOKEN:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= lengths[token]
                token = longest_prefix[token]
                continue
            end = pos + lengths[token]
            if (
                not dead_ends[end >> 3] >> (end & 7) & 1
                and is_compatible[tokens[-1], token]
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return tokens[1:]

    def _encode_word(self, word: str) -> bytes:
        if self._characters.issuperset(word):
            return array("i", self._backtrack(word)).tobytes()
        tokens = array("i")
        for in_vocab, characters in groupby(word, self._characters.__contains__):
            segment = "".join(characters)
            tokens.extend(
                self._backtrack(segment)
                if in_vocab
                else map(self._byte_ids.get, segment.encode())
            )
        return tokens.tobytes()

    def encode(self, texts: Sequence[str], *, with_ends: bool = True) -> pa.ListArray:
        """Return the token ids of each text. Pieces never cross word boundaries, so encodings are cached per word."""
        model = self._model
        bos, eos = (
            array("i", [token] * with_ends).tobytes()
            for token in (model.begin_id, model.end_id)
        )
        encoded = []
        for text in texts:
            words = self._word.findall(
                " " * (model.adds_space and text != "") + text.replace(_SPACE_MARK, " ")
            )
            encoded.append(bos + b"".join(map(self._words.__getitem__, words)) + eos)
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            [len(tokens) // 4 for tokens in encoded],
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. A byte token that is not part of a valid character becomes U+FFFD."""
        row_offsets = np.append(
            0, np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        )
        ids = token_ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            self._model.kinds.index(_UNKNOWN),
        )
        kinds = self._kinds[ids]
        surfaces = self._surfaces.take(ids)
        byte_offsets = np.frombuffer(surfaces.buffers()[1], np.int32)
        data = surfaces.buffers()[2].to_pybytes()
        control_indices = np.flatnonzero(kinds == _CONTROL)
        texts = []
        for start, stop in zip(row_offsets, row_offsets[1:]):
            while start < stop and kinds[start] == _CONTROL:
                start += 1
            # Split at control tokens, because bytes on either side of one never combine into a character.
            splits = byte_offsets[
                [
                    start,
                    *control_indices[
                        slice(*np.searchsorted(control_indices, [start, stop]))
                    ],
                    stop,
                ]
            ]
            text = "".join(
                data[a:b].decode(errors="replace_each_byte")
                for a, b in zip(splits, splits[1:])
            )
            has_dummy_prefix = (
                self._model.adds_space and start < stop and kinds[start] == _NORMAL
            )
            texts.append(text.removeprefix(" ") if has_dummy_prefix else text)
        return texts


@lru_cache(maxsize=1)
def codec(model: SentencePieceModel) -> SentencePieceCodec:
    """Return the codec for `model`. Each worker reuses it, along with its caches, across tasks."""
    return SentencePieceCodec(model)


def _pack_token_ids(token_ids: pa.ListArray) -> list[bytes]:
    return [
        ids.astype("<u4").tobytes() for ids in token_ids.to_numpy(zero_copy_only=False)
    ]


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    *,
    with_ends: bool = True,
    outputs: Sequence[str] = ("token_ids",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full `text`, with BOS and EOS ids by default, and pass through the `keep` columns.

    A single pass computes any of these `outputs`: the `token_ids` array; `packed_ids`, the same ids as
    little-endian 32-bit integers, the format of training files; and `decoded`, the text they decode to.

    A null or empty text produces only the BOS and EOS ids. Rows are encoded independently, including duplicates,
    and an empty input returns no rows.
    """

    def encode_batch(texts: list[bytes]) -> BatchColumns:
        tokenizer = codec(model)
        token_ids = tokenizer.encode(
            [text.decode() for text in texts], with_ends=with_ends
        )
        converters = {
            "token_ids": lambda ids: ids,
            "packed_ids": _pack_token_ids,
            "decoded": tokenizer.decode,
        }
        return {name: converters[name](token_ids) for name in outputs}

    return map_texts(
        docs,
        encode_batch,
        ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs),
        keep,
    )


def decode(
    encoded: DataFrame, model: SentencePieceModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` into `text`, and pass through the `keep` columns.

    A null list decodes to an empty string. Null or out-of-vocabulary ids are treated as the unknown token.
    """
    keep_fields = [encoded.schema[name] for name in keep if name != "text"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for *keep_columns, token_ids in (batch.columns for batch in batches):
            columns = {
                field.name: column for field, column in zip(keep_fields, keep_columns)
            }
            yield {**columns, "text": codec(model).decode(token_ids)}

    rows = encoded.select(
        *(quote_identifier(field.name) for field in keep_fields),
        F.col("token_ids").cast("array<int>").alias("ids"),
    )
    return map_batches(
        rows,
        decode_batches,
        StructType([*keep_fields, StructField("text", StringType())]),
    )
