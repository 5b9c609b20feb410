"""Encode conversations as token sequences with a loss mask, for supervised fine-tuning.

Each turn's text is tokenized separately, and the template's markers are inserted between turns as
special token ids. Input text therefore cannot produce a special token, and no token spans a mask boundary.
The mask is the prefix sum of a difference array: +1 where an assistant's text starts and -1 where it ends.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import floor_div
from wayline.llm.batches import BatchColumns, to_list_array, map_batches, sanitize_text
from wayline.operators.ordered import SkewAwareWindow, running_sum

DEFAULT_RANKS_NAME = "byte_bpe_multi_50k.tiktoken"
PART_BYTES = 1 << 20

# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# tiktoken overflows its stack on a very long whitespace run unless the run ends the text. To avoid this, split
# the text before the last character of the run, where the pre-tokenization pattern would split it anyway.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{10000,}})(?={_WHITESPACE}[\S\x1c-\x1f])"
)
_TURN_OVERHEAD_BYTES = 16
_MIN_TURNS_PER_PARTITION = 2000

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers for each role. An unlisted role's name goes between the first two markers of `other`."""

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        suffixes = [marker[1:] for marker in self.markers]
        if (
            len(set(self.markers)) < len(self.markers)
            or not all(suffixes)
            or "\\" in "".join(self.markers)
        ):
            raise ValueError(
                "Markers must differ, have two characters at least, and hold no backslash."
            )
        if first_chars & set("".join(suffixes)):
            raise ValueError(
                "A character that begins a marker must not occur further on in one."
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return (
            self.begin,
            *(marker for _, *pair in self.roles for marker in pair),
            *self.other,
        )

    @cached_property
    def _lookalike(self) -> re.Pattern:
        """Regex matching a marker's first character and any backslashes between it and the rest of the marker."""
        patterns = (
            rf"{re.escape(marker[0])}\\*+(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        r"""Escape markers in `text`: `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`. Other text is unchanged."""
        return self._lookalike.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].removesuffix("\\"), text)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and a byte-level vocabulary in `tiktoken` format. Marker ids follow the vocabulary's ids."""

    ranks: bytes
    template: ChatTemplate = ChatTemplate()

    @classmethod
    def load(
        cls, path: str | None = None, template: ChatTemplate = ChatTemplate()
    ) -> ChatFormat:
        """Load the vocabulary from `path`, defaulting to `DEFAULT_RANKS_NAME` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_NAME)
            ).read_bytes(),
            template,
        )


class ConversationEncoder:
    """Encodes conversations as token ids and loss masks, and decodes them again."""

    def __init__(self, chat_format: ChatFormat) -> None:
        self._template = chat_format.template
        entries = (
            line.rpartition(b" ") for line in chat_format.ranks.splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self.first_reserved + i
            for i, marker in enumerate(self._template.markers)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )
        self._around = {
            role: (self.reserved[start], self.reserved[end])
            for role, start, end in self._template.roles
        }

    def _encode(self, text: str) -> list[int]:
        chunks = _LONG_WHITESPACE_RUN.split(self._template.escape(text))
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]

    def _decode(self, ids: np.ndarray) -> str:
        return self._template.unescape(self.encoding.decode(ids.tolist()))

    def assemble(
        self, turns: Sequence[Turn], *, is_first: bool, learn_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for `turns`."""
        segments, segment_mask = [[self.reserved[self._template.begin]] * is_first], [
            False
        ]
        for role, text in turns:
            if role in self._around:
                start, end = self._around[role]
                header = [start]
            else:
                start, role_end, end = (
                    self.reserved[marker] for marker in self._template.other
                )
                header = [start, *self._encode(role), role_end]
            is_target = role == self._template.learned_role
            segments += [header, self._encode(text), [end]]
            segment_mask += [False, is_target, is_target and learn_end]
        offsets = np.cumsum([0, *map(len, segments)])
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        np.add.at(deltas, offsets[:-1][segment_mask], 1)
        np.add.at(deltas, offsets[1:][segment_mask], -1)
        return (
            np.array([token for segment in segments for token in segment], np.int32),
            np.cumsum(deltas[:-1]) > 0,
        )

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode `ids` into (role, text) turns, splitting on the markers."""
        role_by_id = {start: role for role, (start, _) in self._around.items()}
        role_start, role_end, _ = (
            self.reserved[marker] for marker in self._template.other
        )
        marker_positions = np.flatnonzero(ids >= self.first_reserved)
        turns = []
        for open_pos, close_pos in zip(marker_positions, marker_positions[1:]):
            if ids[open_pos] == role_start:
                role_by_id[role_end] = self._decode(ids[open_pos + 1 : close_pos])
            elif ids[open_pos] in role_by_id:
                turns.append(
                    (
                        role_by_id[ids[open_pos]],
                        self._decode(ids[open_pos + 1 : close_pos]),
                    )
                )
        return turns

    def masked_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the tokens selected by `mask`, including markers. Each contiguous span is unescaped separately."""
        boundaries = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        return "".join(
            self._decode(ids[start:end]) for start, end in boundaries.reshape(-1, 2)
        )


@lru_cache(maxsize=1)
def assembler(chat_format: ChatFormat) -> ConversationEncoder:
    """Return the encoder for `chat_format`, cached so that a worker reuses it across tasks."""
    return ConversationEncoder(chat_format)


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Group each conversation's ordered `turns` into parts, bucketing their start offsets by `part_bytes`."""
    cleaned = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("lacks_turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    n_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    window = SkewAwareWindow.of(
        cleaned,
        ["conv_id"],
        cleaned.columns[1:],
        min_piece_rows=_MIN_TURNS_PER_PARTITION,
    )
    with_offsets = window.add(end=running_sum(n_bytes)).rows
    return with_offsets.groupBy(
        "conv_id", floor_div(F.col("end") - n_bytes, part_bytes).alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct("end", "role", "text"))).alias("turns"))


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat,
    *,
    learn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize conversations, returning `conv_id`, `part`, `token_ids`, `loss_mask` and the decoded `text`.

    `turns` must have the columns `conv_id`, `turn`, `role` and `text`. The mask covers the assistant's texts,
    plus their end markers if `learn_end` is set. Each conversation yields one row with `part` 0 unless it
    exceeds `part_bytes`, in which case it is split at turn boundaries. Concatenating its rows in `part`
    order gives the full conversation.

    A null role or text is treated as an empty string. Ties on `turn` are broken by role and text, null
    `turn` values sort last, and duplicate rows are kept as repeated turns. Rows with a null `conv_id`
    form one conversation. Empty input returns an empty DataFrame.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        encoder = assembler(chat_format)
        for batch in filter(len, batches):
            conversations = (
                [(turn["role"], turn["text"]) for turn in row]
                for row in batch["turns"].to_pylist()
            )
            sequences = [
                encoder.assemble(part_turns, is_first=part == 0, learn_end=learn_end)
                for part, part_turns in zip(batch["part"].to_pylist(), conversations)
            ]
            lengths = [len(ids) for ids, _ in sequences]
            yield {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "token_ids": to_list_array(
                    np.concatenate([ids for ids, _ in sequences]), lengths
                ),
                "loss_mask": to_list_array(
                    np.concatenate([mask for _, mask in sequences]), lengths
                ),
                "text": [encoder.encoding.decode(ids.tolist()) for ids, _ in sequences],
            }

    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part bigint, token_ids array<int>, loss_mask array<boolean>, text string"
    return map_batches(_split_conversations(turns, part_bytes), encode_batches, schema)


def decode_conversations(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the output of `format_conversations` from its token ids and loss mask.

    Each row gets its `turns` (`role`, `text`), the `loss_text` selected by the mask, and its `text` length, `n_chars`.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        encoder = assembler(chat_format)
        for batch in batches:
            token_ids, masks = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("token_ids", "loss_mask")
            )
            yield {
                **{name: batch[name] for name in ("conv_id", "part", "n_chars")},
                "turns": [encoder.turns(ids) for ids in token_ids],
                "loss_text": [
                    encoder.masked_text(ids, mask)
                    for ids, mask in zip(token_ids, masks)
                ],
            }

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return map_batches(
        formatted.select(
            "conv_id",
            "part",
            "token_ids",
            "loss_mask",
            F.length("text").cast("bigint").alias("n_chars"),
        ),
        decode_batches,
        f"conv_id {id_type}, part bigint, turns array<struct<role: string, text: string>>, "
        "loss_text string, n_chars bigint",
    )
