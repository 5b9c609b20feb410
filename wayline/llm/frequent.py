"""An exact, compact hash table of a corpus's most frequent short strings, with vectorized lookups.

A few thousand strings account for most of any text. An operator precomputes and broadcasts its results for
those strings, and falls back to a slower path for the rest. The table's contents therefore affect only the
operator's performance, never its output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wayline.llm.batches import (
    SLICE_BYTES,
    BatchColumns,
    map_batches,
    chunk_ranges_by_size,
    sanitize_text,
)

DEFAULT_CAPACITY = 1 << 17
SAMPLE_TEXTS = 6000
MAX_KEY_BYTES = 15

_N_COUNTING_TASKS = 6
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LENGTHS = np.arange(MAX_KEY_BYTES + 2)
_LOW_MASKS = _BYTE_MASKS[np.minimum(_LENGTHS, 8)]
_HIGH_MASKS = _BYTE_MASKS[np.clip(_LENGTHS - 8, 0, 7)]
_LENGTH_MARKS = _LENGTHS.astype(np.uint64) << 56
_COUNTS_SCHEMA = pa.schema({"low": pa.int64(), "high": pa.int64(), "count": pa.int64()})

# (low, high) uint64 arrays: low holds a string's first eight bytes, high holds the next seven and the length.
PackedKeys = tuple[np.ndarray, np.ndarray]


def pack_string_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> PackedKeys:
    """Pack the strings at `starts` in `data` into keys. Strings over `MAX_KEY_BYTES` never match a table entry."""
    u64_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))
    lengths = np.minimum(lengths, MAX_KEY_BYTES + 1)
    return (
        u64_view[starts] & _LOW_MASKS[lengths],
        u64_view[starts + 8] & _HIGH_MASKS[lengths] | _LENGTH_MARKS[lengths],
    )


def _hash_to_slots(keys: PackedKeys, n_slots: int) -> np.ndarray:
    low, high = keys
    hashes = (low ^ (low >> 29) ^ high * np.uint64(0xBF58476D1CE4E5B9)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return (hashes >> (65 - n_slots.bit_length())).view(np.int64)


@dataclass(frozen=True)
class StringHashTable:
    """Maps strings to zero-based ids. Keys contain the full string, so lookups have no false positives.

    Each entry in `slots` is an id, or -1 if empty. Collisions are resolved by linear probing.
    """

    low: np.ndarray
    high: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: PackedKeys) -> StringHashTable:
        """Build a table from distinct `keys`. When keys collide on a slot, the earlier key takes precedence."""
        slots = np.full(2 << len(keys[0]).bit_length(), -1, np.int32)
        pending = np.arange(len(keys[0]))
        positions = _hash_to_slots(keys, len(slots))
        while len(pending):
            target_slots, first_indices = np.unique(positions, return_index=True)
            is_free = slots[target_slots] < 0
            slots[target_slots[is_free]] = pending[first_indices[is_free]]
            is_pending = slots[positions] != pending
            pending = pending[is_pending]
            positions = (positions[is_pending] + 1) % len(slots)
        return cls(*keys, slots)

    def strings(self) -> list[bytes]:
        packed = np.stack([self.low, self.high], axis=1).astype("<u8").tobytes()
        return [
            packed[start : start + packed[start + MAX_KEY_BYTES]]
            for start in range(0, len(packed), 16)
        ]

    def find(self, keys: PackedKeys) -> np.ndarray:
        """Return the id of each key, or -1 if it is not in the table."""
        low, high = keys
        positions = _hash_to_slots(keys, len(self.slots))
        ids = self.slots[positions]
        if not len(self.low):
            return ids
        pending = np.flatnonzero(
            (ids >= 0) & ((self.low[ids] != low) | (self.high[ids] != high))
        )
        while len(pending):
            positions[pending] += 1
            ids[pending] = probed = self.slots[positions[pending] % len(self.slots)]
            pending = pending[
                (probed >= 0)
                & (
                    (self.low[probed] != low[pending])
                    | (self.high[probed] != high[pending])
                )
            ]
        return ids


def _top_counts(counts: pa.Table, n: int) -> pa.Table:
    totals = counts.group_by(["low", "high"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    totals = totals.select(["low", "high", "count_sum"]).rename_columns(
        _COUNTS_SCHEMA.names
    )
    return totals.sort_by([("count", "descending")]).slice(0, n)


def find_frequent_strings(
    docs: DataFrame,
    extract_keys: Callable[[list[bytes]], PackedKeys],
    capacity: int,
    sample_size: int,
) -> StringHashTable:
    """Build a table of up to `capacity` of the most frequent strings that `extract_keys` finds in a sample of `docs`.

    About `sample_size` whole texts are sampled from across `docs`, and a string must occur at least twice. A few
    tasks count the sample, each returning at most `capacity` strings. The extracted strings are never shuffled.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        counts = _COUNTS_SCHEMA.empty_table()
        for batch in batches:
            for start, stop in chunk_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), 2 * SLICE_BYTES
            ):
                low, high = extract_keys(batch["text"][start:stop].to_pylist())
                is_short = high < _LENGTH_MARKS[-1]
                columns = [
                    low[is_short].view(np.int64),
                    high[is_short].view(np.int64),
                    np.ones(is_short.sum(), np.int64),
                ]
                counts = _top_counts(
                    pa.concat_tables(
                        [counts, pa.table(columns, schema=_COUNTS_SCHEMA)]
                    ),
                    capacity,
                )
        yield {name: counts[name].to_numpy() for name in _COUNTS_SCHEMA.names}

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    texts = sample.select(sanitize_text().cast("binary").alias("text")).repartition(
        _N_COUNTING_TASKS
    )
    top_keys = _top_counts(
        map_batches(
            texts, count_keys, "low bigint, high bigint, count bigint"
        ).toArrow(),
        capacity,
    )
    top_keys = top_keys.filter(pc.field("count") > 1)
    return StringHashTable.of(
        (
            top_keys["low"].to_numpy().view(np.uint64),
            top_keys["high"].to_numpy().view(np.uint64),
        )
    )
