"""Group near-duplicate documents by SimHash, using a byte-position index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index maps
each (position, byte) to its fingerprints. Pairs that share at least that many posting lists become
candidates, which are then verified by exact Hamming distance.

A single index over the corpus would have only 2,048 posting lists, each with 1/256 of all documents. It is
therefore sharded on the first few bytes in which a pair matches, using more bytes for a larger corpus. Every
pair within the distance shares at least one shard, regardless of the number of bytes used.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wayline.llm.batches import map_texts, row_key, store, exclude_rows
from wayline.llm.buckets import BLOCK_ROWS, find_bucket_components
from wayline.llm.words import concat_ranges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_N_BYTES = 8
_SHARD_ROWS = 16
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed integer: the bits set in over half of its XXH64 shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    normalized = b" ".join(words)
    ends = np.append(
        np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")), len(normalized)
    )
    starts = np.append(0, ends[:-1] + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(ends), _SHINGLE_BATCH_SIZE):
        spans = zip(
            *(
                offsets[batch_start : batch_start + _SHINGLE_BATCH_SIZE].tolist()
                for offsets in (starts, ends)
            )
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), "little", signed=True
    )


def close_pairs(
    fingerprints: pa.Array, bounds: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs within each shard whose Hamming distance is at most `max_distance`."""
    simhashes = fingerprints.to_numpy().view(np.uint64)
    rows = np.arange(len(simhashes))
    shard_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    candidate_pairs = []
    for byte in simhashes.view(np.uint8).reshape(-1, _N_BYTES).T:
        terms = shard_ids * 256 + byte
        postings = np.argsort(terms, kind="stable")
        n_following = (
            np.searchsorted(terms[postings], terms[postings], side="right") - rows - 1
        )
        candidate_pairs.append(
            np.repeat(postings, n_following) * len(rows)
            + postings[concat_ranges(rows + 1, n_following)]
        )
    pairs, n_shared_bytes = np.unique(
        np.concatenate(candidate_pairs), return_counts=True
    )
    left, right = np.divmod(pairs[n_shared_bytes >= _N_BYTES - max_distance], len(rows))
    is_close = np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
    return left[is_close], right[is_close]


def build_shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return all masks selecting k of the first d + k bytes. A pair within distance d matches under at least one."""
    n_bytes = min(2, _N_BYTES - max_distance)
    while (
        n_bytes < _N_BYTES - max_distance
        and n_fingerprints > _SHARD_ROWS * 256**n_bytes
    ):
        n_bytes += 1
    byte_combinations = combinations(range(max_distance + n_bytes), n_bytes)
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in byte_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint` (bigint) and `component_id` (its component's lowest ID).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as
    one shingle; a null or blank text has fingerprint 0 and is matched like any other. Fingerprints are
    deduplicated before comparison, so a group of exact duplicates costs the same as one text.
    Duplicate rows each get an output row. Rows with a null ID are not matched and have no component.
    Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_N_BYTES - 1}, or no byte is sure to agree."
        )
    fingerprints = map_texts(
        docs.select("doc_id", "text", row_key(docs).alias("row_key")),
        lambda texts: {
            "fingerprint": [fingerprint(text, shingle_words) for text in texts]
        },
        "fingerprint bigint",
        ["doc_id", "row_key"],
    )
    fingerprints = store(fingerprints, "fingerprints")
    with_id = fingerprints.where(F.col("doc_id").isNotNull())
    nodes = store(
        with_id.groupBy("fingerprint").agg(
            F.min("doc_id").cast("bigint").alias("node")
        ),
        "distinct",
    )

    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_shard_masks(nodes.count(), max_distance)
        )
    )
    shard_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    members = nodes.select("*", F.explode(masks).alias("mask")).select(
        shard_key.alias("bucket"), "node", F.col("fingerprint").alias("payload")
    )
    components = find_bucket_components(
        members, partial(close_pairs, max_distance=max_distance), block_rows=block_rows
    )

    component_id = F.coalesce("component", "node").alias("id")
    labels = nodes.join(components, "node", "left").select("fingerprint", component_id)
    return fingerprints.join(store(labels, "components"), "fingerprint", "left").select(
        *fingerprints.columns,
        F.when(F.col("doc_id").isNotNull(), F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Deduplicate `docs`, keeping the unchanged row with the lowest `doc_id` per `group_near_duplicates` group.

    Rows with a null ID are kept. Rows with the same ID and text are reduced to one.
    """
    groups = group_near_duplicates(docs, **kwargs)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    key_stats = groups.groupBy("row_key").agg(
        F.bool_and(is_canonical).alias("stays"), F.count("*").alias("n_rows")
    )
    duplicate_keys = store(
        key_stats.where(~F.col("stays") | (F.col("n_rows") > 1)), "duplicates"
    )
    unique_docs = exclude_rows(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.where("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    exact_duplicates = docs.join(
        repeated_canonical_keys,
        row_key(docs) == repeated_canonical_keys["row_key"],
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
