"""Pre-filter a selective join with a Bloom filter so that most rows avoid the shuffle.

The other side's join keys are inserted into a size-bounded Bloom filter, which is broadcast. Rows that the filter
rejects have no match and stay in their input partition. Only the remaining rows go on to the join, which is
exact. A saturated filter therefore shuffles more rows but never changes the result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import store

# Number of 64-bit blocks. Gives a false positive rate of 1% at 2 million keys and 50% at 18 million.
N_BLOOM_BLOCKS = 1 << 19

_BITS_PER_KEY = 3


class BloomSplit(NamedTuple):
    """The result of a Bloom filter split. Every input row is in exactly one of the two DataFrames."""

    candidates: DataFrame
    unmatched: DataFrame


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_blocks


def _bit_mask(key_hash: Column) -> Column:
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_key: str,
    n_blocks: int = N_BLOOM_BLOCKS,
) -> BloomSplit:
    """Split `probe_df`, without shuffling it, into rows that may match `build_df` and rows that cannot.

    `join_key` must have the same type on both sides. At most `n_blocks` (index, bits) pairs are broadcast.
    """
    build_hash = F.xxhash64(build_df[join_key])
    probe_hash = F.xxhash64(probe_df[join_key])
    blocks = build_df.groupBy(_block_index(build_hash, n_blocks).alias("cell")).agg(
        F.bit_or(_bit_mask(build_hash)).alias("bits")
    )
    blocks = store(blocks, "sieve")
    joined = probe_df.join(
        F.broadcast(blocks),
        _block_index(probe_hash, n_blocks) == blocks["cell"],
        "left",
    )
    might_match = (
        blocks["bits"]
        .bitwiseAND(_bit_mask(probe_hash))
        .eqNullSafe(_bit_mask(probe_hash))
    )
    return BloomSplit(
        *(
            joined.where(condition).select(probe_df["*"])
            for condition in (might_match, ~might_match)
        )
    )
