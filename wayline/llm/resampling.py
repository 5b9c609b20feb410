"""Select documents that resemble a target corpus using importance resampling (Xie et al., "DSIR", 2023).

Word n-grams of length one to three are hashed into buckets with CRC-32. Each bucket gets the log ratio of its
relative frequency in the target to that in the corpus, and a document's weight is the sum over its features.
Taking the top weights after adding Gumbel noise samples without replacement in proportion to importance.

Hashing splits the vocabulary into a frequent head and a long tail. The head is broadcast. It stores the
precomputed CRC, and thus the bucket, of frequent unigrams and bigrams, plus a state per word that appends it to
any n-gram without rehashing its bytes. Only tail words are hashed directly. Both paths give the exact bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm import frequent
from wayline.llm.batches import (
    SLICE_BYTES,
    BatchColumns,
    map_batches,
    map_texts,
    quote_identifier,
    chunk_ranges_by_size,
    store,
    sanitize_text,
)
from wayline.llm.frequent import (
    MAX_KEY_BYTES,
    PackedKeys,
    StringHashTable,
    pack_string_keys,
)
from wayline.llm.sieve import split_by_bloom_filter
from wayline.llm.words import ALPHANUMERIC, TokenizedTexts
from wayline.operators.ordered import SkewAwareWindow, running_count

N_BUCKETS = 10_000
MAX_NGRAM_WORDS = 3
MIN_WORDS = 20

# Log ratios and noise are fixed-point integers (thousandths), so sums do not depend on summation order.
_FIXED_POINT_SCALE = 1000
_MIN_CHUNK_ROWS = 200

# Spark's quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def _build_crc_shift_table(n_bytes: int, byte_index: int) -> list[int]:
    zeros = bytes(n_bytes)
    return [
        zlib.crc32(zeros, value << 8 * byte_index) ^ zlib.crc32(zeros)
        for value in range(256)
    ]


# CRC-32 is linear: the CRC of `a + b` is the CRC of `b` XORed with the contribution of each byte of the CRC of `a`,
# shifted by the length of `b`. These tables index the contributions by byte position, then by length and byte value.
_CRC_SHIFT_TABLES = np.array(
    [
        [
            _build_crc_shift_table(n_bytes, byte_index)
            for n_bytes in range(MAX_KEY_BYTES + 2)
        ]
        for byte_index in range(4)
    ],
    np.uint32,
).reshape(4, -1)


class _WordBuffer(NamedTuple):
    """A buffer of words, each preceded by a single space, so that any n-gram is a slice of `data`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> _WordBuffer:
        data = np.frombuffer(words.data, np.uint8)
        lengths = words.ends - words.starts
        keep_mask = data != ord(" ")
        keep_mask[words.starts - 1] = True
        ends = np.cumsum(lengths + 1)
        return cls(data[keep_mask].tobytes(), ends - lengths, ends)

    def word_keys(self) -> PackedKeys:
        return pack_string_keys(self.data, self.starts, self.ends - self.starts)

    def pair_keys(self) -> PackedKeys:
        return pack_string_keys(
            self.data, self.starts[:-1], self.ends[1:] - self.starts[:-1]
        )


def _unigram_and_bigram_keys(texts: list[bytes]) -> PackedKeys:
    word_buffer = _WordBuffer.of(TokenizedTexts.of(texts, ALPHANUMERIC))
    low, high = map(
        np.concatenate, zip(word_buffer.word_keys(), word_buffer.pair_keys())
    )
    return low, high


@dataclass(frozen=True)
class HeadVocabulary:
    """A `table` of frequent unigrams and bigrams, with their `crcs` and `states` (CRCs with a leading space)."""

    table: StringHashTable
    crcs: np.ndarray
    states: np.ndarray
    n_buckets: int

    @classmethod
    def of(cls, table: StringHashTable, n_buckets: int = N_BUCKETS) -> HeadVocabulary:
        strings = [*table.strings(), b""]
        crcs, states = (
            [zlib.crc32(prefix + string) for string in strings]
            for prefix in (b"", b" ")
        )
        return cls(
            table, np.array(crcs, np.uint32), np.array(states, np.uint32), n_buckets
        )

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        n_buckets: int = N_BUCKETS,
        *,
        capacity: int = frequent.DEFAULT_CAPACITY,
        sample_texts: int = frequent.SAMPLE_TEXTS,
    ) -> HeadVocabulary:
        """Build a vocabulary of at most `capacity` entries, about 40 bytes each. Buckets are exact for any text."""
        return cls.of(
            frequent.find_frequent_strings(
                docs, _unigram_and_bigram_keys, capacity, sample_texts
            ),
            n_buckets,
        )

    def buckets(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram starting at each word, or `n_buckets` if it overruns its text."""
        for n_words, crcs in enumerate(self._run_crcs(_WordBuffer.of(words)), 1):
            buckets = np.full(len(words.starts), self.n_buckets)
            np.copyto(
                buckets[: len(crcs)],
                crcs % self.n_buckets,
                where=words.n_left[: len(crcs)] >= n_words,
            )
            yield buckets

    def _run_crcs(self, word_buffer: _WordBuffer) -> Iterator[np.ndarray]:
        """Yield the CRCs of unigrams, bigrams and so on, computing each length incrementally from the previous one."""
        data, starts, ends = word_buffer
        word_ids = self.table.find(word_buffer.word_keys())
        tail_indices = np.flatnonzero(word_ids < 0)
        tail_words = [
            data[start - 1 : end]
            for start, end in zip(
                starts[tail_indices].tolist(), ends[tail_indices].tolist()
            )
        ]
        states = self.states[word_ids]
        table_offsets = np.minimum(ends - starts + 1, MAX_KEY_BYTES + 1) << 8

        crcs = self.crcs[word_ids]
        crcs[tail_indices] = [zlib.crc32(word[1:]) for word in tail_words]
        yield crcs
        for prefix_len in range(1, MAX_NGRAM_WORDS):
            prefix_crcs = crcs[:-1]
            ngram_ids = (
                self.table.find(word_buffer.pair_keys())
                if prefix_len == 1
                else np.full(len(prefix_crcs), -1)
            )
            crcs = self.crcs[ngram_ids]
            misses = np.flatnonzero(ngram_ids < 0)
            crcs[misses] = _combine_crcs(
                prefix_crcs[misses],
                table_offsets[misses + prefix_len],
                states[misses + prefix_len],
            )
            n_skipped = np.searchsorted(tail_indices, prefix_len)
            misses = tail_indices[n_skipped:] - prefix_len
            crcs[misses] = list(
                map(zlib.crc32, tail_words[n_skipped:], prefix_crcs[misses].tolist())
            )
            yield crcs


def _combine_crcs(
    crcs: np.ndarray, table_offsets: np.ndarray, states: np.ndarray
) -> np.ndarray:
    for byte_index, shift_table in enumerate(_CRC_SHIFT_TABLES):
        states = states ^ shift_table[table_offsets + (crcs >> 8 * byte_index & 255)]
    return states


def _count_features_by_bucket(
    docs: DataFrame, broadcast_vocab: Broadcast
) -> np.ndarray:
    """Count the features of `docs` per bucket. Each task emits its totals once, regardless of its input size."""
    n_buckets = broadcast_vocab.value.n_buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for batch in batches:
            for start, stop in chunk_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                for buckets in broadcast_vocab.value.buckets(
                    TokenizedTexts.of(
                        batch["text"][start:stop].to_pylist(), ALPHANUMERIC
                    )
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts[:-1])
        yield {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}

    partial_counts = map_batches(
        docs.select(sanitize_text().cast("binary").alias("text")),
        count_partition,
        "bucket bigint, count bigint",
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def _compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log frequency ratio, with add-one smoothing, in integer thousandths."""
    source, target = source + 1.0, target + 1.0
    ratios = target * source.sum() / (source * target.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()],
        np.int64,
    )


@dataclass(frozen=True)
class FeatureCounts:
    """Exact per-bucket feature `totals` of a corpus. They are additive, so new loads can be counted incrementally."""

    totals: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, vocab: HeadVocabulary) -> FeatureCounts:
        return cls(
            _count_features_by_bucket(
                docs, docs.sparkSession.sparkContext.broadcast(vocab)
            )
        )

    def __add__(self, other: FeatureCounts) -> FeatureCounts:
        return FeatureCounts(self.totals + other.totals)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame | FeatureCounts,
    vocab: HeadVocabulary | None = None,
    *,
    corpus: FeatureCounts | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, `n_words`, `n_features` and log importance `weight` in thousandths.

    Both DataFrames need a `text` column. All texts are counted without truncation, including duplicate rows
    and repeated features. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    A null or empty text has weight 0. An empty target is treated as uniform over the buckets, and empty `docs`
    yield no rows. Other columns are ignored, and an output column replaces a `keep` column of the same name.

    If `docs` is a subset of a corpus, or is scored against several targets, pass the counts of the full
    `corpus`. Then `docs` is scanned once instead of twice, and weights are comparable across subsets.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(vocab or HeadVocabulary.for_corpus(docs))
    datasets = (corpus or docs, target)
    totals = [
        (
            dataset.totals
            if isinstance(dataset, FeatureCounts)
            else _count_features_by_bucket(dataset, broadcast_vocab)
        )
        for dataset in datasets
    ]
    if any(len(counts) != broadcast_vocab.value.n_buckets for counts in totals):
        raise ValueError(
            "The counts were made with another number of buckets than the head has."
        )
    log_ratios = sc.broadcast(np.append(_compute_log_ratios(*totals), 0))

    def score_batch(texts: list[bytes]) -> BatchColumns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        position_weights = sum(
            log_ratios.value[buckets]
            for buckets in broadcast_vocab.value.buckets(words)
        )
        return {
            "n_words": words.counts,
            "n_features": sum(
                np.maximum(words.counts - prefix_len, 0)
                for prefix_len in range(MAX_NGRAM_WORDS)
            ),
            "weight": np.diff(
                np.concatenate([[0], np.cumsum(position_weights)])[words.bounds]
            ),
        }

    return map_texts(
        docs, score_batch, "n_words bigint, n_features bigint, weight bigint", keep
    )


def _gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, determined only by `seed` and `doc_id`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _contenders(scored: DataFrame, percent: int) -> tuple[int, Column]:
    """Return the sample size and a pre-filter predicate that matches every row to be sampled and few others."""
    eligible = scored.where("is_eligible")
    quantile = min(1.0, percent / 100 + 2 / _SKETCH_ACCURACY)
    n_eligible, cutoff = eligible.agg(
        F.count("*"), F.percentile_approx("lack", quantile, _SKETCH_ACCURACY)
    ).first()
    sample_size = n_eligible * percent // 100
    within_cutoff = F.col("lack") <= (cutoff or 0)
    # The sketch uses doubles, so rounding can put a very large score on the wrong side of the cutoff.
    covers_sample = eligible.where(within_cutoff).count() >= sample_size
    return sample_size, F.coalesce(
        F.col("is_eligible") & (within_cutoff if covers_sample else F.lit(True)),
        F.lit(False),
    )


def draw(
    weights: DataFrame, percent: int, *, seed: int, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add a noisy `score` to the output of `compute_importance_weights`, and a 1-based `rank` for sampled rows.

    Samples the top `percent` by score, rounded down, of the documents with at least `min_words` words.
    Ties go to the smaller `doc_id`, and duplicate rows get consecutive ranks. Rows with a null ID have no
    score and are ineligible. Only rows at or near the top are shuffled for ranking, which is distributed
    across all tasks. The sample is deterministic across reruns.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100.")
    passthrough_cols = [
        quote_identifier(name)
        for name in weights.columns
        if name.lower() not in ("score", "rank")
    ]
    scored = weights.select(
        F.struct(*passthrough_cols).alias("row"),
        ((F.col("n_words") >= min_words) & F.isnotnull("doc_id")).alias("is_eligible"),
        (-(F.col("weight") + _gumbel_noise(seed))).alias("lack"),
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
    )
    scored = store(scored, "importance-scores")
    sample_size, is_candidate = _contenders(scored, percent)
    order_cols = ["lack", "doc_id", "row_no"]
    window = SkewAwareWindow.of(
        scored.where(is_candidate),
        ["is_eligible"],
        order_cols,
        min_piece_rows=_MIN_CHUNK_ROWS,
    )
    ranked = window.add(place=running_count()).rows.unionByName(
        scored.where(~is_candidate), allowMissingColumns=True
    )
    rank = F.when(F.col("place") <= sample_size, F.col("place"))
    return ranked.select("row.*", (-F.col("lack")).alias("score"), rank.alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    *,
    seed: int,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return the unchanged rows of `docs` whose `doc_id` is sampled; see `compute_importance_weights` and `draw`.

    A Bloom filter (`wayline.llm.sieve`) keeps most unsampled documents out of the shuffle.
    """
    ranked = draw(
        compute_importance_weights(docs, target),
        percent,
        seed=seed,
        min_words=min_words,
    )
    sampled_ids = store(ranked.where(F.isnotnull("rank")).select("doc_id"), "drawn")
    candidates = split_by_bloom_filter(docs, sampled_ids, "doc_id").candidates
    return candidates.join(
        sampled_ids, candidates["doc_id"] == sampled_ids["doc_id"], "left_semi"
    )
