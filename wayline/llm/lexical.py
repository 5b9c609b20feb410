"""Exact BM25 top-k search over impact-ordered posting lists, with no random access (NRA; Fagin, Lotem and Naor, 2003).

The index is sharded by document, so even the most frequent term is spread across all shards. Within a shard,
each term's posting list is sorted by descending impact, the query-independent part of the score. A search reads
the lists of its terms sequentially. The postings read so far give a lower bound on a document's score, and the
next impacts of the lists in which it has not yet appeared give an upper bound. Reading continues until the
top-k documents, their tie-breaks and their scores are all exact.

Shards are searched in waves of increasing size. A query's current k-th score is the threshold for the next wave,
whose shards prune a document as soon as its upper bound falls below it. The larger the index, the less of each
shard is read, and most shards return nothing. Scores are integers, so results do not depend on shards or waves.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayline.llm.batches import (
    BatchColumns,
    map_batches,
    map_texts,
    configure_workers,
    store,
    sanitize_text,
)
from wayline.llm.words import ALPHANUMERIC, TokenizedTexts, concat_ranges

SHARD_BYTES = 16 << 20
BLOCK_TERMS = 100_000
FIRST_WAVE_PARTS = 8
WAVE_GROWTH = 16

# A part is the partition indexed by one task. A shard id holds its partition id above this many low bits.
_PART_SHIFT = 33
_SLOT_BITS = 16
_IMPACT_BITS = 20
_MAX_IMPACT = (1 << _IMPACT_BITS) - 1
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Real terms are never empty, so each shard stores its document ids under the empty term.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = "shard bigint, term string, n_docs bigint, slots binary, impacts binary, doc_ids array<bigint>"

# Each round reads a list until its score contribution drops to 1/N of the largest remaining contribution.
_READ_TO_ONE_IN = 3


@dataclass(frozen=True)
class _TfSaturation:
    """BM25's term-frequency factor in millionths, for a corpus of `n_docs` documents and `n_terms` terms."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        relative_lengths = [
            self.b_percent * length * self.n_docs // max(self.n_terms, 1)
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    @staticmethod
    def impacts(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 10**9 * frequencies // (1000 * frequencies + damping)


def _to_binary_array(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    rows, n_bytes = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and (
                n_bytes + len(row[-1]) > shard_bytes or len(rows) == 1 << _SLOT_BITS
            ):
                yield rows
                rows, n_bytes = [], 0
            rows.append(row)
            n_bytes += len(row[-1])
    if rows:
        yield rows


def _term_frequencies(
    texts: tuple[bytes, ...],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, the packed (term id, slot) pairs, their frequencies, and the document lengths."""
    tokens = TokenizedTexts.of(texts, ALPHANUMERIC)
    terms = _to_binary_array(
        tokens.data.translate(None, b" "), tokens.ends - tokens.starts
    ).dictionary_encode()
    pairs = terms.indices.to_numpy().astype(np.int64) << _SLOT_BITS | tokens.owners
    return (
        terms.dictionary.view(pa.string()),
        *np.unique(pairs, return_counts=True),
        tokens.counts,
    )


def _build_shard_postings(
    rows: list[tuple[int, int, bytes]], saturation: _TfSaturation
) -> Iterator[BatchColumns]:
    """Yield one shard's rows in `_POSTINGS_SCHEMA`. Slots (shard-local document indices) follow `doc_id` order."""
    doc_ids, row_numbers, texts = zip(*sorted(rows))
    terms, pairs, frequencies, doc_lengths = _term_frequencies(texts)
    term_ids = pairs >> _SLOT_BITS
    slots = pairs.astype(np.uint16)
    impacts = saturation.impacts(frequencies, saturation.damping(doc_lengths)[slots])
    sorted_postings = np.sort(
        (term_ids << _IMPACT_BITS | _MAX_IMPACT - impacts) << _SLOT_BITS | slots
    )
    sizes = np.bincount(term_ids)
    null_columns = dict.fromkeys(("n_docs", "slots", "impacts"), [None])
    yield {
        "shard": row_numbers[:1],
        "term": [_DIRECTORY_TERM],
        **null_columns,
        "doc_ids": [doc_ids],
    }
    yield {
        "shard": np.full(len(terms), row_numbers[0]),
        "term": terms,
        "n_docs": sizes,
        "slots": _to_binary_array(sorted_postings.astype("<u2").tobytes(), 2 * sizes),
        "impacts": _to_binary_array(
            (~sorted_postings >> _SLOT_BITS & _MAX_IMPACT).astype("<u4").tobytes(),
            4 * sizes,
        ),
        "doc_ids": pa.nulls(len(terms), pa.list_(pa.int64())),
    }


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: materialized posting `lists` per term and shard, over `n_docs` documents that have terms."""

    lists: DataFrame
    n_docs: int

    def save(self, path: str) -> None:
        """Write the index to a new directory. Its size is written last, so a partial write cannot be loaded."""
        self.lists.write.parquet(f"{path}/lists", compression="zstd")
        size_df = self.lists.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.n_docs).alias("n_docs")
        )
        size_df.write.parquet(f"{path}/size")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        (n_docs,) = spark.read.parquet(f"{path}/size").first()
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/lists"), n_docs)

    def waves(self, first_wave_parts: int, wave_growth: int) -> Iterator[DataFrame]:
        """Split `lists` into one or more waves of whole shards. Each is a range filter, so its scan skips the rest."""
        (max_shard,) = self.lists.agg(F.max("shard")).first()
        start, stop = 0, first_wave_parts << _PART_SHIFT
        while stop <= (max_shard or 0):
            yield self.lists.where(F.col("shard").between(start, stop - 1))
            start, stop = stop, stop * wave_growth
        yield self.lists.where(F.col("shard") >= start)


def build_index(
    docs: DataFrame,
    *,
    k1_tenths: int = 12,
    b_percent: int = 25,
    shard_bytes: int = SHARD_BYTES,
) -> LexicalIndex:
    """Build a reusable inverted index over the full `text` of all `docs`, without a shuffle.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A shard holds up to
    `shard_bytes` of text, or a single longer text. Null or empty texts have no terms and are not counted, nor
    are rows with a null `doc_id`. Duplicate rows are indexed as separate documents. Other columns are ignored.
    """
    docs = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    doc_lengths = map_texts(
        docs,
        lambda texts: {"n": TokenizedTexts.of(texts, ALPHANUMERIC).counts},
        "n bigint",
        [],
    )
    n_docs, n_terms = doc_lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    saturation = _TfSaturation(n_docs, n_terms or 0, k1_tenths, b_percent)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for shard_rows in _split_into_shards(batches, shard_bytes):
            yield from _build_shard_postings(shard_rows, saturation)

    rows = docs.select(
        "doc_id", F.monotonically_increasing_id(), sanitize_text().cast("binary")
    )
    return LexicalIndex(
        store(
            map_batches(
                rows.toDF("doc_id", "row_no", "text"), index_partition, _POSTINGS_SCHEMA
            ),
            "term-lists",
        ),
        n_docs,
    )


class ShardPostings:
    """Concatenated impact-ordered posting lists for a shard of `n_docs` documents. `n_read` counts postings read."""

    def __init__(
        self, sizes: np.ndarray, slots: np.ndarray, impacts: np.ndarray, n_docs: int
    ) -> None:
        self.n_docs, self.n_read = n_docs, 0
        self._bounds = np.concatenate([[0], np.cumsum(sizes)])
        self._slots = slots
        self._impacts = np.append(impacts.astype(np.int64), 0)
        self._places = (
            np.repeat(np.arange(len(sizes)) << _IMPACT_BITS, sizes)
            + _MAX_IMPACT
            - impacts
        )

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and exact scores of the top `k` documents reaching `min_score`. Weights must be positive."""
        cursors = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        candidates = np.arange(self.n_docs)
        lower_bounds = np.zeros(self.n_docs, np.int64)
        is_candidate = np.ones(self.n_docs, bool)
        seen_lists = np.zeros(0, np.int64)
        seen_slots = np.zeros(0, np.int64)
        while True:
            next_scores = np.where(cursors < ends, weights * self._impacts[cursors], 0)
            max_remaining = np.full(self.n_docs, next_scores.sum())
            np.subtract.at(max_remaining, seen_slots, next_scores[seen_lists])
            keep_mask = _may_reach_top_k(
                lower_bounds[candidates],
                lower_bounds[candidates] + max_remaining[candidates],
                k,
                min_score,
            )
            is_candidate[candidates[~keep_mask]] = False
            candidates = candidates[keep_mask]
            if not max_remaining[candidates].any():
                return candidates, lower_bounds[candidates]

            seen_mask = is_candidate[seen_slots]
            seen_lists = seen_lists[seen_mask]
            seen_slots = seen_slots[seen_mask]
            is_active = (next_scores > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids)) < len(candidates)
            )
            # Once the top-k set is final and only exact scores are missing, incremental reads gain nothing.
            is_top_k_final = (
                len(candidates) <= k and lower_bounds[candidates].min() >= min_score
            )
            score_cutoff = (
                0 if is_top_k_final else next_scores[is_active].max() // _READ_TO_ONE_IN
            )
            impact_cutoffs = np.minimum(score_cutoff // weights, _MAX_IMPACT)
            stops = np.searchsorted(
                self._places, (list_ids << _IMPACT_BITS) + _MAX_IMPACT - impact_cutoffs
            )
            read_counts = np.maximum(stops - cursors, 0) * is_active

            positions = concat_ranges(cursors, read_counts)
            slots = self._slots[positions]
            hits = np.flatnonzero(is_candidate[slots])
            hit_lists = np.repeat(np.arange(len(list_ids)), read_counts)[hits]
            np.add.at(
                lower_bounds,
                slots[hits],
                weights[hit_lists] * self._impacts[positions[hits]],
            )
            seen_lists = np.concatenate([seen_lists, hit_lists])
            seen_slots = np.concatenate([seen_slots, slots[hits]])
            cursors = cursors + read_counts
            self.n_read += len(positions)


def _may_reach_top_k(
    lower: np.ndarray, upper: np.ndarray, k: int, min_score: int
) -> np.ndarray:
    """Flag score intervals that can reach `min_score` and are not dominated by `k` others. The lower index wins ties."""
    if len(lower) <= k:
        return upper >= min_score
    kth_score = np.partition(lower, -k)[-k]
    kth_index = np.flatnonzero(lower == kth_score)[
        k - 1 - np.count_nonzero(lower > kth_score)
    ]
    return (upper >= min_score) & (
        upper >= kth_score + (np.arange(len(upper)) > kth_index)
    )


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return one shard's top `k` for each query in a block, given posting lists joined to their queries (`askers`)."""
    (doc_ids,), postings = rows["doc_ids"].drop_null(), rows.filter(
        rows["slots"].is_valid()
    )
    doc_ids = doc_ids.values.to_numpy()
    term_queries = postings["askers"].combine_chunks()
    slots, impacts = (
        b"".join(postings[name].to_pylist()) for name in ("slots", "impacts")
    )
    shard = ShardPostings(
        postings["n_docs"].to_numpy(),
        np.frombuffer(slots, "<u2"),
        np.frombuffer(impacts, "<u4"),
        len(doc_ids),
    )

    queries = (
        term_queries.flatten()
        .field("item_id")
        .dictionary_encode(null_encoding="encode")
    )
    query_indices = queries.indices.to_numpy()
    weights, min_scores = (
        term_queries.flatten().field(name).to_numpy() for name in ("weight", "bar")
    )
    list_ids = term_queries.value_parent_indices().to_numpy().astype(np.int64)
    query_groups = np.split(
        np.argsort(query_indices, kind="stable"), np.cumsum(np.bincount(query_indices))
    )[:-1]
    results = [
        np.stack(shard.best(list_ids[group], weights[group], k, min_scores[group[0]]))
        for group in query_groups
    ]
    top_slots, scores = np.hstack([np.zeros((2, 0), np.int64), *results])
    hit_queries = np.repeat(
        np.arange(len(results)), [hits.shape[1] for hits in results]
    )
    return pa.table(
        {
            "item_id": queries.dictionary.take(hit_queries),
            "doc_id": doc_ids[top_slots],
            "score": scores,
        }
    )


def _count_query_terms(queries: DataFrame) -> DataFrame:
    lower_case = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lower_case, F.lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    return (
        queries.select("item_id", "text")
        .distinct()
        .select("item_id", term)
        .groupBy("item_id", "term")
        .count()
    )


def _group_queries_by_term(weighted_terms: DataFrame, n_blocks: int) -> DataFrame:
    """Collect queries into `askers` per term and block, adding a row per block that joins to the shard directories."""
    term_queries = weighted_terms.groupBy(
        "term", F.pmod(F.xxhash64("item_id"), n_blocks).alias("block")
    ).agg(F.collect_list(F.struct("item_id", "weight", "bar")).alias("askers"))
    blocks = weighted_terms.sparkSession.range(n_blocks)
    directory_rows = blocks.select(
        F.lit(_DIRECTORY_TERM).alias("term"), F.col("id").alias("block")
    )
    return store(
        term_queries.unionByName(directory_rows, allowMissingColumns=True),
        "asked-terms",
    )


def _update_score_thresholds(
    term_queries: DataFrame, kth_results: DataFrame
) -> DataFrame:
    """Explode `term_queries` into weighted terms, raising each query's threshold (`bar`) to its current k-th score."""
    thresholds = kth_results.select(F.col("item_id").alias("placed_for"), "score")
    weighted_terms = term_queries.select("term", F.inline("askers"))
    joined = weighted_terms.join(
        thresholds, F.col("item_id").eqNullSafe(F.col("placed_for")), "left"
    )
    return joined.withColumn("bar", F.greatest("bar", "score"))


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int,
    *,
    block_terms: int = BLOCK_TERMS,
    first_wave_parts: int = FIRST_WAVE_PARTS,
    wave_growth: int = WAVE_GROWTH,
) -> DataFrame:
    """Return each query's top `k` documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

    `queries` has `item_id` and `text`, of any length; other columns are ignored. The score is the sum, over the
    query's terms including repeats, of impact times inverse document frequency in thousandths. Ties go to the
    smaller `doc_id`. Duplicate queries count once, different texts with the same id form one query, and null is
    a valid id. A query without terms matches nothing, and an empty index or query set returns no rows.

    Each task searches one shard for one block of queries with about `block_terms` terms. Only those terms'
    posting lists are shuffled, and neither queries nor postings are collected to the driver. The first wave covers
    `first_wave_parts` index partitions, and each later wave multiplies the total covered by `wave_growth`.
    """
    if k < 1:
        raise ValueError("k must be 1 at least.")
    if first_wave_parts < 1 or wave_growth < 2:
        raise ValueError("Waves must begin with 1 part at least, and grow.")
    configure_workers(queries.sparkSession)
    query_terms = store(_count_query_terms(queries), "query-terms")
    n_blocks = max(1, math.ceil(query_terms.count() / block_terms))

    doc_frequencies = (
        index.lists.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    idf = F.floor(1000 * F.ln((2.0 * index.n_docs + 2) / (2 * F.col("n_docs") + 1)))
    weighted_terms = (
        query_terms.join(doc_frequencies, "term")
        .withColumn("weight", idf * F.col("count"))
        .where("weight > 0")
    )
    term_queries = _group_queries_by_term(
        weighted_terms.withColumn("bar", F.lit(1).cast("bigint")), n_blocks
    )
    result_schema = (
        StructType([queries.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
        .toNullable()
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, k)

    def search_wave(wave: DataFrame, term_queries: DataFrame) -> DataFrame:
        return (
            wave.join(term_queries, "term")
            .groupBy("shard", "block")
            .applyInArrow(search_shard, result_schema)
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        )
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
            F.col("rank") <= k
        )

    first_wave, *later_waves = index.waves(first_wave_parts, wave_growth)
    top_k = select_top_k(search_wave(first_wave, term_queries))
    for wave in later_waves:
        top_k = store(top_k, "best-so-far")
        term_queries = _group_queries_by_term(
            _update_score_thresholds(term_queries, top_k.where(F.col("rank") == k)),
            n_blocks,
        )
        top_k = select_top_k(
            top_k.drop("rank").unionByName(search_wave(wave, term_queries))
        )
    return top_k
