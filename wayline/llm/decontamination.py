"""Detect overlap between training documents and benchmark items using winnowing.

Documents and items are fingerprinted with the minimum n-gram hash of each window, which retains about a
third of their n-grams. Two texts that share a window select the same n-gram from it, so a join on fingerprints
finds every shared window. Each seed is extended in both directions to the windows containing its n-gram, and
these are compared word for word, so the result is exact despite hash collisions. Item windows are deduplicated
before the join, so a preamble shared by a whole benchmark costs no more per document than a single item.

A Bloom filter of the item fingerprints is applied during the document scan. Only the few fingerprints
that pass it are materialized and joined, and the full texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import (
    BatchColumns,
    to_list_array,
    map_texts,
    row_key,
    store,
    exclude_rows,
)
from wayline.llm.words import ALPHANUMERIC, TokenizedTexts

WINDOW_WORDS = 10

# The Bloom filter uses 64 bits per fingerprint up to this many blocks (16 MB). Beyond that, only false positives rise.
_MAX_FILTER_CELLS = 1 << 21
_PROBE_SHIFTS = (40, 46, 52, 58)

_SEEDS_SCHEMA = "n_words bigint, seeds array<struct<fingerprint: bigint, window: int, first: int, context: string>>"


def _extract_seeds(
    words: TokenizedTexts,
    window_sizes: Sequence[int],
    predicate: Callable[..., np.ndarray],
) -> BatchColumns:
    """Return each text's word count and, for each window size, the fingerprints that satisfy `predicate`.

    Each fingerprint includes its `context`: the words of every window that could contain its n-gram, starting
    at word `first`. Positions outside the text are padded with empty strings, so contexts of one size align.
    """
    seeds = []
    for window in window_sizes:
        ngram_size = window // 2 + 1
        positions, hashes = words.winnow(ngram_size, window)
        mask = predicate(window, positions, hashes)
        positions, text_indices = positions[mask], words.owners[positions[mask]]
        text_bounds = zip(
            words.bounds[text_indices].tolist(), words.bounds[text_indices + 1].tolist()
        )
        for pos, fingerprint, (low, high) in zip(
            positions.tolist(), hashes[mask].view(np.int64).tolist(), text_bounds
        ):
            first = pos + ngram_size - window
            stop = pos + window
            context_words = words.between(max(first, low), min(stop, high)).split()
            context = b" ".join(
                [b""] * (low - first) + context_words + [b""] * (stop - high)
            )
            seeds.append((pos, (fingerprint, window, first - low, context.decode())))
    seeds.sort()
    seed_type = pa.struct(
        {
            "fingerprint": pa.int64(),
            "window": pa.int32(),
            "first": pa.int32(),
            "context": pa.string(),
        }
    )
    n_seeds = np.diff(np.searchsorted([pos for pos, _ in seeds], words.bounds))
    return {
        "n_words": words.counts,
        "seeds": to_list_array(
            pa.array([seed for _, seed in seeds], seed_type), n_seeds
        ),
    }


def _extract_item_seeds(items: DataFrame, window_words: int) -> DataFrame:
    def compute_seeds(texts: list[bytes]) -> BatchColumns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window_words)
        unique_sizes = np.unique(window_sizes[window_sizes > 0]).tolist()
        return _extract_seeds(
            words,
            unique_sizes,
            lambda size, positions, _: window_sizes[words.owners[positions]] == size,
        )

    seeds = map_texts(items, compute_seeds, _SEEDS_SCHEMA, ["item_id"]).select(
        "item_id", F.inline("seeds")
    )
    return seeds.select(
        "item_id", "fingerprint", "window", "first", "context"
    ).distinct()


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter. Each fingerprint sets four bits in one block, so a lookup is one memory access."""
    blocks = np.zeros(
        min(1 << max(n_seeds, 1024).bit_length(), _MAX_FILTER_CELLS), np.uint64
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    block_index = (
        F.shiftright("fingerprint", 1).bitwiseAND(len(blocks) - 1).alias("cell")
    )
    block_bits = (
        seeds.groupBy(block_index)
        .agg(F.bit_or(F.expr(bitmask_expr)).alias("bits"))
        .toArrow()
    )
    blocks[block_bits["cell"].to_numpy()] = (
        block_bits["bits"].to_numpy().view(np.uint64)
    )
    return blocks


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bitmasks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _PROBE_SHIFTS]
    )
    return (
        bloom_filter[(hashes >> 1).view(np.int64) & (len(bloom_filter) - 1)] & bitmasks
        == bitmasks
    )


def _extend_seeds(seeds: DataFrame, id_col: str) -> DataFrame:
    """Explode each seed into the windows containing its n-gram, with `id_col`, their `words` and `start` position."""
    context = F.split("context", " ")
    shifts = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("window")))
    words = F.slice("context", F.col("shift") + 1, F.col("window"))
    windows = (
        seeds.withColumn("context", context)
        .withColumn("shift", shifts)
        .where(~F.array_contains(words, ""))
    )
    start = (F.col("first") + F.col("shift")).alias("start")
    return windows.select(
        id_col, "fingerprint", "window", start, F.array_join(words, " ").alias("words")
    )


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping or adjacent `windows` into spans, sorting starts and ends separately to find the gaps."""
    starts = F.sort_array(windows["start"])
    ends = F.sort_array(windows["end"])
    prev_ends = F.concat(F.array(F.lit(-1)), ends)
    next_starts = F.concat(starts, F.array(F.lit(2**31 - 1)))
    gaps = F.filter(
        F.arrays_zip(prev_ends.alias("end"), next_starts.alias("start")),
        lambda gap: gap["start"] > gap["end"],
    )
    starts = F.slice(gaps["start"], 1, F.size(gaps) - 1)
    ends = F.slice(gaps["end"], 2, F.size(gaps) - 1)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """For each row of `docs`, find where its `text` shares `window_words` consecutive words with any of the `items`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than a window must match in full, and an item with no words never matches. The result contains the
    `keep` columns, `n_words`, `n_hit` (the number of words inside a shared window), the matching `spans`
    as zero-based, end-exclusive word positions, and the sorted `item_ids` of the matching items.

    A null text has no words, and long texts are not truncated. Other columns are ignored, and a result column
    replaces a `keep` column of the same name. Duplicate rows and rows with a null id each get their own result.
    Duplicate items count once, and an item with a null id still matches but is omitted from `item_ids`. Empty
    `items` produces no matches, and empty `docs` returns an empty DataFrame.
    """
    item_seeds = store(_extract_item_seeds(items, window_words), "item-fingerprints")
    n_seeds, window_sizes = item_seeds.agg(
        F.count("*"), F.sort_array(F.collect_set("window"))
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )

    def compute_seeds(texts: list[bytes]) -> BatchColumns:
        return _extract_seeds(
            TokenizedTexts.of(texts, ALPHANUMERIC),
            window_sizes,
            lambda _, __, hashes: _might_contain(bloom_filter.value, hashes),
        )

    doc_seeds = map_texts(
        docs.select("text", F.struct(*keep).alias("kept")),
        compute_seeds,
        _SEEDS_SCHEMA,
        ["kept"],
    )
    doc_seeds = store(
        doc_seeds.withColumn("row_no", F.monotonically_increasing_id()),
        "document-fingerprints",
    )
    item_windows = _extend_seeds(item_seeds, "item_id").groupBy("fingerprint", "words")
    item_windows = store(
        item_windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "item-windows",
    )
    hits = _extend_seeds(doc_seeds.select("row_no", F.inline("seeds")), "row_no").join(
        item_windows, ["fingerprint", "words"]
    )
    hit_windows = F.collect_set(
        F.struct("start", (F.col("start") + F.col("window")).alias("end"))
    )
    doc_hits = hits.groupBy("row_no").agg(
        hit_windows.alias("windows"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
    )
    doc_hits = doc_hits.select(
        "row_no", _merge_spans(F.col("windows")).alias("spans"), "item_ids"
    )

    spans = F.coalesce("spans", F.array())
    result_cols = {
        "n_words": F.col("n_words"),
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "spans": spans,
        "item_ids": F.sort_array(F.array_distinct(F.coalesce("item_ids", F.array()))),
    }
    keep_cols = [
        F.col("kept")[name].alias(name) for name in keep if name not in result_cols
    ]
    return doc_seeds.join(doc_hits, "row_no", "left").select(
        *keep_cols, *(col.alias(name) for name, col in result_cols.items())
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` reports no matches."""
    keyed_docs = docs.select("text", row_key(docs).alias("row_key"))
    contamination = find_contamination(
        keyed_docs, items, window_words=window_words, keep=["row_key"]
    )
    return exclude_rows(docs, contamination.where(F.col("n_hit") > 0))
