"""Remove paragraphs that are exact or near duplicates of one in an earlier document.

Each long line is treated as a paragraph. Its MinHash signature is split into LSH bands, paragraphs that collide
in a band are verified by the exact Jaccard similarity of their shingles, and similar ones form connected
components. A component's text is kept in the document with the lowest ID and removed from all others.

In scraped text, a duplicate passage is often embedded in a longer line or spread over several short ones,
where paragraph comparison cannot detect it. Such passages are matched using overlapping anchor n-grams
selected by winnowing, and are removed by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import (
    BatchColumns,
    to_list_array,
    map_batches,
    map_texts,
    store,
    sanitize_text,
)
from wayline.llm.buckets import BLOCK_ROWS, find_bucket_components
from wayline.llm.sieve import split_by_bloom_filter
from wayline.llm.words import NON_SPACE, TokenizedTexts, mix64

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
MAX_BANDS = 12

_ANCHOR_LENGTH_RATIO = 0.8
_SHINGLE_BATCH_SIZE = 4096
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def tune_bands(
    similarity: float, recall: float, max_bands: int = MAX_BANDS
) -> tuple[int, int]:
    """Return the LSH (bands, rows per band) at which a pair at `similarity` collides with probability >= `recall`.

    Uses as many rows per band as `max_bands` allows, because longer bands produce fewer false positives.
    """
    for rows_per_band in range(16, 0, -1):
        for n_bands in range(1, max_bands + 1):
            if 1 - (1 - similarity**rows_per_band) ** n_bands >= recall:
                return n_bands, rows_per_band
    raise ValueError(
        f"{max_bands} bands cannot reach a recall of {recall} at a similarity of {similarity}."
    )


def _hash_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and each text's offsets into them. Every text must have at least one shingle."""
    bounds = words.bounds - (shingle_words - 1) * np.arange(len(words.bounds))
    return words.gram_hashes(shingle_words)[words.n_left >= shingle_words], bounds


def compute_band_keys(
    paragraphs: list[bytes], shingle_words: int, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one row of `n_bands` LSH keys per paragraph, each a hash of `rows_per_band` MinHash values."""
    shingles, bounds = _hash_shingles(
        TokenizedTexts.of(paragraphs, NON_SPACE), shingle_words
    )
    low = shingles.astype(np.uint32)
    high = (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.tile(np.arange(n_bands, dtype=np.uint64)[:, None], len(paragraphs))
    for band, band_multipliers in enumerate(
        multipliers.reshape(n_bands, rows_per_band)
    ):
        for multiplier in band_multipliers:
            keys[band] = mix64(
                keys[band] << 32
                ^ keys[band] >> 7
                ^ np.minimum.reduceat(low * multiplier + high, bounds[:-1])
            )
    return keys.T.view(np.int64)


def similar_pairs(
    paragraphs: pa.Array, groups: np.ndarray, shingle_words: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs within each group whose shingle sets have a Jaccard similarity of at least `similarity`."""
    shingles, bounds = _hash_shingles(
        TokenizedTexts.of(paragraphs.to_pylist(), NON_SPACE), shingle_words
    )
    rows = np.repeat(np.arange(len(paragraphs)), np.diff(bounds))
    pairs = []
    for start, stop in zip(groups, groups[1:]):
        group_slice = slice(bounds[start], bounds[stop])
        local_rows = rows[group_slice] - start
        shingle_ids = np.unique(shingles[group_slice], return_inverse=True)[1]
        n_common = np.zeros((stop - start, stop - start))
        for batch_index in range(shingle_ids.max() // _SHINGLE_BATCH_SIZE + 1):
            in_batch = shingle_ids // _SHINGLE_BATCH_SIZE == batch_index
            incidence = np.zeros(
                (stop - start, min(shingle_ids.max() + 1, _SHINGLE_BATCH_SIZE)),
                np.float32,
            )
            incidence[
                local_rows[in_batch], shingle_ids[in_batch] % _SHINGLE_BATCH_SIZE
            ] = 1
            n_common += incidence @ incidence.T
        set_sizes = n_common.diagonal()
        pairs.append(
            start
            + np.argwhere(
                n_common / (set_sizes[:, None] + set_sizes - n_common) >= similarity
            )
        )
    return tuple(np.concatenate(pairs).T)


def _extract_paragraphs(
    docs: DataFrame, min_words: int, shingle_words: int, lsh_params: tuple[int, int]
) -> DataFrame:
    """Extract lines of at least `min_words` words, with their word positions, content hash (`variant`) and band keys."""

    def extract_batch(texts: list[bytes]) -> BatchColumns:
        lines = [text.split(b"\n") for text in texts]
        words = TokenizedTexts.of(
            [line for doc_lines in lines for line in doc_lines], NON_SPACE
        )
        line_offsets = np.cumsum([0, *map(len, lines)])
        long_lines = np.flatnonzero(words.counts >= min_words)
        doc_indices = np.searchsorted(line_offsets, long_lines, side="right") - 1
        paragraphs = [
            words.between(words.bounds[line], words.bounds[line + 1])
            for line in long_lines
        ]
        band_keys = compute_band_keys(paragraphs, shingle_words, *lsh_params)
        return {
            "owner": doc_indices,
            "first": words.bounds[long_lines] - words.bounds[line_offsets[doc_indices]],
            "n_words": words.counts[long_lines],
            "payload": paragraphs,
            "bands": to_list_array(
                band_keys.ravel(), [band_keys.shape[1]] * len(band_keys)
            ),
        }

    schema = "first int, n_words int, payload binary, bands array<bigint>"
    return map_texts(docs, extract_batch, schema, ["doc_id", "text_hash"]).withColumn(
        "variant", F.xxhash64("payload")
    )


def _find_lsh_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return distinct paragraphs that share a band key, by `bucket`. Buckets with identical members are merged."""
    variants = store(
        paragraphs.select(F.col("variant").alias("node"), "bands").dropDuplicates(
            ["node"]
        ),
        "variants",
    )
    band_keys = variants.select("node", F.explode("bands").alias("key"))
    shared_keys = (
        band_keys.groupBy("key")
        .agg(F.bit_xor("node").alias("bucket"), F.count("*").alias("size"))
        .where("size > 1")
    )
    shared_keys = shared_keys.groupBy("bucket").agg(F.min("key").alias("key"))
    members = store(
        band_keys.join(store(shared_keys, "shared-keys"), "key").select(
            "bucket", "node"
        ),
        "collisions",
    )
    texts = paragraphs.select(F.col("variant").alias("node"), "payload").join(
        members, "node", "left_semi"
    )
    return store(
        members.join(texts.dropDuplicates(["node"]), "node"), "colliding-paragraphs"
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each `cluster`, excluding those in its lowest-ID document."""
    doc_id_ranges = occurrences.groupBy("cluster").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    shared_clusters = store(
        doc_id_ranges.where(F.col("keeper") < F.col("last")).drop("last"),
        "shared-clusters",
    )
    duplicates = occurrences.join(shared_clusters, "cluster").where(
        F.col("doc_id") > F.col("keeper")
    )
    return store(duplicates.drop("cluster"), "later-occurrences")


def _extract_anchor_hashes(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Extract winnowed n-gram hashes so that all copies of a `min_words` passage share one, regardless of position."""

    def extract_batch(texts: list[bytes]) -> BatchColumns:
        words = TokenizedTexts.of(texts, NON_SPACE)
        positions, hashes = words.winnow(anchor_words, min_words)
        doc_indices = words.owners[positions]
        return {
            "owner": doc_indices,
            "first": positions - words.bounds[doc_indices],
            "cluster": hashes.view(np.int64),
        }

    return map_texts(
        docs, extract_batch, "first int, cluster bigint", ["doc_id", "text_hash"]
    )


def find_duplicate_spans(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the spans to remove: word offset `first`, length `n_words` and the canonical document's ID, `keeper`.

    Texts are identified by `doc_id` and `text_hash`. Spans may overlap. See `remove_duplicate_spans`.
    """
    if min_words < shingle_words:
        raise ValueError("min_words must be shingle_words at least.")
    docs = docs.select(
        "doc_id", "text", F.hash(sanitize_text()).alias("text_hash")
    ).where(F.col("doc_id").isNotNull())

    paragraphs = store(
        _extract_paragraphs(
            docs, min_words, shingle_words, tune_bands(similarity, recall)
        ),
        "paragraphs",
    )
    verify_pairs = partial(
        similar_pairs, shingle_words=shingle_words, similarity=similarity
    )
    components = find_bucket_components(
        _find_lsh_collisions(paragraphs), verify_pairs, block_rows=block_rows
    )
    clustered = paragraphs.join(
        components, F.col("variant") == F.col("node"), "left"
    ).select(
        "doc_id",
        "text_hash",
        "first",
        "n_words",
        F.coalesce("component", "variant").alias("cluster"),
    )
    duplicate_paragraphs = _find_duplicate_occurrences(
        store(clustered, "clustered-paragraphs")
    )

    anchor_words = max(1, round(_ANCHOR_LENGTH_RATIO * min_words))
    duplicate_anchors = _find_duplicate_occurrences(
        store(_extract_anchor_hashes(docs, min_words, anchor_words), "excerpts")
    )
    return duplicate_paragraphs.unionByName(
        duplicate_anchors.withColumn("n_words", F.lit(anchor_words))
    )


def remove_word_spans(
    text: bytes, spans: list[dict[str, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the sorted word `spans` from `text`, and return the remaining text and the merged word ranges.

    Keeps the whitespace on whichever side of a span has more newlines, or neither at the start or end of the text.
    """
    merged_spans: list[tuple[int, int]] = []
    for span in spans:
        start = span["first"]
        end = span["first"] + span["n_words"]
        if merged_spans and start <= merged_spans[-1][1]:
            start = merged_spans[-1][0]
            end = max(end, merged_spans.pop()[1])
        merged_spans.append((start, end))

    words = TokenizedTexts.of([text], NON_SPACE)
    starts = words.starts - words.offsets[0]
    ends = words.ends - words.offsets[0]
    parts, cursor = [], 0
    for start, end in merged_spans:
        at_start, at_end = start == 0, end == len(starts)
        if not at_start:
            parts.append(text[cursor : ends[start - 1]])
        if not at_start and not at_end:
            separators = (
                text[ends[start - 1] : starts[start]],
                text[ends[end - 1] : starts[end]],
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        cursor = len(text) if at_end else starts[end]
    return b"".join([*parts, text[cursor:]]), merged_spans


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        removed_spans = [[]] * len(batch)
        for row, spans in enumerate(batch["stretches"].to_pylist()):
            if spans:
                texts[row], removed_spans[row] = remove_word_spans(texts[row], spans)
        yield {
            "doc_id": batch["doc_id"],
            "text": texts,
            "removed": removed_spans,
            "repeats_doc_id": batch["keeper"],
        }


def remove_duplicate_spans(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `removed` word spans and the lowest ID that it duplicates.

    `kwargs` are passed to `find_duplicate_spans`. Words are split on ASCII whitespace, with A-Z lowercased.
    Paragraphs have at least `min_words` words, so short boilerplate lines are kept; a near duplicate at
    `similarity` is detected with probability `recall`. A passage of `min_words` that appears verbatim in an earlier
    document is always detected. Up to a fifth of `min_words` may remain at either end of it, and a passage shorter
    by that amount may also be removed. Shingles and anchors are compared by 64-bit hashes.

    Duplicates within one document are kept. A null text becomes an empty string. Rows with the same ID count as
    one document and each get an output row; rows with a null ID are excluded from matching.
    Texts are never truncated, other columns are ignored, and empty input yields no rows. A Bloom filter lets most
    unaffected texts skip the final join; see `wayline.llm.sieve`.
    """
    removals = (
        find_duplicate_spans(docs, **kwargs)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "n_words"))).alias(
                "stretches"
            ),
            F.min("keeper").alias("keeper"),
        )
    )
    removals = store(removals, "removals")
    candidates, unmatched = split_by_bloom_filter(
        docs.select("doc_id", sanitize_text().alias("text")), removals, "doc_id"
    )
    texts = candidates.select(
        "doc_id", F.col("text").cast("binary"), F.hash("text").alias("text_hash")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rewritten = map_batches(
        texts.join(removals, ["doc_id", "text_hash"], "left"),
        _remove_spans_from_batches,
        f"doc_id {id_type}, text string, removed {_SPANS_TYPE}, repeats_doc_id {id_type}",
    )
    return rewritten.unionByName(
        unmatched.withColumn("removed", F.array().cast(_SPANS_TYPE)),
        allowMissingColumns=True,
    )
