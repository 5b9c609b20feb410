"""Query plans that run each operator in this package on a full dataset table (see `wayline.llm.corpus`).

Long values are returned as SHA-256 digests, so results are cheap to compare across runs or
implementations. Plans that can be expressed in SQL are followed by a constant with the equivalent DuckDB query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import (
    chat,
    corpus,
    decontamination,
    extraction,
    lexical,
    pieces,
    pii,
    quality,
    resampling,
    simhash,
    substrings,
    token_counts,
    top_k,
    toxicity,
)
from wayline.llm.batches import BatchColumns, map_batches
from wayline.llm.pii_candidates import RULE_KINDS

QUALITY_CUTOFF = 0.3
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20
VECTOR_SCALE = 64
N_SEARCH_RESULTS = 20
CONTEXT_TOKENS = 1024
SAMPLE_PERCENT = 5
SAMPLE_SEED = 42


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def _select_predictions(
    scores_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams shared with benchmark items, and hash the matching item IDs."""
    benchmark_df = corpus.read(spark, data_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        corpus.documents(spark, data_dir), benchmark_df
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM items
), document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE side = 'document'
), document_windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM document_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT doc_id, place, width, ahead[1:width] AS gram FROM document_windows, (SELECT DISTINCT width FROM items))
    JOIN item_windows USING (width, gram)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON id = doc_id WHERE side = 'document'
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that appear in an earlier document, and report how much was removed."""
    deduplicated_df = substrings.remove_duplicate_spans(
        corpus.documents(spark, data_dir)
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        n_removed.alias("n_removed_words"),
        F.size("removed").cast("bigint").alias("n_removed_spans"),
        F.col("repeats_doc_id").isNotNull().alias("has_repeats"),
        "repeats_doc_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and compare it with the default (0.5) and per-language thresholds."""
    labels_df = corpus.load_training_labels(spark, data_dir, "toxic")
    classified_df = toxicity.classify_toxicity(
        corpus.documents(spark, data_dir), labels_df
    )
    return _select_predictions(
        classified_df, toxicity.DEFAULT_THRESHOLD, "threshold", "rejected"
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    """Hash each conversation's parts incrementally to avoid holding the whole conversation in memory."""

    def summarise_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            turns_hasher.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hasher.update(part["loss_text"].encode())
            counts["n_turns"] += len(part["turns"])
            counts["loss_chars"] += len(part["loss_text"])
            counts["formatted_chars"] += part["n_chars"]
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
            **counts,
        }

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()),
        lambda part: part["conv_id"],
    )
    for rows in batched(
        (summarise_conversation(*conversation) for conversation in conversations), 4096
    ):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format the conversations in `turns_df`, then hash the turns and loss-masked text decoded from the output."""
    chat_format = chat.ChatFormat.load()
    parts_df = chat.decode_conversations(
        chat.format_conversations(turns_df, chat_format), chat_format
    )
    return map_batches(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_conversations,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `packed_ids` and `decoded`."""
    return [
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        _sha256("packed_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the SentencePiece model, returning token counts and digests."""
    docs_df = corpus.documents(spark, data_dir)
    model = pieces.SentencePieceModel.load()
    return pieces.encode(docs_df, model, outputs=["packed_ids", "decoded"]).select(
        "doc_id", *token_digests()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extraction.extract_main_text(corpus.read(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of rule-based matches, plus all detected spans."""
    docs_df = corpus.documents(spark, data_dir)
    pii_df = pii.find_pii(docs_df, pii.fit_on_synthetic_data(docs_df))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return pii_df.select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        _sha256(format_spans(rule_spans)).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component (Hamming distance <= 4)."""
    groups_df = simhash.group_near_duplicates(corpus.documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on labelled positives and the full corpus as unlabelled data."""
    trusted_df = corpus.load_training_labels(spark, data_dir, "quality").where(
        F.col("label") == 1
    )
    return _select_predictions(
        quality.score_quality(corpus.documents(spark, data_dir), trusted_df),
        QUALITY_CUTOFF,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by integer inner product, excluding the vector itself."""
    embeddings_df = corpus.read(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors_df.where(F.col("vec_id") % QUERY_ID_STEP == 0), vectors_df, N_NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = lexical.build_index(corpus.documents(spark, data_dir))
    return lexical.search(
        index, corpus.read(spark, data_dir, "benchmark"), N_SEARCH_RESULTS
    )


RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT 'item', item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'document' GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), lengths AS (
    SELECT doc_id, 100 - 25 + 25 * sum(tf) * n_docs // n_terms AS m
    FROM postings, totals GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs
), scored AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM terms JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    WHERE side = 'item' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents that exceed the context window."""
    docs_df = corpus.documents(spark, data_dir)
    counts_df = token_counts.count_tokens(
        docs_df, token_counts.TokenCounter.for_corpus(docs_df)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those selected in the weighted 5% sample."""
    docs_df = corpus.documents(spark, data_dir)
    target_df = corpus.read(spark, data_dir, "benchmark")
    weights_df = resampling.compute_importance_weights(docs_df, target_df)
    return resampling.draw(weights_df, SAMPLE_PERCENT, seed=SAMPLE_SEED).drop("n_words")
