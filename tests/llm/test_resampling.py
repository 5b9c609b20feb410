"""Test importance resampling against a reference implementation that hashes every feature. All texts are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.texts import documents, generate_text, stored, table
from wayline.llm import plans
from wayline.llm.resampling import (
    FeatureCounts,
    HeadVocabulary,
    draw,
    compute_importance_weights,
    resample,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngram_buckets(text):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n])) % 10_000
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    ]


def brute_force_resample(rows, targets, percent):
    features = [ngram_buckets(text) for _, text in rows]
    source_counts = Counter(b for buckets in features for b in buckets)
    target_counts = Counter(b for text in targets for b in ngram_buckets(text))
    totals = source_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    results = []
    for (doc_id, _), buckets in zip(rows, features):
        weight = sum(log_ratios[b] for b in buckets)
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(buckets), weight, None if doc_id is None else score, None]
        )
    eligible = [
        result
        for result, (doc_id, text) in zip(results, rows)
        if doc_id is not None and len(tokenize_words(text)) >= 20
    ]
    for rank, result in enumerate(
        sorted(eligible, key=lambda r: (-r[3], r[0]))[: len(eligible) * percent // 100],
        1,
    ):
        result[4] = rank
    return sorted(map(tuple, results), key=repr)


def drawn(spark, rows, targets, percent, **vocab_options):
    docs = documents(spark, rows)
    target = table(spark, enumerate(targets), "item_id bigint, text string")
    weights = compute_importance_weights(
        docs,
        target,
        HeadVocabulary.for_corpus(docs, **vocab_options),
        keep=docs.drop("text").columns,
    )
    return sorted(
        map(tuple, draw(weights, percent, seed=42).select(*COLUMNS).collect()), key=repr
    )


@pytest.mark.parametrize("capacity", [0, 40, 100_000])
def test_results_are_independent_of_head_vocabulary_capacity(strained, capacity):
    edge_cases = [
        None,
        "",
        "?!",
        "One",
        "one, TWO",
        "Éa éa\tx_y",
        "fifteen15bytes1 sixteen16bytes12 " * 12,
        generate_text(200_000, 0),
    ]
    rows = [
        *enumerate(edge_cases),
        *((10 + i, generate_text(15 + i % 30, i % 70)) for i in range(150)),
    ]
    rows += [rows[-1], rows[-1], (None, generate_text(40, 1))]
    targets = [
        generate_text(60, 3),
        generate_text(60, 3),
        None,
        "",
        generate_text(30, 999),
    ]
    assert drawn(
        strained, rows, targets, 60, capacity=capacity
    ) == brute_force_resample(rows, targets, 60)


def test_head_vocabulary_contains_frequent_unigrams_and_bigrams(spark):
    vocab = HeadVocabulary.for_corpus(
        documents(spark, [(1, "Of the sea, of  the land")])
    )
    assert dict(zip(vocab.table.strings(), vocab.crcs)) == {
        ngram: zlib.crc32(ngram) for ngram in (b"of", b"the", b"of the")
    }


@pytest.mark.parametrize(
    ("rows", "targets"),
    [([], ["a"]), ([(1, generate_text(30, 1))], []), ([(1, None)], ["a b"])],
)
def test_handles_empty_corpus_or_target(spark, rows, targets):
    assert drawn(spark, rows, targets, 100) == brute_force_resample(rows, targets, 100)


def test_merged_batch_counts_match_full_corpus_weights(spark):
    rows = [(i, generate_text(30, i % 40)) for i in range(60)]
    targets = [generate_text(50, 3)]
    first_batch = documents(spark, rows[:25])
    second_batch = documents(spark, rows[25:])
    vocab = HeadVocabulary.for_corpus(first_batch)
    corpus_counts = FeatureCounts.of(first_batch, vocab) + FeatureCounts.of(
        second_batch, vocab
    )
    target_counts = FeatureCounts.of(table(spark, [targets], "text string"), vocab)
    weights = compute_importance_weights(
        second_batch, target_counts, vocab, corpus=corpus_counts
    ).select("doc_id", "weight")
    assert dict(weights.collect()) == {
        doc_id: weight
        for doc_id, _, weight, *_ in brute_force_resample(rows, targets, 0)
        if doc_id >= 25
    }
    with pytest.raises(ValueError, match="buckets"):
        compute_importance_weights(
            second_batch,
            target_counts,
            HeadVocabulary.of(vocab.table, 7),
            corpus=corpus_counts,
        )


@pytest.mark.parametrize(("percent", "base"), [(0, 0), (5, 0), (5, 2**62), (100, 0)])
def test_partial_ranking_matches_full_sort(spark, percent, base):
    rows = [(i % 2500, 19 + i % 7, base + i % 2500 % 3) for i in range(6000)]
    weights = spark.createDataFrame(
        rows, "doc_id bigint, n_words bigint, weight bigint"
    )
    result = draw(weights, percent, seed=1).collect()
    eligible = sorted((-row.score, row.doc_id) for row in result if row.n_words >= 20)
    ranked = sorted((row.rank, (-row.score, row.doc_id)) for row in result if row.rank)
    assert len(result) == len(rows) and ranked == list(
        enumerate(eligible[: len(eligible) * percent // 100], 1)
    )


def test_resample_returns_documents_similar_to_target_unchanged(spark):
    rows = [
        (i, generate_text(40, i) if i % 10 else f"{i} " + "tide and wind and rain " * 8)
        for i in range(100)
    ]
    docs = documents(spark, rows)
    target = table(spark, [("tide and wind and rain " * 2000,)], "text string")
    assert sorted(resample(docs, target, 10, seed=1).collect()) == sorted(
        docs.where("doc_id % 10 = 0").collect()
    )


def test_plan_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_dir, "documents")]
    result_df = plans.importance_sample(spark, small_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    expected = brute_force_resample(
        rows, [row["text"] for row in stored(small_dir, "benchmark")], 5
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == expected
