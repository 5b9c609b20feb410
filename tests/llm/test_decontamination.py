"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from tests.comparing import assert_same_rows
from tests.llm.texts import documents, generate_text, run_sql, table
from wayline.llm import plans
from wayline.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window_words):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        width = min(window_words, len(item := tokenize(item)))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {None})),
    )


def assert_matches_brute_force(spark, docs, items, window_words):
    result_df = find_contamination(
        documents(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        window_words=window_words,
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(i for start, end in row.spans for i in range(start, end)),
            tuple(row.item_ids),
        )
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items, window_words))
        for doc_id, text in docs
    )


def test_matches_ten_word_overlap_but_not_nine_with_edge_case_rows(strained):
    item_words = generate_text(30, 1).split()
    contaminated_text = (
        f"{generate_text(7, 2)} {', '.join(item_words[5:15])}! {generate_text(7, 3)}"
    )
    docs = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "the same id with another text"),
        (None, " ".join(item_words)),
        (2, " ".join(item_words[:9])),
        (3, None),
        (4, ""),
        (5, "A Short ONE, and a short two"),
        (6, generate_text(200_000, 4) + " " + " ".join(item_words[-10:])),
        (7, "la " * 3000),
    ]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "short one"),
        (None, "short two"),
        (3, None),
        (4, "?!"),
        (5, "la " * 500),
    ]
    assert_matches_brute_force(strained, docs, items, 10)


def test_small_vocabulary_with_varying_item_lengths(spark):
    rng = Random(0)
    docs = [(i, " ".join(rng.choices("abc", k=rng.randrange(60)))) for i in range(150)]
    items = [
        (i, " ".join(rng.choices("abc", k=n)))
        for i, n in enumerate([3, 4, 5, 6, 7, 8, 20, 40])
    ]
    assert_matches_brute_force(spark, docs, items, 7)


def test_preamble_shared_by_all_items_and_documents(spark):
    preamble = generate_text(17, 0)
    docs, items = (
        [(i, f"{preamble} {generate_text(12, i)}") for i in ids]
        for ids in (range(1, 40), range(30, 230))
    )
    assert_matches_brute_force(spark, docs, items, 10)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [], 10)
    assert_matches_brute_force(spark, [], [(1, "some words")], 10)


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark,
        [(1, "keep me"), (1, "a leaked answer"), (None, "leaked answer"), (None, None)],
    )
    filtered_df = drop_contaminated(
        docs, table(spark, [(0, "Leaked answer")], ITEMS_SCHEMA)
    )
    assert filtered_df.columns == docs.columns
    assert {(row.doc_id, row.text) for row in filtered_df.collect()} == {
        (1, "keep me"),
        (None, None),
    }


def test_plan_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, plans.BENCHMARK_OVERLAP_SQL, "documents", "benchmark")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, tiny_dir), expected)
