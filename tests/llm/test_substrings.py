"""Test removal of duplicate paragraphs and passages."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    reference_connected_components,
    generate_text,
    stored,
)
from wayline.llm import plans
from wayline.llm.substrings import (
    compute_band_keys,
    remove_word_spans,
    remove_duplicate_spans,
    tune_bands,
)


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def jaccard(a, b):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (a.split(), b.split())
    )
    return len(a & b) / len(a | b)


def test_lsh_bands_meet_target_recall_at_threshold():
    n_bands, n_rows = tune_bands(0.8, 0.995)
    pairs = [
        (text, replace_words(text, {20}, "x"))
        for text in (generate_text(49, seed) for seed in range(2000))
    ]
    assert jaccard(*pairs[0]) == 0.8
    left_keys, right_keys = (
        compute_band_keys([text.encode() for text in side], 5, n_bands, n_rows)
        for side in zip(*pairs)
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.99
    assert not (left_keys == np.roll(right_keys, 1, axis=0)).any()
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999)


def test_span_removal_preserves_line_breaks():
    spans = [
        {"first": 0, "n_words": 1},
        {"first": 2, "n_words": 2},
        {"first": 3, "n_words": 2},
        {"first": 6, "n_words": 1},
    ]
    assert remove_word_spans(" a é c d e\nf g\n".encode(), spans) == (
        "é\nf".encode(),
        [(0, 1), (2, 5), (6, 7)],
    )


def test_removes_duplicate_spans_from_later_documents_with_edge_case_rows(strained):
    paragraph = generate_text(60, 1)
    passage = generate_text(50, 2)
    boilerplate = "all rights reserved by the owner of this site"
    long_text = generate_text(100_000, 3)
    docs = {
        1: f"{paragraph}\n{generate_text(40, 4)} {passage} {generate_text(40, 5)}\n{boilerplate}\n{paragraph}",
        2: f"intro\n{replace_words(paragraph, {30}, 'x')}\noutro",
        3: f"intro\n{replace_words(paragraph, {20, 40}, 'y')}\n{boilerplate}",
        4: f"{generate_text(70, 6)} {passage.replace(' ', chr(10), 3)} {generate_text(70, 7)}",
        5: None,
        6: "",
        7: long_text,
        8: long_text,
        None: paragraph,
    }
    rows = remove_duplicate_spans(
        documents(strained, [*docs.items(), (2, docs[2])])
    ).collect()
    assert len(rows) == 10
    assert {row.doc_id: row.repeats_doc_id for row in rows if row.removed} == {
        2: 1,
        4: 1,
        8: 7,
    }
    assert all(row.text == (docs[row.doc_id] or "") for row in rows if not row.removed)
    by_id = {row.doc_id: row for row in rows}
    assert (by_id[2].text, by_id[8].text) == ("intro\noutro", "")
    [(start, end)] = by_id[4].removed
    assert 70 <= start <= 80 and 110 <= end <= 120


def test_large_near_duplicate_group_matches_brute_force_components(spark):
    rng, base_text = Random(0), generate_text(74, 1)
    # Edit the middle of each text so that no shared span is long enough to match as a passage.
    docs = {
        i: replace_words(
            base_text,
            {36, 37, *rng.sample(range(30, 44), rng.randrange(4))},
            f"v{i % 9}",
        )
        for i in range(60)
    }
    expected = reference_connected_components(
        docs,
        (
            pair
            for pair in combinations(docs, 2)
            if jaccard(*map(docs.get, pair)) >= 0.8
        ),
    )
    assert 1 < len(set(expected.values())) < 50
    rows = remove_duplicate_spans(
        documents(spark, docs.items()), block_rows=4, recall=0.9999
    ).collect()
    assert {row.doc_id for row in rows if not row.text} == {
        doc_id for doc_id, component_id in expected.items() if component_id != doc_id
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_plan_removes_duplicate_passage_interiors_and_keeps_unique_text(
    spark, tiny_dir
):
    results = {
        row.doc_id: row for row in plans.repeated_passages(spark, tiny_dir).collect()
    }
    seen_passages, seen_shingles, n_docs_with_duplicates = set(), set(), 0
    for row in sorted(stored(tiny_dir, "documents"), key=lambda row: row["doc_id"]):
        words, result = row["text"].encode().lower().split(), results[row["doc_id"]]
        passages, shingles = (
            [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
            for n in (50, 5)
        )
        interior_positions = {
            position
            for i, passage in enumerate(passages)
            if passage in seen_passages
            for position in range(i + 10, i + 40)
        }
        assert (
            len(interior_positions)
            <= result.n_removed_words
            == len(words) - len(result.text.encode().split())
        )
        assert (
            not result.has_repeats
            or sum(shingle in seen_shingles for shingle in shingles) >= 30
        )
        seen_passages, seen_shingles, n_docs_with_duplicates = (
            seen_passages | set(passages),
            seen_shingles | set(shingles),
            n_docs_with_duplicates + bool(interior_positions),
        )
    assert n_docs_with_duplicates
