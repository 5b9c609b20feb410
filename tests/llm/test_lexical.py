"""Test ranked lexical search against brute-force scoring of every document. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.texts import documents, generate_text, run_sql, table
from wayline.llm import plans
from wayline.llm.lexical import LexicalIndex, ShardPostings, build_index, search


def tokenize_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(rows, queries, k):
    docs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in rows
        if doc_id is not None and tokenize_terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)
    query_terms, results = defaultdict(Counter), []
    for item_id, text in set(queries):
        query_terms[item_id].update(tokenize_terms(text))

    def score(terms, tf):
        length_norm = 75 + 25 * tf.total() * len(docs) // n_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & tf
        }
        return sum(
            terms[term]
            * idf
            * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term, idf in idfs.items()
        )

    for item_id, terms in query_terms.items():
        top_k = sorted((-score(terms, tf), doc_id) for doc_id, tf in docs)[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results, key=repr)


def run_search(spark, rows, queries, k, shard_bytes=1 << 24, **options):
    index = build_index(documents(spark, rows), shard_bytes=shard_bytes)
    result_df = search(
        index, table(spark, queries, "item_id string, text string"), k, **options
    )
    return sorted(map(tuple, result_df.collect()), key=repr)


def make_shard(posting_lists, n_docs):
    entries = [
        entry
        for postings in posting_lists
        for entry in sorted(postings.items(), key=lambda entry: -entry[1])
    ]
    slots, impacts = np.array(entries, np.int64).reshape(-1, 2).T
    return ShardPostings(
        np.array([len(postings) for postings in posting_lists]), slots, impacts, n_docs
    )


IMPACTS_STRATEGY = st.dictionaries(
    st.integers(0, 11), st.integers(0, 4) | st.integers(0, 10**6), min_size=1
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(IMPACTS_STRATEGY, st.integers(1, 3) | st.integers(1, 9000)),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 14),
)
def test_shard_top_k_matches_brute_force_including_ties(weighted_lists, k):
    posting_lists, weights = zip(*weighted_lists)
    slots, scores = make_shard(posting_lists, 12).best(
        np.arange(len(posting_lists)), np.array(weights), k
    )
    ranking = sorted(
        (
            -sum(weight * postings.get(slot, 0) for postings, weight in weighted_lists),
            slot,
        )
        for slot in range(12)
    )
    assert sorted(zip(-scores, slots)) == [entry for entry in ranking[:k] if entry[0]]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(IMPACTS_STRATEGY, min_size=1, max_size=6),
    st.integers(1, 14),
    st.integers(0, 11),
    st.integers(0, 1),
)
def test_shard_top_k_keeps_scores_at_or_above_threshold(
    posting_lists, k, position, offset
):
    ranking = sorted(
        (-sum(postings.get(slot, 0) for postings in posting_lists), slot)
        for slot in range(12)
    )
    threshold = max(1, offset - ranking[position][0])
    slots, scores = make_shard(posting_lists, 12).best(
        np.arange(len(posting_lists)),
        np.ones(len(posting_lists), np.int64),
        k,
        threshold,
    )
    assert sorted(zip(-scores, slots)) == [
        entry for entry in ranking[:k] if -entry[0] >= threshold
    ]


def test_shard_below_threshold_is_pruned_after_rare_term():
    posting_lists = [{7: 500_000}, {slot: 400_000 + slot for slot in range(8, 5000)}]
    hit_and_read_counts = []
    for threshold in (1, 50_450_000, 60_000_000):
        shard = make_shard([*posting_lists, {6: 500_000}], 5000)
        slots, _ = shard.best(np.arange(3), np.array([100, 1, 10]), 5, threshold)
        hit_and_read_counts.append((len(slots), shard.n_read))
    assert hit_and_read_counts == [(5, 4994), (0, 2), (0, 0)]


def test_scan_terminates_early_once_top_k_is_final():
    impacts = {
        slot: 900_000 if slot % 1000 == 0 else 1000 + slot for slot in range(5000)
    }
    shard = make_shard([impacts, impacts], 5000)
    assert shard.best(np.arange(2), np.array([3, 2]), 5)[0].tolist() == [
        0,
        1000,
        2000,
        3000,
        4000,
    ]
    assert shard.n_read == 10


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"), [(1 << 24, 100_000), (900, 300)]
)
def test_results_are_independent_of_shard_and_block_size(
    strained, shard_bytes, block_terms
):
    rows = [(200 - i, generate_text(5 + i % 40, i % 90)) for i in range(150)] + [
        (300 - i, "Same old WORDS") for i in range(60)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(200_000, 5)),
        (5, "É é É"),
        (5, "É é É"),
        (None, "same words"),
    ]
    queries = [(f"q{i}", generate_text(3 + 4 * i, i)) for i in range(12)] + [
        ("long", generate_text(3000, 7)),
        ("case", "É"),
    ]
    queries += [("tie", "same same words")] * 2 + [
        ("two", "ba"),
        ("two", "be ba"),
        (None, "old"),
        ("none", None),
    ]
    queries += [("empty", ""), ("unknown", "xyzzy")]
    assert run_search(
        strained, rows, queries, 7, shard_bytes, block_terms=block_terms
    ) == brute_force_search(rows, queries, 7)


def test_multi_wave_search_of_saved_index_preserves_ranks_and_tie_breaks(
    strained, tmp_path
):
    rows = [
        (500 - i, generate_text(5 + i % 40, i) if i % 3 else "same old words")
        for i in range(240)
    ] + [(1, "rare")]
    queries = [(f"q{i}", generate_text(3 + 4 * i, i)) for i in range(8)] + [
        (None, "same words"),
        ("few", "rare"),
        ("no", ""),
    ]
    docs = documents(strained, rows)
    build_index(
        docs.repartitionByRange(7, docs["doc_id"].desc()), shard_bytes=2000
    ).save(str(tmp_path))
    index = LexicalIndex.load(strained, str(tmp_path))
    wave_sizes = [wave.count() for wave in index.waves(1, 3)]
    assert len(wave_sizes) == 3 and sum(wave_sizes) == index.lists.count()
    queries_df = table(strained, queries, "item_id string, text string")
    result_df = search(
        index, queries_df, 4, block_terms=60, first_wave_parts=1, wave_growth=3
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == brute_force_search(
        rows, queries, 4
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", "a")])],
)
def test_empty_corpus_or_queries_return_no_rows(spark, rows, queries):
    assert run_search(spark, rows, queries, 3) == []


def test_plan_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, plans.RANKED_DOCUMENTS_SQL, "documents", "benchmark")
    assert_same_rows(plans.ranked_documents(spark, small_dir), expected)
