"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    documents,
    reference_connected_components,
    generate_text,
    stored,
)
from wayline.llm import plans
from wayline.llm.buckets import find_bucket_components
from wayline.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    build_shard_masks,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints):
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )


@given(st.text("aAÉb \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_matches_reference_for_very_long_text():
    text = generate_text(70_000, 1)
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("n_fingerprints", [1, 10**7, 10**11])
def test_near_duplicate_pairs_share_a_shard(n_fingerprints):
    masks = build_shard_masks(n_fingerprints, 4)
    for byte_indices in combinations(range(8), 4):
        assert any(
            sum(1 << 8 * byte_index for byte_index in byte_indices) & mask == 0
            for mask in masks
        )


def test_oversized_bucket_preserves_connected_components(strained):
    rng = Random(0)
    fingerprints = {
        i: sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5)) for i in range(70)
    }
    expected = brute_force_clusters(fingerprints)
    assert 1 < len(set(expected.values())) < 40
    members_df = strained.createDataFrame(
        [(7, *pair) for pair in fingerprints.items()],
        "bucket long, node long, payload long",
    )
    components_df = find_bucket_components(
        members_df, partial(close_pairs, max_distance=4), block_rows=5
    )
    assert dict(components_df.collect()) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_plan_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in stored(tiny_dir, "documents")
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    }
    assert set(plans.near_duplicate_groups(spark, tiny_dir).collect()) == expected


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text(3000, 1)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (8, None),
        (9, " "),
        (None, text),
        (4, generate_text(50, 2)),
    ]
    docs = documents(spark, rows)
    groups = {
        (row.doc_id, row.component_id) for row in group_near_duplicates(docs).collect()
    }
    assert groups == {(5, 3), (3, 3), (8, 8), (9, 8), (None, None), (4, 4)}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 4, 8]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
