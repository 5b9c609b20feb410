"""Test the Bloom filter that excludes unmatched rows before a join."""

from __future__ import annotations

import pytest

from wayline.llm.sieve import N_BLOOM_BLOCKS, split_by_bloom_filter


@pytest.mark.parametrize(
    ("n_cells", "most_candidates"), [(1, 20_000), (500, 2_400), (N_BLOOM_BLOCKS, 2_005)]
)
def test_no_false_negatives_at_any_filter_saturation(
    strained, n_cells, most_candidates
):
    df = strained.range(20_000).selectExpr("id", "0 AS cell", "0 AS bits")
    split = split_by_bloom_filter(df, df.where("id % 10 = 0"), "id", n_cells)
    candidate_ids, unmatched_ids = (side.toArrow()["id"].to_pylist() for side in split)
    assert (
        sorted(candidate_ids + unmatched_ids) == list(range(20_000))
        and split.unmatched.columns == df.columns
    )
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_candidates
    )


def test_split_avoids_shuffle_and_empty_filter_matches_nothing(strained, capsys):
    df = strained.createDataFrame([(1,), (1,), (None,)], "id bigint")
    candidates_df, unmatched_df = split_by_bloom_filter(df, df.limit(0), "id")
    unmatched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (candidates_df.count(), unmatched_df.count()) == (0, 3)
