"""Test exact top-k search against a brute-force sort of all scores."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm.texts import run_sql, table
from wayline.llm import plans
from wayline.llm.top_k import quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def run_search(spark, queries, candidates, k, **options):
    result_df = top_k_inner_products(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, candidates, VECTORS_SCHEMA),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("size", [2, 3000, 5 * 10**8])
def test_matches_brute_force_with_ties_across_score_ranges(spark, size):
    rng = Random(size)
    vectors = [
        (i, [rng.randint(-size, size) for _ in range(3)]) for i in range(-20, 200)
    ]
    vectors += [(i, vectors[0][1]) for i in range(300, 400)] + [(400, [0, 0, 0])]
    rng.shuffle(vectors)
    queries = [row for row in vectors if row[0] % 20 == 0]
    assert run_search(
        spark, queries, vectors, 7, block_queries=12
    ) == brute_force_top_k(queries, vectors, 7)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (7, [2**61, 1]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [1, 1, 5]),
        (4, [1, 1, 5]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None])]
    assert run_search(spark, rows, rows, 10) == brute_force_top_k(
        valid_rows[:5], valid_rows, 10
    )


def test_raises_on_bigint_score_overflow(spark):
    with pytest.raises(PythonException, match="too large"):
        run_search(spark, [(1, [-3])], [(2, [2**62])], 1)


def test_job_count_does_not_grow_with_query_blocks(spark):
    vectors = [(i, [i % 7, 3 - i % 5]) for i in range(60)]
    sc = spark.sparkContext

    def count_jobs(block_queries):
        sc.setJobGroup(f"blocks of {block_queries}", "")
        assert run_search(
            spark, vectors, vectors, 3, block_queries=block_queries
        ) == brute_force_top_k(vectors, vectors, 3)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"blocks of {block_queries}"))

    assert 0 < count_jobs(2) <= count_jobs(60)


def test_self_match_or_empty_input_returns_no_rows(spark):
    single_vector = [(1, [1])]
    assert (
        run_search(spark, single_vector, single_vector, 3)
        == run_search(spark, single_vector, [], 3)
        == run_search(spark, [], single_vector, 3)
        == []
    )


def test_quantize_scales_values_and_nulls_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, math.nan],), ([-math.inf],), ([None],), (None,)]
    vectors = spark.createDataFrame(rows, "v array<float>").select(quantize("v", 64))
    assert [row[0] for row in vectors.collect()] == [[32, -1], None, None, None, None]


def test_plan_matches_reference_sql(spark, tiny_dir):
    assert_same_rows(
        plans.nearest_vectors(spark, tiny_dir),
        run_sql(tiny_dir, plans.NEAREST_VECTORS_SQL, "embeddings"),
    )
