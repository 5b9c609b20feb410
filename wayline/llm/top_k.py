"""Exact top-k search by inner product, through distributed histogram selection.

Queries and candidates are packed into blocks, and a task scores pairs of blocks. Rather than the scores,
it returns a histogram of them per query. The summed histograms show which bin holds the k-th best score,
and the next pass divides that bin again until it is one score wide. A last pass lets through what reaches
that score. A pass is one query over all blocks, however many there are, and no vector goes through the driver.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.batches import BatchColumns, map_batches, store
from wayline.llm.words import concat_ranges
from wayline.session import SHUFFLE_PARTITIONS_SETTING

QUERIES_PER_BLOCK = 4096

_BIN_BITS = 8
_BLOCK_COMPONENTS = 1 << 20
_SCORE_BATCH_SIZE = 1 << 20
_BIGINT_MAX = 2**63 - 1
_SEARCH_STATE_SCHEMA = "block bigint, search binary"
_TOP_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x). A vector that holds a null or a non-finite one becomes null."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, cut or filled with zeros to `width`, in the narrowest type that holds them."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = concat_ranges(np.zeros_like(sizes), sizes)
    values = vectors.flatten().to_numpy()[columns < width]
    matrix = np.zeros(
        (len(sizes), width),
        np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0))),
    )
    matrix[rows[columns < width], columns[columns < width]] = values
    return matrix


def _max_norm(vectors: np.ndarray) -> float:
    """The greatest norm, with room for rounding. No inner product exceeds the product of two norms."""
    return 1.001 * float(np.linalg.norm(vectors.astype(np.float64), axis=1).max())


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(packed: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(packed)).values())


@dataclass(frozen=True)
class _SearchState:
    """A block of queries. Each one's k-th score is among the `2 ** n_bits` from its `low` on.

    `n_needed` is how many of its results lie in that range.
    """

    n_bits: int
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    n_needed: np.ndarray

    def row(self, block: pa.Scalar) -> pa.Table:
        return pa.table(
            {
                "block": [block],
                "search": [
                    _serialize_arrays(self.ids, self.vectors, self.low, self.n_needed)
                ],
            }
        )

    @property
    def bin_bits(self) -> int:
        return max(self.n_bits - _BIN_BITS, 0)

    def _contenders(
        self, ids: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """The queries' numbers, the ids and the scores of the pairs that reach `low`, in order of query and id."""
        bound = _max_norm(self.vectors) * _max_norm(candidates)
        exact_types = (
            (2**24, np.float32),
            (2**53, np.float64),
            (_BIGINT_MAX, np.int64),
            (math.inf, object),
        )
        exact_type = next(kind for limit, kind in exact_types if bound < limit)
        queries = self.vectors.astype(exact_type)
        step = max(1, _SCORE_BATCH_SIZE // max(self.vectors.shape))
        for start in range(0, len(ids), step):
            some = ids[start : start + step]
            scores = queries @ candidates[start : start + step].astype(exact_type).T
            is_own = self.ids[:, None] == some
            scores[is_own] = 0
            if exact_type is object and np.abs(scores).max() >= _BIGINT_MAX:
                raise OverflowError("An inner product is too large for a bigint.")
            scores = scores.astype(np.int64)
            reaches = (scores >= self.low[:, None]) & ~is_own
            numbers = np.repeat(
                np.arange(len(self.ids)), np.count_nonzero(reaches, axis=1)
            )
            yield numbers, np.broadcast_to(some, scores.shape)[reaches], scores[reaches]

    def histograms(
        self, ids: np.ndarray, candidates: np.ndarray
    ) -> Iterator[BatchColumns]:
        """The counts per query and bin, but for bins below those that meet the query's need in this block alone."""
        counts = np.zeros((len(self.ids), 2**_BIN_BITS), np.int64)
        for numbers, _, scores in self._contenders(ids, candidates):
            bins = (scores - self.low[numbers]).view(np.uint64) >> self.bin_bits
            cells = ((numbers << _BIN_BITS) + bins.view(np.int64))[
                bins < 2 ** (self.n_bits - self.bin_bits)
            ]
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        cells = np.flatnonzero(
            (counts > 0) & (_count_above_bins(counts) < self.n_needed[:, None])
        )
        yield {"cell": cells, "count": counts.ravel()[cells]}

    def narrowed(self, totals: pa.Table) -> _SearchState:
        """Go on with the bin of each query's last result."""
        counts = np.zeros((len(self.ids), 2**_BIN_BITS), np.int64)
        counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        n_above = _count_above_bins(counts)
        bins = np.argmax((counts > 0) & (n_above < self.n_needed[:, None]), axis=1)
        n_needed = self.n_needed - n_above[np.arange(len(bins)), bins]
        return replace(
            self,
            low=self.low + (bins << self.bin_bits),
            n_bits=self.bin_bits,
            n_needed=n_needed,
        )

    def finalists(
        self, ids: np.ndarray, candidates: np.ndarray
    ) -> Iterator[BatchColumns]:
        """The candidates above the k-th score, and of those at it, as many with the least ids as are needed."""
        n_left = self.n_needed.copy()
        for numbers, found, scores in self._contenders(ids, candidates):
            stays = scores > self.low[numbers]
            tied = numbers[~stays]
            stays[~stays] = (
                np.arange(len(tied)) - np.searchsorted(tied, tied) < n_left[tied]
            )
            n_left -= np.bincount(tied, minlength=len(n_left))
            yield {
                "query_id": self.ids[numbers[stays]],
                "vec_id": found[stays],
                "score": scores[stays],
            }


def _count_above_bins(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) - np.cumsum(counts, axis=1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return vectors.where(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _pack_candidate_blocks(candidates: DataFrame, width: int) -> DataFrame:
    """The candidates packed where they lie, in order of id within each block."""

    def block(batches: list[pa.RecordBatch]) -> BatchColumns:
        rows = pa.Table.from_batches(batches).sort_by("vec_id")
        vectors = _to_matrix(rows["vector"], width)
        return {
            "candidates": [_serialize_arrays(rows["vec_id"].to_numpy(), vectors)],
            "longest": [_max_norm(vectors)],
        }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) * max(width, 1) >= _BLOCK_COMPONENTS:
                yield block(held)
                held = []
        if held:
            yield block(held)

    return map_batches(
        _filter_valid_vectors(candidates), pack, "candidates binary, longest double"
    )


def _score_block_pairs(
    searches: DataFrame,
    grid: DataFrame,
    n_lanes: int,
    n_bits: int,
    step: Callable,
    schema: str,
) -> DataFrame:
    """The results of `step` for each block of `searches` with each block of candidates, and their `block`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            for columns in step(
                _SearchState(n_bits, *_deserialize_arrays(pair["search"])),
                *_deserialize_arrays(pair["candidates"]),
            ):
                yield {
                    "block": np.full(len(next(iter(columns.values()))), pair["block"]),
                    **columns,
                }

    in_lanes = searches.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
    ).hint("merge")
    return map_batches(
        in_lanes.join(grid, ["block", "lane"]), score, f"block bigint, {schema}"
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Each query's `k` best candidates, or all if fewer: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector` (see `quantize`); other columns are ignored. Ties go to
    the smaller id, and a query never finds its own id. A block has about `block_queries` queries, fewer if
    they are very wide. There is one pass per byte of the score range, plus one.

    A shorter vector counts as filled with zeros. Rows with a null id, vector or component take no part. All
    others do, and a score that does not fit a bigint is an error. A repeated query id is searched once,
    with its least vector, while every repeated candidate is a candidate. An empty side gives no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 at least.")
    queries = store(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        "queries",
    )
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    n_queries, width, query_squares = queries.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squares)
    ).first()
    width = width or 0
    blocks = store(_pack_candidate_blocks(candidates, width), "candidates")
    n_candidate_blocks, longest = blocks.agg(F.count("*"), F.max("longest")).first()
    bound = min(int(math.sqrt(query_squares or 0) * (longest or 0)) + 1, _BIGINT_MAX)

    # A block of queries meets the candidates in several lanes, so that even one block keeps all tasks busy.
    n_blocks = max(
        1,
        math.ceil(
            n_queries / max(1, min(block_queries, _BLOCK_COMPONENTS // max(width, 1)))
        ),
    )
    n_tasks = int(queries.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    n_lanes = max(1, min(2 * n_candidate_blocks, math.ceil(4 * n_tasks / n_blocks)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    grid = blocks.select(
        "candidates", F.pmod(F.hash("candidates"), n_lanes).alias("lane")
    ).select("*", every_block)

    def start(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"], width)
        return _SearchState(
            n_bits, ids, vectors, np.full(len(ids), -bound), np.full(len(ids), k)
        ).row(rows["block"][0])

    def narrow(search: pa.Table, totals: pa.Table) -> pa.Table:
        return (
            _SearchState(n_bits, *_deserialize_arrays(search["search"][0].as_py()))
            .narrowed(totals)
            .row(search["block"][0])
        )

    n_bits = (2 * bound).bit_length()
    in_blocks = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
    ).groupBy("block")
    searches = store(in_blocks.applyInArrow(start, _SEARCH_STATE_SCHEMA), "searches")
    while n_bits:
        counts = _score_block_pairs(
            searches,
            grid,
            n_lanes,
            n_bits,
            _SearchState.histograms,
            "cell bigint, count bigint",
        )
        totals = counts.groupBy("block", "cell").agg(F.sum("count").alias("count"))
        with_totals = searches.groupBy("block").cogroup(totals.groupBy("block"))
        searches = store(
            with_totals.applyInArrow(narrow, _SEARCH_STATE_SCHEMA), "searches"
        )
        n_bits = max(n_bits - _BIN_BITS, 0)

    finalists = _score_block_pairs(
        searches, grid, n_lanes, 0, _SearchState.finalists, _TOP_CANDIDATES_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return finalists.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
