"""Exact connected components of similar items that share a bucket, regardless of bucket skew.

Candidate pairs are never materialized as rows. Each task compares the members of a small group in memory
and emits one edge per member, to the smallest member it is connected to. An oversized bucket is first
hash-partitioned into blocks, salted by bucket, which is enough to connect a large cluster of near-duplicates
in linear time. Only members left outside the bucket's largest component are then compared with all its other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import BatchColumns, map_batches, chunk_ranges_by_size, store
from wayline.operators.graphs import connected_components

BLOCK_ROWS = 256

_PAIR_BATCH_SIZE = 1 << 18

# Takes the payloads of several groups and the row offsets of their boundaries. Returns the row indices of similar pairs.
PairFinder = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges from `src` to `dst`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk sorted batches so that no group spans two batches, and yield each with its group offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        buckets = batch["bucket"].to_numpy()
        tiles = batch["tile"].to_numpy()
        offsets = np.append(
            0,
            np.flatnonzero((buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1]))
            + 1,
        )
        for start, stop in chunk_ranges_by_size(
            np.diff(offsets) ** 2, _PAIR_BATCH_SIZE
        ):
            yield batch.slice(offsets[start], offsets[stop] - offsets[start]), offsets[
                start : stop + 1
            ] - offsets[start]
        remainder = batch.slice(offsets[-1])
    if remainder:
        yield remainder, np.array([0, len(remainder)])


def _find_edges(members: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Return spanning edges that connect the similar pairs within each `tile` of each bucket."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch, offsets in _align_batches_to_groups(batches):
            nodes, node_indices = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            left_rows, right_rows = find_pairs(batch["payload"], offsets)
            roots = nodes[
                _label_components(
                    len(nodes), node_indices[left_rows], node_indices[right_rows]
                )
            ]
            yield {"node": nodes[roots != nodes], "root": roots[roots != nodes]}

    partitioned = members.select("bucket", "tile", "node", "payload").repartition(
        "bucket", "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket", "tile"),
        process_partition,
        "node bigint, root bigint",
    )


def _n_blocks(n_rows: Column, block_rows: int) -> Column:
    return F.ceil(n_rows / block_rows)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)


def _build_unresolved_tiles(
    oversized_buckets: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Pair each block of members outside a bucket's largest component with every other block of the bucket."""
    labeled = oversized_buckets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labeled = store(labeled, "crowded-buckets")
    largest_components = (
        labeled.groupBy("bucket", "component")
        .agg(F.count("*").alias("n_settled"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n_settled", F.col("component").alias("settled"))).alias(
                "largest"
            )
        )
        .select("bucket", "largest.*")
    )
    n_unresolved_blocks = _n_blocks(F.col("size") - F.col("n_settled"), block_rows)
    n_resolved_blocks = _n_blocks(F.col("n_settled"), block_rows)
    is_resolved = F.col("component") == F.col("settled")
    block = F.when(
        is_resolved, n_unresolved_blocks + _assign_block(n_resolved_blocks)
    ).otherwise(_assign_block(n_unresolved_blocks))
    max_partner_block = (
        F.when(is_resolved, n_unresolved_blocks).otherwise(
            n_unresolved_blocks + n_resolved_blocks
        )
        - 1
    )
    tile = F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner")
    return (
        labeled.join(store(largest_components, "largest-components"), "bucket")
        .where(F.col("n_settled") < F.col("size"))
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), max_partner_block)).alias("partner"),
        )
        .where(F.col("block") != F.col("partner"))
        .select(
            "bucket", tile.alias("tile"), F.col("component").alias("node"), "payload"
        )
    )


def find_bucket_components(
    members: DataFrame, find_pairs: PairFinder, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Label each `node` with its `component`: the smallest node reachable through similar pairs within buckets.

    `members` has bigint `bucket` and `node` columns, plus the `payload` that `find_pairs` compares. It is
    scanned twice. Nodes that are their own label are omitted. Each group in a task has at most roughly twice
    `block_rows` members. An oversized bucket of dissimilar members takes quadratic time,
    distributed across all tasks.
    """
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    members = store(
        members.join(store(bucket_sizes, "bucket-sizes"), "bucket"), "bucket-members"
    )
    blocks = members.withColumn(
        "tile", _assign_block(_n_blocks(F.col("size"), block_rows))
    )
    components = connected_components(_find_edges(blocks, find_pairs))

    oversized_buckets = members.where(F.col("size") > block_rows)
    if oversized_buckets.isEmpty():
        return components
    cross_block_edges = store(
        _find_edges(
            _build_unresolved_tiles(oversized_buckets, components, block_rows),
            find_pairs,
        ),
        "bridges",
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(components.union(cross_block_edges))
    )
