"""Compute connected components and shortest paths with iterative joins over edge tables.

Each iteration is materialized to shared storage, which truncates the query plan and lets a job
recover from the last iteration when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.scratch import materialize
from wayline.session import SHUFFLE_PARTITIONS_SETTING


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str, offers: DataFrame | None = None
) -> DataFrame:
    """Add `least`, the minimum of each node's neighbours and any extra candidate values in `offers`.

    Edges are salted by neighbour hash into as many buckets as there are shuffle partitions, and each node's
    minimum is replicated only to the buckets it uses. This avoids join skew from high-degree nodes.
    """
    n_buckets = int(edges.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    salted = edges.withColumn("group", F.pmod(F.xxhash64(neighbour_col), n_buckets))
    candidates = (
        salted
        if offers is None
        else salted.unionByName(
            offers.toDF(node_col, neighbour_col), allowMissingColumns=True
        )
    )
    minimums = candidates.groupBy(node_col).agg(
        F.min(neighbour_col).alias("least"), F.collect_set("group").alias("groups")
    )
    return salted.join(
        minimums.select(node_col, "least", F.explode("groups").alias("group")),
        [node_col, "group"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "b", "a", offers=edges).select(
        "a", F.least("least", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    member = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return (
        _with_min_neighbour(edges.distinct(), "a", "b")
        .select(member.alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edges."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(
            F.count_if(F.col("b") < F.col("a")).alias("n_down"),
            F.count("*").alias("n_links"),
        )
    )
    return degrees.where((F.col("n_down") > 0) & (F.col("n_links") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `input_edges` has two columns of the same orderable type. Nodes that are their own label are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations, and the neighbours
    of a high-degree node are only aggregated, never collected in one task.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("a"), F.least(*endpoint_cols).alias("b")
    )
    edges = materialize(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum `cost` from any origin to each reachable `node`, breaking ties by fewest `n_links`.

    `edges` has `source`, `target` and a non-negative `cost`; `origins` has `node`. Each iteration
    relaxes only the outgoing edges of nodes whose path improved in the previous iteration.
    """
    edges = materialize(
        edges.select(F.col("source").alias("node"), "target", "cost"), "links"
    )
    zero = F.lit(0).cast("bigint")
    initial_path = F.struct(zero.alias("cost"), zero.alias("n_links"))
    paths = materialize(
        origins.select("node", initial_path.alias("best"), F.lit(True).alias("is_new")),
        "paths",
    )
    while not (frontier := paths.where("is_new")).isEmpty():
        extended_path = F.struct(
            (F.col("best.cost") + F.col("cost")).alias("cost"),
            (F.col("best.n_links") + 1).alias("n_links"),
        )
        candidates = frontier.join(edges, "node").select(
            F.col("target").alias("node"), extended_path.alias("best"), "is_new"
        )
        # Ties keep the existing path, because false sorts before true in `is_new`.
        best_paths = (
            paths.withColumn("is_new", F.lit(False))
            .unionByName(candidates)
            .groupBy("node")
            .agg(F.min(F.struct("best", "is_new")).alias("winner"))
        )
        paths = materialize(best_paths.select("node", "winner.*"), "paths")
    return paths.select("node", "best.*")
