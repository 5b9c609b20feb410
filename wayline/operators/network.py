"""Network analysis from vehicle positions: stop connectivity, travel times and stationary clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import grid_cell
from wayline.functions.times import millis_between
from wayline.operators.graphs import connected_components, shortest_paths
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    filter_valid_positions,
)
from wayline.operators.stops import halts, build_stop_hops
from wayline.scratch import materialize

# Offsets to four of a cell's eight neighbours. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_connected_stops(positions: DataFrame) -> DataFrame:
    """Label each stop with its connected component in the graph of stop-to-stop hops across all routes."""
    endpoints = ("from_stop", "to_stop")
    edges = materialize(
        build_stop_hops(positions)
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct(),
        "stop-links",
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("stop")).groupBy("stop").count()
    )
    components = connected_components(edges).withColumnRenamed("node", "stop")
    component_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    return (
        halts(positions)
        .select("stop")
        .distinct()
        .join(degrees, "stop", "left")
        .join(components, "stop", "left")
        .withColumn("group_id", F.coalesce("component", "stop"))
        .join(component_sizes, "group_id", "left")
        .select(
            "stop",
            "group_id",
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce("count", F.lit(0)).alias("n_neighbours"),
        )
    )


def compute_shortest_travel_times(positions: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest stop to every reachable stop.

    Each edge is weighted by the median travel time of the hops along it.
    """
    hops = build_stop_hops(positions).select(
        F.col("from_stop").alias("source"),
        F.col("to_stop").alias("target"),
        millis_between("report_time", "arrival_time").alias("ms"),
    )
    edges = exact_percentiles(hops, ["source", "target"], "ms", {"cost": 50})
    halt_counts = deduplicate_reports(halts(positions), "stop").groupBy("stop").count()
    origin = materialize(
        halt_counts.orderBy(F.desc("count"), "stop")
        .limit(1)
        .select(F.col("stop").alias("node")),
        "origin",
    )
    return shortest_paths(edges, origin).select(
        F.col("node").alias("stop"),
        origin.scalar().alias("origin"),
        F.col("cost").alias("travel_ms"),
        "n_links",
    )


def find_stationary_clusters(
    positions: DataFrame, cells_per_degree: int = 5_000, min_reports: int = 5
) -> DataFrame:
    """Cluster the locations of stationary vehicles using only their coordinates.

    A cell is dense if it has at least `min_reports` reports at speed 0. Adjacent dense cells form a cluster.
    """
    stationary_reports = deduplicate_reports(
        filter_valid_positions(positions.where(F.col("speed") == 0)), *COORDINATES
    )
    dense_cells = (
        stationary_reports.withColumns(grid_cell(cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("n_reports"),
            *(F.sum(axis).alias(axis) for axis in COORDINATES),
        )
        .where(F.col("n_reports") >= min_reports)
        .select(F.struct("cell_y", "cell_x").alias("node"), "n_reports", *COORDINATES)
    )
    cells = materialize(dense_cells, "dense-cells")
    neighbours = F.array(
        *(
            F.struct(
                (F.col("node.cell_y") + dy).alias("cell_y"),
                (F.col("node.cell_x") + dx).alias("cell_x"),
            )
            for dy, dx in _FORWARD_NEIGHBOURS
        )
    )
    edges = cells.select("node", F.explode(neighbours).alias("neighbour")).join(
        cells.select(F.col("node").alias("neighbour")), "neighbour"
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("cluster"))
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
            *((F.sum(axis) / F.sum("n_reports")).alias(axis) for axis in COORDINATES),
        )
        .select("cluster.*", "n_cells", "n_reports", *COORDINATES)
    )
