"""Activity centres: k-means clustering of all positions in the service area."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import has_valid_coordinates
from wayline.operators.percentiles import median_points
from wayline.operators.reports import COORDINATES
from wayline.scratch import materialize
from wayline.sources.folders import empty_dataframe

CENTRES_SCHEMA = "centre_no int, latitude double, longitude double, n_reports bigint"

Point = tuple[float, float]

# Number of training grid cells per standard distance (the RMS distance of the points from their mean).
_CELLS_PER_SPREAD = 200
_MIN_CELL_DEGREES = 1e-12


def find_activity_centres(
    positions: DataFrame, k: int = 16, max_offset_degrees: float = 3
) -> DataFrame:
    """Return `k` cluster centres, numbered from south to north, with the number of reports assigned to each.

    Only reports within `max_offset_degrees` of the median point are used, so that GPS outliers on other
    continents cannot attract a centre. With at most `k` distinct points, each is its own centre.
    """
    points = materialize(
        positions.where(has_valid_coordinates()).groupBy(*COORDINATES).count(),
        "distinct-points",
    )
    median_point = median_points(
        points.withColumn("all", F.lit(0)), ["all"], weight="count"
    ).first()
    if median_point is None:
        return empty_dataframe(positions.sparkSession, CENTRES_SCHEMA)
    for axis in COORDINATES:
        points = points.where(
            F.abs(F.col(axis) - median_point[axis]) <= max_offset_degrees
        )
    longitude_scale = math.cos(math.radians(median_point["latitude"]))

    centres = _init_centres(points, k, longitude_scale)
    while centres:
        centres = sorted(set(centres))
        clusters = materialize(
            _summarize_clusters(points, centres, longitude_scale), "clusters"
        )
        rows = clusters.collect()
        farthest_points = sorted(
            (row.farthest for row in rows if row.farthest.distance > 0), reverse=True
        )
        if len(rows) == len(centres) and (len(rows) == k or not farthest_points):
            return clusters.drop("farthest")
        # Reseed missing or empty clusters with the points farthest from their assigned centres.
        centres = [(row.latitude, row.longitude) for row in (*rows, *farthest_points)][
            :k
        ]
    return empty_dataframe(positions.sparkSession, CENTRES_SCHEMA)


def _init_centres(points: DataFrame, k: int, longitude_scale: float) -> list[Point]:
    """Run k-means on the weighted means of fine grid cells, so that iteration cost doesn't grow with the data."""
    sample = points.limit(k + 1).collect()
    if len(sample) <= k:
        return [(row.latitude, row.longitude) for row in sample]

    north = F.col("latitude")
    east = F.col("longitude") * longitude_scale
    count = F.col("count")
    spread = points.agg(F.sqrt(F.var_pop(north) + F.var_pop(east))).first()[0]
    cell_size = max(spread / _CELLS_PER_SPREAD, _MIN_CELL_DEGREES)
    mean = F.array(
        F.sum(north * count) / F.sum(count), F.sum(east * count) / F.sum(count)
    )
    cells = points.groupBy(F.floor(north / cell_size), F.floor(east / cell_size)).agg(
        mean.alias("mean"), F.sum(count).cast("double").alias("weight")
    )
    training = materialize(cells.select("mean", "weight"), "cells").withColumn(
        "features", array_to_vector("mean")
    )
    model = KMeans(k=k, weightCol="weight", maxIter=20, tol=cell_size, seed=0).fit(
        training
    )
    return [(float(y), float(x) / longitude_scale) for y, x in model.clusterCenters()]


def _summarize_clusters(
    points: DataFrame, centres: list[Point], longitude_scale: float
) -> DataFrame:
    """Return the centre, report count and farthest point of each non-empty cluster."""
    latitudes, longitudes = (F.lit(list(values)) for values in zip(*centres))
    squared_distances = F.array(
        *(
            F.pow(F.col("latitude") - latitude, 2)
            + F.pow((F.col("longitude") - longitude) * longitude_scale, 2)
            for latitude, longitude in centres
        )
    )
    with_distances = points.withColumn("distances", squared_distances).withColumn(
        "distance", F.array_min("distances")
    )
    centre_no = F.array_position("distances", F.col("distance")).cast("int")
    return (
        with_distances.groupBy(centre_no.alias("centre_no"))
        .agg(
            F.sum("count").alias("n_reports"),
            F.max(F.struct("distance", *COORDINATES)).alias("farthest"),
        )
        .select(
            "centre_no",
            F.element_at(latitudes, F.col("centre_no")).alias("latitude"),
            F.element_at(longitudes, F.col("centre_no")).alias("longitude"),
            "n_reports",
            "farthest",
        )
    )
