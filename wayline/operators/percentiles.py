"""Exact percentiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.ordered import SkewAwareWindow, running_sum, sequence_sum
from wayline.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its size `n` and a column for each entry in `percentiles`.

    Uses the nearest-rank method without interpolation: percentile p is the value at rank
    ceil(p * n / 100), with 0 as the minimum and 100 as the maximum. The optional `weight` column
    gives each row's frequency. Equal values are counted before the shuffle, and ranks come from
    a running sum of those counts.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(frequency.alias("_size")), "histogram"
    )
    ranked = SkewAwareWindow.of(histogram, keys, [value_column]).add(
        _rank=running_sum("_size"), _n=sequence_sum("_size")
    )
    percentile_exprs = (
        F.min(
            F.when(
                F.col("_rank") * 100 >= F.col("_n") * percentile, F.col(value_column)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return ranked.rows.groupBy(*keys).agg(F.sum("_size").alias("n"), *percentile_exprs)


def median_points(
    points: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each group's size `n` and the lower medians of `latitude` and `longitude`."""
    unpivoted = points.select(
        *keys,
        *([weight] if weight else []),
        F.posexplode(F.array("latitude", "longitude")).alias("_axis", "_degrees"),
    )
    medians = exact_percentiles(
        unpivoted, [*keys, "_axis"], "_degrees", {"median": 50}, weight
    )
    return medians.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("_axis") == 0, F.col("median"))).alias("latitude"),
        F.max(F.when(F.col("_axis") == 1, F.col("median"))).alias("longitude"),
    )
