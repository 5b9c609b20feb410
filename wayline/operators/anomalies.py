"""Detect runs whose path or travel time is anomalous for their route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.times import utc_day
from wayline.operators.maps import with_off_route_flag
from wayline.operators.reports import (
    COORDINATES,
    deduplicate_reports,
    filter_valid_positions,
)
from wayline.operators.stops import build_stop_hops
from wayline.scratch import materialize

RUN_KEY = ["route", "trip", "id", "day"]
_LINK_KEY = ["route", "from_stop", "to_stop"]

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# Lower bounds on the estimated standard deviation, so low-variance routes don't get inflated scores.
_MIN_SPREAD = {"off_route_share": 0.02, "log_pace": 0.05, "log_median_pace": 0.05}

# Minimum number of stop-to-stop hops for a run's timing metrics to be meaningful.
_MIN_HOPS = 3


def score_run_anomalies(positions: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute anomaly scores for each run, identified by route, trip, vehicle and day.

    `off_route_share` is the fraction of the run's reports outside the route corridor. `pace` is its
    travel time divided by the typical time for the same hops, which detects a single long delay.
    `median_pace` is the median of that ratio across hops, which detects a consistently slow run.
    `path_score` and `timing_score` are robust z-scores, relative to the route median, of the off-route
    share and the more extreme pace metric. They are null when there is insufficient data.
    `score` is the greater of the two, and `is_unusual` is true when it is at least `threshold`.
    """
    runs = materialize(
        _compute_path_metrics(positions).join(_pace(positions), RUN_KEY, "left"), "runs"
    ).withColumns({"log_pace": F.log("pace"), "log_median_pace": F.log("median_pace")})
    route_quartiles = runs.groupBy("route").agg(
        *(
            F.percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"{metric}_quartiles")
            for metric in _MIN_SPREAD
        )
    )
    z_scores = {}
    for metric, min_spread in _MIN_SPREAD.items():
        q1, median, q3 = (F.col(f"{metric}_quartiles")[i] for i in range(3))
        z_scores[metric] = (F.col(metric) - median) / F.greatest(
            (q3 - q1) / _IQR_PER_SIGMA, F.lit(min_spread)
        )
    scored = runs.join(route_quartiles, "route").withColumns(
        {
            "path_score": F.when(z_scores["off_route_share"] < 0, 0.0).otherwise(
                z_scores["off_route_share"]
            ),
            "timing_score": F.greatest(
                F.abs(z_scores["log_pace"]), F.abs(z_scores["log_median_pace"])
            ),
        }
    )
    score = F.greatest("path_score", "timing_score", F.lit(0.0))
    return scored.select(
        *RUN_KEY,
        "n_points",
        "off_route_share",
        "pace",
        "median_pace",
        "path_score",
        "timing_score",
        score.alias("score"),
        (score >= threshold).alias("is_unusual"),
    )


def _compute_path_metrics(positions: DataFrame) -> DataFrame:
    points = deduplicate_reports(
        filter_valid_positions(positions, "route", "trip", "id").withColumn(
            "day", utc_day("report_time")
        ),
        *RUN_KEY,
        *COORDINATES,
    )
    return (
        with_off_route_flag(points)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.avg(F.col("is_off_route").cast("int")).alias("off_route_share"),
        )
    )


def _pace(positions: DataFrame) -> DataFrame:
    hops = materialize(
        build_stop_hops(positions)
        .where(
            F.isnotnull("route") & (utc_day("report_time") == utc_day("arrival_time"))
        )
        .select(
            *_LINK_KEY, "trip", "id", utc_day("report_time").alias("day"), "seconds"
        ),
        "rides",
    )
    link_medians = hops.groupBy(*_LINK_KEY).agg(
        F.percentile_approx("seconds", 0.5, 1_000).alias("usual_seconds")
    )
    has_enough_hops = F.count("*") >= _MIN_HOPS
    return (
        hops.join(link_medians, _LINK_KEY)
        .groupBy(*RUN_KEY)
        .agg(
            F.when(
                has_enough_hops, F.try_divide(F.sum("seconds"), F.sum("usual_seconds"))
            ).alias("pace"),
            F.when(
                has_enough_hops, F.median(F.try_divide("seconds", "usual_seconds"))
            ).alias("median_pace"),
        )
    )
