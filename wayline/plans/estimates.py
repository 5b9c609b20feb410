"""Approximate aggregations and ML models. Results are tested against bounds rather than reference SQL."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wayline.models import centres, status, travel_time
from wayline.operators import anomalies, similarity, sketches
from wayline.scratch import new_scratch_path
from wayline.sources.dataset import vehicle_positions
from wayline.sources.folders import BatchFolder

TRAINING_CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store sketches per route and day, and estimate distinct vehicles, trips and points from them."""
    table = BatchFolder(spark, out_dir or new_scratch_path(spark, "activity-sketches"))
    return sketches.estimate_activity(
        table.replace(sketches.activity_sketches(vehicle_positions(spark, data_dir)))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles of moving vehicles per route and hour of the day."""
    return sketches.speed_percentiles(vehicle_positions(spark, data_dir))


def approx_busiest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently reported exact coordinates without keeping a count for every point."""
    return sketches.find_frequent_points(vehicle_positions(spark, data_dir))


def similar_trip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, find another trip with a nearly identical path."""
    return similarity.find_similar_trips(vehicle_positions(spark, data_dir))


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip run by how far its path and timing deviate from the norm for its route."""
    return anomalies.score_run_anomalies(vehicle_positions(spark, data_dir))


def activity_centres(spark: SparkSession, data_dir: str, *, k: int = 16) -> DataFrame:
    """Cluster all positions into `k` activity centres for an overview of the service area."""
    return centres.find_activity_centres(vehicle_positions(spark, data_dir), k)


def travel_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a stop-to-stop travel time model on hops before `cutoff`, and predict times for later hops."""
    out_dir = out_dir or new_scratch_path(spark, "travel-time-model")
    return travel_time.train_and_predict(
        vehicle_positions(spark, data_dir), cutoff, out_dir
    )


def status_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a status classifier on vehicle movement before `cutoff`, and predict the status of later reports."""
    out_dir = out_dir or new_scratch_path(spark, "status-model")
    return status.train_and_predict(vehicle_positions(spark, data_dir), cutoff, out_dir)
