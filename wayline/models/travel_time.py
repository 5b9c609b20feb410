"""Travel time prediction between stops, trained on historical rides.

The model is a lookup table of medians, which minimize the absolute error: one per pair of stops, with
coarser fallbacks, and an hour-of-day factor to account for rush hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.times import hour_of_day
from wayline.operators.stops import build_stop_hops
from wayline.schemas import REPORT_KEY
from wayline.scratch import materialize
from wayline.sources.folders import BatchFolder

# A longer gap between two stop visits is treated as a break in service, not a ride.
MAX_RIDE_SECONDS = 1_800

# Fallback prediction when there is no training data.
DEFAULT_SECONDS = 60.0

# Aggregation levels of the medians and their join keys, from most to least specific.
_LEVELS = {
    "link": ["from_stop", "to_stop"],
    "arrival": ["to_stop"],
    "departure": ["from_stop"],
}

# An hourly factor based on this many rides is shrunk halfway towards 1.
_SHRINKAGE_PRIOR_RIDES = 30


def _median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, 1_000)


def _select_level(model: DataFrame, name: str, keys: list[str]) -> DataFrame:
    return model.where(F.col("level") == name).select(
        *keys, F.col("value").alias(f"{name}_value")
    )


def fit(rides: DataFrame) -> DataFrame:
    """Fit the model and return it as rows of `level`, that level's key columns, and `value`."""
    level = F.get(
        F.lit(["link", "departure", "arrival", "overall"]), F.grouping_id().cast("int")
    )
    medians = rides.cube("from_stop", "to_stop").agg(
        level.alias("level"), _median("seconds").alias("value")
    )
    shrinkage_weight = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_RIDES)
    hourly_factors = (
        rides.join(_select_level(medians, "link", _LEVELS["link"]), _LEVELS["link"])
        .where(F.col("link_value") > 0)
        .groupBy(hour_of_day("report_time").alias("hour_of_day"))
        .agg(
            (
                1
                + shrinkage_weight
                * (_median(F.col("seconds") / F.col("link_value")) - 1)
            ).alias("value")
        )
        .withColumn("level", F.lit("hour"))
    )
    return medians.unionByName(hourly_factors, allowMissingColumns=True)


def predict(model: DataFrame, rides: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, based on the stops and departure time, and `baseline_seconds`."""
    overall_median = (
        model.where(F.col("level") == "overall").agg(F.max("value")).scalar()
    )
    joined = rides.withColumn("hour_of_day", hour_of_day("report_time"))
    for name, keys in {**_LEVELS, "hour": ["hour_of_day"]}.items():
        joined = joined.join(_select_level(model, name, keys), keys, "left")
    joined = joined.withColumn(
        "baseline_seconds", F.coalesce(overall_median, F.lit(DEFAULT_SECONDS))
    )
    median_seconds = F.coalesce(
        *(f"{name}_value" for name in _LEVELS), "baseline_seconds"
    )
    predicted = median_seconds * F.coalesce("hour_value", F.lit(1.0))
    return joined.select(
        *rides.columns, predicted.alias("predicted_seconds"), "baseline_seconds"
    )


def train_and_predict(
    positions: DataFrame, cutoff: datetime, work_dir: str
) -> DataFrame:
    """Train on the rides that ended before `cutoff`, and predict those that start at or after it.

    The model is saved in `model` and reloaded for prediction. The mean absolute errors of the
    predictions and of an overall-median baseline are written to `report`.
    """
    spark = positions.sparkSession
    columns = [
        *REPORT_KEY,
        "from_stop",
        "to_stop",
        "report_time",
        "arrival_time",
        "seconds",
    ]
    rides = materialize(
        build_stop_hops(positions)
        .where(F.col("seconds") <= MAX_RIDE_SECONDS)
        .select(*columns),
        "rides",
    )
    model = BatchFolder(spark, f"{work_dir}/model").replace(
        fit(rides.where(F.col("arrival_time") < F.lit(cutoff)))
    )
    predictions = BatchFolder(spark, f"{work_dir}/predictions").replace(
        predict(model, rides.where(F.col("report_time") >= F.lit(cutoff)))
    )
    error_metrics = (
        F.avg(F.abs(F.col(f"{name}_seconds") - F.col("seconds"))).alias(
            f"{name}_error_seconds"
        )
        for name in ("predicted", "baseline")
    )
    BatchFolder(spark, f"{work_dir}/report").write(
        predictions.agg(F.count("*").alias("n_rides"), *error_metrics)
    )
    return predictions.select(
        *REPORT_KEY,
        "from_stop",
        "to_stop",
        F.col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )
