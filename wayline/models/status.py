"""Vehicle status prediction from movement features, for reports with a missing or invalid status."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import finite_or_null
from wayline.functions.geo import has_valid_coordinates, distance_to_km
from wayline.functions.times import seconds_between
from wayline.operators.maps import MAX_SPEED
from wayline.operators.ordered import lead_struct, lag_struct
from wayline.operators.reports import COORDINATES, build_ordered_paths, with_report_time
from wayline.schemas import REPORT_KEY, STATUSES
from wayline.scratch import materialize
from wayline.sources.folders import BatchFolder

# Sentinel for missing values. Features are never negative, so a tree can split it from every real value.
_UNKNOWN = -1.0

_LABEL_METADATA = {
    "ml_attr": {"type": "nominal", "name": "label", "vals": list(STATUSES)}
}


def _feature_columns() -> dict[str, Column]:
    """Return movement features from the current, previous and next reports. None of them uses the status."""
    features = {"own_speed": F.col("speed")}
    for side in ("before", "after"):
        neighbour = F.when(F.isnotnull("id"), F.col(side))
        metres = 1000 * distance_to_km(neighbour)
        features[f"{side}_speed"] = neighbour["speed"]
        features[f"{side}_metres"] = metres
        features[f"{side}_pace"] = F.try_divide(
            metres, F.abs(seconds_between(neighbour["report_time"], "report_time"))
        )
        features[f"{side}_same_stop"] = (neighbour["stop"] == F.col("stop")).cast(
            "double"
        )
    return features


def build_movement_features(positions: DataFrame) -> DataFrame:
    """Return one row per distinct report, with its time, status and movement features."""
    cleaned = with_report_time(positions).withColumns(
        {
            "speed": F.when(F.col("speed").between(0, MAX_SPEED), F.col("speed")),
            **{
                axis: F.when(has_valid_coordinates(), F.col(axis))
                for axis in COORDINATES
            },
        }
    )
    movement_cols = ("speed", "stop", *COORDINATES)
    with_neighbours = build_ordered_paths(
        cleaned, ["id"], "msg_time", "current_status", *movement_cols
    ).add(
        before=lag_struct("report_time", *movement_cols),
        after=lead_struct("report_time", *movement_cols),
    )
    imputed_features = (
        F.coalesce(finite_or_null(value), F.lit(_UNKNOWN)).alias(name)
        for name, value in _feature_columns().items()
    )
    return with_neighbours.rows.select(
        *REPORT_KEY, "msg_time", "current_status", *imputed_features
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_feature_columns()), outputCol="features"
    ).transform(features)


def fit(features: DataFrame) -> DecisionTreeClassificationModel:
    """Fit a decision tree to the rows that have a known status.

    A synthetic row with all features missing and the first status is appended, so the model
    defaults to that status when there is no training data.
    """
    feature_names = list(_feature_columns())
    examples = features.where(F.col("current_status").isin(*STATUSES)).select(
        "current_status", *feature_names
    )
    fallback_row = features.sparkSession.range(0, 1, 1, 1).select(
        F.lit(STATUSES[0]), *(F.lit(_UNKNOWN) for _ in feature_names)
    )
    label = (F.array_position(F.lit(list(STATUSES)), F.col("current_status")) - 1).cast(
        "double"
    )
    labelled = examples.union(fallback_row).select(
        *feature_names, label.alias("label", metadata=_LABEL_METADATA)
    )
    return DecisionTreeClassifier(
        maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=0
    ).fit(_assemble_features(labelled))


def predict(model: DecisionTreeClassificationModel, features: DataFrame) -> DataFrame:
    status = F.get(F.lit(list(STATUSES)), F.col("prediction").cast("int"))
    return model.transform(_assemble_features(features)).select(
        *REPORT_KEY, "current_status", status.alias("predicted_status")
    )


def train_and_predict(
    positions: DataFrame, cutoff: datetime, work_dir: str
) -> DataFrame:
    """Train on the reports that arrived before `cutoff`, and predict the status of all later ones.

    The model is saved under `models` and reloaded for prediction. Its path, its accuracy and the
    accuracy of a majority-class baseline are written to `report`.
    """
    spark = positions.sparkSession
    features = materialize(build_movement_features(positions), "movement")
    is_training = F.col("msg_time") < F.lit(cutoff)
    model_path = f"{work_dir}/models/{uuid.uuid4().hex}"
    fit(features.where(is_training)).save(model_path)
    predictions = BatchFolder(spark, f"{work_dir}/predictions").replace(
        predict(
            DecisionTreeClassificationModel.load(model_path),
            features.where(~is_training),
        )
    )

    status = F.col("current_status")
    majority_status = (
        features.where(is_training & status.isin(*STATUSES))
        .agg(F.mode(status, True))
        .scalar()
    )
    metrics = (
        predictions.where(status.isin(*STATUSES))
        .withColumn("baseline_status", majority_status)
        .agg(
            F.lit(model_path).alias("model_path"),
            F.count("*").alias("n_reports"),
            F.avg((status == F.col("predicted_status")).cast("int")).alias("accuracy"),
            F.avg((status == F.col("baseline_status")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )
    BatchFolder(spark, f"{work_dir}/report").write(metrics)
    return predictions
