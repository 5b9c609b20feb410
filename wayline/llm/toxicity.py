"""Toxicity scoring and filtering of documents, with thresholds calibrated per language.

The network in `wayline.llm.convolution` computes the score from the text alone. The language only
determines the rejection threshold, because model confidence usually varies across languages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm import convolution
from wayline.llm.batches import map_texts, row_key, store, sanitize_text, exclude_rows
from wayline.llm.convolution import ConvolutionalClassifier
from wayline.llm.learning import sample_sort_key, clean_labels

MAX_EXAMPLES_PER_LABEL = 3000
MAX_TRAINING_BYTES = 24_000_000
DEFAULT_THRESHOLD = 0.5

_HOLDOUT_ONE_IN = 8
_THRESHOLD_STEPS = 100
# Penalty, in misclassified rows, for a threshold at the maximum distance from the default.
_THRESHOLD_PENALTY = 10


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples_per_label: int
) -> DataFrame:
    """Sample labelled `docs` as `doc_id` and `label` (1 = toxic), always reserving a holdout for calibration."""
    labelled = clean_labels(labels).where(
        F.pmod(sample_sort_key(), _HOLDOUT_ONE_IN) != 0
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic, non_toxic = (
        labelled.where(F.col("label") == label).orderBy(sample_sort_key())
        for label in (1, 0)
    )
    return store(
        toxic.limit(max_examples_per_label).union(
            non_toxic.limit(max_examples_per_label)
        ),
        "toxicity-sample",
    )


def fit(
    docs: DataFrame, training_labels: DataFrame, max_training_bytes: int
) -> ConvolutionalClassifier:
    """Train on the distinct full texts selected by `sample_training_examples`, up to `max_training_bytes` in total."""
    examples = docs.select("doc_id", sanitize_text().cast("binary").alias("text")).join(
        F.broadcast(training_labels), "doc_id"
    )
    examples = store(
        examples.where(F.length("text") <= max_training_bytes // 2), "toxicity-examples"
    )

    label_window = (
        Window.partitionBy("label")
        .orderBy("place", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        examples.groupBy("label", "text")
        .agg(F.min(sample_sort_key()).alias("place"))
        .withColumn("n_bytes", F.sum(F.length("text")).over(label_window))
        .where(F.col("n_bytes") <= max_training_bytes // 2)
        .toArrow()
        .sort_by(
            [("label", "ascending"), ("place", "ascending"), ("text", "ascending")]
        )
    )
    return convolution.train(
        sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), np.float64)
    )


def score(
    docs: DataFrame,
    model: ConvolutionalClassifier,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and a toxicity `score` from 0 to 1 for its full `text`."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
        keep,
    )


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `threshold` that minimizes misclassifications for each `lang` with labelled rows in `scores`.

    Thresholds are penalized by their distance from the default, to avoid overfitting to a few rows.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        scores.join(clean_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "label")
        .count()
    )
    candidate = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))).alias(
        "candidate"
    )
    is_misclassified = (F.col("step") >= F.col("candidate")) != (F.col("label") == 1)
    threshold = F.col("candidate") / _THRESHOLD_STEPS
    cost = F.col("n_errors") + 2 * _THRESHOLD_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        counts.select("*", candidate)
        .groupBy("lang", "candidate")
        .agg(
            F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias(
                "n_errors"
            )
        )
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, threshold)).alias("threshold"))
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `lang`, `score`, `threshold` and a `rejected` flag for each row of `docs`.

    `labels` has `doc_id` and `label`. The network is trained on a sample capped by the two limits, and the
    thresholds are calibrated on the remaining labelled rows. Scores at or above the threshold are rejected.
    Texts are never truncated, and null text is treated as empty. A null language forms its own group, and
    languages without labelled rows use the default threshold. Duplicate rows and rows with a null id are
    classified normally, and other columns are ignored. Nothing is rejected if there are no toxic examples,
    and empty input gives an empty result.
    """
    docs = docs.select("doc_id", "text", "lang", row_key(docs).alias("row_key"))
    training_labels = sample_training_examples(docs, labels, max_examples_per_label)
    model = fit(docs, training_labels, max_training_bytes)
    scores = store(
        score(docs, model, keep=["doc_id", "row_key", "lang"]), "toxicity-scores"
    )
    holdout_labels = labels.select("doc_id", "label").join(
        training_labels, "doc_id", "left_anti"
    )
    thresholds = store(
        calibrate_thresholds(scores, holdout_labels).toDF(
            "calibrated_lang", "threshold"
        ),
        "toxicity-thresholds",
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scores.join(
        thresholds, F.col("lang").eqNullSafe(F.col("calibrated_lang")), "left"
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **training_limits: int) -> DataFrame:
    """Drop the rows of `docs` that `classify_toxicity` rejects, leaving the rest unchanged."""
    return exclude_rows(
        docs, classify_toxicity(docs, labels, **training_limits).where("rejected")
    )
