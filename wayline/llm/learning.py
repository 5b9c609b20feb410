"""Shared training utilities for the classifiers: sampling, label cleaning and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sample_sort_key() -> Column:
    """Return a deterministic pseudorandom sort key, so that samples do not depend on how documents are stored."""
    return F.xxhash64("doc_id", F.lit("sample"))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 `label` per `doc_id`, dropping other values and null ids. Conflicts resolve to 1."""
    valid_labels = labels.select(
        "doc_id", F.col("label").try_cast("int").alias("label")
    )
    valid_labels = valid_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


class Adam:
    """Adam optimizer that updates named weight arrays in place (Kingma and Ba, "Adam", 2015)."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rates: Mapping[str, float]
    ) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._n_steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], pace: float = 1.0) -> None:
        """Apply one update from `gradients`, scaling each array's learning rate by `pace`."""
        self._n_steps += 1
        pace *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            weights = self._weights[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weights -= (
                pace
                * self._rates[name]
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
