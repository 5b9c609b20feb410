"""Text quality scoring with a positive-unlabelled (PU) classifier.

No negative labels are required. The corpus is a mixture of positive (high-quality) and negative text with
an unknown class prior. Once the prior is estimated, the negative risk is the risk on the corpus minus the
contribution of the positives. Constraining this difference to be non-negative prevents overfitting
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.batches import BatchColumns, to_list_array, map_texts, store
from wayline.llm.learning import Adam, sample_sort_key, sigmoid
from wayline.llm.words import NON_SPACE, TokenizedTexts

MAX_EXAMPLES = 20_000

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+<=>@^`~",
    "/[\\]_{|}",
)
_CLASS_BYTES = np.array(
    [[chr(b) in char_class for char_class in _CHARACTER_CLASSES] for b in range(256)],
    np.float64,
)
_IS_SYMBOL = np.array([chr(b) in string.punctuation for b in range(256)])
N_FEATURES = len(_CHARACTER_CLASSES) + 6

_SCORE_BINS = 200
_N_STEPS = 400
_WEIGHT_DECAY = 1e-3


def _flag_repeated_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Flag one word per repeated n-gram in each text. Only per-text counts are meaningful, not flag positions."""
    has_full_ngram = words.n_left >= ngram_size
    ngram_hashes = np.where(
        has_full_ngram,
        words.gram_hashes(ngram_size) >> 24,
        np.arange(len(has_full_ngram), dtype=np.uint64),
    )
    sorted_keys = np.sort(words.owners.astype(np.uint64) << 40 | ngram_hashes)
    return np.concatenate([[False], sorted_keys[1:] == sorted_keys[:-1]])[
        : len(sorted_keys)
    ]


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of language-agnostic features per text, based on character class and anomalous word ratios."""
    words = TokenizedTexts.of(texts, NON_SPACE)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_class_ratios = (
        histograms @ _CLASS_BYTES / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    text_bytes = np.frombuffer(words.data, np.uint8)
    word_masks = (
        _IS_SYMBOL[text_bytes[words.starts]],
        _IS_SYMBOL[text_bytes[words.ends - 1]],
        words.ends - words.starts > 20,
        (words.hashes == np.roll(words.hashes, -1)) & (words.n_left > 1),
        _flag_repeated_ngrams(words, 3),
    )
    flag_counts = np.stack(
        [
            np.diff(np.concatenate([[0], np.cumsum(mask)])[words.bounds])
            for mask in word_masks
        ],
        axis=1,
    )
    n_words = words.counts[:, None]
    return np.hstack(
        [
            np.sqrt(char_class_ratios),
            flag_counts / np.maximum(n_words, 1),
            1 / (1 + n_words),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over `text_features`, with the estimated positive class prior of the corpus."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, features_col: str = "features") -> Column:
        terms = (
            F.col(features_col)[i] * float(weight)
            for i, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the non-negative PU risk under logistic loss.

    If `prior` is None, unlabelled rows are treated as negatives, which ranks texts correctly
    but leaves the decision boundary uncalibrated.
    """
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    x_pos, x_unl = (
        np.hstack([(rows - mean) / scale, np.ones((len(rows), 1))])
        for rows in (positives, unlabelled)
    )
    weights = np.zeros(x_pos.shape[1])
    optimizer = Adam({"weights": weights}, {"weights": 0.1})
    positive_weight, unlabelled_prior = (1.0, 0.0) if prior is None else (prior, prior)
    for step in range(_N_STEPS):
        logits_pos = x_pos @ weights
        logits_unl = x_unl @ weights
        negative_risk = (
            np.logaddexp(0, logits_unl).mean()
            - unlabelled_prior * np.logaddexp(0, logits_pos).mean()
        )
        negative_gradient = sigmoid(logits_unl) @ x_unl / len(
            x_unl
        ) - unlabelled_prior * sigmoid(logits_pos) @ x_pos / len(x_pos)
        positive_gradient = -positive_weight * sigmoid(-logits_pos) @ x_pos / len(x_pos)
        gradient = positive_gradient + negative_gradient * (negative_risk >= 0)
        optimizer.step(
            {"weights": gradient + _WEIGHT_DECAY * np.append(weights[:-1], 0)},
            pace=1 - step / _N_STEPS,
        )
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - coefficients @ mean)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from histograms of a score that ranks positives high.

    At any score threshold, the ratio of the unlabelled tail fraction to the positive tail fraction is an upper
    bound on the prior. Uses the threshold with the tightest bound after accounting for sampling error (Garg et al.,
    "Mixture Proportion Estimation and PU Learning", 2021).
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    sampling_error = np.sqrt(1 / positive_counts.sum()) + np.sqrt(
        1 / unlabelled_counts.sum()
    )
    best_index = np.argmin(
        (unlabelled_tail + sampling_error) / np.maximum(positive_tail, 1e-12)
    )
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1.0))


def _sample_features(features_df: DataFrame, max_examples: int) -> np.ndarray:
    sample = (
        features_df.orderBy(sample_sort_key(), "features")
        .limit(max_examples)
        .select("features")
        .toArrow()
    )
    return (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )


def fit(
    features_df: DataFrame, trusted_df: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on the output of `extract_features`, using rows with a `doc_id` in `trusted_df` as positives.

    The weights are fitted on at most `max_examples` rows each of positive and unlabelled data. The prior is
    estimated from all rows. If there are no trusted documents, every text scores 0.5.
    """
    positives_df = features_df.join(trusted_df.select("doc_id"), "doc_id", "left_semi")
    positives = _sample_features(positives_df, max_examples)
    if not len(positives):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    unlabelled = _sample_features(features_df, max_examples)

    ranking_model = QualityModel(
        *_minimise_pu_risk(positives, unlabelled, None), prior=0.5
    )
    score_bin = F.least(
        F.floor(ranking_model.score() * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    )
    binned_df = (
        positives_df.select(F.lit(0), score_bin)
        .union(features_df.select(F.lit(1), score_bin))
        .toDF("side", "bin")
    )
    histograms = np.zeros((2, _SCORE_BINS))
    for side, bin_index, count in binned_df.groupBy("side", "bin").count().collect():
        histograms[side, bin_index] = count
    prior = estimate_prior(*histograms)
    return QualityModel(*_minimise_pu_risk(positives, unlabelled, prior), prior)


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `features` computed from its full `text`."""

    def compute_features(texts: list[bytes]) -> BatchColumns:
        return {
            "features": to_list_array(
                text_features(texts).ravel(), [N_FEATURES] * len(texts)
            )
        }

    return map_texts(docs_df, compute_features, "features array<double>", ["doc_id"])


def score_quality(
    docs_df: DataFrame, trusted_df: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Assign each row of `docs_df` a `score` from 0 to 1: the probability that its `text` is in the trusted class.

    `trusted_df` holds the `doc_id` of known high-quality documents; null, unmatched and duplicate IDs have no effect.
    Texts are read once and never shuffled. Null text is scored as an empty string. Duplicate rows and rows with
    a null ID are scored normally, other columns are ignored, and empty input produces an empty result.
    """
    features_df = store(extract_features(docs_df), "text-features")
    model = fit(features_df, trusted_df, max_examples=max_examples)
    return features_df.select("doc_id", model.score().alias("score"))
