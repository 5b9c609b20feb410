"""Tests for the toxicity and quality classifiers, evaluated on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, generate_text, stored, table
from wayline.llm import convolution, plans, quality, toxicity

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up words used as placeholders for insults.
TOXIC_WORDS = ("grawlix", "grawlixes", "zorchful", "zorchfully")


def make_toxic_text(seed):
    words = generate_text(80, seed).split()
    rng = Random(seed)
    words.insert(rng.randrange(80), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    texts = [
        (make_toxic_text(i) if i % 5 == 0 else generate_text(80, i)).encode()
        for i in range(400)
    ]
    return convolution.train(texts, np.arange(400) % 5 == 0)


def test_detects_unseen_toxic_word_variant_anywhere_in_long_text(network):
    long_text = generate_text(100_000, 1000)
    texts = [
        "",
        generate_text(80, 1001),
        f"Grawlixing {long_text}",
        long_text,
        f"{long_text} zorchfulness",
    ]
    scores = network.probabilities([text.encode() for text in texts])
    assert (scores >= 0.5).tolist() == [False, False, True, False, True]
    assert scores.tolist() == pytest.approx(
        [network.probabilities([text.encode()])[0] for text in texts]
    )


def test_gradients_match_finite_differences(network):
    texts = [make_toxic_text(1).encode(), make_toxic_text(2).encode()]
    labels = np.array([0.0, 0.0])
    gradients, embedding_indices = network.gradients(texts, labels)
    gradients["embeddings"], sparse_gradients = (
        np.zeros_like(network.weights["embeddings"]),
        gradients["embeddings"],
    )
    gradients["embeddings"][embedding_indices] = sparse_gradients
    for name, weights in network.weights.items():
        index = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        original, losses = weights[index], []
        for delta in (-0.002, 0.002):
            weights[index] = original + delta
            losses.append(-np.log1p(-network.probabilities(texts)).mean())
        weights[index] = original
        assert (losses[1] - losses[0]) / 0.004 == pytest.approx(
            gradients[name][index], rel=0.05
        )


def test_scores_match_reference_convolution_with_nonzero_word_embeddings(network):
    weights = network.weights
    texts = [
        b"",
        make_toxic_text(3).encode(),
        generate_text(9, 4).encode(),
        b"neverseenbefore",
    ]
    for text, score in zip(texts, network.probabilities(texts)):
        word_vectors = [
            weights["embeddings"][convolution.get_embedding_indices([word])[0]].sum(
                axis=(0, 1)
            )
            for word in text.split()
        ]
        assert all(vector.any() for vector in word_vectors)
        padding = [np.zeros(convolution.EMBEDDING_DIM)] * 2
        padded = padding + word_vectors + padding
        conv_outputs = [
            sum(map(np.dot, weights["filters"], padded[start:]))
            for start in range(len(word_vectors) + 2)
        ]
        hidden = np.maximum(
            np.max(conv_outputs, axis=0, initial=0) + weights["biases"], 0
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-hidden @ weights["output"] - weights["intercept"][0])),
            rel=1e-4,
        )


@pytest.mark.parametrize(("n_steps", "is_solved"), [(0, False), (300, True)])
def test_training_learns_word_order(n_steps, is_solved):
    phrases = ("grawlix you", "you grawlix")
    texts = [
        f"{generate_text(10, i // 2)} {phrases[i % 2]} {generate_text(10, 1000 + i // 2)}".encode()
        for i in range(800)
    ]
    labels = np.arange(800) % 2
    scores = convolution.train(
        texts[:600], labels[:600], n_steps=n_steps
    ).probabilities(texts[600:])
    assert np.mean((scores >= 0.5) == labels[600:]) == pytest.approx(
        1 if is_solved else 0.5, abs=0.05
    )


@pytest.mark.parametrize("seed", range(8))
def test_training_converges_across_seeds(seed):
    texts = [
        (make_toxic_text(i) if i % 8 == 0 else generate_text(80, i)).encode()
        for i in range(500)
    ]
    labels = np.arange(500) % 8 == 0
    scores = convolution.train(
        texts[:400], labels[:400], n_steps=120, seed=seed
    ).probabilities(texts[400:])
    assert np.array_equal(scores >= 0.5, labels[400:])


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("shy", 0.305, 1),
        ("shy", 0.1, 0),
        ("bold", 0.9, 1),
        ("bold", 0.695, 0),
        (None, 0.9, 1),
    ] * 20 + [("rare", 0.1, 1)]
    scores_df = table(
        spark,
        [(i, *row[:2]) for i, row in enumerate(rows)],
        "doc_id long, lang string, s double",
    )
    labels_df = table(spark, [(i, row[2]) for i, row in enumerate(rows)], LABELS_SCHEMA)
    thresholds_df = toxicity.calibrate_thresholds(
        scores_df.select("doc_id", "lang", F.col("s").alias("score")), labels_df
    )
    assert dict(thresholds_df.collect()) == {
        "shy": 0.3,
        "bold": 0.7,
        None: 0.5,
        "rare": 0.5,
    }


def test_drop_toxic_handles_nulls_and_duplicates(strained):
    training_rows = [
        (i, make_toxic_text(i) if i % 4 == 0 else generate_text(80, i), "en")
        for i in range(200)
    ]
    clean_rows = [
        (300, None, None),
        (301, "", "xx"),
        (302, generate_text(80, 302), "en"),
        (302, generate_text(80, 302), "en"),
        (None, "ba", None),
    ]
    toxic_rows = [(302, make_toxic_text(303), "en"), (None, make_toxic_text(304), None)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 1),
        (300, None),
        (None, 1),
        (999, 1),
        (301, 7),
    ]
    docs = documents(strained, training_rows + clean_rows + toxic_rows)
    filtered_df = toxicity.drop_toxic(
        docs, table(strained, labels, LABELS_SCHEMA), max_examples_per_label=100
    )
    assert filtered_df.columns == docs.columns
    expected = [row for row in training_rows if row[0] % 4] + clean_rows
    assert sorted(
        (tuple(row[:3]) for row in filtered_df.collect()), key=repr
    ) == sorted(expected, key=repr)


def test_toxicity_rejects_nothing_without_labels_or_documents(spark):
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    [row] = toxicity.classify_toxicity(
        documents(spark, [(1, make_toxic_text(1))]), empty_labels_df
    ).collect()
    assert row.score < 0.1 and not row.rejected
    assert (
        toxicity.classify_toxicity(documents(spark, []), empty_labels_df).collect()
        == []
    )


@pytest.mark.parametrize(
    ("plan", "label"),
    [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, small_dir, plan, label):
    ground_truth = {row["doc_id"]: row[label] for row in stored(small_dir, "labels")}
    rows = plan(spark, small_dir).collect()
    assert len(rows) == len(stored(small_dir, "documents")) and all(
        0 <= row.score <= 1 for row in rows
    )
    pairs = [
        (row.predicted, ground_truth[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    assert (
        np.mean(
            [
                np.mean(
                    [y_pred == y_true for y_pred, y_true in pairs if y_true == value]
                )
                for value in (0, 1)
            ]
        )
        >= 0.85
    )


def test_prior_estimates_positive_fraction_of_unlabelled_data():
    positives = np.array([0, 0, 100, 900]) * 10
    assert quality.estimate_prior(
        positives, np.array([2500, 500, 700, 6300])
    ) == pytest.approx(0.7)


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.3, False), (0.9, True)])
def test_fit_minimises_non_negative_pu_risk_compared_to_grid_search(prior, is_clamped):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, 400)
    unlabelled = rng.normal(np.resize([1, -1], 400), 1)

    def compute_risks(slope, intercept):
        positive_logits = slope * positives + intercept
        unlabelled_logits = slope * unlabelled + intercept
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        return (
            prior * np.logaddexp(0, -positive_logits).mean() + max(negative_risk, 0),
            negative_risk,
        )

    risk, negative_class_risk = compute_risks(
        *quality._minimise_pu_risk(positives[:, None], unlabelled[:, None], prior)
    )
    assert (
        risk
        <= min(
            compute_risks(a, b)[0]
            for a in np.linspace(-5, 5, 81)
            for b in np.linspace(-5, 5, 81)
        )
        + 0.01
    )
    assert (negative_class_risk < 0) == is_clamped


def test_detects_low_quality_text_without_negative_labels(spark):
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 20,
    )
    rows = [
        (
            i,
            (
                corruptions[i % 3](generate_text(60, i))
                if i % 4 == 0
                else generate_text(60, i)
            ),
        )
        for i in range(600)
    ]
    edge_case_rows = [
        (700, None),
        (701, ""),
        (None, generate_text(60, 1)),
        (1, generate_text(60, 1)),
        (702, generate_text(200_000, 2)),
    ]
    trusted_df = table(
        spark,
        [(i,) for i in range(300) if i % 4] + [(None,), (1,), (999,)],
        "doc_id bigint",
    )
    docs = documents(spark, rows + edge_case_rows)
    assert quality.fit(
        quality.extract_features(docs), trusted_df
    ).prior == pytest.approx(0.75, abs=0.08)
    result = quality.score_quality(docs, trusted_df).collect()
    scores = dict(result)
    assert (
        len(result) == 605
        and scores[700] == scores[701]
        and scores[None] == scores[1]
        and scores[702] > 0.5
    )
    assert (
        np.mean([(scores[i] >= 0.3) == (i % 4 != 0) for i in range(300, 600)]) >= 0.98
    )


def test_quality_without_trusted_rows_or_documents(spark):
    empty_trusted_df = table(spark, [], "doc_id bigint")
    assert quality.score_quality(
        documents(spark, [(1, "text")]), empty_trusted_df
    ).collect() == [(1, 0.5)]
    assert quality.score_quality(documents(spark, []), empty_trusted_df).collect() == []
