import numpy as np
import pytest

from logtriage.llm import quality
from logtriage.llm.documents import sample_labelled_docs
from logtriage.llm.quality import (
    QualitySettings,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows


def example(seed: int) -> tuple[str, int]:
    """Return (text, label): generated prose labelled 1, or one of three low-quality variants labelled 0."""
    words = generate_text(seed, 60).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join([words[0]] * 60),
    ]
    return (
        (low_quality_texts[seed % 8], 0)
        if seed % 8 < len(low_quality_texts)
        else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(400)))
    return documents(spark, [*texts, None, ""]), frame(
        spark, enumerate([*labels, 0, 0]), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*map(example, range(1000, 1400)))
    retained_ids = {
        doc_id
        for doc_id, _ in filter_by_quality(
            documents(spark, texts), model, 0.5
        ).collect()
    }
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in enumerate(labels)
    ) >= 0.98 * len(labels)


def word_hash(word: bytes) -> int:
    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    lanes = [
        (int.from_bytes(word[i : i + 8], "little"), len(word) - i)
        for i in range(0, len(word), 8)
    ]
    return sum(
        mix64((mix64(lane) + remaining * 0x9E3779B97F4A7C15) % 2**64)
        for lane, remaining in lanes
    )


def reference_features(text: str, bucket_bits: int) -> list[list[int]]:
    """Compute the embedding indices of a text's words, bigrams and character n-grams without vectorization."""

    def hash_ngram(ngram: str) -> int:
        codes = [0 if character == " " else ord(character) + 1 for character in ngram]
        value = 0x9E3779B1 + codes[0]
        for code in codes[1:]:
            value = value * 0x01000193 + code
        return value * 0x9E3779B1 % 2**32 >> 32 - bucket_bits

    words = text.encode().split()
    hashes = list(map(word_hash, words))
    padded_words = [f" {word.decode()} " for word in words]
    ngram_indices = [
        [
            hash_ngram(word[i : i + n])
            for word in padded_words
            for i in range(len(word) - n + 1)
        ]
        for n in (3, 4, 5)
    ]
    return [
        [h % 2**bucket_bits for h in hashes],
        [(b - a) % 2**bucket_bits for a, b in zip(hashes, hashes[1:])],
        *ngram_indices,
    ]


def test_scores_match_softmax_over_mean_pooled_embeddings(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[example(seed)[0] for seed in range(2000, 2016)]]
    for text, score in collect_sorted_rows(
        score_quality(documents(spark, texts), model), "text", "quality_score"
    ):
        feature_groups = reference_features(text or "", model.settings.bucket_bits)
        hidden = np.mean(
            [
                model.embeddings[indices].sum(axis=0) / max(len(indices), 1)
                for indices in feature_groups
            ],
            axis=0,
        )
        exp_logits = np.exp(model.output @ hidden + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_sgd_step_matches_numerical_cross_entropy_gradient():
    rng = np.random.default_rng(0)
    indices = np.array([0, 2])
    feature_weights = np.array([0.25, 0.75])
    learning_rate = 0.1
    params = [rng.normal(size=shape) for shape in ((4, 3), (2, 3), (2,))]

    def compute_loss() -> float:
        logits = params[1] @ (feature_weights @ params[0][indices]) + params[2]
        return np.logaddexp(*logits) - logits[1]

    gradients = [np.zeros_like(param) for param in params]
    for param, gradient in zip(params, gradients):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            original_value = param[index]
            param[index] += 1e-7
            gradient[index], param[index] = (
                compute_loss() - base_loss
            ) / 1e-7, original_value

    hidden = feature_weights @ params[0][indices]
    updated_params = [param.copy() for param in params]
    quality._sgd_step(*updated_params, indices, feature_weights, 1, learning_rate)
    for old, new, gradient, scale in zip(
        params,
        updated_params,
        gradients,
        (feature_weights @ feature_weights, 1 + hidden @ hidden, 1),
    ):
        np.testing.assert_allclose(
            new, old - learning_rate * gradient / scale, atol=1e-6
        )


def test_training_is_invariant_to_partitioning_and_duplicates(training, model):
    docs, labels = training
    retrained = fit_quality(docs.union(docs).repartition(5), labels.union(labels))
    np.testing.assert_allclose(retrained.embeddings, model.embeddings, atol=1e-6)


def test_scoring_does_not_truncate_long_text(spark, model):
    prefix = generate_text(1, 20_000)
    docs = documents(spark, [prefix, prefix + " BUY!!" * 80_000])
    scores = collect_sorted_rows(score_quality(docs, model), "doc_id", "quality_score")
    assert scores[0][1] > 0.5 > scores[1][1]


def test_edge_case_scores_are_invariant_to_partitioning(spark, model):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * 7), "quality_score", "label"
    )
    coalesced_scores = collect_sorted_rows(
        score_quality(docs.coalesce(1), model), "text", "quality_score"
    )
    assert coalesced_scores == collect_sorted_rows(
        score_quality(docs.repartition(14), model), "text", "quality_score"
    )
    assert coalesced_scores[0::2] == coalesced_scores[1::2]
    assert all(0 <= score <= 1 for _, score in coalesced_scores)


def test_sample_is_bounded_and_skips_invalid_labels(spark, training):
    labels = frame(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 5), (None, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(
        sample_labelled_docs(training[0], labels, 10, seed=0), "text", "label"
    ) == [(example(0)[0], 1)]
    assert sample_labelled_docs(*training, 25, seed=0).count() == 25


def test_empty_tables(spark):
    untrained = fit_quality(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA), QualitySettings(passes=1)
    )
    assert score_quality(documents(spark, []), untrained).count() == 0
    assert (
        score_quality(documents(spark, ["text"]), untrained).first().quality_score
        == 0.5
    )
