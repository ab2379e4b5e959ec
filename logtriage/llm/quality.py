"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed to buckets in an embedding table. A text is represented by the
mean of its embeddings, with each feature type weighted equally, and a softmax layer maps that to class probabilities.
Both layers are trained by stochastic gradient descent (SGD): each shard of a labelled sample is trained in its own
task, and the weights are averaged across shards after every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_run_ids,
    sum_runs,
)
from logtriage.llm.documents import sample_labelled_docs
from logtriage.llm.fitting import sigmoid, softmax
from logtriage.llm.texts import (
    Keys,
    code_points,
    is_space,
    map_texts,
    splitmix64_mix,
    text_bytes,
    word_hashes,
)

# The 32-bit FNV prime, and 2 ** 32 divided by the golden ratio.
_CHARACTER_FACTOR = np.uint32(0x01000193)
_BUCKET_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualitySettings:
    """Classifier hyperparameters. Training uses at most ``max_training_rows`` labelled documents, without truncation.

    In each of the ``passes``, each of the ``shards`` iterates over all its documents, repeating them if needed to reach
    ``min_steps`` steps. The embedding table has shape ``(2 ** bucket_bits, dimensions)``.
    """

    max_training_rows: int = 20_000
    bucket_bits: int = 17
    dimensions: int = 8
    longest_ngram: int = 5
    shards: int = 4
    passes: int = 3
    min_steps: int = 500
    learning_rate: float = 0.2
    seed: int = 0


@dataclass
class QualityModel:
    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self) -> Column:
        """Return the probability that ``text`` has label 1. Null or blank texts are scored by the bias alone."""
        # Mean pooling and the output layer are both linear, so each embedding reduces to a scalar margin.
        margins = self.embeddings @ (self.output[1] - self.output[0])
        intercept = float(self.bias[1] - self.bias[0])
        settings = self.settings

        def predict_proba(texts: list[bytes]) -> pa.Array:
            features = _extract_features(texts, settings)
            means = [
                sum_runs(margins.take(ids), bounds) / np.maximum(np.diff(bounds), 1)
                for ids, bounds in features
            ]
            return pa.array(sigmoid(sum(means) / len(means) + intercept))

        return map_texts(predict_proba, "double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``). With none, all scores are 0.5."""
    sample = sample_labelled_docs(
        docs, labels, settings.max_training_rows, settings.seed
    )
    shards = materialize_as_table(
        sample.select(
            F.pmod("draw", settings.shards).alias("shard"),
            "draw",
            "label",
            text_bytes().alias("text"),
        )
    )
    direction = (
        np.random.default_rng(settings.seed)
        .normal(size=settings.dimensions)
        .astype(np.float32)
    )
    direction /= np.linalg.norm(direction)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    model = QualityModel(
        settings, embeddings, np.stack([-direction, direction]), np.zeros(2, np.float32)
    )
    for epoch in range(settings.passes):
        model = _train_pass(model, shards, epoch)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``quality_score`` column, computed from ``text`` only.

    Null, empty and blank texts are scored by the model's bias alone, and long texts are not truncated. Identical texts
    get the same score, and duplicate rows are preserved. Empty input returns no rows.
    """
    return docs.withColumn("quality_score", model.score())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose quality score is greater than or equal to ``threshold``, unchanged."""
    return docs.where(model.score() >= threshold)


def _train_pass(model: QualityModel, shards: DataFrame, epoch: int) -> QualityModel:
    settings = model.settings
    initial_weights = [model.embeddings, model.output, model.bias]

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = [param.copy() for param in initial_weights]
        order = np.argsort(splitmix64_mix(shard["draw"].to_numpy() + epoch)).tolist()
        steps = max(len(order), settings.min_steps)
        for step, row in enumerate(islice(cycle(order), steps)):
            lr = settings.learning_rate * (1 - (epoch + step / steps) / settings.passes)
            features = _weighted_rows(shard["text"][row].as_py(), settings)
            _sgd_step(*weights, *features, shard["label"][row].as_py(), lr)
        flat_weights = np.concatenate([param.ravel() for param in weights])
        return pa.table(
            {
                "weights": to_list_array(
                    flat_weights, sizes_to_offsets([len(flat_weights)])
                )
            }
        )

    shard_weights = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "weights array<float>")
        .toArrow()["weights"]
    )
    if not len(shard_weights):
        return model
    mean_weights = sum(
        shard.values.to_numpy().astype(np.float64) for shard in shard_weights
    ) / len(shard_weights)
    params = np.split(
        mean_weights.astype(np.float32),
        np.cumsum([param.size for param in initial_weights[:-1]]),
    )
    return QualityModel(
        settings, *[new.reshape(old.shape) for new, old in zip(params, initial_weights)]
    )


def _weighted_rows(
    text: bytes, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding row indices and their mean-pooling weights."""
    features = [keys.values for keys in _extract_features([text], settings)]
    sizes = np.array([len(buckets) for buckets in features])
    codes, ids = pd.factorize(np.concatenate(features))
    return ids, np.bincount(
        codes, np.repeat(1 / len(features) / np.maximum(sizes, 1), sizes)
    ).astype(np.float32)


def _sgd_step(
    embeddings,
    output,
    bias,
    ids: np.ndarray,
    pool_weights: np.ndarray,
    label: int,
    lr: float,
) -> None:
    """Update the model weights in place with one SGD step on the cross-entropy loss of a single text."""
    vectors = embeddings.take(ids, axis=0)
    hidden = pool_weights @ vectors
    error = softmax(output @ hidden + bias)
    error[label] -= 1
    if len(ids):
        # Normalize the update so that the change in the pooled embedding is independent of the feature count.
        embeddings[ids] = vectors - np.outer(
            pool_weights / (pool_weights @ pool_weights), lr * (error @ output)
        )
    output -= lr * np.outer(error, hidden) / (1 + hidden @ hidden)
    bias -= lr * error


def _extract_features(texts: list[bytes], settings: QualitySettings) -> Iterator[Keys]:
    """Yield embedding row indices for words, word bigrams, and character n-grams of length 3 to ``longest_ngram``."""
    words, bounds = word_hashes(texts)
    yield Keys(words & ((1 << settings.bucket_bits) - 1), bounds)
    # Hash bigrams by word hash difference, so all doubled words share one embedding that can learn repetition.
    bigrams = np.flatnonzero(np.diff(offsets_to_run_ids(bounds)) == 0)
    yield Keys(
        np.diff(words)[bigrams] & ((1 << settings.bucket_bits) - 1),
        np.searchsorted(bigrams, bounds),
    )

    characters, bounds = code_points(texts)
    in_word = ~is_space(characters)
    characters = (characters + 1) * in_word
    hashes = (characters[:-1] + _BUCKET_FACTOR) * _CHARACTER_FACTOR + characters[1:]
    is_subword = np.ones(len(hashes), bool)
    for length in range(3, settings.longest_ngram + 1):
        hashes = hashes[:-1] * _CHARACTER_FACTOR + characters[length - 1 :]
        is_subword = is_subword[:-1] & in_word[length - 2 : -1]
        starts = np.flatnonzero(is_subword)
        ids = (hashes.take(starts) * _BUCKET_FACTOR) >> (32 - settings.bucket_bits)
        yield Keys(ids, np.searchsorted(starts, bounds))
