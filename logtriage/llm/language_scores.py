"""Score the likelihood of each text under language models trained on the corpus."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.context_tree import fit_context_tree_model, make_ngram_key_extractor
from logtriage.llm.tallies import KeyModel, count_keys, sum_key_scores
from logtriage.llm.texts import Keys, word_hashes

# End-of-text marker. It is invalid UTF-8, so it cannot collide with a real word.
_END_WORD = b"\xff"
# Word keys are negative and n-gram keys are non-negative, so one pass over the corpus counts both.
_SIGN_BIT = np.int64(-(2**63))


def language_scores(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    broadcast_keys: int = 500_000,
    subtree_grams: int = 16_384,
) -> DataFrame:
    """Score each text with two language models trained on all rows where ``is_training`` is true.

    Both models ignore ASCII case. Each input row yields one output row with ``doc_id``, ``is_training`` and:

    * from context-tree weighting over ``depth`` bytes: ``log10_p`` of the text and its end marker, ``n_bytes``, and the
      code length ``bits_per_byte``, which counts the end marker as a byte;
    * from a unigram baseline with add-one smoothing: ``word_log10_p``, ``n_tokens`` (words plus the end marker),
      ``n_known`` (tokens seen in training) and ``train_tokens``. Words are compared by a 63-bit hash.

    A null text is treated as empty and scored on its end marker alone, and long texts are not truncated. A null
    ``is_training`` is treated as false. Duplicate rows and rows with a null id are processed normally, and identical
    texts get identical scores. Without training rows, every byte costs eight bits. Empty input returns no rows, and
    other columns are ignored regardless of their names. ``broadcast_keys`` and ``subtree_grams`` limit per-task memory
    and do not affect scores.
    """
    extract_ngrams = make_ngram_key_extractor(depth)

    def extract_words_and_ngrams(texts: list[bytes]) -> Keys:
        words = _tokens(texts)
        ngrams = extract_ngrams(texts)
        text_ends = np.repeat(ngrams.bounds[1:], np.diff(words.bounds))
        return Keys(
            np.insert(ngrams.values, text_ends, words.values),
            words.bounds + ngrams.bounds,
        )

    counts = materialize_as_table(
        count_keys(docs, extract_words_and_ngrams, is_training)
    )
    word_counts = counts.filter("key < 0")
    train_tokens, vocab_size = word_counts.selectExpr(
        "nvl(sum(marked_uses), 0)", "count_if(marked_uses > 0)"
    ).first()
    word_table = word_counts.select(
        "key",
        "uses",
        (F.col("marked_uses") > 0).alias("known"),
        F.log10((F.col("marked_uses") + 1) / (train_tokens + vocab_size + 1)).alias(
            "log10_p"
        ),
    )
    byte_model = fit_context_tree_model(counts.filter("key >= 0"), depth, subtree_grams)
    models = {"words": KeyModel(_tokens, word_table), "bytes": byte_model}
    passthrough = F.struct(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    return sum_key_scores(docs, passthrough, models, broadcast_keys).select(
        "kept.*",
        "bytes.log10_p",
        (F.col("bytes.keys") - 1).alias("n_bytes"),
        (F.col("bytes.log10_p") / F.col("bytes.keys") / -math.log10(2)).alias(
            "bits_per_byte"
        ),
        F.col("words.log10_p").alias("word_log10_p"),
        F.col("words.keys").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
    )


def _tokens(texts: list[bytes]) -> Keys:
    hashes, offsets = word_hashes([text.lower() + b" " + _END_WORD for text in texts])
    return Keys(hashes | _SIGN_BIT, offsets)
