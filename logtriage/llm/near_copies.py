"""Downweight near-duplicates in a training sample so that heavily duplicated text is not overrepresented.

Texts are grouped by label and MinHash, then compared with the first text in the group, the *original*. A text is a
near-duplicate only if the exact Jaccard similarity of their five-word shingles is at least 0.8. No rows are dropped,
and only the passages shared with the original are downweighted: a short text with a long boilerplate footer keeps full
weight for its unique content.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import to_struct_array
from logtriage.llm.texts import map_texts, splitmix64_mix, text_bytes, word_hashes

_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.8
_TEXTS_PER_SALT = 16


def downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return ``text``, ``label``, ``own_text`` and ``weight`` for each row of a bounded ``sample_labelled_docs`` result.

    ``own_text`` is the text with passages copied from its original removed. ``weight`` counts unique words in full and
    divides copied words by the number of texts that share them. It is 1 for rows that are not near-duplicates.
    """
    hashed_df = materialize_as_table(
        sample.withColumn("family", F.xxhash64("label", map_texts(_min_hashes, "long")))
    )
    group_stats = hashed_df.groupBy("family").agg(
        F.min("draw").alias("first"), F.count("*").alias("size")
    )
    # Safe to broadcast: this table and the duplicate counts below have fewer rows than the sample.
    joined_df = hashed_df.join(F.broadcast(materialize_as_table(group_stats)), "family")
    num_salts = F.ceil(F.col("size") / _TEXTS_PER_SALT)
    originals = joined_df.filter("draw = first AND size > 1").select(
        "family",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        text_bytes().alias("original"),
    )
    remove_copied_udf = F.arrow_udf(
        _remove_copied_shingles, "text binary, share double"
    )
    candidates = materialize_as_table(
        joined_df.filter("draw > first")
        .withColumn("salt", F.pmod("draw", num_salts))
        .join(originals.hint("merge"), ["family", "salt"])
        .select(
            "family",
            "text",
            "label",
            remove_copied_udf(text_bytes(), "original").alias("own"),
        )
    )
    duplicate_counts = candidates.groupBy("family").agg(
        F.expr("count_if(own.share < 1) AS copies")
    )
    weighted_df = candidates.join(
        F.broadcast(materialize_as_table(duplicate_counts)), "family"
    ).selectExpr(
        "text",
        "label",
        "nvl(string(own.text), text)",
        "own.share + (1 - own.share) / (copies + 1)",
    )
    return (
        joined_df.filter("draw = first")
        .selectExpr("text", "label", "text AS own_text", "1D AS weight")
        .union(weighted_df)
    )


def _hash_shingles(text: bytes) -> np.ndarray:
    """Return a text's shingle hashes in order. A text shorter than the shingle size is treated as one shingle."""
    hashes = word_hashes([text]).values
    padded = np.append(hashes, np.zeros(max(_SHINGLE_WORDS - len(hashes), 0), np.int64))
    return splitmix64_mix(
        np.convolve(padded, 3 ** np.arange(_SHINGLE_WORDS), "valid")
    ).view(np.int64)


def _min_hashes(texts: list[bytes]) -> pa.Array:
    return pa.array([_hash_shingles(text).min() for text in texts])


def _remove_copied_shingles(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each near-duplicate without its shared shingles and the fraction of words kept; (null, 1) for other texts."""
    distinct_shingles = lru_cache(1)(lambda text: np.unique(_hash_shingles(text)))

    def extract_unique_text(text: bytes, original: bytes) -> tuple[bytes | None, float]:
        shingles = _hash_shingles(text)
        original_shingles = distinct_shingles(original)
        is_shared = np.isin(shingles, original_shingles)
        num_shared = len(np.unique(shingles[is_shared]))
        num_unshared = len(np.unique(shingles[~is_shared]))
        if num_shared < _MIN_SIMILARITY * (len(original_shingles) + num_unshared):
            return None, 1.0
        keep_mask = np.convolve(is_shared, np.ones(_SHINGLE_WORDS)) == 0
        return b" ".join(compress(text.split(), keep_mask)), keep_mask.mean()

    for texts, originals in batches:
        results = [
            extract_unique_text(text.as_py(), original.as_py())
            for text, original in zip(texts, originals)
        ]
        yield to_struct_array(
            text=pa.array([text for text, _ in results], pa.binary()),
            share=[fraction for _, fraction in results],
        )
