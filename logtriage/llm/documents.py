"""Helpers for document join keys, column prefixing and sampling labelled training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.ordered import top_rows
from logtriage.llm.fitting import sample_by_hash

_ORIGINAL_PREFIX = "own_"


def doc_join_key() -> Column:
    """Return a join key that sorts like ``doc_id`` and distinguishes texts with null or duplicate ids.

    The hash is nullable, as it is when read from Parquet. Otherwise a join with a stored key would cast this one, and
    reshuffle rows that are already partitioned by it.
    """
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def set_aside(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the working ``columns``, and rename the input columns to ``own_<name>`` to avoid name collisions."""
    return docs.select("*", *columns.values()).toDF(
        *[_ORIGINAL_PREFIX + name for name in docs.columns], *columns
    )


def restore_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original column names, drop the working columns, and add or replace the given ``columns``."""
    updated = df.withColumns(
        {_ORIGINAL_PREFIX + name: column for name, column in columns.items()}
    )
    prefixed = updated.drop(
        *[name for name in df.columns if not name.startswith(_ORIGINAL_PREFIX)]
    )
    return prefixed.toDF(
        *[name.removeprefix(_ORIGINAL_PREFIX) for name in prefixed.columns]
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` ids from ``labels`` (``doc_id``, ``label``) and join them to their texts.

    Returns ``text``, ``label`` and a random ``draw``. Labels other than 0 and 1, and ids with conflicting labels, are
    ignored. If several texts share an id, the first in sort order is used. The sample depends only on the ids and the
    seed, not on the partitioning.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_rows, seed)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return top_rows(labelled_docs, ["doc_id"], ["text"], 1, "place").select(
        "text", "label", "draw"
    )
