"""Helpers for building small test corpora and vector tables. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, label int"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "ÉTÉ Été été\u00a0x \x1c \x85",
    "😀 漢字\x00 a\u0301",
    "same " * 5,
]
INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf")],
    [2.0, float("-inf")],
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "di", "pu"]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return frame(spark, zip(ids, texts), "doc_id long, text string")


def create_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), VECTORS_SCHEMA).coalesce(2)


def to_indexed_rows(matrix: np.ndarray) -> list[tuple]:
    return list(enumerate(matrix.tolist()))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*names, "own_text", "a.b c")]
    )
