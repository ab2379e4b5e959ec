"""Shared model-fitting utilities: deterministic bounded sampling and numerical helpers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 50


def sample_by_hash(df: DataFrame, key_col: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of the unique ``key_col``, adding the hash as ``draw``.

    A limit alone would collect ``max_rows`` rows from every partition into a single task, so the input is first
    filtered to about twice the sample size.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    hashed = df.withColumn("draw", F.xxhash64(key_col, F.lit(seed)))
    return (
        hashed.filter(F.col("draw") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("draw", key_col)
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def fit_logistic(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray, l2_reg: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic regression weighted by ``counts`` and return its slope and intercept, kept finite by ``l2_reg``."""
    design = np.column_stack([values, np.ones(len(values))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + l2_reg * np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probs - labels)) + l2_reg * coefs
        )
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
