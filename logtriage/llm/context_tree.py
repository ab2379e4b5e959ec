"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each of the 255 possible bit prefixes of a byte has its own tree, which
branches on the preceding bytes, most recent first. A node predicts its next bit with the Krichevsky-Trofimov estimator,
and mixes that with its child's prediction, weighted by their likelihoods on the training text. The result is the exact
Bayesian average over all prunings of the tree. The model ignores ASCII case, and is frozen after training.

The corpus is reduced to counts of n-grams, each a byte with its full context. Subtrees under different two-byte
contexts are independent, so Spark distributes them across tasks. A context with too many n-grams for one task is
*skewed*, and each of its longer contexts becomes a subtree root instead. Only the nodes above the subtrees are built on
the driver: at most 65,535 on the top two levels, and on each other level 255 for each of at most 1,024 skewed contexts.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import (
    sizes_to_offsets,
    offsets_to_run_ids,
    find_run_starts,
    rebatch_by_key,
)
from logtriage.llm.tallies import KeyModel, KeyExtractor
from logtriage.llm.texts import Keys, sliding_uint64

# This byte never occurs in UTF-8. It pads the context before a text, and is predicted once as the end-of-text marker.
BOUNDARY = b"\xff"

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_MAX_SKEWED_CONTEXTS = 1024


def make_ngram_key_extractor(depth: int) -> KeyExtractor:
    """Return a function that encodes the n-grams of texts, with ``depth`` context bytes, as non-negative integers."""
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes, not {depth}."
        )
    return partial(_encode_ngrams, depth=depth)


def fit_context_tree_model(
    counts: DataFrame, depth: int, subtree_grams: int
) -> KeyModel:
    """Fit on the ``marked_uses`` that ``count_keys`` returns for ``make_ngram_key_extractor``; score every n-gram."""
    subtrees = (
        with_subtree(counts, depth, subtree_grams)
        .repartitionByRange("subtree")
        .sortWithinPartitions("key")
    )
    top_levels = _build_top_levels(subtrees, depth)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _rebatch_by_subtree(batches):
            log10_p = sum(
                np.log10(_predict_bit(ngrams, bit_index, depth, top_levels))
                for bit_index in range(8)
            )
            known = ngrams["marked_uses"].to_numpy() > 0
            yield from pa.table(
                dict(
                    key=ngrams["key"], uses=ngrams["uses"], known=known, log10_p=log10_p
                )
            ).to_batches()

    predictions = subtrees.mapInArrow(
        predict, "key long, uses long, known boolean, log10_p double"
    )
    return KeyModel(make_ngram_key_extractor(depth), materialize_as_table(predictions))


def with_subtree(ngrams: DataFrame, depth: int, subtree_grams: int) -> DataFrame:
    """Add each n-gram's ``subtree``, which sorts like its ``key``, and the ``root_depth`` of that subtree.

    A subtree has at most ``subtree_grams`` n-grams, or 1/1,024 of the total if larger, unless it is a single context.
    """

    def context_sql(length: int | str) -> str:
        return f"shiftleft(shiftright(key, 8 * ({depth + 1} - {length})), 8 * ({depth + 1} - {length}))"

    lengths = range(_SUBTREE_DEPTH, depth + 1)
    max_ngrams = max(subtree_grams, ngrams.count() // _MAX_SKEWED_CONTEXTS)
    by_length = ngrams.withColumn("length", F.explode(F.lit(list(lengths))))
    sizes = by_length.groupBy("length", F.expr(context_sql("length"))).count()
    skewed = sizes.where(f"length < {depth} AND count > {max_ngrams}").collect()
    is_skewed = [
        F.expr(context_sql(length)).isin([row[1] for row in skewed if row[0] == length])
        for length in lengths
    ]
    with_root_depth = ngrams.withColumn(
        "root_depth", _SUBTREE_DEPTH + sum(flag.cast("int") for flag in is_skewed)
    )
    return with_root_depth.withColumn("subtree", F.expr(context_sql("root_depth")))


class _Level(NamedTuple):
    """The nodes at one depth, sorted by ``path``: the leading bits of the byte, then the context."""

    path: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def _encode_ngrams(texts: list[bytes], depth: int) -> Keys:
    """Pack each byte and end-of-text marker into an integer: its context (most recent byte highest), then the byte."""
    padded = b"".join(BOUNDARY * depth + text.lower() + BOUNDARY for text in texts)
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    cross_text_indices = (offsets[1:] + depth * np.arange(len(texts)))[
        :, None
    ] + np.arange(depth)
    windows = np.delete(sliding_uint64(padded), cross_text_indices.ravel()).view(
        np.int64
    )
    return Keys(
        ((windows & ((1 << 8 * depth) - 1)) << 8) | ((windows >> 8 * depth) & 0xFF),
        offsets,
    )


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete subtrees that have the same ``root_depth``."""
    for ngrams in rebatch_by_key(batches, "subtree"):
        for root_depth in ngrams["root_depth"].unique():
            yield ngrams.filter(pc.equal(ngrams["root_depth"], root_depth))


def _build_top_levels(subtrees: DataFrame, depth: int) -> list[_Level]:
    """Aggregate the subtree roots into the levels above them, ordered by depth."""

    def compute_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _rebatch_by_subtree(batches):
            for bit_index in range(8):
                *_, (root, _) = _iter_subtree_levels(ngrams, bit_index, depth)
                columns = [
                    pa.repeat(ngrams["root_depth"][0], len(root.path)),
                    *_get_parent_contributions(root),
                ]
                yield pa.record_batch(
                    columns, names=["root_depth", "path", "zeros", "ones", "log"]
                )

    roots = subtrees.mapInArrow(
        compute_roots, "root_depth int, path long, zeros long, ones long, log double"
    )
    sums = roots.groupBy("root_depth", "path").sum("zeros", "ones", "log").toArrow()
    levels: list[_Level] = []
    for child_depth in range(depth, 0, -1):
        root_columns = [
            col.to_numpy()
            for col in sums.filter(pc.equal(sums["root_depth"], child_depth)).columns[
                1:
            ]
        ]
        columns = [
            np.concatenate(parts)
            for parts in zip(root_columns, *map(_get_parent_contributions, levels[:1]))
        ]
        order = np.argsort(columns[0], kind="stable")
        levels.insert(0, _aggregate_parent_level(*[col[order] for col in columns])[0])
    return levels


def _predict_bit(
    ngrams: pa.Table, bit_index: int, depth: int, top_levels: list[_Level]
) -> np.ndarray:
    """Return the probability of one bit of each n-gram's byte, mixing estimates from its leaf up to the root."""
    levels = list(_iter_subtree_levels(ngrams, bit_index, depth))
    for parent_level in reversed(top_levels[: depth + 1 - len(levels)]):
        child_level, node_ids = levels[-1]
        levels.append(
            (
                parent_level,
                np.searchsorted(parent_level.path, child_level.path >> 8)[node_ids],
            )
        )
    is_one = _extract_bit(ngrams, bit_index)
    probability = 0.0
    for level, node_ids in levels:
        zeros = level.zeros[node_ids]
        ones = level.ones[node_ids]
        weight = level.own_share[node_ids]
        estimate = (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
        probability = weight * estimate + (1 - weight) * probability
    return probability


def _iter_subtree_levels(
    ngrams: pa.Table, bit_index: int, depth: int
) -> Iterator[tuple[_Level, np.ndarray]]:
    """Yield the levels that predict one bit, from the leaves to the subtree roots, with each n-gram's node index."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["marked_uses"].to_numpy()
    leading_bits = ((keys & 0xFF) | 0x100) >> (8 - bit_index)
    order = np.argsort(leading_bits.astype(np.uint8), kind="stable")
    paths = ((leading_bits << 8 * depth) | (keys >> 8))[order]
    starts = find_run_starts(paths)
    ones = np.add.reduceat((counts * _extract_bit(ngrams, bit_index))[order], starts)
    zeros = np.add.reduceat(counts[order], starts) - ones
    level = _Level(
        paths[starts], zeros, ones, _log_kt_estimate(zeros, ones), np.ones(len(starts))
    )
    node_ids = np.empty(len(keys), np.int64)
    node_ids[order] = offsets_to_run_ids(np.append(starts, len(keys)))
    yield level, node_ids
    for _ in range(depth - ngrams["root_depth"][0].as_py()):
        level, parent_ids = _aggregate_parent_level(*_get_parent_contributions(level))
        node_ids = parent_ids[node_ids]
        yield level, node_ids


def _extract_bit(ngrams: pa.Table, bit_index: int) -> np.ndarray:
    return (ngrams["key"].to_numpy() >> (7 - bit_index)) & 1


def _get_parent_contributions(level: _Level) -> list[np.ndarray]:
    """Return each node's parent path and the three values that are summed into the parent."""
    return [level.path >> 8, level.zeros, level.ones, level.log_weighted]


def _aggregate_parent_level(
    paths: np.ndarray, *values: np.ndarray
) -> tuple[_Level, np.ndarray]:
    """Sum child values by sorted parent path. Return the parent level and each child's parent index."""
    starts = find_run_starts(paths)
    sums = [np.add.reduceat(child_values, starts) for child_values in values]
    return _build_weighted_level(paths[starts], *sums), offsets_to_run_ids(
        np.append(starts, len(paths))
    )


def _build_weighted_level(
    path: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> _Level:
    """Build internal nodes that give equal weight to their own estimate and to the product over their children."""
    log_estimate = _log_kt_estimate(zeros, ones)
    log_total = np.logaddexp(log_estimate, log_children)
    return _Level(
        path, zeros, ones, log_total - math.log(2), np.exp(log_estimate - log_total)
    )


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1.0)
        - math.log(math.pi)
    )


def _log_gamma(counts: np.ndarray, offset: float) -> np.ndarray:
    codes, unique_counts = pd.factorize(counts)
    return np.array([math.lgamma(count + offset) for count in unique_counts.tolist()])[
        codes
    ]
