"""Count keys (words, byte contexts) across a corpus, and sum per-key scores for each text.

Both operations avoid shuffling one row per token. Counts are pre-aggregated within each task. For scoring, a bounded
number of the most frequent keys is sent to every task and only the rest are joined, which also avoids join skew.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import (
    slice_by_size,
    to_list_array,
    find_run_starts,
    sum_runs,
    to_struct_array,
)
from logtriage.llm.texts import Keys, map_texts, text_bytes

KeyExtractor = Callable[[list[bytes]], Keys]

_COUNTING_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20
_PARTIAL_SUMS_TYPE = (
    "struct<keys: long, known: long, log10_p: double, rare: array<long>>"
)


class KeyModel(NamedTuple):
    """A model in which a text's log probability is a sum over its keys.

    ``table`` has one row per key in the texts to score: ``key``, ``uses`` (its occurrence count in those texts),
    ``known`` (whether it was seen in training) and ``log10_p``.
    """

    keys_of: KeyExtractor
    table: DataFrame


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_marked: Column
) -> DataFrame:
    """Count each ``key`` in all texts (``uses``) and in the texts where ``is_marked`` is true (``marked_uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _KeyCounter()
        for batch in batches:
            for marked in (False, True):
                texts = batch["text"].filter(pc.equal(batch["marked"], marked))
                for chunk in slice_by_size(
                    texts, pc.binary_length(texts), _COUNTING_CHUNK_BYTES
                ):
                    counter.add(extract_keys(chunk.to_pylist()).values, marked)
                    if counter.is_full:
                        yield counter.drain()
        yield counter.drain()

    return (
        docs.select(
            text_bytes().alias("text"),
            F.coalesce(is_marked, F.lit(False)).alias("marked"),
        )
        .mapInArrow(count_partition, "key long, uses long, marked_uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("marked_uses").alias("marked_uses"))
    )


def sum_key_scores(
    docs: DataFrame,
    payload: Column,
    models: Mapping[str, KeyModel],
    broadcast_keys: int,
) -> DataFrame:
    """Return each row's ``payload`` as ``kept``, plus a (``keys``, ``known``, ``log10_p``) struct per model name.

    At most ``broadcast_keys`` keys per model are collected to the driver. This limit does not affect the result.
    """
    scorers = {
        name: _make_frequent_key_scorer(model, broadcast_keys)
        for name, model in models.items()
    }

    def score_texts(texts: list[bytes]) -> pa.Array:
        return to_struct_array(
            **{name: scorer(texts) for name, scorer in scorers.items()}
        )

    partial_sums = map_texts(
        score_texts, ", ".join(f"{name} {_PARTIAL_SUMS_TYPE}" for name in models)
    )
    scored = docs.select(payload.alias("kept"), partial_sums.alias("sums"))
    indexed = materialize_as_table(
        scored.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_by_model = [
        indexed.select("row_no", F.explode(f"sums.{name}.rare").alias("key"))
        .join(model.table, "key")
        .selectExpr(
            "row_no", f"bigint(known) AS {name}_known", f"log10_p AS {name}_log10_p"
        )
        for name, model in models.items()
    ]
    rare_scores = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rare_by_model
    )
    rare_sums = rare_scores.groupBy("row_no").agg(
        *[F.sum(column).alias(column) for column in rare_scores.columns[1:]]
    )

    def merge_sums(name: str) -> Column:
        total_exprs = [
            f"sums.{name}.{field} + nvl({name}_{field}, 0) AS {field}"
            for field in ("known", "log10_p")
        ]
        return F.struct(f"sums.{name}.keys", *map(F.expr, total_exprs)).alias(name)

    return indexed.join(rare_sums, "row_no", "left").select(
        "kept", *map(merge_sums, models)
    )


def _make_frequent_key_scorer(
    model: KeyModel, limit: int
) -> Callable[[list[bytes]], pa.Array]:
    """Build a function that sums each text's scores over the most frequent keys and lists the others as ``rare``."""
    frequent = (
        _most_frequent_keys(model.table, limit)
        .select("key", "known", "log10_p")
        .toArrow()
    )
    index = pd.Index(frequent["key"].to_numpy())
    # Keys missing from the index get position -1, which selects the neutral defaults appended here.
    known = np.append(frequent["known"].to_numpy(), False)
    log10_p = np.append(frequent["log10_p"].to_numpy(), 0.0)
    extract_keys = model.keys_of

    def score_texts(texts: list[bytes]) -> pa.Array:
        keys, bounds = extract_keys(texts)
        positions = index.get_indexer(keys)
        rare = np.flatnonzero(positions < 0)
        return to_struct_array(
            keys=np.diff(bounds),
            known=sum_runs(known.take(positions), bounds, np.int64),
            log10_p=sum_runs(log10_p.take(positions), bounds),
            rare=to_list_array(keys[rare], np.searchsorted(rare, bounds)),
        )

    return score_texts


def _most_frequent_keys(key_counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent keys, using a histogram of under 512 bins to avoid a sort."""
    frequency_bin = F.floor(8 * F.log2("uses"))
    histogram = sorted(
        key_counts.groupBy(frequency_bin).count().collect(), reverse=True
    )
    running_totals = accumulate(num_keys for _, num_keys in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return key_counts.where(frequency_bin > cutoff_bin)


class _KeyCounter:
    """Per-task key counts, buffered as sorted runs and merged once the newer runs together exceed the first in size."""

    def __init__(self):
        self._runs = [np.zeros((3, 0), np.int64)]

    @property
    def is_full(self) -> bool:
        return self._runs[0].shape[1] >= _MAX_BUFFERED_COUNTS

    def add(self, keys: np.ndarray, marked: bool) -> None:
        distinct, counts = np.unique(keys, return_counts=True)
        self._runs.append(np.stack([distinct, counts, counts * marked]))
        if sum(run.shape[1] for run in self._runs[1:]) > self._runs[0].shape[1]:
            self._merge()

    def drain(self) -> pa.RecordBatch:
        self._merge()
        merged, self._runs = self._runs[0], [np.zeros((3, 0), np.int64)]
        return pa.record_batch(list(merged), names=["key", "uses", "marked_uses"])

    def _merge(self) -> None:
        keys, *counts = np.concatenate(self._runs, axis=1)
        self._runs.clear()
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        self._runs.append(
            np.stack(
                [
                    keys[order[starts]],
                    *[np.add.reduceat(col[order], starts) for col in counts],
                ]
            )
        )
