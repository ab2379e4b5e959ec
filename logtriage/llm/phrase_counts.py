"""Compute exact unigram, bigram and trigram counts for each language in a corpus.

Each task counts phrases in HAT-tries (see ``hat_trie``) keyed by task-local word ids. At the size limit, the largest
trie is spilled: each of its subtrees is assigned to a single *prefix partition*, and the task emits one run per
partition, sorted in byte order. Spark shuffles the runs by partition; they are then merged and rare phrases dropped.

A phrase's subtree is determined by its shortest prefix ending in a word that is not *hot*. That prefix cannot occur
more often than the word itself, so frequent words and bigrams cannot skew a partition. Hot words are derived from the
word counts and sent to tasks as a fixed-size bitmap; a false positive only partitions that word's subtree more finely.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import slice_by_size, sizes_to_offsets, find_run_starts
from logtriage.llm.hat_trie import (
    ID_BITS,
    MAX_WORDS,
    HatTrie,
    pack_word_ids,
    word_id_at,
)
from logtriage.llm.texts import splitmix64_mix, find_true_runs, text_bytes

UNKNOWN_LANGUAGE = "und"

# Word delimiters, and delimiters that also end a segment. Phrases never span segments.
_BLANKS = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    _BLANKS + _BREAKS, b" " * len(_BLANKS) + b"\n" * len(_BREAKS)
).lower()
_CHUNK_BYTES = 1 << 21
_WORD_BATCH_SIZE = 1 << 19
_PHRASE_DECODE_BATCH_SIZE = 1 << 16
_HOT_SLOTS = 1 << 20
_SUBTREES_PER_PARTITION = 16
_PARTITIONS_PER_TASK = 8
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class CountingLimits:
    """Memory limits for phrase counting. None of them affects the resulting counts.

    A trie container bursts above ``burst_size`` phrases, and a task spills above ``spill_size`` words and phrases. Each
    partition is merged in memory and covers at most roughly ``partition_words`` words of the corpus.

    The Spark driver tracks every pair of map and reduce tasks, so reduce tasks scale with the corpus only up to
    ``merging_tasks`` or the session's shuffle partitions, whichever is larger. Each merges its partitions sequentially.
    """

    burst_size: int = 1 << 15
    spill_size: int = 1 << 20
    partition_words: int = 1 << 18
    merging_tasks: int = 1 << 14

    def __post_init__(self):
        if self.spill_size + _WORD_BATCH_SIZE + MAX_WORDS >= 1 << ID_BITS:
            raise ValueError(
                f"With a spill size of {self.spill_size}, word ids could outgrow {ID_BITS} bits."
            )


class PhraseCounts(NamedTuple):
    """``frequent`` has ``lang``, ``phrase`` and ``uses``, and includes unigrams. ``totals`` has ``lang`` and ``n``."""

    frequent: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, min_uses: int, limits: CountingLimits = CountingLimits()
) -> PhraseCounts:
    """Return each language's one- to three-word phrases occurring at least ``min_uses`` times, and its word count.

    ASCII letters are lowercased. Texts are split into segments at punctuation and line breaks, and segments into words
    at spaces and tabs. The words of a phrase are joined by single spaces, and overlapping occurrences are all counted.
    """
    texts = docs.select(
        F.nvl(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_bytes().alias("text"),
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, phrase binary, uses long"
    )
    word_counts = materialize_as_table(
        partial_counts.groupBy("lang", "phrase").agg(F.sum("uses").alias("uses"))
    )
    partitioner = _build_partitioner(word_counts, limits)

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sorted_runs(batches, partitioner, limits)

    def merge_partition(runs: pa.Table) -> pa.Table:
        return _merge_runs(runs, min_uses)

    runs_df = texts.mapInArrow(
        spill_runs, "lang string, partition long, phrases binary, counts binary"
    )
    repartitioned_df = runs_df.repartition(partitioner.tasks, "lang", "partition")
    phrase_counts = repartitioned_df.groupBy("lang", "partition").applyInArrow(
        merge_partition, partial_counts.schema
    )
    frequent = phrase_counts.union(
        word_counts.filter(F.col("uses") >= min_uses)
    ).withColumn("phrase", F.expr("string(phrase)"))
    totals = word_counts.groupBy("lang").agg(F.sum("uses").alias("n"))
    return PhraseCounts(materialize_as_table(frequent), materialize_as_table(totals))


class _PhrasePartitioner(NamedTuple):
    partitions: int
    tasks: int
    hot_bits: np.ndarray

    def partition_of(self, vocabulary: list[bytes], keys: np.ndarray) -> np.ndarray:
        """Return each phrase's partition id, which depends on its words rather than their task-local ids."""
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary, repeat(_SPARK_HASH_SEED)), np.uint64
        )
        is_hot = np.unpackbits(self.hot_bits).view(bool)[hashes % _HOT_SLOTS]
        word_ids = word_id_at(keys, 0)
        prefix_hashes = hashes[word_ids]
        hot_idx = np.flatnonzero(is_hot[word_ids])
        for depth in range(1, MAX_WORDS):
            word_ids = word_id_at(keys[hot_idx], depth)
            prefix_hashes[hot_idx] = (
                splitmix64_mix(prefix_hashes[hot_idx]) + hashes[word_ids]
            )
            hot_idx = hot_idx[is_hot[word_ids]]
        return (prefix_hashes % np.uint64(self.partitions)).astype(
            np.min_scalar_type(self.partitions)
        )


def _build_partitioner(
    word_counts: DataFrame, limits: CountingLimits
) -> _PhrasePartitioner:
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 0
    min_tasks = int(word_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        total_words // limits.partition_words + 1, _PARTITIONS_PER_TASK * min_tasks
    )
    num_tasks = max(
        min(num_partitions // _PARTITIONS_PER_TASK, limits.merging_tasks), min_tasks
    )
    hot_words = word_counts.filter(
        F.col("uses") > total_words // (num_partitions * _SUBTREES_PER_PARTITION)
    )
    is_hot = np.zeros(_HOT_SLOTS, bool)
    is_hot[
        hot_words.select(F.pmod(F.xxhash64("phrase"), _HOT_SLOTS))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    return _PhrasePartitioner(num_partitions, num_tasks, np.packbits(is_hot))


class _WordBatch(NamedTuple):
    """Consecutive words in one language. ``goes_on`` flags words followed by another in the same segment."""

    lang: str
    words: pa.Array
    goes_on: np.ndarray


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[_WordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_size(texts, pc.binary_length(texts), _CHUNK_BYTES):
                codes = np.frombuffer(
                    b"\n".join([*chunk.to_pylist(), b""]).translate(
                        _NORMALIZATION_TABLE
                    ),
                    np.uint8,
                )
                is_break = codes == ord("\n")
                in_word = ~is_break & (codes != ord(" "))
                starts, ends = find_true_runs(in_word)
                is_segment_start = np.zeros(len(starts) + 1, bool)
                is_segment_start[np.searchsorted(starts, np.flatnonzero(is_break))] = (
                    True
                )
                yield _WordBatch(
                    lang.as_py(),
                    _to_binary_array(codes[in_word], sizes_to_offsets(ends - starts)),
                    ~is_segment_start[1:],
                )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, _ in _read_words(batches):
        distinct_words, counts = words.value_counts().flatten()
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "phrase": distinct_words,
                "uses": counts,
            }
        )


class _PhraseCounter:
    """Phrase counts for one language since its last spill. Word ids follow first appearance; 0 means no word."""

    def __init__(self, burst_size: int):
        self._ids = defaultdict(count(1).__next__, {b"": 0})
        self._trie = HatTrie(burst_size)
        self.size = 0

    def add(self, words: pa.Array, has_next: np.ndarray, start_limit: int) -> None:
        """Count the phrases that start within the first ``start_limit`` words."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(map(self._ids.__getitem__, distinct_words), np.int64)[
            encoded.indices.to_numpy()
        ]
        bigram_starts = np.flatnonzero(has_next[:start_limit])
        trigram_starts = bigram_starts[has_next[bigram_starts + 1]]
        keys = np.concatenate(
            [
                pack_word_ids(word_ids[bigram_starts], word_ids[bigram_starts + 1]),
                pack_word_ids(
                    *[word_ids[trigram_starts + i] for i in range(MAX_WORDS)]
                ),
            ]
        )
        self._trie.add(keys, np.ones_like(keys))
        self.size = self._trie.size + len(self._ids)

    def spill(
        self, lang: str, partitioner: _PhrasePartitioner
    ) -> Iterator[pa.RecordBatch]:
        """Drain all phrases as one run per partition, in byte order, each phrase terminated by a space and a newline.

        Decoded phrases use far more memory than packed keys, so only a few partitions are decoded at a time.
        """
        (keys, counts), vocabulary = self._trie.items(), list(self._ids)
        del self._trie, self._ids
        decode_table = pa.array(
            [b"", *[word + b" " for word in vocabulary[1:]], b"\n"], pa.large_binary()
        )
        partition_ids = partitioner.partition_of(vocabulary, keys)
        del vocabulary
        word_ranks = pc.rank(decode_table).to_numpy().astype(np.int64)
        order = np.argsort(
            pack_word_ids(
                *[word_ranks[word_id_at(keys, depth)] for depth in range(MAX_WORDS)]
            )
        )
        order = order[np.argsort(partition_ids[order], kind="stable")]
        starts = find_run_starts(partition_ids[order])
        for batch_idx in np.split(
            order, starts[find_run_starts(starts // _PHRASE_DECODE_BATCH_SIZE)[1:]]
        ):
            yield _build_run_batch(
                lang,
                decode_table,
                partition_ids[batch_idx],
                keys[batch_idx],
                counts[batch_idx],
            )


def _build_run_batch(
    lang: str,
    decode_table: pa.Array,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    id_columns = [
        *[word_id_at(keys, depth) for depth in range(MAX_WORDS)],
        np.full(len(keys), len(decode_table) - 1),
    ]
    _, offsets, text = decode_table.take(
        np.stack(id_columns, axis=1, dtype=np.int32).ravel()
    ).buffers()
    bounds = np.append(find_run_starts(partition_ids), len(keys))
    columns = {
        "lang": pa.repeat(lang, len(bounds) - 1),
        "partition": partition_ids[bounds[:-1]].astype(np.int64),
        "phrases": _to_binary_array(
            text, np.frombuffer(offsets, np.int64)[len(id_columns) * bounds]
        ),
        "counts": _to_binary_array(counts, counts.itemsize * bounds),
    }
    return pa.record_batch(columns)


def _sorted_runs(
    batches: Iterator[pa.RecordBatch],
    partitioner: _PhrasePartitioner,
    limits: CountingLimits,
) -> Iterator[pa.RecordBatch]:
    counters = defaultdict(lambda: _PhraseCounter(limits.burst_size))
    for lang, words, has_next in _read_words(batches):
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            window = slice(start, start + _WORD_BATCH_SIZE + MAX_WORDS - 1)
            counters[lang].add(words[window], has_next[window], _WORD_BATCH_SIZE)
            while (
                sum(counter.size for counter in counters.values()) > limits.spill_size
            ):
                largest_lang = max(
                    counters, key=lambda language: counters[language].size
                )
                yield from counters.pop(largest_lang).spill(largest_lang, partitioner)
    for lang in list(counters):
        yield from counters.pop(lang).spill(lang, partitioner)


def _merge_runs(runs: pa.Table, min_uses: int) -> pa.Table:
    """Merge one partition's runs, sum the counts per phrase and keep phrases occurring at least ``min_uses`` times."""
    phrases = (
        pc.split_pattern(pc.binary_slice(runs["phrases"], 0, -1), b"\n")
        .combine_chunks()
        .flatten()
    )
    counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64)
    order = pc.array_sort_indices(phrases)
    merged = phrases.take(order)
    starts = np.flatnonzero(
        np.append(
            True, pc.not_equal(merged[1:], merged[:-1]).to_numpy(zero_copy_only=False)
        )
    )
    totals = np.add.reduceat(counts[order.to_numpy()], starts)
    is_frequent = totals >= min_uses
    frequent = pc.binary_slice(merged.take(starts[is_frequent]), 0, -1)
    return pa.table(
        {
            "lang": pa.repeat(runs["lang"][0], len(frequent)),
            "phrase": frequent,
            "uses": totals[is_frequent],
        }
    )


def _to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between the given byte offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
