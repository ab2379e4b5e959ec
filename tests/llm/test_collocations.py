import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtriage.llm import phrase_counts
from logtriage.llm.collocations import mine_collocations, score_phrases
from logtriage.llm.hat_trie import ID_BITS, HatTrie, pack_word_ids
from logtriage.llm.phrase_counts import CountingLimits, count_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import frame, collect_sorted_rows

TEXTS_SCHEMA = "lang string, text string"
TINY_LIMITS = CountingLimits(burst_size=8, spill_size=100, partition_words=200)

word_ids = st.sampled_from([1, 1, 1, 2, (1 << ID_BITS) - 1]) | st.integers(1, 40)


def reference_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = segment.split()
            for n in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    zip(*[words[offset:] for offset in range(n)])
                )
    return counts


def reference_collocations(
    rows: list[tuple], per_language: int, min_uses: int
) -> list[tuple]:
    collocations = []
    for lang, counts in sorted(reference_counts(rows).items()):
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: freq
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_uses
        }
        scored = []
        for words, freq in candidates.items():
            trigram_freqs = [
                other_freq
                for other, other_freq in candidates.items()
                if len(other) == 3 and words in (other[:2], other[1:])
            ]
            if 2 * max(trigram_freqs, default=0) < freq:
                split_freqs = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_freqs,
                    key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        b" ".join(words).decode(),
                        freq,
                        left,
                        right,
                        total_words,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        collocations += [
            (lang, rank, *row)
            for rank, row in enumerate(scored[:per_language], start=1)
        ]
    return collocations


def generate_random_text(seed: int) -> str:
    rng = random.Random(seed)
    words = [
        "the",
        "The",
        "the",
        "New York",
        "new york City",
        "É",
        "é",
        "ｚ",
        "😀",
        "a\x01",
        "a",
        "b c",
        "ha ha ha",
    ]
    return "".join(
        rng.choice(words) + rng.choice([*"       \t", "  ", ", ", "\n", "?!", "\x0c"])
        for _ in range(80)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(word_ids, word_ids, word_ids | st.just(0)), min_size=1)
    ),
    st.integers(1, 12),
)
def test_trie_counts_are_exact_and_containers_respect_burst_size(batches, burst_size):
    trie, expected = HatTrie(burst_size), Counter()
    for batch in batches:
        keys = pack_word_ids(*np.array(batch).T)
        trie.add(keys, np.ones_like(keys))
        expected.update(keys.tolist())
    assert sorted(zip(*trie.items())) == sorted(expected.items()) and trie.size == len(
        expected
    )
    assert max(container.size for container in trie.containers()) <= burst_size


def test_only_high_fanout_word_bursts_into_trie_node():
    other_ids = np.arange(1, 201)
    keys = np.concatenate(
        [
            pack_word_ids(np.full(200, 77), other_ids),
            pack_word_ids(other_ids, other_ids),
        ]
    )
    trie = HatTrie(burst_size=32)
    trie.add(keys, np.ones_like(keys))
    [node] = [child for child in trie.children if isinstance(child, HatTrie)]
    assert sorted(node.items()[0]) == sorted(keys[:200])


@pytest.mark.parametrize(
    "limits, per_language, min_uses",
    [(CountingLimits(), 2000, 10), (TINY_LIMITS, 25, 3), (TINY_LIMITS, 9999, 1)],
)
def test_collocations_match_reference(spread_spark, limits, per_language, min_uses):
    rows = [
        (["en", "en", "und", None, ""][seed % 5], generate_random_text(seed % 50))
        for seed in range(60)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] + [
        ("single", "word"),
        ("blank", " . "),
        ("none", None),
    ]
    rows += [("tied", f"left{number} right{number}") for number in range(40)] * 10
    docs = with_clashing_columns(
        frame(spread_spark, rows, TEXTS_SCHEMA),
        "phrase",
        "uses",
        "partition",
        "a",
        "rank",
    )
    actual = mine_collocations(docs, per_language, min_uses, limits=limits)
    assert collect_sorted_rows(actual) == reference_collocations(
        rows, per_language, min_uses
    )


def test_counts_all_ngrams_in_very_long_segment(spark):
    counts = count_phrases(
        frame(spark, [("en", "a b c " * 400_000)], TEXTS_SCHEMA), min_uses=1
    )
    wraparound_counts = {"c a": 399_999, "b c a": 399_999, "c a b": 399_999}
    assert dict(
        collect_sorted_rows(counts.frequent, "phrase", "uses")
    ) == wraparound_counts | dict.fromkeys(
        ["a", "b", "c", "a b", "b c", "a b c"], 400_000
    )


def test_runs_are_sorted_and_skewed_bigram_is_balanced_across_partitions(spark):
    text = " ".join(f"of the word{number}" for number in range(20_000))
    word_counts = frame(
        spark,
        [(b"of", 20_000), (b"the", 20_000), *[(b"rare", 1)] * 20_000],
        "phrase binary, uses long",
    )
    partitioner = phrase_counts._build_partitioner(word_counts, CountingLimits())
    batch = pa.record_batch({"lang": ["en"], "text": [text.encode()]})
    runs = pa.Table.from_batches(
        phrase_counts._sorted_runs([batch], partitioner, CountingLimits())
    )
    phrases = [run.splitlines() for run in runs["phrases"].to_pylist()]
    assert all(run == sorted(run) for run in phrases)
    assert (
        len(phrases) == partitioner.partitions
        and max(map(len, phrases)) < 1.3 * min(map(len, phrases)) + 200
    )
    assert [run for run in phrases if b"word7 of " in run] == [
        run for run in phrases if b"word7 of the " in run
    ]


def test_partition_size_and_task_count_are_bounded_for_large_corpus(spark):
    word_counts = frame(spark, [(b"the", 2 * 10**13)], "phrase binary, uses long")
    limits = CountingLimits()
    partitioner = phrase_counts._build_partitioner(word_counts, limits)
    assert (
        partitioner.tasks == limits.merging_tasks
        and partitioner.partitions * limits.partition_words > 2 * 10**13
    )

    rows = [("en", generate_random_text(seed)) for seed in range(5)]
    batches = [
        pa.record_batch({"lang": [lang], "text": [text.encode()]})
        for lang, text in rows
    ]
    runs = pa.Table.from_batches(
        phrase_counts._sorted_runs(batches, partitioner, TINY_LIMITS)
    )
    runs_by_partition = [
        runs.filter(pc.equal(runs["partition"], partition_id))
        for partition_id in runs["partition"].unique()
    ]
    merged = pa.concat_tables(
        [
            phrase_counts._merge_runs(partition_runs, min_uses=1)
            for partition_runs in runs_by_partition
        ]
    )
    expected = [
        (b" ".join(phrase), count)
        for phrase, count in reference_counts(rows)["en"].items()
        if len(phrase) > 1
    ]
    assert sorted(
        zip(merged["phrase"].to_pylist(), merged["uses"].to_pylist())
    ) == sorted(expected)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq = 3 * 10**15
    counts = [
        ("x", freq + 1),
        ("y", freq),
        ("x y", freq),
        ("u", 2 * freq),
        ("v", 5 * freq),
        ("u v", freq),
    ]
    scored = score_phrases(
        frame(
            spark,
            [("en", *row) for row in counts],
            "lang string, phrase string, uses long",
        ),
        50,
    )
    assert collect_sorted_rows(scored, "phrase", "score") == [
        ("u v", 100_000),
        ("x y", 999_999),
    ]


def test_empty_table(spark):
    assert mine_collocations(frame(spark, [], TEXTS_SCHEMA)).collect() == []
