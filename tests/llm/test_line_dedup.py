import random

import pytest

from logtriage.llm.line_dedup import dedup_lines, find_repeated_runs
from logtriage.llm.suffix_array import longest_earlier_matches, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import frame, sort_rows, get_query_plan, collect_sorted_rows


def common_prefix_length(left: list, right: list) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def brute_force_runs(sequences: list[list]) -> list[tuple[int, int, int]]:
    runs, seen_suffixes = [], []
    for seq_id, sequence in enumerate(sequences):
        covered_end = 0
        for start in range(len(sequence)):
            length = max(
                (
                    common_prefix_length(sequence[start:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if length and start + length > covered_end:
                runs.append((seq_id, start, length))
                covered_end = start + length
            seen_suffixes.append(sequence[start:])
    return runs


@pytest.fixture(scope="module")
def tangled() -> list[list[str]]:
    """Return documents with few distinct lines, so runs repeat by chance, plus exact and near duplicates and periodic texts."""
    rng = random.Random(5)
    texts = [
        rng.choices(["a", "bb", "", "a longer line"], k=rng.randint(1, 25))
        for _ in range(25)
    ]
    return [
        *texts,
        texts[3],
        [*texts[4][:9], "once", *texts[4][9:]],
        ["z"] * 40,
        ["p", "q"] * 12,
        texts[1] + texts[2],
    ]


def test_suffix_array_sorts_suffixes_and_finds_longest_earlier_matches(spread_spark):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 30)) for _ in range(12)] + [
        [1] * 15
    ]
    suffixes = {
        100 * seq_id + i: seq[i:]
        for seq_id, seq in enumerate(sequences)
        for i in range(len(seq))
    }
    rows = [(position, suffix[0], len(suffix)) for position, suffix in suffixes.items()]
    array = build_suffix_array(
        frame(spread_spark, rows, "position long, symbol long, remaining int")
    )

    assert [
        position for _, position in collect_sorted_rows(array.ranks, "rank", "position")
    ] == sorted(suffixes, key=suffixes.get)
    expected = []
    for position, suffix in suffixes.items():
        lengths = {
            other: common_prefix_length(suffix, suffixes[other])
            for other in suffixes
            if other < position
        }
        if any(lengths.values()):
            expected.append(
                (position, max(lengths.values()), max(lengths, key=lengths.get))
            )
    assert collect_sorted_rows(longest_earlier_matches(array)) == expected


def test_reranks_only_sequences_with_tied_suffixes(spark):
    sequences = [
        [*range(20), 50],
        [*range(20), 51],
        [0, 1, 2, 3, 4, 52],
        [*range(100, 140)],
    ]
    rows = [
        (100 * seq_id + i, seq[i], len(seq) - i)
        for seq_id, seq in enumerate(sequences)
        for i in range(len(seq))
    ]
    levels = build_suffix_array(
        frame(spark, rows, "position long, symbol long, remaining int")
    ).levels
    seq_ids_by_level = {
        length: {row.position // 100 for row in blocks.collect()}
        for length, blocks in levels.items()
    }
    assert seq_ids_by_level == {1: {0, 1, 2, 3}, 4: {0, 1, 2}, 16: {0, 1}}


def test_runs_are_maximal_and_reference_an_earlier_occurrence(spark, tangled):
    runs = collect_sorted_rows(
        find_repeated_runs(documents(spark, ["\n".join(lines) for lines in tangled]))
    )
    assert [run[:3] for run in runs] == brute_force_runs(tangled)
    for doc, line, length, source_doc, source_line in runs:
        assert (source_doc, source_line) < (doc, line)
        assert (
            tangled[source_doc][source_line : source_line + length]
            == tangled[doc][line : line + length]
        )


def test_removes_only_runs_meeting_min_lines_and_min_chars(spark, tangled):
    sequences = tangled[:25]
    deleted = {
        (doc, line)
        for doc, start, length in brute_force_runs(sequences)
        if length >= 3 and len("".join(sequences[doc][start : start + length])) >= 16
        for line in range(start, start + length)
    }
    expected_lines = [
        [line for i, line in enumerate(lines) if (doc, i) not in deleted]
        for doc, lines in enumerate(sequences)
    ]
    docs = documents(spark, ["\n".join(lines) for lines in sequences])
    result = dedup_lines(docs, min_lines=3, min_chars=16, drop_emptied=True)
    assert deleted
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == [
        (doc, "\n".join(lines), len(sequences[doc]) - len(lines))
        for doc, lines in enumerate(expected_lines)
        if lines
    ]


@pytest.mark.parametrize(
    "line, copies", [("Shared under the same licence.", 30), ("}", 2)]
)
def test_removes_duplicate_short_lines_and_preserves_blank_lines(spark, line, copies):
    texts = [f"head {n}\n{line}\nbody {n}\n\n \t\r\ntail {n}" for n in range(copies)]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, texts)), "doc_id", "text", "removed_lines"
    ) == [
        (n, text.replace(f"{line}\n", ""), 1) if n else (n, text, 0)
        for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    footer = "f" * 50
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        *[
            (doc_id, text, text)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=100)
        ],
        (None, f"no id\n{footer}", f"no id\n{footer}"),
        (1, f"twice\n{footer}\n{'g' * 60}", f"twice\n{'g' * 60}"),
        (1, f"twice\n{footer}\n{'g' * 60}", f"twice\n{'g' * 60}"),
        (1, f"{footer}\nsame id", "same id"),
        (2, footer, ""),
        (3, f"{long_text}\n{footer}\n", f"{long_text}\n"),
    ]
    ids, texts, expected_texts = zip(*rows)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "doc", "row", "lines", "runs", "removed_lines"
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_runs"]
    assert collect_sorted_rows(result, "doc_id", "text", "runs") == sort_rows(
        (*row, "mine") for row in zip(ids, expected_texts)
    )
    assert "Python" not in get_query_plan(result)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
