"""Tests that indexed searches return the same results as a full scan while reading less data."""

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import IllegalArgumentException

from logtriage.analytics.phrases import find_phrases
from logtriage.analytics.search import find_first_matching_lines
from logtriage.functions.patterns import extract_required_literals
from logtriage.jobs.archive import LogArchive
from logtriage.operators.events import matching_lines
from logtriage.plans.inputs import Inputs
from logtriage.sources.text_index import TextIndex
from tests.logs import Attempt
from tests.support import (
    to_table_rows,
    frame,
    collect_sorted_rows,
    run_concurrently,
    write_parquet,
)

MATCH_ALL = [[]]
# Synthetic edge-case lines, including embedded carriage returns, tabs and non-ASCII characters.
RARE_LINES = [
    "disk on fi\rre",
    "DISK  ON\tFIRE",
    "größe 集計 🙂",
    "a.b*c",
    "one\ntwo",
    "x" * 100_000,
    "",
    None,
]
REGEX_TOKENS = [
    *["a", "b", "c", "ab", "bc", "A", " "] * 4,
    *r"( ) ( ) (?: (?> (?= (?! (?<= (?<n> (?i) (?i: (?x) | | . * + ? *? ++ {2} {0,1} {1,} {0} {00} ] }".split(),
    *r"[ab] [^a] []a] [^]a] [a[b]c] [a&&[b]] [\]] \. \w \b \Q \E \\ \x61 a \0141 \1 \pL \p{L} ^ $".split(),
]


def matches_requirement(requirement, text: str) -> bool:
    if isinstance(requirement, str):
        return requirement.lower() in text.lower()
    return any(
        all(matches_requirement(part, text) for part in alternative)
        for alternative in requirement
    )


@pytest.mark.parametrize(
    "pattern, need",
    [
        (".*(lost|gone) node[0-9]", [[[["lost"], ["gone"]], " node"]]),
        (r"ab?c+d{0,2}e{2}f\.g\dh", [["a", "c", "e", "f.g", "h"]]),
        (r"a(?:bc)?d(?=ef)(gh)+|\Qx.*\E+", [["a", "d", [["gh"]]], ["x.*"]]),
        ("(?i)disk", [["disk"]]),
        ("disk|", [["disk"], []]),
        *[
            (unsupported, MATCH_ALL)
            for unsupported in (
                "(?x) a b",
                r"\x61bcd",
                "[a[b]c]def",
                "a)|(b",
                "(abc",
                r"(a)\1bc",
            )
        ],
    ],
)
def test_extracts_required_literals(pattern, need):
    assert extract_required_literals(pattern) == need


def test_java_regex_matches_contain_required_literals(spark):
    rng = random.Random(1)
    java_pattern = spark._jvm.java.util.regex.Pattern
    lines = sorted(
        {"".join(rng.choices("aaabbbccA .]", k=rng.randint(0, 5))) for _ in range(4000)}
    )
    joined_text = "".join(f"{line}\n" for line in lines)
    checked_pattern_count = 0
    patterns = sorted(
        {"".join(rng.choices(REGEX_TOKENS, k=rng.randint(1, 6))) for _ in range(2500)}
    )
    for pattern in [
        regex
        for regex in patterns
        if not matches_requirement(extract_required_literals(regex), "")
    ]:
        # The lines are matched as a single string, so a negated character class must exclude newlines.
        single_line_pattern = pattern.replace("[^a]", "[^a\n]")
        try:
            marked_text = (
                java_pattern.compile(f"(?m)^(?=(?:{single_line_pattern})$)")
                .matcher(joined_text)
                .replaceAll("!")
            )
        except IllegalArgumentException:
            continue
        matched_lines = [
            line[1:] for line in marked_text.split("\n") if line.startswith("!")
        ]
        assert all(
            matches_requirement(extract_required_literals(pattern), line)
            for line in matched_lines
        ), pattern
        checked_pattern_count += bool(matched_lines)
    assert checked_pattern_count > 200


def get_bytes_read(executed_df) -> int:
    """Return the total size in bytes of the files scanned by an already collected DataFrame."""
    plan = executed_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return plan.collectLeaves().head().metrics().apply("filesSize").value()


def write_daily_log(log_dir: Path, day: int, extra_lines=()) -> Path:
    lines = [
        line
        for app_id in range(100 * day, 100 * day + 40)
        for line in Attempt(app_id).events()
    ]
    write_parquet(
        path := log_dir / f"day {day}.parquet",
        "rm_log",
        to_table_rows([*lines, *extra_lines], first_id=1000 * day),
    )
    return path


@pytest.fixture
def indexed(spark, tmp_path):
    """Return six log files and their text index. The fourth file includes RARE_LINES."""
    files = [
        write_daily_log(tmp_path / "lines", day, RARE_LINES if day == 3 else ())
        for day in range(6)
    ]
    index = TextIndex(spark, str(tmp_path / "index"), "value", rows_per_block=10)
    index.update(spark.read.parquet(str(tmp_path / "lines")))
    return files, index


def test_indexed_search_matches_full_scan(spark, indexed):
    files, index = indexed
    lines_df = spark.read.parquet(str(files[0].parent))
    matching_patterns = [
        "disk on fire",
        r"(?i)disk\s+on\s+fire",
        "DISK  ON\tFIRE",
        ".*集計 🙂",
        r"\Qa.b*c\E",
        "one\ntwo",
        "x+",
        ".*",
    ]
    matching_patterns += [
        ".*_0(017|533)_.*",
        ".*(on fire|user: ana).*",
        "(?:not there)?disk.*",
        r".*\x73k on fire",
        "",
    ]
    matching_patterns.append(
        "|".join(["disk on fire", *[f"missing {i}" for i in range(600)]])
    )

    def assert_matches_full_scan(pattern: str) -> None:
        rows = collect_sorted_rows(matching_lines(lines_df, pattern, index), "line_id")
        assert rows == collect_sorted_rows(matching_lines(lines_df, pattern), "line_id")
        assert bool(rows) == (pattern in matching_patterns), pattern

    for future in run_concurrently(
        assert_matches_full_scan,
        [(regex,) for regex in [*matching_patterns, "on fire", ".*nowhere.*"]],
    ).values():
        future.result()


def test_selective_pattern_scans_only_candidate_files(spark, indexed):
    files, index = indexed
    lines_df = spark.read.parquet(str(files[0].parent))
    candidates_df = index.candidates(lines_df, ".*disk on fire")
    assert len(candidates_df.collect()) <= 20
    assert get_bytes_read(candidates_df) == files[3].stat().st_size


def test_new_and_modified_files_are_fully_scanned_until_incrementally_indexed(
    spark, indexed, tmp_path
):
    files, index = indexed
    for day in (0, 9):
        write_daily_log(files[0].parent, day, ["a latecomer"])
    lines_df = spark.read.parquet(str(files[0].parent))
    assert index.candidates(lines_df, "a latecomer").count() == 2 * 201
    for _ in range(2):
        index.update(lines_df.filter("line_id < 5"))
    assert index.candidates(lines_df, "a latecomer").count() <= 12
    assert collect_sorted_rows(
        matching_lines(lines_df, "a latecomer", index), "line_id"
    ) == [(200,), (9200,)]
    update_dfs = [
        spark.read.parquet(str(path)) for path in (tmp_path / "index").glob("update-*")
    ]
    assert sorted(
        update_df.select("file_id").distinct().count() for update_df in update_dfs
    ) == [2, 6]


def test_index_distinguishes_blocks_across_file_segments(spark, tmp_path):
    write_parquet(
        tmp_path / "lines.parquet",
        "rm_log",
        to_table_rows([f"<{n:03}>" for n in range(200)], first_id=0),
    )
    lines_df = spark.read.parquet(f"{tmp_path}/lines.parquet")
    index = TextIndex(spark, f"{tmp_path}/index", "value", 1)
    index.update(lines_df)
    expected_ids = [0, 63, 64, 127, 199]
    pattern = "|".join(f"<{n:03}>" for n in expected_ids)
    assert collect_sorted_rows(matching_lines(lines_df, pattern, index), "line_id") == [
        (n,) for n in expected_ids
    ]
    assert index.candidates(lines_df, pattern).count() < 10


def test_duplicate_index_updates_do_not_change_results(spark, indexed, tmp_path):
    [update_dir] = (tmp_path / "index").glob("update-*")
    shutil.copytree(update_dir, f"{update_dir}-again")
    assert (
        matching_lines(
            spark.read.parquet(str(tmp_path / "lines")), "disk on fire", indexed[1]
        ).count()
        == 1
    )


def test_index_with_mismatched_settings_prunes_no_rows(spark, indexed, tmp_path):
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    mismatched_index = TextIndex(
        spark, str(tmp_path / "index"), "value", rows_per_block=7
    )
    assert (
        mismatched_index.candidates(lines_df, "disk on fire").count()
        == lines_df.count()
    )


def test_indexed_search_returns_first_matches_from_most_complete_copy(
    spread_spark, folders, tmp_path
):
    inputs = Inputs(spread_spark, folders["messy"])
    archive = LogArchive(spread_spark, str(tmp_path))
    archive.store_sections(inputs.records)
    archive.update_index()
    for pattern in (r"größe\.E.*", r".*_70000_0\d_00000[23] .*", "nowhere"):
        assert collect_sorted_rows(archive.search(pattern)) == collect_sorted_rows(
            find_first_matching_lines(inputs.sections, pattern)
        )
    expected_in_range_df = find_first_matching_lines(
        inputs.sections.filter("app_id BETWEEN 3 AND 9"), "Caused by.*"
    )
    assert collect_sorted_rows(
        archive.search("Caused by.*", 3, 9)
    ) == collect_sorted_rows(expected_in_range_df)


@pytest.mark.parametrize("broadcast_bytes", [1_000_000, 4000])
def test_find_phrases_matches_naive_substring_search(spread_spark, broadcast_bytes):
    rng = random.Random(2)
    bodies = [
        "".join(rng.choices("aaab é集🙂\n", k=rng.choice([0, 1, 3, 9, 200])))
        for _ in range(60)
    ]
    body_offsets = [
        (body, rng.randrange(len(body)))
        for body in rng.choices([body for body in bodies if body], k=400)
    ]
    phrases = [
        body[start : start + rng.randint(1, 24)] + rng.choice(["", "", "a"])
        for body, start in body_offsets
    ]
    matches = find_phrases(
        frame(
            spread_spark,
            [*enumerate(bodies), (0, bodies[0]), (-1, None)],
            "id int, body string",
        ),
        "body",
        ["id"],
        frame(
            spread_spark,
            [(phrase,) for phrase in [*phrases, "", None]],
            "phrase string",
        ),
        broadcast_bytes,
    )
    expected = {
        (body_id, phrase)
        for body_id, body in enumerate(bodies)
        for phrase in phrases
        if phrase in body
    }
    assert collect_sorted_rows(matches.spelled_out(matches.marks)) == sorted(expected)
    searched_df = matches.marks.filter("phrase_group IS NULL").distinct()
    assert collect_sorted_rows(searched_df, "id") == [
        (body_id,) for body_id in range(-1, 60)
    ]


def test_probes_are_hashed_without_shuffling_text(spread_spark, recorded_plans):
    phrases_df = frame(
        spread_spark, [(f"phrase number {i}",) for i in range(4000)], "phrase string"
    )
    bodies_df = frame(spread_spark, [(1, "a phrase number 70")], "id int, body string")
    matches = find_phrases(bodies_df, "body", ["id"], phrases_df)
    assert collect_sorted_rows(matches.spelled_out(matches.marks), "phrase") == [
        ("phrase number 7",),
        ("phrase number 70",),
    ]
    assert collect_sorted_rows(matches.marks.selectExpr("bit_count(bits)")) == [
        (None,),
        (2,),
    ]
    [plan] = recorded_plans
    assert "BroadcastHashJoin" in plan and not re.search(
        r"NestedLoop|Exchange\nInput.*\b_text#", plan
    )
