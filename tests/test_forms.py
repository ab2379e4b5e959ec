import time
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.formats import ATTEMPT_ID, CONTAINER_ID, LOST_TASK, RM_TIME
from logtriage.functions import entries, times
from logtriage.functions.forms import LineForm, extract, extract_by_patterns, sql_string
from tests.support import frame, collect_sorted_rows, create_text_df

KEY_VALUE_FORMAT = LineForm(
    r"(?<key>\w*)=(?<amount:int>\d++)(?: of (?<total:bigint>\d++))?", cue="="
)

TIMESTAMP = "2025-03-10 12:00:00,000"
STORE_STATE_CALL_SITE = (
    "(RMAppAttemptImpl.java:rememberTargetTransitionsAndStoreState(9))"
)
# Per line format: an equivalent regex using plain greedy wildcards, and the fragments of a matching line (# = number).
REFERENCE_PATTERNS = {
    "START": (
        rf"(?<event_time>{RM_TIME}).+{ATTEMPT_ID}.+from ALLOCATED to LAUNCHED.*",
        ["x", "appattempt_1_#_1", "from ALLOCATED to LAUNCHED"],
    ),
    "END": (
        rf"(?<event_time>{RM_TIME}).+{ATTEMPT_ID}.+from FINAL_SAVING to (?<final_state>\S++).*",
        ["x", "appattempt_1_#_1", "from FINAL_SAVING to S#"],
    ),
    "ALLOCATION": (
        rf".+FiCaSchedulerNode\.java:allocateContainer\(\d+\)\).+{CONTAINER_ID}.+host (?<host>[^:\s]++).*",
        [
            "FiCaSchedulerNode.java:allocateContainer(1))",
            "container_e#_1_#_1_1",
            "container_1_#_1_1",
            "host h#",
        ],
    ),
    "EXIT": (
        rf".+\Q{STORE_STATE_CALL_SITE}\E.+{ATTEMPT_ID}.+exit status: (?<exit_code:int>-?\d++)",
        [STORE_STATE_CALL_SITE, "appattempt_1_#_1", "exit status: #"],
    ),
    "FAILED_STAGE": (
        r".+INFO DAGScheduler:.+Stage (?<stage:int>\d++) \(.+:(?<stage_line:int>\d++)\) failed in(?<stage_message>.*)",
        ["INFO DAGScheduler:", "Stage # (", ":#) failed in"],
    ),
    "FINAL_FAILURE": (
        r".+INFO ApplicationMaster: Final app status: FAILED.+\(reason:.*?: (?<exception>.*?):.+",
        [
            "INFO ApplicationMaster: Final app status: FAILED",
            "(reason:#",
            "(reason:",
            ": E#",
            ":",
            "#",
        ],
    ),
}


@pytest.mark.parametrize("name", REFERENCE_PATTERNS)
def test_formats_match_reference_regex_on_concatenated_messages(spark, name):
    rng, (reference_pattern, fragments) = Random(name), REFERENCE_PATTERNS[name]
    samples = [
        rng.choices([*fragments, " ", "-"], k=rng.randint(3, 14)) for _ in range(4000)
    ]
    lines = [
        TIMESTAMP + "".join(text.replace("#", str(i)) for i, text in enumerate(sample))
        for sample in samples
    ]
    parsed_cols = [
        fmt.first_in("value")
        for fmt in (getattr(formats, name), LineForm(reference_pattern))
    ]
    rows = create_text_df(spark, lines).select(*parsed_cols).collect()
    assert [actual for actual, _ in rows] == [expected for _, expected in rows]
    assert sum(actual is not None for actual, _ in rows) > 100


@pytest.mark.parametrize("name", REFERENCE_PATTERNS)
def test_formats_parse_megabyte_lines_within_time_limit(spark, name):
    fmt, fragments = getattr(formats, name), [
        text.replace("#", "7") for text in REFERENCE_PATTERNS[name][1]
    ]
    valid_line = " ".join([TIMESTAMP, *fragments])
    noise = (
        f" {fmt.cue} "
        + f" {fragments[0]} {fragments[1]}" * 20_000
        + f" {fragments[1]}" * 60_000
    )
    lines_df = create_text_df(
        spark,
        [
            valid_line,
            TIMESTAMP + noise + valid_line,
            valid_line + noise,
            TIMESTAMP + noise,
        ],
    )
    start_time = time.monotonic()
    short_row, long_row, *_ = lines_df.select(fmt.first_in("value")).collect()
    assert time.monotonic() - start_time < 20
    assert short_row[0] is not None and long_row == short_row


def test_format_requires_full_line_match_and_numbers_in_range(spark):
    lines_df = create_text_df(
        spark,
        [
            "a=1",
            "b=007 of 9999999999",
            "c=2147483648",
            "d=1 ",
            "e=1\n",
            "f=٣",
            "",
            None,
        ],
    )
    assert collect_sorted_rows(extract(lines_df, F.col("value"), KEY_VALUE_FORMAT)) == [
        ("a", 1, None),
        ("b", 7, 9999999999),
    ]
    assert lines_df.filter(KEY_VALUE_FORMAT.fits("value")).count() == 2
    assert lines_df.filter(~KEY_VALUE_FORMAT.fits("value")).count() == 6


def test_extract_by_patterns_returns_one_row_per_matching_format(spark):
    line_formats = {"pair": KEY_VALUE_FORMAT, "short": LineForm("(?<key>.).{0,2}")}
    matches_df = extract_by_patterns(
        create_text_df(spark, ["a=1", "bc"]), F.col("value"), line_formats
    )
    assert collect_sorted_rows(matches_df, "kind", "key", "amount") == [
        ("pair", "a", 1),
        ("short", "a", None),
        ("short", "b", None),
    ]


def test_first_match_skips_overflowing_numbers_and_keeps_empty_fields(spark):
    logs_df = create_text_df(spark, ["x\na=99999999999\n=2\nc=3", "no pair", "a=1 b=2"])
    assert collect_sorted_rows(
        logs_df.select(KEY_VALUE_FORMAT.first_in("value").alias("pair")),
        "pair.key",
        "pair.amount",
    ) == [
        (None, None),
        (None, None),
        ("", 2),
    ]


def test_format_requires_prefix_and_uses_last_match_per_line(spark):
    def make_warning(task_id: int) -> str:
        return f"WARN TaskSetManager: Lost task {task_id}.0 in stage 1.0 (TID 4, n1, executor 2)"

    log = "\n".join(
        [
            make_warning(1),
            f"x {make_warning(2)} {make_warning(3)}",
            make_warning(4) + make_warning(5),
            f"🙂{make_warning(6)} {make_warning(7)[:-9]}",
        ]
    )
    for fmt in (LOST_TASK, LineForm(LOST_TASK.pattern, LOST_TASK.cue)):
        assert create_text_df(spark, [log]).select(fmt.all_in("value")["task"]).first()[
            0
        ] == [3, 5, 6]


def test_sql_string_round_trips_special_characters(spark):
    edge_cases = [
        "it's",
        "\\",
        r"\d\%\_",
        "a\r\nb",
        "${spark.app.name}",
        ":name ?",
        '"🙂"',
        r"\u0041",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql_string, edge_cases)).first())
        == edge_cases
    )


def test_parse_rm_time_returns_null_for_invalid_timestamps(spark):
    timestamps = [
        "2024-02-29 23:59:59,999 x",
        "2025-02-29 00:00:00,000",
        "2025-03-01 00:00:60,000",
    ]
    timestamps.append(" " + timestamps[0])
    parsed = [
        row[0]
        for row in create_text_df(spark, timestamps)
        .select(times.parse_rm_time("value"))
        .collect()
    ]
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59, 999000), None, None, None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = frame(
        spark,
        [("2025-03-30 01:00:00,000", "2025-03-30 02:30:00,045")],
        "one string, in_gap string",
    )
    dst_gap_time = times.parse_rm_time("in_gap")
    hour_start = times.from_epoch_millis(
        times.time_bucket(dst_gap_time, times.HOUR_MS) * times.HOUR_MS
    )
    elapsed_ms = times.millis_between(times.parse_rm_time("one"), dst_gap_time)
    assert collect_sorted_rows(df.select(hour_start, elapsed_ms)) == [
        (datetime(2025, 3, 30, 2), 90 * 60_000 + 45)
    ]


def test_templates_take_linear_time_on_a_huge_token(spark):
    token = "x" * 1_000_000
    line_df = create_text_df(spark, [f"25/03/01 10:00:00 WARN Log4: a1  {token} 2b c"])
    assert (
        line_df.select(entries.template(F.col("value"))).first()[0]
        == f"WARN Log4: <*>  {token} <*> c"
    )
