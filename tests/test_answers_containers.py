"""Test the container log queries against hand-computed expected results."""

import hashlib
import math

import pytest

from logtriage.cli import main
from logtriage.jobs.retention import StoredLogs
from logtriage.operators.diagnosis import diagnose_attempts
from logtriage.plans.inputs import Inputs
from logtriage.sources.batches import BatchFolders
from tests.logs import (
    EXECUTOR_ERROR,
    APP_MASTER_ERROR,
    NOON,
    Attempt,
    at,
    entry,
    app_name_entry,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import to_table_rows, collect_sorted_rows

A, B, C = Attempt(1), Attempt(2), Attempt(3)


def test_dumps_split_only_on_section_header_lines(answer):
    inline_header = f"see {B.section(9).splitlines()[0]}"
    content = "\r\n".join(
        [
            "preamble",
            A.section(2, inline_header),
            "",
            "Container: no id",
            A.section(2, "cut sho"),
        ]
    )
    assert answer(
        "log_dump_sections", log_dumps=to_table_rows([content, None, ""])
    ) == [
        (1, 1, 1, 2, "n1.example.org", A.log_text(2, "cut sho")),
        (1, 1, 1, 2, "n1.example.org", A.log_text(2, inline_header)),
    ]


def test_deduplication_keeps_log_with_most_timestamped_lines_and_breaks_ties_by_md5(
    answer,
):
    timestamped_lines = [entry("a"), entry("b", "99/99/99 99:99:99")]
    records = [
        A.section(3, *timestamped_lines),
        *[A.section(3, entry("a"), " " + entry("b") * 9)] * 2,
    ]
    records += [A.section(10, "x"), A.section(10, "y"), None, "no header"]
    min_hash_log = min(
        A.log_text(10, "x"),
        A.log_text(10, "y"),
        key=lambda text: hashlib.md5(text.encode()).hexdigest(),
    )
    assert answer("container_logs", records=records) == [
        (1, 1, 3, True, 3, 2, A.log_text(3, *timestamped_lines)),
        (1, 1, 10, False, 2, 0, min_hash_log),
    ]


def test_bundles_keep_duplicates_and_sort_by_container_and_text(answer):
    records = [
        A.section(10, "a"),
        A.section(2, "b\n\n"),
        A.section(2, "a"),
        A.section(2, "b"),
    ]
    bundle = "\n\n".join(
        A.log_text(container_no, text)
        for container_no, text in [(2, "a"), (2, "b"), (2, "b"), (10, "a")]
    )
    assert answer("attempt_log_bundles", records=records) == [(1, 1, 4, 2, bundle)]


def test_first_error_line_counts_empty_lines_and_includes_three_preceding_lines(answer):
    log = [
        "",
        entry("ERROR "),
        "x " + entry("ERROR A: a"),
        entry("ERROR B: b"),
        entry("ERROR C: c"),
    ]
    assert answer(
        "first_error_lines",
        records=[A.section(1, *log), A.section(2, entry("error a"))],
    ) == [
        (1, 1, 1, 6, log[3], "\n".join(log[:3])),
        (1, 1, 2, None, None, None),
    ]


def test_custom_pattern_must_match_entire_line(answer):
    actual = answer(
        "first_error_lines",
        records=[A.section(1)],
        options={"pattern": "container|Log.*"},
    )
    assert actual == [(1, 1, 1, 2, "LogType:stderr", A.log_text(1).splitlines()[0])]


def test_known_issues_match_literally_and_independently(answer):
    records = [
        A.section(1, "a.*b a.*b"),
        A.section(2, "a.*b"),
        B.section(1, success(), "a.*"),
        B.section(1, "a.*b"),
    ]
    issues = [
        (issue_id, None, phrase)
        for issue_id, phrase in enumerate(["a.*b", "a.*b", "a.*", "A.*", "", None])
    ]
    assert [
        row[1:]
        for row in answer("known_issue_matches", records=records, known_issues=issues)
    ] == [
        *[(2, 1, 1)] * 2,
        (3, 2, 1),
        *[(0, 0, 0)] * 3,
    ]


def test_entries_keep_continuation_lines_and_rerun_overwrites_output(answer, tmp_path):
    options = {"output_dir": str(tmp_path / "out")}
    answer(
        "log_entries", records=[B.section(1, entry("FATAL Old: run"))], options=options
    )
    log = [
        entry("INFO A: "),
        entry("ERROR B:  x: y", "25/02/30 00:00:00"),
        "",
        entry("NOTE C: z"),
    ]
    assert answer(
        "log_entries", records=[A.section(1, *log), A.section(2)], options=options
    ) == [
        (1, 1, 1, 1, NOON, "INFO", "A", "", None),
        (1, 1, 1, 2, None, "ERROR", "B", " x: y", "\n" + log[3]),
    ]


def test_template_failure_association_uses_smoothed_rates(answer):
    records = [
        A.section(1, entry("WARN Io2: lost  b7")),
        A.section(2, entry("WARN Io2: lost  9%")),
        C.section(1),
    ]
    assert answer("message_templates", records=[*records, B.section(1, success())]) == [
        (
            "INFO ApplicationMaster: Final app status: SUCCEEDED, exitCode: <*>",
            1,
            0,
            1,
            0.375,
        ),
        ("WARN Io2: lost  <*>", 2, 1, 0, 1.5),
    ]


def test_memory_kills_deduplicate_containers_and_use_lower_median(answer):
    def make_kill_entry(container_no: int, used_mb: int) -> str:
        return entry(
            f"WARN YarnAllocator: {A.container(container_no)} stopped over its memory limit: {used_mb} MB used of 8 MB"
        )

    records = [
        A.section(
            1,
            app_name_entry(),
            make_kill_entry(2, 40),
            make_kill_entry(2, 99),
            make_kill_entry(3, 10),
        ),
        A.section(2, make_kill_entry(4, 99)),
    ]
    records += [
        B.section(
            1,
            app_name_entry(),
            make_kill_entry(2, 20),
            make_kill_entry(3, 30),
            success(),
        ),
        C.section(1, make_kill_entry(2, 99)),
    ]
    assert answer("memory_limit_kills", records=records) == [("Job1", 8, 4, 2, 20, 40)]


def test_lost_tasks_count_every_line_and_break_ties_by_lowest_task(answer):
    losses = [
        (7, 1, "a"),
        (7, 1, "a"),
        (3, 1, "A"),
        (3, 1, "a"),
        (1, 1, "a"),
        (5, 2, "b"),
    ]
    log = [
        entry(
            f"WARN TaskSetManager: Lost task {t}.0 in stage {s}.0 (TID 4, {h}, executor 2)"
        )
        for t, s, h in losses
    ]
    assert answer(
        "lost_tasks", records=[A.section(1, *log, success()), A.section(2, *log)]
    ) == [
        (1, 1, 1, 5, 3, 2, 3, 2, True),
        (1, 1, 2, 1, 1, 1, 5, 1, True),
    ]


def test_root_cause_is_last_cause_in_stack_trace(answer):
    log = [
        make_stack_trace(APP_MASTER_ERROR, "a.A"),
        "Caused by: b.B: x",
        " Caused by: no",
        "Caused by: c.C",
        entry("x"),
        "Caused by: d.D",
    ]
    assert answer(
        "root_causes",
        records=[
            A.section(1, *log),
            A.section(2, make_stack_trace(EXECUTOR_ERROR, "e.E")),
        ],
    ) == [
        (1, 1, 1, "master", "a.A", 2, "c.C", "a.A > b.B > c.C"),
        (1, 1, 2, "executor", "e.E", 0, "e.E", "e.E"),
    ]


def test_trace_signatures_use_first_five_frame_names(answer):
    def make_failure_record(
        attempt: Attempt, container_no: int, frame_names: str
    ) -> str:
        return attempt.section(
            container_no,
            make_stack_trace(
                EXECUTOR_ERROR,
                "a.A",
                *[f"{name}(F.scala:{container_no})" for name in frame_names],
            ),
        )

    records = [
        make_failure_record(A, 1, "aabcdx"),
        make_failure_record(A, 2, "aabcdy"),
        make_failure_record(Attempt(1, 2), 1, "aabcd"),
        make_failure_record(B, 1, ""),
    ]
    assert answer("trace_signatures", records=records) == [
        ("a.A", "", 1, 1, 1),
        ("a.A", "a a b c d", 3, 2, 1),
    ]


def test_anomaly_model_is_trained_on_successful_attempts(answer):
    a, b = entry("INFO L: a"), entry("INFO L: b")
    records = [
        A.section(1, success()),
        A.section(2, a, b, a, b),
        B.section(1, a, a, entry("INFO L: new"), a),
    ]
    # The training data has three templates, with two transitions from a to b and one from b to a.
    assert answer("log_anomaly_scores", records=records) == [
        (1, 1, 2, 3, round(math.log(2 * 2.5 * 2) / 3, 6), round(math.log(2.5), 6)),
        (2, 1, 1, 3, round(math.log(6 * 6 * 4) / 3, 6), round(math.log(6), 6)),
    ]


def test_retention_keeps_recent_attempts_and_first_copy_of_evidence(answer):
    driver_record = A.section(1, stage_failure_entry(A.blame(3)), "é")
    old_records = [
        A.section(1),
        driver_record,
        driver_record,
        A.section(2),
        A.section(3),
        B.section(1, success()),
        C.section(1, success()),
    ]
    records = to_table_rows(old_records, 1, at(microseconds=-1)) * 2 + to_table_rows(
        [C.section(2), "no header"], 8, NOON
    )
    decisions = answer(
        "log_retention_job", container_records=records, options={"cutoff": str(NOON)}
    )
    assert [
        row[4] for row in decisions
    ] == "deleted evidence deleted deleted evidence deleted recent recent".split()
    assert decisions[1][5] == len(driver_record.encode()) - len("Container: ")


def test_retention_preserves_diagnoses_and_is_atomic_and_idempotent(
    spark, folders, tmp_path, monkeypatch, capsys
):
    logs = StoredLogs(spark, str(tmp_path))
    logs.apply_load(1, Inputs(spark, folders["generated"]).records)
    original_rows = collect_sorted_rows(logs.read())
    diagnoses = collect_sorted_rows(diagnose_attempts(logs.read()))
    original_write = BatchFolders._write

    def simulate_interrupted_write(self, rows, folder, shards):
        original_write(self, rows, folder, shards)
        (tmp_path / "retained_logs" / folder / "_SUCCESS").unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchFolders, "_write", simulate_interrupted_write)
        logs.expire("2025-03-24")
    assert collect_sorted_rows(logs.read()) == original_rows

    deleted_ids = {
        row.record_id
        for row in logs.expire("2025-03-24").collect()
        if row.fate == "deleted"
    }
    assert deleted_ids and collect_sorted_rows(logs.read()) == [
        row for row in original_rows if row[0] not in deleted_ids
    ]
    assert collect_sorted_rows(diagnose_attempts(logs.read())) == diagnoses
    active_files = set(logs.read().inputFiles())
    assert logs.expire("2025-03-24").filter("fate = 'deleted'").isEmpty()
    assert set(logs.read().inputFiles()) == active_files
    with pytest.raises(ValueError):
        logs.expire("last week")

    main(["superseded", str(tmp_path)])
    superseded_paths = capsys.readouterr().out.split()
    assert superseded_paths and not any(
        f"{path}/" in file for path in superseded_paths for file in active_files
    )
