"""Tests that the archive returns the same rows as the raw logs while reading and parsing only what a query needs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from logtriage import cli
from logtriage.formats import RELAXED, STRICT
from logtriage.jobs.archive import LogArchive
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY, LAST_APP_ID
from logtriage.operators import diagnosis, report
from logtriage.operators.attempts import (
    failed_attempt_spans,
    failed_attempts,
    with_containers,
)
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.report import report_table
from logtriage.operators.stored_logs import diagnose_stored, gather_stored_evidence
from logtriage.plans.inputs import Inputs
from logtriage.sources.buckets import BucketedTable
from tests.logs import (
    CLASS_NOT_FOUND,
    EXECUTOR_ERROR,
    APP_MASTER_ERROR,
    Attempt,
    entry,
    failure,
    app_name_entry,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import (
    assert_matches,
    get_query_plan,
    collect_sorted_rows,
    run_reference_sql,
    create_text_df,
)


def build_archive(spark, data_dir: str, archive_dir: Path) -> LogArchive:
    inputs = Inputs(spark, data_dir)
    archive = LogArchive(spark, str(archive_dir))
    archive.store_events(inputs.lines)
    archive.store_sections(inputs.records)
    return archive


def corrupt_files(files) -> int:
    """Overwrite files with invalid Parquet data so that reading them fails. Return the file count."""
    return len([file.write_bytes(b"not Parquet") for file in files])


def list_data_files(archive_dir: Path) -> list[Path]:
    return list(archive_dir.glob("*/load=*/*=*/*.parquet"))


@pytest.fixture(scope="module")
def messy(spread_spark, folders, tmp_path_factory) -> LogArchive:
    return build_archive(
        spread_spark, folders["messy"], tmp_path_factory.mktemp("archive")
    )


def test_report_skips_files_outside_app_range(spread_spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.1")
    archive = build_archive(spread_spark, data_dir, tmp_path)
    files = list_data_files(tmp_path)
    app_ids = set(range(520, 528))
    unrelated_files = [
        file
        for file in files
        if app_ids.isdisjoint(pq.read_table(file, columns=["app_id"])[0].to_pylist())
    ]
    assert corrupt_files(unrelated_files) > 0.8 * len(files)
    inputs = Inputs(spread_spark, data_dir)
    expected = collect_sorted_rows(
        report_table(report.failure_report(inputs.lines, inputs.records, 520, 527))
    )
    assert (
        expected
        and collect_sorted_rows(report_table(archive.report(520, 527))) == expected
    )


@pytest.mark.parametrize(
    "first, last",
    [(31, 32), (60, 70_000), (70_001, 2**40), (-5, 0), (100, 200), (7, 3)],
)
def test_app_range_returns_exactly_the_matching_rows(messy, folders, first, last):
    range_filter = f"app_id BETWEEN {first} AND {last}"
    assert_matches(
        messy.events(first, last),
        run_reference_sql("events_in_range", folders["messy"]).filter(range_filter),
    )
    sections = (
        run_reference_sql("container_log_ingest", folders["messy"])
        .filter(range_filter)
        .project("* EXCLUDE (record_id)")
    )
    assert_matches(messy.sections(first, last).select(sections.columns), sections)


def test_large_application_is_split_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    records = create_text_df(
        session,
        [
            Attempt(7, attempt_no).section(1, app_name_entry())
            for attempt_no in range(3000)
        ],
    ).repartition(8)
    archive = LogArchive(session, str(tmp_path))
    archive.store_sections(records)
    row_counts = [
        pq.read_metadata(urlparse(file).path).num_rows
        for file in archive.sections(7, 7).inputFiles()
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 1000


def test_new_loads_append_and_rerun_overwrites_same_load(spark, tmp_path):
    late, revised = Attempt(1), Attempt(LAST_APP_ID)
    archive = LogArchive(spark, str(tmp_path / "a folder with blanks"))
    driver_section = revised.section(1, stage_failure_entry(revised.blame(2)))
    loads = [
        (1, [*late.events()[1:], *revised.events()], [late.section(1), driver_section]),
        (2, [revised.start()], [late.section(1, success())]),
        (
            2,
            [late.activation()],
            [revised.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B"))],
        ),
    ]
    for load_no, lines, records in loads:
        archive.store_events(create_text_df(spark, lines), load_no)
        archive.store_sections(create_text_df(spark, records), load_no)
    assert collect_sorted_rows(report_table(archive.report()), "app_id", "rule_no") == [
        (1, 5),
        (LAST_APP_ID, 13),
    ]
    assert collect_sorted_rows(
        report_table(archive.report(2)), "app_id", "exception"
    ) == [(LAST_APP_ID, "a.B")]


@pytest.mark.parametrize("conventions", [STRICT, RELAXED])
def test_stored_evidence_matches_parsing_all_sections(
    spread_spark, messy, folders, conventions
):
    signals = diagnosis.extract_container_signals(
        Inputs(spread_spark, folders["messy"]).sections, conventions=conventions
    )
    expected = diagnosis.gather_evidence(signals)
    assert collect_sorted_rows(
        gather_stored_evidence(messy.sections(), conventions), *expected.columns
    ) == collect_sorted_rows(expected)


def test_only_unsuccessful_drivers_and_blamed_executors_are_parsed(
    spark, folders, tmp_path, monkeypatch
):
    data_dir = folders["generated"]
    parsed_keys = []
    with_error_blocks = diagnosis.with_error_blocks

    def spy_with_error_blocks(sections):
        parsed_keys.append(
            set(collect_sorted_rows(sections.filter("log_text <> ''"), *CONTAINER_KEY))
        )
        return with_error_blocks(sections)

    monkeypatch.setattr(diagnosis, "with_error_blocks", spy_with_error_blocks)
    sections = build_archive(spark, data_dir, tmp_path).sections()
    assert_matches(
        diagnose_stored(sections), run_reference_sql("attempt_diagnoses", data_dir)
    )
    reference_results = [
        run_reference_sql(name, data_dir).fetchall()
        for name in ("unsuccessful_drivers", "blamed_executor_traces")
    ]
    expected_keys = [{row[:4] for row in rows} for rows in reference_results]
    assert all(
        actual and len(actual - expected) <= 3
        for actual, expected in zip(parsed_keys, expected_keys, strict=True)
    )
    assert sum(map(len, parsed_keys)) < 0.2 * sections.count()


def test_log_text_scans_prune_role_partitions_and_text_is_never_shuffled(
    messy, recorded_plans
):
    diagnose_stored(messy.sections())
    plans = "\n".join(recorded_plans)
    scans = [
        scan
        for scan in re.findall(r"\) Scan parquet.*?\n\n", plans, re.DOTALL)
        if "log_text" in scan
    ]
    assert [re.search(r"role#\d+ IN \((.*?)\)", scan)[1] for scan in scans] == [
        "driver,both",
        "executor,both",
    ]
    assert not re.search(r"Exchange\nInput.*\b(log_text|\w+_block)#", plans)


def test_role_edge_cases_match_raw_log_diagnoses(spark, tmp_path):
    self_blamed, superseded_executor, superseded_driver, retried = [
        Attempt(app) for app in (1, 2, 3, 4)
    ]
    filler_entries = [entry("INFO A: one"), entry("INFO A: two")]
    records = [
        self_blamed.section(
            1,
            stage_failure_entry(self_blamed.blame(1)),
            make_stack_trace(EXECUTOR_ERROR, "own.Trace"),
        ),
        superseded_executor.section(
            1, stage_failure_entry(superseded_executor.blame(2))
        ),
        superseded_executor.section(
            2, make_stack_trace(EXECUTOR_ERROR, "shorter.Copy")
        ),
        superseded_executor.section(2, *filler_entries),
        superseded_driver.section(1, failure(CLASS_NOT_FOUND)),
        superseded_driver.section(1, *filler_entries),
        retried.section(1, success()),
        retried.section(2, failure(CLASS_NOT_FOUND)),
    ] * 2
    stored_sections = LogArchive(spark, str(tmp_path)).store_sections(
        create_text_df(spark, records)
    )
    assert collect_sorted_rows(
        diagnose_stored(stored_sections), "app_id", "rule_no"
    ) == [(1, 13), (2, 12), (3, 5)]


def test_raw_report_skips_parsing_almost_all_non_failed_attempts(
    spark, folders, monkeypatch
):
    data_dir = folders["generated"]
    parsed_keys = set()

    def spy_diagnose_attempts(sections, conventions):
        parsed_keys.update(collect_sorted_rows(sections, *ATTEMPT_KEY))
        return diagnosis.diagnose_attempts(sections, conventions)

    monkeypatch.setattr(report, "diagnose_attempts", spy_diagnose_attempts)
    inputs = Inputs(spark, data_dir)
    report_df = report_table(report.failure_report(inputs.lines, inputs.records))
    assert_matches(report_df, run_reference_sql("failure_report", data_dir))
    failure_events = run_reference_sql("line_events", data_dir).filter(
        "final_state = 'FAILED' OR exit_code <> 0"
    )
    non_failed_keys = set(
        collect_sorted_rows(parse_container_sections(inputs.records), *ATTEMPT_KEY)
    ) - set(failure_events.project(*ATTEMPT_KEY).fetchall())
    assert len(parsed_keys & non_failed_keys) < 0.02 * len(non_failed_keys)


def test_bucketed_events_are_joined_without_an_exchange_in_any_session(
    spread_spark, folders, tmp_path
):
    build_archive(spread_spark, folders["messy"], tmp_path).update_tally(buckets=5)
    event_counts = LogArchive(spread_spark, str(tmp_path)).tally()
    plan_tree = get_query_plan(
        with_containers(failed_attempt_spans(event_counts), event_counts, bucketed=True)
    ).partition("\n\n")[0]
    assert plan_tree.count("SortMergeJoin") == 4 and "Exchange" not in plan_tree
    assert_matches(
        report_table(failed_attempts(event_counts, bucketed=True)),
        run_reference_sql("failed_attempts", folders["messy"]),
    )
    assert not [
        table
        for table in spread_spark.catalog.listTables()
        if table.name.startswith("logtriage")
    ]


def test_event_counts_update_incrementally_and_reject_stale_reads(
    spread_spark, folders, tmp_path
):
    lines = Inputs(spread_spark, folders["messy"]).lines
    archive = LogArchive(spread_spark, str(tmp_path))
    archive.store_events(lines.filter("line_id % 3 = 0"), load_no=0)
    archive.store_events(lines, load_no=1)
    archive.update_tally(buckets=3)
    assert corrupt_files(tmp_path.glob("rm_events/load=0/kind=*/*.parquet"))

    for load_no in (1, 2):
        archive.store_events(lines.filter(f"line_id % 3 = {load_no}"), load_no)
        with pytest.raises(FileNotFoundError, match="up to date"):
            archive.tally()
    assert_matches(
        report_table(archive.failed_attempts()),
        run_reference_sql("failed_attempts", folders["messy"]),
    )
    event_counts = archive.tally()
    assert "Exchange" not in get_query_plan(
        with_containers(failed_attempt_spans(event_counts), event_counts, bucketed=True)
    )


def test_bucketed_table_drops_removed_parts_and_supports_rebucketing(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id bigint", key=["id"], order=["id"])

    def build_part(part: int):
        return spark.range(2 * part, 2 * part + 2)

    table.update({-1: "a", 2: "b"}, build_part, buckets=2)
    table.update({2: "b"}, build_part)
    assert collect_sorted_rows(table.read({2: "b"})) == [(4,), (5,)]
    table.update({2: "b"}, build_part, buckets=10)
    table.update({2: "b", 3: "c"}, build_part)
    rebucketed_df = table.read({2: "b", 3: "c"})
    assert collect_sorted_rows(rebucketed_df) == [
        (4,),
        (5,),
        (6,),
        (7,),
    ] and "out of 10" in get_query_plan(rebucketed_df.distinct())


def test_reading_missing_event_counts_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no bucketed table"):
        LogArchive(spark, str(tmp_path)).tally()


def test_cli_commands_populate_and_query_archive(spark, tmp_path):
    attempts = [Attempt(app) for app in (6, 7, 800)]
    (tmp_path / "rm.log").write_text(
        "\n".join(line for attempt in attempts for line in attempt.events())
    )
    sections = [
        attempt.section(1, make_stack_trace(APP_MASTER_ERROR, f"a.Fault{attempt.app}"))
        for attempt in attempts
    ]
    (tmp_path / "app.log").write_text("\n".join(sections))
    log_paths = [str(tmp_path / name) for name in ("rm.log", "app.log")]
    archive_dir = str(tmp_path / "archive")

    cli.main(["ingest", *log_paths, archive_dir, "--load-no", "3", "--index"])
    cli.main(["explain", archive_dir, "7", "900", str(tmp_path / "archived")])
    cli.main(
        ["report", *log_paths, "7", "900", str(tmp_path / "chunked"), "--huge-logs"]
    )
    cli.main(["search", archive_dir, ".*Fault800.*", str(tmp_path)])
    cli.main(["failures", archive_dir, str(tmp_path)])

    for name in ("archived", "chunked"):
        text = "".join(
            part.read_text()
            for part in sorted((tmp_path / name / "report").glob("part-*"))
        )
        assert re.findall("Exception : (.*)", text) == ["a.Fault7", "a.Fault800"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "matches")), "app_id", "line_no"
    ) == [(800, 4)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "failed_attempts")), "app_id"
    ) == [(6,), (7,), (800,)]
