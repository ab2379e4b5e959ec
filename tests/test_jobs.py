"""End-to-end tests for jobs that read and write files."""

import gzip
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtriage import cli
from logtriage.jobs.incremental import StoredReport
from logtriage.jobs.ingest import ingest_container_logs, ingest_rm_events
from logtriage.jobs.report import write_text_report
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.report import failure_report, report_table, sorted_report
from logtriage.sources.text_logs import read_container_records, read_rm_log
from logtriage.streaming.registers import LiveEvents
from tests.logs import CLASS_NOT_FOUND, Attempt, entry, failure
from tests.support import (
    to_table_rows,
    write_data_dir,
    get_query_plan,
    collect_sorted_rows,
    create_text_df,
    write_parquet,
)

EXPECTED_BLOCK = """\
AppAttempt : appattempt_1700000000000_0007_000001
User : ana
StartTime : 2025-03-10 12:00:00,000
EndTime : 2025-03-10 12:01:00,000
Containers : container_e02_1700000000000_0007_01_1 -> n1.example.org
, container_1700000000000_0007_01_12 -> n2

ErrorCategory : 1
Exception : java.lang.ClassNotFoundException
Stage : -1
SourceCodeLine : -1


"""


def make_failed_app_logs(*app_ids: int) -> tuple[list[str], list[str]]:
    attempts = [Attempt(app_id) for app_id in app_ids]
    return [line for a in attempts for line in a.events()], [
        a.section(1, failure(CLASS_NOT_FOUND)) for a in attempts
    ]


def write_log_files(log_dir: Path, lines: list[str], records: list[str]) -> list[str]:
    paths = [log_dir / "rm.log", log_dir / "containers.log"]
    for path, values in zip(paths, (lines, records)):
        path.write_bytes("".join(f"{value}\n" for value in values).encode())
    return [str(path) for path in paths]


def read_report_text(output_dir: Path) -> str:
    return "".join(
        part.read_bytes().decode()
        for part in sorted((output_dir / "report").glob("part-*"))
    )


def test_report_text_matches_expected_output(spark, tmp_path):
    lines, records = make_failed_app_logs(6, 7, 8)
    log_paths = write_log_files(
        tmp_path,
        [Attempt(7, epoch="").allocation(12, "n2"), *lines],
        ["a preamble", *records],
    )
    cli.main(["report", *log_paths, "7", "7", str(tmp_path / "out")])
    assert read_report_text(tmp_path / "out") == EXPECTED_BLOCK


def test_write_text_report_returns_blocks_without_recomputation(spread_spark, tmp_path):
    lines, records = make_failed_app_logs(*range(20, 0, -1))
    log_paths = write_log_files(
        tmp_path,
        [*lines, Attempt(3).start(), "", "noise"],
        [*records, records[0], "Container: "],
    )
    blocks_df = write_text_report(
        spread_spark, *log_paths, 0, 99, str(tmp_path / "out")
    )
    rows = collect_sorted_rows(blocks_df, "block_no", "app_id", "block_text")
    assert [row[:2] for row in rows] == list(
        enumerate([1, 2, 3, *range(3, 21)], start=1)
    )
    assert read_report_text(tmp_path / "out") == "".join(row[2] for row in rows)
    assert not any(
        step in get_query_plan(blocks_df)
        for step in ("Exchange", "Window", "format_string")
    )


def test_report_is_sorted_numerically_and_rerun_overwrites_only_report_files(
    spread_spark, tmp_path
):
    app_ids = [12345, *range(40, 0, -1), 9999]
    lines, records = make_failed_app_logs(*app_ids)
    log_paths = write_log_files(tmp_path, [*lines, Attempt(5).start()], records)

    blocks_df = write_text_report(spread_spark, *log_paths, 0, 99999, str(tmp_path))
    blocks = collect_sorted_rows(blocks_df, "block_no", "app_id", "block_text")
    assert [block[:2] for block in blocks] == list(
        enumerate(sorted([*app_ids, 5]), start=1)
    )
    assert read_report_text(tmp_path) == "".join(block[2] for block in blocks)
    assert len(list((tmp_path / "report").glob("part-*"))) > 1

    write_text_report(spread_spark, *log_paths, "2", "1", str(tmp_path))
    assert read_report_text(tmp_path) == ""
    assert all(Path(log_path).exists() for log_path in log_paths)


@pytest.mark.parametrize("bound", ["x", "1.5", 1.0, "", " 1", "1_0", None, True])
def test_bounds_must_be_integers(spark, tmp_path, bound):
    with pytest.raises(ValueError, match="must be an integer"):
        write_text_report(spark, "unread", "unread", 0, bound, str(tmp_path))


def test_empty_files_produce_empty_report(spark, tmp_path):
    assert (
        write_text_report(
            spark, *write_log_files(tmp_path, [], []), 0, 9, str(tmp_path)
        ).count()
        == 0
    )


@pytest.mark.parametrize("split_bytes", [7, 64, 1_000_000])
def test_section_parsing_is_independent_of_input_split_size(
    spark, tmp_path, split_bytes
):
    records = [
        Attempt(1).section(
            n, entry("INFO A: größe"), "| Container: crate |", "container: x"
        )
        for n in range(4)
    ]
    # Synthetic records with carriage returns in edge-case positions.
    records_with_cr = [
        records[0],
        records[1].replace("\n", "\r\n") + "\r",
        "\r" + records[2],
        "Cont\r" + records[3][4:],
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    file_df = read_container_records(
        session, write_log_files(tmp_path, [], records_with_cr)[1]
    )
    assert collect_sorted_rows(
        parse_container_sections(file_df)
    ) == collect_sorted_rows(parse_container_sections(create_text_df(spark, records)))


def test_read_rm_log_splits_only_on_newlines(spark, tmp_path):
    assert collect_sorted_rows(
        read_rm_log(spark, write_log_files(tmp_path, ["a\rb\r", ""], [])[0])
    ) == [("",), ("a\rb\r",)]


def test_event_ingest_reads_plain_and_gzip_files_and_overwrites_table(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "today.log").write_text(Attempt(1).start() + "\n")
    (tmp_path / "logs" / "old.log.gz").write_bytes(
        gzip.compress("\n".join(Attempt(2).events()).encode())
    )
    events_df = ingest_rm_events(spark, str(tmp_path / "logs"), str(tmp_path))
    assert collect_sorted_rows(events_df.groupBy("app_id").count()) == [(1, 1), (2, 5)]
    assert collect_sorted_rows(
        ingest_rm_events(spark, str(tmp_path / "logs" / "*.log"), str(tmp_path)), "kind"
    ) == [("start",)]


def test_container_ingest_quarantines_records_without_valid_key(spark, tmp_path):
    valid_record = Attempt(1).section(1)
    # Synthetic records with malformed headers.
    invalid_records = [
        "\n" + valid_record,
        "Container: container_e02_17",
        Attempt(1).section(2**31),
        "a preamble",
    ]
    for _ in range(2):
        result = ingest_container_logs(
            create_text_df(
                spark, [valid_record, valid_record, None, "", *invalid_records]
            ),
            str(tmp_path),
        )
    assert (
        collect_sorted_rows(result.sections, "container_no", "host", "log_text")
        == [(1, "n1.example.org", valid_record[11:])] * 2
    )
    assert collect_sorted_rows(result.quarantine) == sorted(
        (value,) for value in invalid_records
    )


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(), st.lists(st.text(st.characters(codec="utf-8"))), st.integers(1, 5))
def test_order_noise_and_partitioning_do_not_change_the_report(
    spark, rng, noise, num_partitions
):
    inputs = [[*values, *noise] for values in make_failed_app_logs(3, 1, 2)]
    dfs = [
        create_text_df(spark, rng.sample(values, len(values))).repartition(
            num_partitions
        )
        for values in inputs
    ]
    report_df = sorted_report(report_table(failure_report(*dfs)))
    assert [
        (row.app_id, row.user_name, row.rule_no) for row in report_df.collect()
    ] == [(n, "ana", 1) for n in (1, 2, 3)]


def test_query_parameters_can_be_set_on_the_command_line(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        rm_log=to_table_rows(["a=b", "c", *make_failed_app_logs(1, 2)[0]]),
    )
    cli.main(
        ["query", "rm_line_search", data_dir, str(tmp_path), "--set", "pattern=a=."]
    )
    cli.main(
        ["query", "failed_attempts", data_dir, str(tmp_path), "--set", "first_app=2"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rm_line_search")), "line_text"
    ) == [("a=b",)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "failed_attempts")), "app_id"
    ) == [(2,)]
    with pytest.raises(SystemExit, match="first_app=<int>"):
        cli.main(
            [
                "query",
                "failed_attempts",
                data_dir,
                str(tmp_path),
                "--set",
                "first_app=two",
            ]
        )


def test_cli_subcommands_produce_expected_output(spark, tmp_path, capsys):
    lines, records = make_failed_app_logs(1)
    log_paths = write_log_files(tmp_path, lines, records)
    output_dir = str(tmp_path / "out")
    write_parquet(
        tmp_path / "inbox" / "rm_log" / "first.parquet", "rm_log", to_table_rows(lines)
    )

    cli.main(["ingest", *log_paths, output_dir])
    cli.main(["load", *log_paths, "1", f"{output_dir}/stored"])
    cli.main(
        [
            "query",
            "attempt_starts",
            write_data_dir(tmp_path / "data", rm_log=to_table_rows(lines)),
            output_dir,
        ]
    )
    cli.main(
        ["follow", "events", str(tmp_path / "inbox"), f"{output_dir}/live", "--once"]
    )
    cli.main(["queries"])

    counts = [
        spark.read.parquet(f"{output_dir}/{name}").count()
        for name in ("rm_events", "container_logs", "attempt_starts")
    ]
    assert counts == [5, 1, 1]
    assert StoredReport(spark, f"{output_dir}/stored").read().count() == 1
    assert LiveEvents(spark, f"{output_dir}/live").read().count() == 5
    assert "failure_report: " in capsys.readouterr().out
