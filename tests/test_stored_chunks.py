"""Test that an archive returns the same results whether large logs are chunked or stored as single rows."""

import re
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtriage import cli
from logtriage.analytics.search import find_first_matching_lines
from logtriage.formats import SECTION_PREFIX
from logtriage.jobs.archive import LogArchive
from logtriage.keys import CONTAINER_KEY
from logtriage.operators import diagnosis, stored_logs
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.stored_chunks import MAX_UNCHUNKED_LOG_BYTES
from logtriage.operators.stored_logs import (
    IS_CHUNK,
    diagnose_stored,
    gather_stored_evidence,
    with_section_metadata,
)
from logtriage.sources.chunks import CHUNK_BYTES, read_container_chunks
from logtriage.sources.text_logs import read_container_records
from tests.logs import (
    EXECUTOR_ERROR,
    APP_MASTER_ERROR,
    Attempt,
    entry,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import sort_rows, collect_sorted_rows, create_text_df


def store_in_chunks(
    spark,
    archive: LogArchive,
    log_path: Path,
    load_no: int,
    chunk_bytes: int,
    whole_bytes: int,
) -> None:
    archive.store_chunks(
        read_container_chunks(spark, str(log_path), chunk_bytes, keep_rejects=True),
        load_no,
        whole_bytes,
    )


@pytest.fixture(scope="module")
def log_file(folders, tmp_path_factory) -> Path:
    records = (
        pq.read_table(f"{folders['messy']}/container_records.parquet")["value"]
        .drop_null()
        .to_pylist()
    )
    newline_padded_section = (
        Attempt(9000).section(1, *[entry("INFO A: one")] * 20) + "\n" * 300
    )
    sections = [
        newline_padded_section,
        *[record for record in records if record.startswith(SECTION_PREFIX)],
    ]
    log_path = tmp_path_factory.mktemp("logs") / "app.log"
    log_path.write_bytes("\n".join(sections).encode())
    return log_path


@pytest.fixture(scope="module")
def whole(spark, log_file):
    return parse_container_sections(read_container_records(spark, str(log_file)))


@pytest.fixture(scope="module")
def archive(spark, log_file, tmp_path_factory) -> LogArchive:
    log_archive = LogArchive(spark, str(tmp_path_factory.mktemp("archive")))
    store_in_chunks(
        spark, log_archive, log_file, load_no=0, chunk_bytes=100, whole_bytes=400
    )
    log_archive.update_index()
    return log_archive


def test_stored_rows_reassemble_into_original_sections_with_metadata(archive, whole):
    metadata_columns = [*CONTAINER_KEY, "host", "copy_rank", "succeeded"]
    unchunked_rows = collect_sorted_rows(
        archive.sections().filter(f"NOT {IS_CHUNK}"), *metadata_columns, "log_text"
    )
    chunks = collect_sorted_rows(
        archive.sections().filter(IS_CHUNK),
        "section",
        *metadata_columns,
        "place",
        "log_text",
    )
    reassembled_rows = [
        (*key[1:], "\n".join(row[-1] for row in rows))
        for key, rows in groupby(chunks, lambda row: row[:-2])
    ]
    assert (
        min(len(unchunked_rows), len(reassembled_rows)) > 50
        and max(len(row[-1].encode()) for row in unchunked_rows) <= 400
    )
    assert sort_rows(unchunked_rows + reassembled_rows) == collect_sorted_rows(
        with_section_metadata(whole), *metadata_columns, "log_text"
    )


def test_stored_evidence_matches_unchunked_logs(archive, whole):
    expected_df = diagnosis.gather_evidence(diagnosis.extract_container_signals(whole))
    assert collect_sorted_rows(
        gather_stored_evidence(archive.sections()), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("pattern", [".*OutOfMemoryError.*", ""])
def test_search_returns_same_lines_and_context_as_unchunked_logs(
    archive, whole, pattern
):
    matches = collect_sorted_rows(archive.search(pattern))
    assert matches == collect_sorted_rows(
        find_first_matching_lines(whole, pattern)
    ) and any(row[-1] for row in matches)


def test_diagnosis_deduplicates_chunked_and_unchunked_logs_and_parses_only_relevant_containers(
    spark, tmp_path, monkeypatch
):
    failed_attempt = Attempt(1)
    revised_attempt = Attempt(2)
    successful_attempt = Attempt(3)
    filler_lines = [entry(f"INFO A: step {number}") for number in range(30)]
    large_sections = [
        failed_attempt.section(
            2, *filler_lines, make_stack_trace(EXECUTOR_ERROR, "fuller.Copy")
        ),
        failed_attempt.section(
            3, *filler_lines, make_stack_trace(EXECUTOR_ERROR, "not.Blamed")
        ),
        revised_attempt.section(
            1, *filler_lines, make_stack_trace(APP_MASTER_ERROR, "late.Fault")
        ),
        successful_attempt.section(1, *filler_lines, success()),
    ]
    small_sections = [
        failed_attempt.section(1, stage_failure_entry(failed_attempt.blame(2))),
        failed_attempt.section(2, make_stack_trace(EXECUTOR_ERROR, "shorter.Copy")),
        revised_attempt.section(1, success()),
    ]
    mixed_archive = LogArchive(spark, str(tmp_path / "archive"))
    log_path = tmp_path / "app.log"
    log_path.write_text("\n".join(large_sections))
    mixed_archive.store_sections(create_text_df(spark, small_sections), load_no=1)
    store_in_chunks(
        spark, mixed_archive, log_path, load_no=2, chunk_bytes=70, whole_bytes=0
    )
    store_in_chunks(
        spark, mixed_archive, log_path, load_no=3, chunk_bytes=500, whole_bytes=0
    )
    parsed_containers = []
    original_merged_summaries = stored_logs.merged_summaries

    def spy_merged_summaries(chunks, conventions):
        parsed_containers.append(
            set(collect_sorted_rows(chunks, "app_id", "container_no"))
        )
        return original_merged_summaries(chunks, conventions)

    monkeypatch.setattr(stored_logs, "merged_summaries", spy_merged_summaries)
    assert collect_sorted_rows(
        diagnose_stored(mixed_archive.sections()), "app_id", "exception"
    ) == [(1, "fuller.Copy"), (2, "late.Fault")]
    assert parsed_containers == [{(2, 1)}, {(1, 2)}]


def test_text_without_valid_header_is_quarantined_in_bounded_rows_across_splits(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    # The malformed headers are synthetic.
    short_malformed = (
        f"{SECTION_PREFIX}container_1_{10**12}_1_1 on n1_8041\nan oversized id"
    )
    valid_section = Attempt(1).section(1)
    long_malformed = "\n".join(
        [
            f"{SECTION_PREFIX}contai",
            *[entry(f"INFO A: step {number}\n") for number in range(200)],
            "end",
        ]
    )
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.log").write_text(
        "\n".join(["a preamble", long_malformed, valid_section, short_malformed])
    )
    (log_dir / "b.log").write_text("\n\n")
    mixed_archive = LogArchive(session, str(tmp_path / "archive"))
    mixed_archive.store_sections(create_text_df(session, ["a whole record"]), load_no=1)
    store_in_chunks(
        session, mixed_archive, log_dir, load_no=2, chunk_bytes=300, whole_bytes=500
    )

    unchunked_rows = collect_sorted_rows(
        mixed_archive.quarantine().filter("section IS NULL"), "value"
    )
    assert unchunked_rows == [(short_malformed,), ("a preamble",), ("a whole record",)]
    chunks = [
        text
        for _, text in collect_sorted_rows(
            mixed_archive.quarantine().filter("section IS NOT NULL"), "place", "value"
        )
    ]
    assert "\n".join(chunks) == long_malformed and max(map(len, chunks)) < 400
    assert collect_sorted_rows(mixed_archive.sections(), "log_text") == [
        (valid_section.removeprefix(SECTION_PREFIX),)
    ]


def test_cli_ingests_and_explains_log_exceeding_row_size_limit(spark, tmp_path):
    attempt = Attempt(7)
    line = entry("INFO Executor: Finished a task")
    filler_lines = [line] * (MAX_UNCHUNKED_LOG_BYTES // len(line))
    (tmp_path / "rm.log").write_text("\n".join(attempt.events()))
    (tmp_path / "app.log").write_text(
        "a preamble\n"
        + attempt.section(
            1, *filler_lines, make_stack_trace(APP_MASTER_ERROR, "a.Fault")
        )
    )
    archive_dir = str(tmp_path / "archive")

    cli.main(
        [
            "ingest",
            str(tmp_path / "rm.log"),
            str(tmp_path / "app.log"),
            archive_dir,
            "--huge-logs",
        ]
    )
    cli.main(["explain", archive_dir, "7", "7", str(tmp_path)])

    assert (
        LogArchive(spark, archive_dir)
        .sections()
        .agg(F.max(F.octet_length("log_text")))
        .first()[0]
        < CHUNK_BYTES + 200
    )
    report = "".join(part.read_text() for part in (tmp_path / "report").glob("part-*"))
    assert re.findall("Exception : (.*)", report) == ["a.Fault"]
    assert collect_sorted_rows(
        LogArchive(spark, archive_dir).quarantine(), "value"
    ) == [("a preamble",)]
