"""Test that a failure at any point in a run preserves the last successfully published output."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtriage import cli
from logtriage.distributed.checkpoints import materialize_as_table, get_checkpoint_dir
from logtriage.jobs.archive import LogArchive
from logtriage.jobs.ingest import ingest_container_logs
from logtriage.sources.files import Folder
from logtriage.sources.sinks import write_report, write_table
from tests.logs import Attempt
from tests.support import collect_sorted_rows, create_text_df

INJECTED_ERROR_MESSAGE = "failure injected by the test"


def blocks(spark, prefix: str, failing_at: int | None = None):
    text_col = F.when(
        F.col("id") == failing_at, F.raise_error(INJECTED_ERROR_MESSAGE)
    ).otherwise(F.format_string(f"{prefix} %d\n", "id"))
    return spark.range(8, numPartitions=4).select(text_col.alias("block_text"))


def read_part_files(folder: Path) -> str:
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def make_numbered_lines(prefix: str) -> str:
    return "".join(f"{prefix} {number}\n" for number in range(8))


@contextmanager
def killed_between_renames():
    """Simulate a process killed mid-swap: fail every rename from a hidden folder to block both commit and rollback."""
    original_rename = Folder.rename

    def rename_or_fail(folder, src, dst):
        if src.startswith("_"):
            raise OSError(INJECTED_ERROR_MESSAGE)
        original_rename(folder, src, dst)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_ERROR_MESSAGE
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        yield


def test_previous_report_survives_task_failure_and_is_retained_when_replaced(
    spark, tmp_path, capsys
):
    write_report(blocks(spark, "first"), str(tmp_path))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        write_report(blocks(spark, "second", failing_at=7), str(tmp_path))
    assert read_part_files(tmp_path / "report") == make_numbered_lines("first")

    write_report(blocks(spark, "third"), str(tmp_path))
    assert read_part_files(tmp_path / "report") == make_numbered_lines("third")
    cli.main(["superseded", str(tmp_path)])
    assert {read_part_files(Path(path)) for path in capsys.readouterr().out.split()} - {
        ""
    } == {make_numbered_lines("first")}


@pytest.mark.parametrize("failing_source", ["report", "_staged"])
def test_previous_report_survives_rename_failure(
    spark, tmp_path, monkeypatch, failing_source
):
    write_report(blocks(spark, "first"), str(tmp_path))
    original_rename = Folder.rename

    def rename_or_fail(folder, src, dst):
        if src.startswith(failing_source):
            raise OSError(INJECTED_ERROR_MESSAGE)
        original_rename(folder, src, dst)

    monkeypatch.setattr(Folder, "rename", rename_or_fail)
    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        write_report(blocks(spark, "second"), str(tmp_path))
    assert read_part_files(tmp_path / "report") == make_numbered_lines("first")


def test_interrupted_swap_is_not_listed_as_superseded_and_completes_even_if_next_run_fails(
    spark, tmp_path, capsys
):
    write_report(blocks(spark, "first"), str(tmp_path), "report.v2")
    with killed_between_renames():
        write_report(blocks(spark, "second"), str(tmp_path), "report.v2")
    cli.main(["superseded", str(tmp_path)])
    assert not capsys.readouterr().out and not (tmp_path / "report.v2").exists()

    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        write_report(blocks(spark, "third", failing_at=7), str(tmp_path), "report.v2")
    assert read_part_files(tmp_path / "report.v2") == make_numbered_lines("second")


def test_archive_read_fails_until_interrupted_load_is_recovered(
    spark, tmp_path, capsys
):
    archive = LogArchive(spark, str(tmp_path))
    for load_no in (1, 2):
        archive.store_events(create_text_df(spark, [Attempt(load_no).start()]), load_no)
    with killed_between_renames():
        archive.store_events(create_text_df(spark, [Attempt(3).start()]), load_no=2)
    with pytest.raises(OSError, match="lacks load=2"):
        archive.events()

    cli.main(["recover", str(tmp_path)])
    assert capsys.readouterr().out.split() == [f"{tmp_path}/rm_events/load=2"]
    assert collect_sorted_rows(archive.events(), "app_id") == [(1,), (3,)]


def test_failed_first_run_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        write_report(blocks(spark, "first", failing_at=0), str(tmp_path))
    cli.main(["recover", str(tmp_path)])
    assert not (tmp_path / "report").exists()


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    stored_df = write_table(spark.range(3), str(tmp_path), "numbers")
    assert collect_sorted_rows(
        write_table(stored_df.selectExpr("id + 1 AS id"), str(tmp_path), "numbers")
    ) == [(1,), (2,), (3,)]


def test_failed_ingest_preserves_sections_and_quarantine(spark, tmp_path):
    records_df = create_text_df(spark, [Attempt(1).section(1), "a preamble"])
    ingest_result = ingest_container_logs(records_df, str(tmp_path))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        ingest_container_logs(
            blocks(spark, "x", failing_at=3).toDF("value"), str(tmp_path)
        )
    assert (
        ingest_result.sections.count(),
        collect_sorted_rows(ingest_result.quarantine),
    ) == (1, [("a preamble",)])


def test_intermediate_tables_share_one_listed_run_directory(spark, capsys):
    files = [
        file
        for _ in range(2)
        for file in materialize_as_table(spark.range(3)).inputFiles()
    ]
    cli.main(["work-folders", get_checkpoint_dir(spark)])
    run_dirs = capsys.readouterr().out.splitlines()
    assert (
        files
        and sum(all(f"{run_dir}/" in file for file in files) for run_dir in run_dirs)
        == 1
    )
