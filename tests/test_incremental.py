"""Test incremental tables with late-arriving rows, replayed loads and interrupted writes."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtriage.jobs.incremental import AttemptFacts, StoredDiagnoses, StoredReport
from logtriage.operators.events import rm_events
from logtriage.sources.batches import BatchFolders, FactStore, KeyedTable
from logtriage.sources.files import Folder
from tests.logs import (
    EXECUTOR_ERROR,
    Attempt,
    app_name_entry,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import frame, collect_sorted_rows, create_text_df

PAIRS_SCHEMA = "name string, amount int"


def test_keyed_table_inserts_updates_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], PAIRS_SCHEMA, snapshot_every=2)
    assert collect_sorted_rows(table.read()) == []
    steps = [
        (
            [("a", 1), ("a", 1), ("b", 2), ("c", 3)],
            [],
            [("a", 1), ("a", 1), ("b", 2), ("c", 3)],
        ),
        ([("a", 4)], ["a", "b"], [("a", 4), ("c", 3)]),
        ([], ["d"], [("a", 4), ("c", 3)]),
        ([("b", 5)], ["c"], [("a", 4), ("b", 5)]),
        ([], [], [("a", 4), ("b", 5)]),
    ]
    for batch_no, (rows, affected_keys, _) in enumerate(steps):
        table.replace(
            batch_no,
            frame(spark, rows, PAIRS_SCHEMA),
            frame(spark, [(name,) for name in affected_keys], "name string"),
        )
    assert [collect_sorted_rows(table.read(as_of)) for as_of in range(5)] == [
        expected for _, _, expected in steps
    ]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "snapshot=2",
        "batch=3",
    }


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path))
    uncommitted_writer = frame(spark, [("half", 0)], PAIRS_SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "batch=5"))
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == []
    for name in ("whole", "again"):
        folders.append(5, frame(spark, [(name, 1)], PAIRS_SCHEMA))
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == [("whole", 1)]
    with pytest.raises(ValueError, match="too late"):
        folders.append(4, frame(spark, [], PAIRS_SCHEMA))


def test_batch_reads_only_affected_shards(spark, tmp_path):
    store = FactStore(spark, str(tmp_path), ["name"], F.col("name"))
    store.add(0, frame(spark, [(name, 1) for name in "abcdef"], PAIRS_SCHEMA))
    facts_df = store.add(1, frame(spark, [("c", 2)], PAIRS_SCHEMA)).facts
    assert collect_sorted_rows(facts_df) == [("c", 1, 0), ("c", 2, 1)]
    assert len({path.split("/")[-2] for path in facts_df.inputFiles()}) == 1


def test_snapshot_preserves_shards_and_batch_numbers(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path), shard=F.col("name"), snapshot_every=1)
    for batch_no, names in enumerate(["ab", "ab", "a"]):
        folders.append(
            batch_no, frame(spark, [(name, 1) for name in names], PAIRS_SCHEMA)
        )
    snapshot_df = folders.read(
        "name string, batch_no bigint", 2, folders.shards_of(2).__contains__
    )
    assert collect_sorted_rows(snapshot_df) == [("a", 0), ("a", 1), ("a", 2)]
    assert all("snapshot=2" in path for path in snapshot_df.inputFiles())
    assert [path.name for path in tmp_path.glob("snapshot=2/shard=*")] == ["shard=a"]


def test_replay_after_expiry_is_idempotent(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path), shard=F.col("name"), snapshot_every=1)
    batches = {0: "a", 1: "ab", 4: "a"}
    for batch_no, names in batches.items():
        folders.append(
            batch_no, frame(spark, [(name, batch_no) for name in names], PAIRS_SCHEMA)
        )
    for path in [*folders.superseded(), tmp_path / "batch=0"]:
        shutil.rmtree(path)
    for batch_no in batches:
        folders.append(batch_no, frame(spark, [("again", 0)], PAIRS_SCHEMA))
    assert folders.finished() == [0, 1, 4]
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == [
        ("a", 0),
        ("a", 1),
        ("a", 4),
        ("b", 1),
    ]


def create_batch_history(table_dir, num_batches: int) -> None:
    """Create empty batch directories, with a new shard every ten batches and metadata truncated as if by a crash."""
    (table_dir / "latest").mkdir(parents=True)
    (table_dir / "latest" / "finished").touch()
    for batch_no in range(num_batches):
        (table_dir / f"batch={batch_no}" / f"shard=old{batch_no // 10}").mkdir(
            parents=True
        )
        (table_dir / f"batch={batch_no}" / "_SUCCESS").touch()
        (table_dir / "latest" / f"shard=old{batch_no // 10}").touch()


def test_path_lookups_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    path_counts, costs = Counter(), []
    original_glob = Folder.glob
    original_exists = Folder.exists

    def spy_glob(folder, pattern):
        assert "*" not in pattern.rpartition("/")[0]
        path_counts["listed"] += len(names := original_glob(folder, pattern))
        return names

    def spy_exists(folder, name):
        path_counts["looked up"] += 1
        return original_exists(folder, name)

    for num_batches in (100, 5000):
        create_batch_history(tmp_path / str(num_batches), num_batches)
        store = FactStore(
            spark, str(tmp_path / str(num_batches)), ["name"], F.col("name")
        )
        store.add(num_batches, frame(spark, [("new", 1)], PAIRS_SCHEMA))
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "glob", spy_glob)
            patch.setattr(Folder, "exists", spy_exists)
            facts_df = store.add(
                num_batches + 1, frame(spark, [("new", 2)], PAIRS_SCHEMA)
            ).facts
        assert collect_sorted_rows(facts_df, "amount") == [(1,), (2,)]
        assert store.folders.finished() == list(range(num_batches + 2))
        costs.append(dict(path_counts))
        path_counts.clear()
    assert costs[0] == costs[1] and sum(costs[0].values()) < 20


def test_truncated_metadata_is_recovered_from_directories(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path), shard=F.col("name"), snapshot_every=2)
    for batch_no, names in enumerate(["ab", "a", "a", "a"]):
        folders.append(
            batch_no, frame(spark, [(name, batch_no) for name in names], PAIRS_SCHEMA)
        )
    original_rows = collect_sorted_rows(folders.read(PAIRS_SCHEMA))
    for metadata_file in ("finished", "shard=a", "shard=b"):
        (tmp_path / "latest" / metadata_file).write_text('["bat')
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == original_rows
    folders.append(4, frame(spark, [("a", 4)], PAIRS_SCHEMA))
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == sorted(
        [*original_rows, ("a", 4)]
    )


def test_table_with_missing_metadata_preserves_rows(spark, tmp_path):
    BatchFolders(spark, str(tmp_path / "noted"), shard=F.col("name")).append(
        0, frame(spark, [("a", 0)], PAIRS_SCHEMA)
    )
    data_only_dir = shutil.copytree(
        tmp_path / "noted", tmp_path / "bare", ignore=shutil.ignore_patterns("latest")
    )
    folders = BatchFolders(spark, str(data_only_dir), shard=F.col("name"))
    for batch_no in (0, 1):
        folders.append(batch_no, frame(spark, [("a", 1)], PAIRS_SCHEMA))
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA, shards={"a"})) == [
        ("a", 0),
        ("a", 1),
    ]


def test_batch_interrupted_after_metadata_write_can_retry_with_different_shards(
    spark, tmp_path
):
    folders = BatchFolders(spark, str(tmp_path), shard=F.col("name"))
    folders.append(0, frame(spark, [("a", 0)], PAIRS_SCHEMA))
    folders.append(1, frame(spark, [("a", -1), ("b", -1)], PAIRS_SCHEMA))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert (folders.finished(), collect_sorted_rows(folders.read(PAIRS_SCHEMA))) == (
        [0],
        [("a", 0)],
    )
    folders.append(1, frame(spark, [("b", 1)], PAIRS_SCHEMA))
    folders.append(2, frame(spark, [("a", 2)], PAIRS_SCHEMA))
    assert collect_sorted_rows(folders.read(PAIRS_SCHEMA)) == [
        ("a", 0),
        ("a", 2),
        ("b", 1),
    ]


def test_batch_skips_old_apps_and_old_attempts_of_long_running_app(spark, tmp_path):
    store = AttemptFacts(spark, str(tmp_path))
    history = [Attempt(app) for app in range(5000, 100_000, 5000)] + [
        Attempt(1, n) for n in range(1, 10_000, 500)
    ]
    store.add(
        0,
        rm_events(
            create_text_df(
                spark, [line for attempt in history for line in attempt.events()]
            )
        ),
    )

    affected = store.add(
        1,
        rm_events(
            create_text_df(spark, Attempt(1, 9600).events() + Attempt(200_000).events())
        ),
    )
    assert collect_sorted_rows(affected.keys, "app_id", "attempt") == [
        (1, 9600),
        (200_000, 1),
    ]
    assert len([path for path in affected.facts.inputFiles() if "batch=0" in path]) == 2
    assert (
        store.add(
            2, rm_events(create_text_df(spark, [Attempt(1).activation("zoe")]))
        ).keys.count()
        == 21
    )


def test_late_rows_insert_update_and_delete_report_rows(spark, tmp_path, monkeypatch):
    inserted = Attempt(1)
    updated = Attempt(2)
    deleted = Attempt(3)
    first_lines = [*inserted.events()[1:], *updated.events(), *deleted.events()]
    first_records = [
        inserted.section(1),
        updated.section(1, stage_failure_entry(updated.blame(2))),
        deleted.section(2),
    ]
    second_load = (
        create_text_df(spark, [inserted.activation(), updated.start()]),
        create_text_df(
            spark,
            [
                updated.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B")),
                deleted.section(1, success()),
            ],
        ),
    )
    report = StoredReport(spark, str(tmp_path))
    report.apply_load(
        1, create_text_df(spark, first_lines), create_text_df(spark, first_records)
    )

    def simulate_crash(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", simulate_crash)
        report.apply_load(2, *second_load)
    assert report.finished_loads() == [1]
    assert collect_sorted_rows(report.read(), "app_id", "rule_no") == [(2, 12), (3, 5)]

    for _ in range(2):
        StoredReport(spark, str(tmp_path)).apply_load(2, *second_load)
    assert report.finished_loads() == [1, 2]
    assert collect_sorted_rows(report.read(), "app_id", "rule_no") == [
        (1, 5),
        (2, 13),
        (2, 13),
    ]


def test_merge_reports_actions_and_is_idempotent(spark, tmp_path):
    unchanged, updated, deleted, inserted = [Attempt(app) for app in (1, 2, 3, 4)]
    updates_df = create_text_df(
        spark,
        [
            updated.section(1, app_name_entry(), stage_failure_entry()),
            deleted.section(1, app_name_entry(), success()),
            inserted.section(1),
        ],
    )
    diagnoses = StoredDiagnoses(spark, str(tmp_path))
    diagnoses.apply_load(
        1,
        create_text_df(
            spark,
            [
                attempt.section(1, app_name_entry())
                for attempt in (unchanged, updated, deleted)
            ],
        ),
    )
    diagnoses.apply_load(2, updates_df)
    diagnoses.apply_load(3, updates_df)
    assert collect_sorted_rows(
        diagnoses.changes(2), "app_id", "merge_action", "rule_no"
    ) == [
        (1, "unchanged", 5),
        (2, "updated", 11),
        (3, "deleted", 5),
        (4, "inserted", 5),
    ]
    assert (
        collect_sorted_rows(diagnoses.changes(3), "merge_action")
        == [("unchanged",)] * 3
    )
