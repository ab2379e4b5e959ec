"""Append-only Parquet tables with idempotent, crash-safe batch writes.

Batch ``n`` of a table is stored in the folder ``batch=n`` and is committed once it has a ``_SUCCESS`` file. An
interrupted batch is invisible to readers and is overwritten on retry; a committed batch is never written twice.

Rows are partitioned into sub-folders by *shard*, a contiguous key range such as a day. New keys create new shards, so a
shard does not grow with the table, and a batch reads only the shards it needs. A shard fragmented across many batches
is compacted into a ``snapshot=n`` folder, from which later reads start; other shards are left untouched.

A batch never lists the whole table. Small manifests in ``latest`` record the committed batch numbers and each shard's
recent folders. They are written just before a folder's ``_SUCCESS`` file, so only their last entry can be uncommitted.
A manifest corrupted by a crash is rebuilt from a directory listing.

This module never deletes data. ``superseded_folders`` lists what the file system's retention policy may remove.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtriage.distributed.joins import lookup
from logtriage.sources.files import Folder

BATCHES_PER_SNAPSHOT = 64

_COMMIT_MARKER = "latest/finished"

#: A collection of shard names, or a predicate on the shard name.
ShardFilter = Collection[str] | Callable[[str], bool]


def every_shard(_: str) -> bool:
    return True


class BatchFolders:
    """The batch folders of one table. ``shard`` computes a row's shard name (letters, digits, ``-`` and ``_`` only)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard: Column | None = None,
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shard = F.lit("all") if shard is None else shard
        self._snapshot_every = snapshot_every
        if not self._folder.exists(_COMMIT_MARKER):
            self._mark_notes_as_torn()

    def finished(self) -> list[int]:
        """Return the committed batch numbers in ascending order, including batches whose rows have expired."""
        return [
            batch_no
            for first, last in self._finished_runs()
            for batch_no in range(first, last + 1)
        ]

    def is_finished(self, batch_no: int) -> bool:
        return any(first <= batch_no <= last for first, last in self._finished_runs())

    def append(
        self,
        batch_no: int,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows`` tagged with ``batch_no``, unless already committed. ``compact`` may drop snapshot rows."""
        ranges = self._finished_runs()
        if ranges and batch_no <= ranges[-1][1]:
            if self.is_finished(batch_no):
                return
            raise ValueError(
                f"Batch {batch_no} comes too late: {self._folder.path} already holds batch {ranges[-1][1]}."
            )
        batch_df = rows.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        self._folder.write_text(
            _COMMIT_MARKER, json.dumps({"runs": ranges, "started": batch_no})
        )
        recent = self._write(batch_df, f"batch={batch_no}")
        if fragmented := {
            shard
            for shard in recent
            if len(_get_active_folders(recent[shard])) > self._snapshot_every
        }:
            self.rewrite(
                fragmented, compact(self.read(batch_df.schema, batch_no, fragmented))
            )

    def rewrite(self, shards: Collection[str], rows: DataFrame) -> None:
        """Atomically replace the contents of ``shards`` with ``rows``, preserving each row's ``batch_no``."""
        name = base_name = f"snapshot={self._finished_runs()[-1][1]}"
        while self._folder.exists(name):
            name = f"{base_name}.{_folder_sort_key(name)[1] + 1}"
        self._write(rows, name, shards)

    def read(
        self,
        schema: StructType | str,
        as_of: int | None = None,
        shards: ShardFilter = every_shard,
    ) -> DataFrame:
        """Read the selected shards from all committed batches, or from those up to and including ``as_of``."""
        if as_of is None:
            as_of = max((last for _, last in self._finished_runs()), default=-1)
        names = (
            filter(shards, self._shards_in("latest")) if callable(shards) else shards
        )
        return self._read(
            schema,
            [
                f"{folder}/shard={name}"
                for name in names
                for folder in self._current(name, as_of)
            ],
        )

    def read_batch(self, schema: StructType | str, batch_no: int) -> DataFrame:
        return self._read(schema, [f"batch={batch_no}"])

    def shards_of(self, batch_no: int) -> set[str]:
        """Return the shards that a batch wrote to."""
        return set(self._shards_in(f"batch={batch_no}"))

    def superseded(self) -> list[str]:
        """List the folders superseded by a snapshot. Expire them only between completed loads."""
        active = {
            shard: _get_active_folders(self._recent(shard))
            for shard in self._shards_in("latest")
        }
        entries = [
            name.split("/shard=")
            for name in self._folder.glob("{batch,snapshot}=*/shard=*")
        ]
        stale = [
            entry
            for entry in entries
            if active.get(entry[1])
            and _folder_sort_key(entry[0]) < _folder_sort_key(active[entry[1]][0])
        ]
        return [self._folder / f"{folder}/shard={shard}" for folder, shard in stale]

    def _mark_notes_as_torn(self) -> None:
        """Force a manifest rebuild, so that a table with data but no manifests is not mistaken for an empty one."""
        for shard in {
            name.rpartition("/")[2]
            for name in self._folder.glob("{batch,snapshot}=*/shard=*")
        }:
            self._folder.write_text(f"latest/{shard}", "")
        if self._folder.glob("batch=*"):
            self._folder.write_text(_COMMIT_MARKER, "")

    def _finished_runs(self) -> list[list[int]]:
        """Return the committed batch numbers as contiguous, inclusive ``[first, last]`` ranges."""
        if (
            manifest := self._note(_COMMIT_MARKER, {"runs": [], "started": None})
        ) is None:
            ranges = []
            unrecorded = sorted(
                _folder_sort_key(name.split("/")[0])[0]
                for name in self._folder.glob("batch=*/_SUCCESS")
            )
        else:
            ranges = manifest["runs"]
            started = manifest["started"]
            unrecorded = (
                [started] if self._folder.exists(f"batch={started}/_SUCCESS") else []
            )
        for batch_no in unrecorded:
            ranges.append(
                [
                    (
                        ranges.pop()[0]
                        if ranges and ranges[-1][1] == batch_no - 1
                        else batch_no
                    ),
                    batch_no,
                ]
            )
        return ranges

    def _current(self, shard: str, as_of: int) -> list[str]:
        """Return a shard's latest snapshot and subsequent batch folders, up to ``as_of``.

        Falls back to a directory listing when ``as_of`` predates the history in the manifest.
        """
        folders = self._recent(shard)
        if (
            folders
            and _is_snapshot(folders[0])
            and _folder_sort_key(folders[0])[0] > as_of
        ):
            folders = self._listed(shard)
        return _get_active_folders(
            [folder for folder in folders if _folder_sort_key(folder)[0] <= as_of]
        )

    def _recent(self, shard: str) -> list[str]:
        """Return a shard's committed folders, oldest first, going back at least to its second-to-last snapshot."""
        if (folders := self._note(f"latest/shard={shard}", [])) is None:
            return self._listed(shard)
        return folders[:-1] + [
            folder for folder in folders[-1:] if self._holds(folder, shard)
        ]

    def _listed(self, shard: str) -> list[str]:
        folders = [
            name.split("/")[0]
            for name in self._folder.glob(f"{{batch,snapshot}}=*/shard={shard}")
        ]
        return sorted(
            (folder for folder in folders if self._holds(folder, shard)),
            key=_folder_sort_key,
        )

    def _holds(self, folder: str, shard: str) -> bool:
        return self._folder.exists(f"{folder}/_SUCCESS") and self._folder.exists(
            f"{folder}/shard={shard}"
        )

    def _note(self, name: str, default: list | dict) -> list | dict | None:
        """Read a JSON manifest. Return ``default`` if it is missing, or None if it is corrupt."""
        try:
            return (
                json.loads(self._folder.read_text(name))
                if self._folder.exists(name)
                else default
            )
        except ValueError:
            return None

    def _shards_in(self, folder: str) -> list[str]:
        return [
            name.rpartition("/shard=")[2]
            for name in self._folder.glob(f"{folder}/shard=*")
        ]

    def _read(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[self._folder / folder for folder in folders])

    def _write(
        self, rows: DataFrame, folder: str, required_shards: Iterable[str] = ()
    ) -> dict[str, list[str]]:
        """Write and commit ``folder``, and return the recent folders of each shard written.

        ``required_shards`` are created even if they have no rows.
        """
        writer = (
            rows.withColumn("shard", self._shard)
            .hint("rebalance", "shard")
            .write.partitionBy("shard")
        )
        writer.option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.mode("overwrite").parquet(self._folder / folder)
        for shard in required_shards:
            self._folder.make_folder(f"{folder}/shard={shard}")
        recent = {
            shard: [*self._recent(shard), folder] for shard in self._shards_in(folder)
        }
        for shard, folders in recent.items():
            manifest = (
                _get_active_folders(folders[:-1]) + folders[-1:]
                if _is_snapshot(folder)
                else folders
            )
            self._folder.write_text(f"latest/shard={shard}", json.dumps(manifest))
        self._folder.write_text(f"{folder}/_SUCCESS", "")
        return recent


def superseded_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List the superseded folders of all tables in ``output_dir``. Expiring them breaks reads as of earlier batches."""
    output = Folder(spark, output_dir)
    tables = [
        output / marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in output.glob(f"*/{_COMMIT_MARKER}")
    ]
    return [
        path for table in tables for path in BatchFolders(spark, table).superseded()
    ]


def _get_active_folders(folders: list[str]) -> list[str]:
    """Given a shard's sorted folders, return those from its latest snapshot onward, or all if it has no snapshot."""
    return folders[
        max(
            (index for index, folder in enumerate(folders) if _is_snapshot(folder)),
            default=0,
        ) :
    ]


def _is_snapshot(folder: str) -> bool:
    return folder.startswith("snapshot=")


def _folder_sort_key(folder: str) -> tuple[int, int]:
    """Return a key that sorts folders in write order: ``batch=n``, ``snapshot=n``, ``snapshot=n.1`` and so on."""
    kind, _, version = folder.partition("=")
    batch_no, _, revision = version.partition(".")
    return int(batch_no), int(revision or 0) if kind == "snapshot" else -1


class AffectedFacts(NamedTuple):
    """The ``keys`` affected by a batch, and all ``facts`` stored for them so far, each with its ``batch_no``."""

    keys: DataFrame
    facts: DataFrame


class FactStore:
    """Stores the facts parsed from the logs, so that late-arriving rows never require reparsing the raw text.

    ``shard`` must be an expression over the ``key`` columns. A batch then reads back only the shards it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], shard: Column
    ):
        self.folders = BatchFolders(spark, path, shard)
        self.key = list(key)
        self.shard = shard

    def add(self, batch_no: int, facts: DataFrame) -> AffectedFacts:
        """Deduplicate and append a batch, and return the affected keys with their facts."""
        self.folders.append(batch_no, facts.distinct())
        return self._touched(
            StructType(list(facts.schema)).add("batch_no", "long"), batch_no
        )

    def _touched(self, schema: StructType, batch_no: int) -> AffectedFacts:
        keys = self.folders.read_batch(schema, batch_no).select(*self.key).distinct()
        stored_df = self.folders.read(
            schema, batch_no, self.folders.shards_of(batch_no)
        )
        return AffectedFacts(keys, lookup(stored_df, keys, self.key, "left_semi"))


class KeyedTable:
    """A table with upserts and deletes by key. A key's rows come from the latest batch that contains the key.

    ``shard`` must be an expression over the ``key`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        shard: Column | None = None,
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self.folders = BatchFolders(spark, path, shard, snapshot_every)
        self._key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, is_row boolean, batch_no bigint"

    def replace(
        self, batch_no: int, rows: DataFrame, affected_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all rows of each key, and delete keys that appear only in ``affected_keys``."""
        changes = rows.select(*self._columns, F.lit(True).alias("is_row"))
        if affected_keys is not None:
            tombstones = affected_keys.select(*self._key, F.lit(False).alias("is_row"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.folders.append(batch_no, changes, self._current)

    def read(
        self, as_of: int | None = None, shards: ShardFilter = every_shard
    ) -> DataFrame:
        """Read the current state of the selected shards, or their state after batch ``as_of``."""
        return self._current(
            self.folders.read(self._stored_schema, as_of, shards)
        ).select(*self._columns)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        latest_batches = stored_df.groupBy(*self._key).agg(
            F.max("batch_no").alias("batch_no")
        )
        return lookup(
            stored_df.filter("is_row"),
            latest_batches,
            [*self._key, "batch_no"],
            "left_semi",
        )
