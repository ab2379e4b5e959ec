"""Parquet tables bucketed by a key, so that Spark can join and group on that key without a shuffle.

Spark reads bucketing metadata only from a catalog. The bucket count is therefore encoded in the table's path, and the
table is registered in the session catalog as an external table just long enough to write it or to plan its scan.

A table is derived from its source in *parts*. Each part has its own file in every bucket and records the *version* of
the source part it was built from. Updates are therefore incremental, and readers can verify that the data is not
stale.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtriage.functions.forms import sql_string
from logtriage.sources.files import Folder
from logtriage.sources.sinks import publish

_VERSION_PREFIX = "_version-"


class BucketedTable:
    """A bucketed table at ``path``, with a folder ``<n>-buckets/part-<number>`` per part. One task reads each bucket.

    ``versions`` maps each current source part number to a version string that changes whenever the part does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._key = key
        self._order = order

    def update(
        self,
        versions: Mapping[int, str],
        read_part: Callable[[int], DataFrame],
        buckets: int | None = None,
    ) -> None:
        """Write each new or changed part from ``read_part``, and truncate the parts that are no longer in the source.

        ``buckets`` defaults to the existing bucket count, or to the number of shuffle partitions for a new table. Pass
        a larger value when the table has outgrown its buckets; all parts are then rewritten.
        """
        buckets = buckets or max(
            self._layouts(),
            default=int(self._spark.conf.get("spark.sql.shuffle.partitions")),
        )
        stored_versions = self._versions(buckets)
        for part in sorted(stored_versions.keys() - versions.keys()):
            self._write(
                buckets, part, None, self._spark.read.schema(self._schema).parquet()
            )
        for part, version in sorted(versions.items() - stored_versions.items()):
            self._write(buckets, part, version, read_part(part))

    def read(self, versions: Mapping[int, str]) -> DataFrame:
        """Read all parts, from any session. Raises ``FileNotFoundError`` unless they match ``versions``."""
        buckets = max(
            (count for count in self._layouts() if self._versions(count) == versions),
            default=None,
        )
        if buckets is None:
            raise FileNotFoundError(
                f"{self._folder.path} holds no bucketed table that is up to date."
            )
        layout = f"OPTIONS (recursiveFileLookup TRUE) CLUSTERED BY ({', '.join(self._key)}) INTO {buckets} BUCKETS"
        location = sql_string(self._folder.qualified(f"{buckets}-buckets"))
        with _temp_table_name(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({self._schema}) USING parquet {layout} LOCATION {location}"
            )
            return self._spark.table(table)

    def _write(
        self, buckets: int, part: int, version: str | None, df: DataFrame
    ) -> None:
        writer = (
            df.repartition(buckets, *self._key)
            .write.format("parquet")
            .bucketBy(buckets, *self._key)
        )

        def write_files_and_version(path: str) -> None:
            staging_dir = Folder(self._spark, path)
            with _temp_table_name(self._spark) as table:
                writer.sortBy(*self._order).saveAsTable(
                    table, path=staging_dir.qualified("rows")
                )
            if version:
                staging_dir.write_text(_VERSION_PREFIX + version, "")

        publish(
            self._spark,
            self._folder / f"{buckets}-buckets",
            f"part-{part:d}",
            write_files_and_version,
        )

    def _layouts(self) -> list[int]:
        return [
            int(name.removesuffix("-buckets"))
            for name in self._folder.glob("*-buckets")
        ]

    def _versions(self, buckets: int) -> dict[int, str]:
        markers = [
            name.split("/")
            for name in self._folder.glob(
                f"{buckets}-buckets/part-*/{_VERSION_PREFIX}*"
            )
        ]
        return {
            int(part.removeprefix("part-")): marker.removeprefix(_VERSION_PREFIX)
            for _, part, marker in markers
        }


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    name = f"logtriage_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
