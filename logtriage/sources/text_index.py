"""An inverted n-gram index that speeds up regular expression searches over a Parquet table.

The table is indexed in place, in *blocks* of consecutive rows of a file. Each distinct word is padded with a space on
both sides and split into four-byte n-grams. For each *segment* of 64 blocks (the ``stretch`` column), an n-gram has a
bitmask of the blocks that contain it. A search derives the n-grams that any match must contain, reads only their masks
and combines them bitwise. This prunes whole files and most blocks of the others. The caller applies the actual pattern
to the remaining rows.

Only indexed data is ever pruned. New or modified files are scanned in full until the next ``update``, so a stale index
slows a search down but never affects its correctness.
"""

import re
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.functions.forms import sql_string, strip_carriage_returns
from logtriage.functions.patterns import LiteralRequirement, extract_required_literals
from logtriage.sources.files import Folder
from logtriage.sources.sinks import publish

_GRAM_BYTES = 4
_WORD_SEPARATOR_PATTERN = "[ \t\n]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROW_GROUP_BYTES = 1024 * 1024
_FILE_VERSION = (
    "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
)
_BLOCKS_PER_SEGMENT = 64
_SEGMENT_KEY = ["file_id", "stretch"]
_POSTINGS_SCHEMA = "gram binary, file_id bigint, stretch bigint, blocks bigint"
# Every block is indexed under the empty n-gram, so its postings list all indexed files.
_ALL_BLOCKS_GRAM = "X''"


class TextIndex:
    """An n-gram index on the column ``text``, stored at ``path``, with ``rows_per_block`` rows in each block.

    ``table`` arguments must be Parquet file scans, optionally filtered. Only file lists are collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str, text: str, rows_per_block: int):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._text = text
        self._file_id_sql = (
            f"xxhash64({_FILE_VERSION}, {sql_string(text)}, {rows_per_block:d})"
        )
        self._file_id = F.expr(self._file_id_sql)
        self._block = F.expr(f"_metadata.row_index DIV {rows_per_block:d}")

    def update(self, table: DataFrame) -> None:
        """Index the table's unindexed files. All their rows are read, regardless of any filters on ``table``."""
        source_df = self._spark.read.schema(f"{self._text} string").parquet(
            *map(_escape_glob_path, table.inputFiles())
        )
        unindexed_df = source_df.filter(
            ~self._is_one_of(_get_indexed_file_ids(self._postings()))
        )
        if not unindexed_df.isEmpty():
            writer = self._postings_of(unindexed_df).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            publish(
                self._spark,
                self._folder.path,
                f"update-{uuid.uuid4().hex}",
                writer.parquet,
            )

    def candidates(self, table: DataFrame, pattern: str) -> DataFrame:
        """The table without rows in which, once carriage returns are dropped, nothing can match ``pattern``."""
        grams: set[str] = set()
        mask_sql = _build_block_mask_sql(extract_required_literals(pattern), grams)
        if not grams:
            return table
        # Use one snapshot of the index for the whole search, even if updates commit meanwhile or have overlapped.
        postings = self._postings()
        matched_postings = postings.filter(
            f"gram IN ({', '.join(sorted(grams))})"
        ).distinct()
        masks = matched_postings.groupBy(*_SEGMENT_KEY).agg(
            F.expr("map_from_entries(collect_list(struct(gram, blocks))) AS held")
        )
        set_bits = f"filter(sequence(0, {_BLOCKS_PER_SEGMENT - 1}), bit -> getbit(blocks, bit) = 1)"
        hits = masks.withColumn("blocks", F.expr(mask_sql)).selectExpr(
            *_SEGMENT_KEY, f"explode({set_bits}) AS bit"
        )
        blocks = materialize(
            hits.selectExpr(
                "file_id", f"stretch * {_BLOCKS_PER_SEGMENT} + bit AS block"
            )
        )
        candidate_file_ids = _collect_file_ids(blocks)
        # A filter on file metadata alone lets Spark prune files at listing time.
        pruned_df = table.filter(
            ~self._is_one_of(_get_indexed_file_ids(postings) - candidate_file_ids)
        )
        return pruned_df.filter(
            ~self._is_one_of(candidate_file_ids)
            | might_match(blocks, self._file_id, self._block)
        )

    def _postings_of(self, df: DataFrame) -> DataFrame:
        segmented_df = df.select(
            self._file_id.alias("file_id"), self._block.alias("block"), self._text
        ).select(
            "file_id",
            F.expr(f"block DIV {_BLOCKS_PER_SEGMENT} AS stretch"),
            F.expr(f"shiftleft(1L, int(block % {_BLOCKS_PER_SEGMENT})) AS blocks"),
            strip_carriage_returns(F.nvl(F.col(self._text), F.lit(""))).alias("text"),
        )
        block_mask = F.bit_or("blocks").alias("blocks")
        words = segmented_df.withColumn(
            "word", F.explode(F.split("text", _WORD_SEPARATOR_PATTERN))
        )
        # Words share most of their n-grams. Partition by segment so the n-grams can be aggregated without a shuffle.
        distinct_words = (
            words.groupBy(*_SEGMENT_KEY, "word")
            .agg(block_mask)
            .repartition(*_SEGMENT_KEY)
        )
        padded_sql = f"binary(' ' || translate(word, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}') || ' ')"
        offsets_sql = f"explode(sequence(0, greatest(length(word) - {_GRAM_BYTES - 1}, 0))) AS start"
        gram = F.expr(
            f"if(start = 0, {_ALL_BLOCKS_GRAM}, substr(word, start, {_GRAM_BYTES})) AS gram"
        )
        exploded_df = distinct_words.withColumn("word", F.expr(padded_sql)).selectExpr(
            "*", offsets_sql
        )
        return materialize(
            exploded_df.groupBy(gram, *_SEGMENT_KEY).agg(block_mask)
        ).orderBy("gram", *_SEGMENT_KEY)

    def _postings(self) -> DataFrame:
        update_paths = [self._folder / name for name in self._folder.glob("update-*")]
        return self._spark.read.schema(_POSTINGS_SCHEMA).parquet(*update_paths)

    def _is_one_of(self, file_ids: Collection[int]) -> Column:
        """Build an ``IN`` predicate on the file ID. Using SQL sends a long list to the JVM in a single call."""
        return F.expr(
            f"{self._file_id_sql} IN ({', '.join(map(str, file_ids))})"
            if file_ids
            else "FALSE"
        )


def _build_block_mask_sql(
    requirement: LiteralRequirement | str, grams: set[str]
) -> str:
    """Build SQL over the map column ``held`` for the bitmask of blocks that satisfy ``requirement``.

    Adds every n-gram that the expression references to ``grams``.
    """

    def combine_masks(masks: list[str], initial: int, operator: str) -> str:
        return f"aggregate(array({', '.join([f'{initial}L', *masks])}), {initial}L, (a, b) -> a {operator} b)"

    if isinstance(requirement, str):
        grams.update(required_grams := _extract_gram_literals(requirement))
        return combine_masks(
            [f"nvl(held[{gram}], 0)" for gram in sorted(required_grams)], -1, "&"
        )
    return combine_masks(
        [
            combine_masks(
                [_build_block_mask_sql(term, grams) for term in terms], -1, "&"
            )
            for terms in requirement
        ],
        0,
        "|",
    )


def _extract_gram_literals(text: str) -> set[str]:
    """Return the n-grams of a substring as SQL literals. Its ends are not padded, as they may fall mid-word."""
    normalized = re.sub(_WORD_SEPARATOR_PATTERN, " ", text).encode().lower()
    windows = [
        normalized[start : start + _GRAM_BYTES]
        for start in range(len(normalized) - _GRAM_BYTES + 1)
    ]
    return {f"X'{window.hex()}'" for window in windows if b" " not in window[1:-1]}


def _get_indexed_file_ids(postings: DataFrame) -> set[int]:
    return _collect_file_ids(postings.filter(f"gram = {_ALL_BLOCKS_GRAM}"))


def _collect_file_ids(df: DataFrame) -> set[int]:
    return {file_id for (file_id,) in df.select("file_id").distinct().collect()}


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters, so that Spark reads the path literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", unquote(uri))
