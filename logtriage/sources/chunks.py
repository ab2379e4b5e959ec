"""Read aggregated log files as *chunks*: consecutive whole lines of a section, bounded in size however large it is.

Each task packs the lines of its file splits into chunks and tags each chunk with the current section header. The
leading lines of a split belong to a section that started in an earlier split. Their header is forward-filled from a
small table of each split's last header, ordered by split offset; only those leading chunks are joined with it.

This is the only reader that runs Python on the executors, on Arrow batches. The module is pickled by value, so it
ships with the tasks.
"""

import hashlib
import sys
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.formats import SECTION_HEADER, SECTION_PREFIX
from logtriage.functions.forms import extract, strip_carriage_returns
from logtriage.functions.sections import parse_node_host, strip_section_prefix
from logtriage.keys import CONTAINER_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 64 * 1024

_PACKED_SCHEMA = (
    "file string, split long, line long, header_line long, header binary, text binary"
)
_DIGESTS_PER_BATCH = 4096


def read_container_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    keep_rejects: bool = False,
) -> DataFrame:
    """Return one row per chunk of every section with a valid header, with its container key and ``host``.

    ``section`` identifies the section and ``place`` orders its chunks. Joining their ``log_text`` with newlines gives
    the same text as ``parse_container_sections``, but with trailing newlines preserved. Excluding its last line, a
    chunk is smaller than ``chunk_bytes``; lines are never split.

    With ``keep_rejects``, also return preambles and sections with a malformed header, with a null key and full text.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_lines(batches, chunk_bytes)

    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        strip_carriage_returns(F.col("value")).cast("binary").alias("text"),
    )
    packed = lines.mapInArrow(pack_partition, _PACKED_SCHEMA).selectExpr(
        "file",
        "struct(split, line) AS place",
        "if(header IS NULL, NULL, struct(split, header_line AS line, string(header) AS header)) AS opening",
        "string(text) AS text",
        "header IS NULL AS continues",
    )
    packed = materialize_as_table(packed, partition_by=["continues"]).withColumn(
        "split", F.col("place.split")
    )

    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_headers = packed.groupBy("file", "split").agg(
        F.max("opening").alias("opening")
    )
    inherited_headers = last_headers.withColumn(
        "opening", F.max("opening").over(preceding_splits)
    )
    continuation_chunks = (
        packed.filter("continues")
        .drop("opening")
        .join(inherited_headers, ["file", "split"])
    )
    chunks = packed.filter("NOT continues").unionByName(continuation_chunks)

    header = F.col("opening.header")
    cols = ["file", "opening", "place", "text"]
    if keep_rejects:
        parsed_df = chunks.withColumn("header", header).select(
            *cols, F.inline_outer(SECTION_HEADER.all_in("header"))
        )
    else:
        parsed_df = extract(chunks, header, SECTION_HEADER, cols)
    has_header = F.expr(
        "node IS NOT NULL AND place.split = opening.split AND place.line = opening.line"
    )
    return parsed_df.select(
        *CONTAINER_KEY,
        parse_node_host("node").alias("host"),
        F.concat_ws(":", "file", "opening.split", "opening.line").alias("section"),
        "place",
        F.when(has_header, strip_section_prefix("text"))
        .otherwise(F.col("text"))
        .alias("log_text"),
    )


def compute_section_digests(chunks: DataFrame) -> DataFrame:
    """Compute the MD5 ``digest`` and size (``log_bytes``) of each ``section``, excluding trailing newlines.

    Partial MD5 digests cannot be merged, so a section's chunks are streamed sequentially through a single task.
    """
    sorted_chunks = chunks.repartition("section").sortWithinPartitions(
        "section", "place"
    )
    text_df = sorted_chunks.selectExpr("section", "binary(log_text) AS text")
    return text_df.mapInArrow(
        _digest_sections, "section string, digest binary, log_bytes long"
    )


def _pack_lines(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (file, split), slices in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        line_no = 0
        header_line = -1
        header = pa.array([None], pa.binary())
        for _, lines in slices:
            is_section_start = pc.starts_with(lines, SECTION_PREFIX).to_numpy(
                zero_copy_only=False
            )
            is_section_start[0] |= split == line_no == 0
            sizes = pc.binary_length(lines).to_numpy() + 1
            offset_bins = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
            starts = np.flatnonzero(
                is_section_start | (np.diff(offset_bins, prepend=-1) > 0)
            )
            headers = pa.concat_arrays([header, lines.filter(is_section_start)])
            header_lines = np.append(
                header_line, line_no + np.flatnonzero(is_section_start)
            )
            header_indices = np.cumsum(is_section_start)[starts]
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(starts)),
                    "split": pa.repeat(split, len(starts)),
                    "line": line_no + starts,
                    "header_line": header_lines[header_indices],
                    "header": headers.take(header_indices),
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(np.append(starts, len(lines)), lines),
                        b"\n",
                    ),
                }
            )
            line_no = line_no + len(lines)
            header_line = header_lines[-1]
            header = headers[-1:]


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Slice batches at split boundaries. A task reads its splits sequentially, and a batch may span several."""
    for batch in filter(len, batches):
        files, splits = batch["file"], batch["split"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            yield (files[start].as_py(), splits[start].as_py()), batch["text"][
                start:end
            ]


def _digest_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(section: str, chunks: Iterator[tuple[str, bytes]]) -> dict:
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        pending_newlines = -1
        for _, text in chunks:
            stripped = text.rstrip(b"\n")
            pending_newlines = pending_newlines + 1
            if stripped:
                for start in range(0, pending_newlines, CHUNK_BYTES):
                    digest.update(b"\n" * min(CHUNK_BYTES, pending_newlines - start))
                digest.update(stripped)
                size = size + pending_newlines + len(stripped)
                pending_newlines = 0
            pending_newlines += len(text) - len(stripped)
        return {"section": section, "digest": digest.digest(), "log_bytes": size}

    rows = (
        row
        for batch in batches
        for row in zip(batch["section"].to_pylist(), batch["text"].to_pylist())
    )
    digests = (compute_digest(*group) for group in groupby(rows, itemgetter(0)))
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)
