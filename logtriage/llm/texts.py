"""Executor-side text utilities: size-bounded chunking, and vectorized word splitting and hashing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage.llm.batches import slice_by_size, sizes_to_offsets

CHUNK_BYTES = 1 << 18

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Keys(NamedTuple):
    """Integer keys for a batch of texts. The keys of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of whole texts. Other columns stay in the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(texts, pc.binary_length(texts), chunk_bytes):
                yield func(chunk.to_pylist())

    return F.arrow_udf(map_chunks, result_type)(text_bytes())


def code_points(texts: list[bytes]) -> Keys:
    """Return the texts' Unicode code points, with a space before each text and one after the last."""
    decoded = [text.decode(errors="replace") for text in texts]
    joined = " ".join(["", *decoded, ""]).encode("utf-32-le")
    return Keys(
        np.frombuffer(joined, "<u4"),
        sizes_to_offsets([len(text) + 1 for text in decoded]),
    )


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2], transitions[1::2]


def word_hashes(texts: list[bytes]) -> Keys:
    """Return a 64-bit hash of each whitespace-delimited word."""
    joined = b" ".join(texts)
    starts, ends = find_true_runs(~is_space(np.frombuffer(joined, np.uint8)))
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return Keys(span_hashes(joined, starts, ends), np.searchsorted(starts, text_starts))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each non-empty span: the sum of its 8-byte lanes, each mixed with its position."""
    lane_counts = (ends - starts + 7) >> 3
    bounds = sizes_to_offsets(lane_counts)
    lane_starts = np.repeat(starts - 8 * bounds[:-1], lane_counts) + np.arange(
        0, 8 * bounds[-1], 8
    )
    remaining_bytes = np.repeat(ends, lane_counts) - lane_starts
    lanes = sliding_uint64(data)[lane_starts] & _LOW_BYTES.take(
        remaining_bytes, mode="clip"
    )
    lane_hashes = splitmix64_mix(
        splitmix64_mix(lanes) + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO
    )
    return np.diff(np.cumsum(lane_hashes)[bounds[1:] - 1], prepend=np.uint64(0)).view(
        np.int64
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
