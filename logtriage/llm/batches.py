"""Executor-side array utilities: slicing Arrow batches to a bounded size and computing segmented sums."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def slice_by_size(
    batch: pa.Array | pa.RecordBatch, sizes: pa.Array, size_limit: int
) -> Iterator:
    """Yield consecutive slices of ``batch`` whose summed ``sizes`` exceed ``size_limit`` by at most one row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1) // size_limit
    for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
        yield batch.slice(start, end - start)


def slice_by_row_count(
    batches: Iterable[pa.Array | pa.RecordBatch], max_rows: int = 512
) -> Iterator:
    """Slice batches to at most ``max_rows`` rows, so a matrix with a few thousand values per row fits in memory."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key_cols`` so that no group spans batches. The caller must bound the group size."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(
            *[batch[name].to_numpy() for name in key_cols]
        )[-1]
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run sizes to offsets, where run ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run. The runs must cover all of ``values``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(values, offsets[non_empty_runs], dtype=dtype)
    return sums


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
