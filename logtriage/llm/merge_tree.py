"""Batched byte pair encoding (BPE) as a tree reduction over a monoid.

The encodings of byte strings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. Each string is therefore
recursively halved into leaves of a few bytes, the leaves are merged greedily, and adjacent spans are joined bottom-up.
Processing is vectorized over all nodes at the same depth, across all strings.

A join re-encodes a window around the split point, doubling it until its outermost tokens are unchanged. This proves
that tokens outside the window are stable, because a token sequence is a valid encoding if and only if each adjacent
pair is the encoding of its own bytes: the first merge across a boundary would also occur in that pair in isolation.
Every pair lies either inside or outside the window, and in both cases is part of a valid encoding.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from logtriage.llm.batches import concat_ranges
from logtriage.llm.texts import Keys

MAX_VOCABULARY = 1 << 20

_NO_MERGE = MAX_VOCABULARY
_INSIDE_TOKEN = -1
# Vectorized merging is quadratic in a window's byte length, so wider windows use a heap, with the same result.
_MAX_VECTORIZED_WIDTH = 32
_WINDOW_BATCH_SIZE = 1 << 14


class Merges:
    """BPE merge table. ``ranks`` maps token bytes to ids and must cover all 256 single bytes. Lower ids merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_VOCABULARY
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ids below {MAX_VOCABULARY}."
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.token_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_sizes[list(ranks.values())] = list(map(len, ranks))
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE], np.int32)

    def with_next(self, ids: np.ndarray) -> np.ndarray:
        """For each row of ids, look up the id produced by merging each token with the next."""
        pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
        merged = np.full_like(ids, _NO_MERGE)
        merged[:, :-1] = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        return merged


class Segmentation:
    """A tokenized byte buffer, initially one token per byte. Methods rewrite spans, which must not overlap."""

    def __init__(self, data: bytes, merges: Merges):
        self._data, self._merges = data, merges
        self._byte_ids = merges.byte_ids[np.frombuffer(data, np.uint8)]
        # Each token's id is stored at its first byte offset. A trailing sentinel marks the end of the data.
        self._ids = np.append(self._byte_ids, np.int32(0))

    def tokens(self, offsets: np.ndarray) -> Keys:
        """Return the token ids between each pair of consecutive byte ``offsets``."""
        bounds = self._cuts()
        return Keys(self._ids[bounds[:-1]], np.searchsorted(bounds, offsets))

    def put(self, starts: np.ndarray, ids: np.ndarray) -> None:
        """Write tokens whose bytes are known to begin at ``starts``."""
        self._ids[concat_ranges(starts, self._merges.token_sizes[ids])] = _INSIDE_TOKEN
        self._ids[starts] = ids

    def encode(self, starts: np.ndarray, ends: np.ndarray, leaf_bytes: int) -> None:
        """Encode each span independently: leaves directly, and larger spans by encoding and joining their halves."""
        is_leaf = ends - starts <= leaf_bytes
        self._merge(starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            splits = (starts + ends) // 2
            self.encode(
                np.column_stack([starts, splits]).ravel(),
                np.column_stack([splits, ends]).ravel(),
                leaf_bytes,
            )
            self.join(starts, splits, ends)

    def join(self, starts: np.ndarray, splits: np.ndarray, ends: np.ndarray) -> None:
        """Join the two sides of each split point into one encoding. Both must be non-empty and already encoded."""
        low, high, grow_left, grow_right, step = splits, splits, True, True, 1
        while len(low):
            bounds = self._cuts()
            low = np.maximum(
                bounds.take(
                    np.searchsorted(bounds, low) - step * grow_left, mode="clip"
                ),
                starts,
            )
            high = np.minimum(
                bounds.take(
                    np.searchsorted(bounds, high) + step * grow_right, mode="clip"
                ),
                ends,
            )
            last_starts = bounds[np.searchsorted(bounds, high) - 1]
            first_ids = self._ids[low]
            last_ids = self._ids[last_starts]
            self._merge(low, high)
            grow_left = (low > starts) & (self._ids[low] != first_ids)
            grow_right = (high < ends) & (self._ids[last_starts] != last_ids)
            unstable = grow_left | grow_right
            starts, ends, low, high, grow_left, grow_right = [
                array[unstable]
                for array in (starts, ends, low, high, grow_left, grow_right)
            ]
            step *= 2

    def _cuts(self) -> np.ndarray:
        return np.flatnonzero(self._ids != _INSIDE_TOKEN)

    def _merge(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Re-encode each window from its bytes by repeatedly merging the lowest-ranked pair, leftmost on ties."""
        sizes = ends - starts
        self._ids[concat_ranges(starts, sizes)] = _INSIDE_TOKEN
        is_wide = sizes > _MAX_VECTORIZED_WIDTH
        for start, end in zip(starts[is_wide].tolist(), ends[is_wide].tolist()):
            self._merge_by_heap(start, self._data[start:end])
        starts, sizes = starts[~is_wide], sizes[~is_wide]
        for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
            self._merge_in_step(
                starts[i : i + _WINDOW_BATCH_SIZE], sizes[i : i + _WINDOW_BATCH_SIZE]
            )

    def _merge_in_step(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Merge one pair per pass in the windows with the most tokens, then batch them with those one token shorter."""
        active = starts[:0]
        ids = np.zeros((0, sizes.max()), np.int32)
        for width in range(sizes.max(), 0, -1):
            new_starts = starts[sizes == width]
            active = np.concatenate([active, new_starts])
            ids = np.concatenate(
                [ids, self._byte_ids[new_starts[:, None] + np.arange(width)]]
            )
            merged = self._merges.with_next(ids)
            best_pos = merged.argmin(axis=1, keepdims=True)
            best_ids = np.take_along_axis(merged, best_pos, axis=1)
            done = best_ids[:, 0] == _NO_MERGE
            token_sizes = self._merges.token_sizes[ids[done]]
            self._ids[active[done, None] + token_sizes.cumsum(axis=1) - token_sizes] = (
                ids[done]
            )
            np.put_along_axis(ids, best_pos, best_ids, axis=1)
            active = active[~done]
            ids = np.where(np.arange(width - 1) <= best_pos, ids[:, :-1], ids[:, 1:])[
                ~done
            ]

    def _merge_by_heap(self, offset: int, data: bytes) -> None:
        """Encode one window using a min-heap of merges. ``ends[i]`` is the end of the token starting at ``i``."""
        ranks, size = self._merges.ranks, len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle is None or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, None, start
            if start and (pair := data[prev_starts[start] : end]) in ranks:
                heapq.heappush(heap, (ranks[pair], prev_starts[start], end))
            if end < size and (pair := data[start : ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, ends[end]))
        for start, end in enumerate(ends[:size]):
            if end:
                self._ids[offset + start] = ranks[data[start:end]]
