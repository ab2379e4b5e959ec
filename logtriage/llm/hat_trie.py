"""A vectorized HAT-trie (Askitis and Sinha, 2007) for counting n-grams of word ids.

A key packs up to three positive ids of ``ID_BITS`` bits, with the first word in the highest bits and unused positions
set to 0. A trie node range-partitions keys among its children by one word's id. Each child starts as a hash container
small enough to fit in the CPU cache. When it exceeds its size limit, it *bursts* into containers for narrower ranges,
plus a node for the successors of each word that accounts for a large share of its keys. Only frequent prefixes get a
node.
"""

from collections.abc import Iterator

import numpy as np

from logtriage.llm.batches import sizes_to_offsets

MAX_WORDS = 3
ID_BITS = 21

_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_word_ids(*id_arrays: np.ndarray) -> np.ndarray:
    """Pack arrays of first, second and third word ids into n-gram keys."""
    return sum(
        word_ids << ID_BITS * (MAX_WORDS - 1 - depth)
        for depth, word_ids in enumerate(id_arrays)
    )


def word_id_at(keys: np.ndarray, depth: int) -> np.ndarray:
    return (keys >> ID_BITS * (MAX_WORDS - 1 - depth)) & ((1 << ID_BITS) - 1)


class HashContainer:
    """An open-addressing hash table of counts with a load factor of at most 0.5. Key 0 marks an empty slot."""

    def __init__(self):
        self._keys, self._counts = np.zeros((2, 2), np.int64)
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if 2 * (self.size + len(keys)) > len(self._keys):
            existing_items = self.items()
            self._keys, self._counts = np.zeros(
                (2, 2 << (self.size + len(keys)).bit_length()), np.int64
            )
            self._place(*existing_items)
        self._place(keys, counts)
        self.size = int(np.count_nonzero(self._keys))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        occupied = np.flatnonzero(self._keys != 0)
        return self._keys[occupied], self._counts[occupied]

    def containers(self) -> Iterator["HashContainer"]:
        yield self

    def _place(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Insert keys by vectorized probing. If distinct keys collide on a free slot, one claims it and the rest retry."""
        slot_mask = len(self._keys) - 1
        slots = (
            (keys.view(np.uint64) * _FIBONACCI_MULTIPLIER)
            >> (64 - slot_mask.bit_length())
        ).view(np.int64)
        stride = 0
        while len(keys):
            slot_keys = self._keys[slots]
            self._keys[slots] = np.where(slot_keys == 0, keys, slot_keys)
            is_stored = self._keys[slots] == keys
            np.add.at(self._counts, slots, counts * is_stored)
            stride = stride + 1
            pending = np.flatnonzero(~is_stored)
            keys = keys[pending]
            counts = counts[pending]
            slots = (slots[pending] + stride) & slot_mask


class HatTrie:
    """A trie node that branches on the word at ``depth``. ``_fences[i]`` is the lowest id routed to child ``i + 1``."""

    def __init__(self, burst_size: int, depth: int = 0):
        self._burst_size = burst_size
        self._depth = depth
        self._fences: list[int] = []
        self.children: list[HashContainer | HatTrie] = [HashContainer()]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        child_indices = np.searchsorted(
            self._fences, word_id_at(keys, self._depth), side="right"
        )
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self.children))), kind="stable"
        )
        offsets = sizes_to_offsets(np.bincount(child_indices))
        # Iterate in reverse so that a burst does not shift the indices of unprocessed children.
        for child_idx in np.flatnonzero(np.diff(offsets))[::-1].tolist():
            child = self.children[child_idx]
            key_indices = order[offsets[child_idx] : offsets[child_idx + 1]]
            child.add(keys[key_indices], counts[key_indices])
            if isinstance(child, HashContainer) and child.size > self._burst_size:
                self._burst(child_idx)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys in this subtree and their counts."""
        keys, counts = zip(*[container.items() for container in self.containers()])
        return np.concatenate(keys), np.concatenate(counts)

    def containers(self) -> Iterator[HashContainer]:
        for child in self.children:
            yield from child.containers()

    def _burst(self, child_idx: int) -> None:
        """Split a container into roughly half-full ranges. A word that spans an entire range gets its own node."""
        keys, counts = self.children[child_idx].items()
        quantiles = np.sort(word_id_at(keys, self._depth))[
            :: max(self._burst_size // 2, 1)
        ]
        hot_ids = set(quantiles[1:][quantiles[1:] == quantiles[:-1]].tolist())
        split_ids = sorted({*quantiles[1:].tolist(), *[word + 1 for word in hot_ids]})
        new_children = [
            (
                HatTrie(self._burst_size, self._depth + 1)
                if word in hot_ids
                else HashContainer()
            )
            for word in split_ids
        ]
        self._fences[child_idx:child_idx] = split_ids
        self.children[child_idx : child_idx + 1] = [HashContainer(), *new_children]
        self.add(keys, counts)
