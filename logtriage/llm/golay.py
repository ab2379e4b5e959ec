"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Two fingerprints within Hamming distance four always share a key:

* The fingerprint is split into three segments. By the pigeonhole principle, some pair of segments contains at most two
  of the differing bits.
* Every 23-bit word decodes to exactly one codeword, which has a 12-bit index. A segment pair gets one key for its two
  indices, plus one for every index pair reachable by a single bit flip. A segment's one-bit neighbours decode to
  either zero or five other codewords, giving at most 11 keys.
* Two segment pairs at distance two are each one bit flip from a common midpoint, so both have the midpoint's key.

A fingerprint has about 29 keys of 24 bits, and unrelated fingerprints collide in about one of 100,000 pairs.
"""

from itertools import combinations

import numpy as np

from logtriage.llm.batches import sizes_to_offsets
from logtriage.llm.texts import Keys

MAX_DISTANCE = 4

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
# Bit offset and width of each segment. Segments are zero-padded to the word length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NEARBY_CODEWORDS = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _error_table() -> np.ndarray:
    """Map each syndrome to its error pattern of weight <= 3, then its five of weight 4, or else five repeats."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(errors, _syndromes(np.array(errors))):
        by_syndrome[syndrome].append(error)
    return np.array(
        [np.resize(patterns, _NEARBY_CODEWORDS) for patterns in by_syndrome], np.int32
    )


_ERRORS = _error_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within four bits of each 23-bit word, nearest first; a sole match is repeated."""
    return (words[:, None] ^ _ERRORS[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_blocking_keys(fingerprints: np.ndarray) -> Keys:
    """Return the distinct blocking keys for each fingerprint."""
    words = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    segment_indices = [nearby_indices(word.astype(np.int32)) for word in words]
    keys, distinct_masks = [], []
    for pair_idx, (left, right) in enumerate(combinations(segment_indices, 2)):
        indices = np.hstack(
            [
                left << _INDEX_BITS | right[:, :1],
                left[:, :1] << _INDEX_BITS | right[:, 1:],
            ]
        )
        keys.append(pair_idx << 2 * _INDEX_BITS | indices)
        distinct_masks.append(
            (indices != indices[:, :1]) | (np.arange(indices.shape[1]) == 0)
        )
    is_distinct = np.hstack(distinct_masks)
    return Keys(np.hstack(keys)[is_distinct], sizes_to_offsets(is_distinct.sum(axis=1)))
