"""Byte-level BPE tokenizer: encode texts to token ids and decode them back.

A text is pre-tokenized into *pieces* by a regex, and each distinct piece in a chunk is encoded by a tree reduction (see
``merge_tree``). Merges never cross piece boundaries, so encoded pieces are simply concatenated, as are decoded tokens.
The ids match the output of the ``tiktoken`` library for the same ranks, without special tokens.
"""

import base64
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
)
from logtriage.llm.merge_tree import Merges, Segmentation
from logtriage.llm.texts import map_texts

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. ``regex`` recognizes them but ``tiktoken`` does not.
_NEWER_CHARACTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
_NEWER_CHARACTER = re.compile(rf"[^\x00-\u04ff](?<=[{_NEWER_CHARACTERS}])")

# Pieces are deduplicated within a chunk before encoding, so large chunks save work.
_CHUNK_BYTES = 1 << 22
_DECODING_LEAF_IDS = 1 << 12


class Tokenizer:
    """BPE tokenizer. ``ranks`` maps token bytes to ids (lower ids merge first) and must include all 256 single bytes."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 4,
    ):
        self._merges = Merges(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        compatible_pattern = re.sub(
            r"\\p\{[LN]\w?\}",
            lambda match: f"[{match[0]}--[{_NEWER_CHARACTERS}]]",
            pattern,
        )
        self._pattern_without_newer = regex.compile(compatible_pattern, regex.VERSION1)
        self._leaf_bytes = leaf_bytes

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        piece_to_index = defaultdict(count().__next__)
        indices_by_text = [
            np.fromiter(map(piece_to_index.__getitem__, self._split(text)), np.int32)
            for text in texts
        ]
        ids_by_piece = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        ).take(np.concatenate(indices_by_text))
        return to_list_array(
            ids_by_piece.values,
            ids_by_piece.offsets.to_numpy()[
                sizes_to_offsets([len(indices) for indices in indices_by_text])
            ],
        )

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) > _DECODING_LEAF_IDS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self._token_table.take(ids)
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary.")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        ids = np.array(left + right)
        offsets = sizes_to_offsets(self._merges.token_sizes[ids])
        segmentation = Segmentation(self.decode(pa.array(ids)), self._merges)
        segmentation.put(offsets[:-1], ids)
        segmentation.join(offsets[:1], offsets[[len(left)]], offsets[-1:])
        return segmentation.tokens(offsets[[0, -1]]).values.tolist()

    @cached_property
    def _token_table(self) -> pa.Array:
        return pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )

    def _split(self, text: bytes) -> list[str]:
        """Split a text into pieces. Without newer characters the patterns are equivalent, and the original is much faster."""
        decoded = text.decode(errors="replace")
        return (
            self._pattern_without_newer
            if _NEWER_CHARACTER.search(decoded)
            else self._pattern
        ).findall(decoded)

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if merging would not produce it."""
        offsets = sizes_to_offsets(list(map(len, pieces)))
        vocab_ids = np.fromiter(
            map(self._merges.ranks.get, pieces, repeat(-1)), np.int32
        )
        is_token = vocab_ids >= 0
        segmentation = Segmentation(b"".join(pieces), self._merges)
        segmentation.put(offsets[:-1][is_token], vocab_ids[is_token])
        segmentation.encode(
            offsets[:-1][~is_token], offsets[1:][~is_token], self._leaf_bytes
        )
        return to_list_array(*segmentation.tokens(offsets))


def load_tokenizer(path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a file with one base64 token and its rank per line. Only the driver needs the file."""
    fields = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, _, rank in fields}, pattern
    )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``token_ids`` column. Only the text column is read.

    A null or empty text has no tokens, and long texts are not truncated. Merges of equal rank are applied leftmost
    first. Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn(
        "token_ids", map_texts(tokenizer.encode, "array<int>", _CHUNK_BYTES)
    )


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists are treated as empty; unknown ids raise an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, pc.list_value_length(batch), _CHUNK_BYTES
            ):
                yield pa.array(
                    [
                        tokenizer.decode(ids.values) if ids.is_valid else b""
                        for ids in chunk
                    ],
                    pa.binary(),
                )

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def round_trip(tokenizer: Tokenizer, packed: bool = False) -> Column:
    """Encode and decode ``text`` into a (``token_ids``, ``decoded``) struct, using one Python worker instead of two.

    With ``packed``, the ids are a single binary value of little-endian 32-bit integers, the format training jobs read.
    """

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        encoded = tokenizer.encode(texts)
        decoded = [tokenizer.decode(ids.values) for ids in encoded]
        token_ids = (
            [ids.values.to_numpy().astype("<u4").tobytes() for ids in encoded]
            if packed
            else encoded
        )
        return to_struct_array(token_ids=token_ids, decoded=decoded)

    return map_texts(
        encode_and_decode,
        f"token_ids {'binary' if packed else 'array<int>'}, decoded binary",
        _CHUNK_BYTES,
    )
