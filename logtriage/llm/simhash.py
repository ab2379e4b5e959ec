"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code blocking keys.

Fingerprints are deduplicated, then bucketed by blocking key (see ``golay``). Buckets accumulate false positives as
the corpus grows, so each task prunes the candidates further before computing Hamming distances.
Oversized buckets are split into tiles that are distributed across the cluster, and each task emits only a spanning
forest of its matches. This avoids materializing every pair in a large group of near duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.components import with_component
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import top_rows
from logtriage.llm.batches import (
    to_list_array,
    offsets_to_run_ids,
    find_run_starts,
    rebatch_by_key,
)
from logtriage.llm.documents import doc_join_key, restore_columns, set_aside
from logtriage.llm.golay import MAX_DISTANCE, fuzzy_blocking_keys
from logtriage.llm.texts import map_texts

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_BYTE_LANES = 256 * np.arange(8)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    rows_per_tile: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Null and blank texts
    have fingerprint 0 and are grouped normally, as are duplicate rows and rows with a null id. ``component_id`` is null
    if all ids in the group are null. Long texts are not truncated, and a tied bit vote resolves to 0.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    hashed_docs = _compute_fingerprints(docs, shingle_words)
    components = materialize_as_table(
        _find_components(hashed_docs, max_distance, rows_per_tile)
    )
    canonical_docs = _min_doc_per_key(components, "component").selectExpr(
        "component", "doc.doc_id AS component_id"
    )
    groups = lookup(components, canonical_docs, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(hashed_docs, groups, ["fingerprint"]).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    rows_per_tile: int = 8192,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Line deduplication can hide near duplicates by removing the text they share with their source. To catch them, pass
    the documents from before that step as ``originals``. Rows are then deduplicated by original text first, and by
    current text second. A row whose id does not identify a unique original falls back to its current text. Originals
    that are no longer in ``docs`` are ignored.

    Ties on the smallest id, including duplicate rows, resolve to one row independently of partitioning. All columns are
    preserved regardless of their names, and empty input returns no rows.
    """
    hashed_docs = _compute_fingerprints(docs, shingle_words)
    if originals is not None:
        hashed_originals = _with_original_fingerprints(
            _compute_fingerprints(originals, shingle_words), hashed_docs
        )
        canonical_docs = _min_doc_per_key(
            _find_components(hashed_originals, max_distance, rows_per_tile), "component"
        )
        hashed_docs = hashed_docs.join(canonical_docs, "doc", "left_semi")
    components = _find_components(hashed_docs, max_distance, rows_per_tile)
    keyed_docs = set_aside(
        docs,
        doc=doc_join_key(),
        other_columns=F.expr("xxhash64(to_json(struct(* EXCEPT (text))))"),
    )
    distinct = top_rows(keyed_docs, ["doc"], ["other_columns"], 1, "copy_no")
    return restore_columns(
        distinct.join(_min_doc_per_key(components, "component").select("doc"), "doc")
    )


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of ``text``: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single shingle.
    """
    return map_texts(partial(_simhashes, shingle_words=shingle_words), "long")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Build edges (``a``, ``b``) giving the same components as all distinct pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}."
        )

    def compute_blocking_keys(values: pa.Array) -> pa.Array:
        return to_list_array(*fuzzy_blocking_keys(values.to_numpy()))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "key", "tile"):
            yield _spanning_edges(tiles, max_distance)

    keys = F.arrow_udf(compute_blocking_keys, "array<int>")("fingerprint")
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    bucket_splits = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / rows_per_tile).alias("parts")
    )
    hot_keys = materialize_as_table(bucket_splits.filter("parts > 2"))
    # Split each hot key's bucket into parts, and create one tile for every pair of parts.
    tiled = (
        keyed.join(hot_keys, "key", "left")
        .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn(
            "other",
            F.expr("explode_outer(array_remove(sequence(0L, parts - 1), part))"),
        )
        .selectExpr(
            "key",
            "nvl(least(part, other) * parts + greatest(part, other), 0) AS tile",
            "fingerprint",
        )
    )
    return (
        tiled.repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(find_edges, "a long, b long")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize_as_table(
        docs.select(
            doc_join_key().alias("doc"), fingerprint(shingle_words).alias("fingerprint")
        )
    )


def _with_original_fingerprints(
    originals: DataFrame, hashed_docs: DataFrame
) -> DataFrame:
    unique_fingerprint = F.expr(
        "if(min(fingerprint) = max(fingerprint), min(fingerprint), NULL) AS original"
    )
    originals_by_id = originals.groupBy("doc.doc_id").agg(unique_fingerprint)
    joined = hashed_docs.withColumn("doc_id", F.col("doc.doc_id")).join(
        originals_by_id, "doc_id", "left"
    )
    return joined.selectExpr("doc", "nvl(original, fingerprint) AS fingerprint")


def _find_components(
    hashed_docs: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its lowest-id ``doc`` and its connected ``component``."""
    distinct = materialize_as_table(_min_doc_per_key(hashed_docs, "fingerprint"))
    return with_component(
        distinct,
        "fingerprint",
        build_fingerprint_edges(distinct, max_distance, rows_per_tile),
    )


def _min_doc_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the ``doc`` with the smallest id for each ``key``. Null ids sort last."""
    return df.groupBy(key).agg(
        F.expr("min_by(doc, struct(doc.doc_id IS NULL, doc)) AS doc")
    )


def _simhashes(texts: list[bytes], shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_LANES).ravel(),
            minlength=8 * 256,
        )
        majority_bits[row] = 2 * (
            byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
        ).ravel() > len(hashes)
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _spanning_edges(tiles: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches within the tiles, rooted at each component's smallest fingerprint.

    The bits are split into ``max_distance + 1`` bands, so matching fingerprints must agree on at least one. Rows are
    compared only if they agree on a band and have not already been connected through an earlier band.
    """
    bounds = np.append(
        find_run_starts(tiles["key"].to_numpy(), tiles["tile"].to_numpy()), len(tiles)
    )
    tile_ids = offsets_to_run_ids(bounds)
    has_candidates = np.diff(bounds)[tile_ids] > 1
    tile_ids = tile_ids[has_candidates]
    values = tiles["fingerprint"].to_numpy()[has_candidates]
    distinct, nodes = np.unique(values, return_inverse=True)
    bits = distinct.view(np.uint64)
    roots = np.arange(len(distinct))
    for first_bit in range(max_distance + 1):
        band = bits[nodes] & np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        for left, right in _unconnected_pairs(nodes, roots[nodes], tile_ids, band):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = _union_components(roots, left[is_match], right[is_match])
    non_root = roots != np.arange(len(roots))
    return pa.record_batch({"a": distinct[non_root], "b": distinct[roots[non_root]]})


def _unconnected_pairs(
    node: np.ndarray, root: np.ndarray, *key: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs with the same ``key`` and different roots. Each batch pairs a row with its next candidate."""

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = np.append(
            find_run_starts(*[column[order] for column in columns]), len(order)
        )
        return np.repeat(bounds[1:], np.diff(bounds))

    order = np.lexsort((root, *key))
    sorted_nodes = node[order]
    left_nodes = sorted_nodes
    right_idx = find_run_ends(root, *key)
    ends = find_run_ends(*key)
    while (active := right_idx < ends).any():
        left_nodes = left_nodes[active]
        right_idx = right_idx[active]
        ends = ends[active]
        yield left_nodes, sorted_nodes[right_idx]
        right_idx += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges using union-find with pointer jumping, and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
