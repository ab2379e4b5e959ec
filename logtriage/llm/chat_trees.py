"""Prefix trees of tokenized conversations, so that fine-tuning computes each shared prefix only once.

Conversations that begin with the same turns share those nodes of a tree. A tree is serialized depth first as one
training sequence, in which every node's tokens appear once. A token's position id is its index in its own
conversations, and it attends to the earlier tokens of its node and to the token intervals of the node's ancestors. A
model therefore sees exactly the same context as it would for each conversation separately.

Conversations are grouped by the hashes of their turns before any text is shuffled. Those with the same first turn are
sorted by their later turns and split into *bundles* of bounded size. This avoids skew when, for example, a third of the
corpus starts with the same system prompt. Turns are merged only if their texts are equal.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import number_rows
from logtriage.llm.batches import slice_by_size, rebatch_by_key
from logtriage.llm.chat_template import ChatTemplate
from logtriage.llm.tokenizer import Tokenizer

_CHUNK_BYTES = 1 << 22
_CHUNK_TOKENS = 1 << 18

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_weights": pa.list_(pa.int32()),
        "nodes": pa.list_(
            pa.struct(
                [
                    *_INTERVAL_FIELDS,
                    ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
                ]
            )
        ),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "n_tokens": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)

Turn = tuple[str, str]


class _EncodedTurn(NamedTuple):
    """The token ids of a turn, and the slice of them that contributes to the loss."""

    ids: np.ndarray
    learned: slice


def build_conversation_trees(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    max_conversations: int = 64,
) -> DataFrame:
    """Build prefix trees from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and return one row per tree.

    ``token_ids``, ``position_ids`` and ``loss_weights`` have one element per token. The weight is 0 outside the texts
    of the template's learned roles, and otherwise the number of conversations that share the token. ``nodes`` lists the
    turns depth first, each with its tokens' ``start`` and exclusive ``end`` and the intervals of its ``ancestors``.
    ``conversations`` holds each conversation's ``last_node``, and ``tree_id`` is the id of the first conversation.

    Each conversation belongs to exactly one tree. Trees respect both limits, except that a conversation is never split:
    an oversized one gets its own tree, and must fit in a task. A null role or text is treated as empty. Turns with a
    null number sort last, ties are ordered by role and text, and duplicate rows become repeated turns. Rows with a null
    id form one conversation. Empty input produces no trees, and other columns are ignored regardless of their names.
    The result does not depend on the partitioning.
    """

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_size(
                batch, pc.binary_length(batch["text"]), _CHUNK_BYTES
            )
        )
        for bundles in rebatch_by_key(chunks, "bundle"):
            rows = _build_trees(
                bundles, tokenizer, template, max_tokens, max_conversations
            )
            yield pa.RecordBatch.from_pylist(list(rows), _TREE_SCHEMA)

    cleaned = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    bundled = cleaned.join(
        _bundle_by_first_turn(cleaned, max_conversations), "conv_id", "left"
    )
    return (
        bundled.withColumn("bundle", F.nvl("bundle", F.xxhash64("conv_id")))
        .repartition("bundle")
        .sortWithinPartitions(
            "bundle", "place", "conv_id", F.asc_nulls_last("turn"), "role", "text"
        )
        .selectExpr(
            "bundle",
            "conv_id",
            "make_valid_utf8(role) AS role",
            "make_valid_utf8(text) AS text",
        )
        .mapInArrow(build_tree_batches, from_arrow_schema(_TREE_SCHEMA))
    )


def read_conversations(
    trees: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation as a model would see it, from the tokens that its last node attends to.

    Returns ``conv_id``, ``tree_id``, ``n_tokens``, the ``formatted`` text, the ``turns`` parsed from that text, and
    ``loss_text``, the unescaped text of all tokens with a positive loss weight. Requires no shuffle.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, pc.list_value_length(batch["token_ids"]), _CHUNK_TOKENS
            ):
                rows = [
                    row
                    for tree in chunk.to_struct_array()
                    for row in _decode_tree(tree, tokenizer, template)
                ]
                yield pa.RecordBatch.from_pylist(rows, _CONVERSATION_SCHEMA)

    projected = trees.select(
        "tree_id", "token_ids", "loss_weights", "nodes", "conversations"
    )
    return projected.mapInArrow(decode_batches, from_arrow_schema(_CONVERSATION_SCHEMA))


def build_attention_mask(nodes: Sequence[Mapping]) -> np.ndarray:
    """Build a square mask from one tree's ``nodes``, where ``mask[i, j]`` is true if token i may attend to token j.

    Intended for the data loader of a trainer that does not support intervals. Uses one byte per pair of tokens.
    """
    mask = np.zeros((nodes[-1]["end"],) * 2, bool)
    for node in nodes:
        span = slice(node["start"], node["end"])
        mask[span, span] = np.tri(span.stop - span.start, dtype=bool)
        for ancestor in node["ancestors"]:
            mask[span, ancestor["start"] : ancestor["end"]] = True
    return mask


def _bundle_by_first_turn(turns: DataFrame, max_conversations: int) -> DataFrame:
    """Assign a ``bundle`` and a sort position (``place``) to each conversation that shares its first turn."""
    turn_struct = "struct(turn IS NULL AS unnumbered, turn, role, xxhash64(role, text) AS content)"
    paths = turns.groupBy("conv_id").agg(
        F.expr(f"sort_array(collect_list({turn_struct})).content AS path")
    )
    paths = materialize_as_table(paths).withColumn("opening", F.col("path")[0])
    shared = paths.groupBy("opening").count().where("count > 1")
    ranked = number_rows(
        lookup(paths, shared, ["opening"], "left_semi"),
        ["opening"],
        ["path", "conv_id"],
        "place",
    )
    bundle_sql = f"xxhash64(opening, (place - 1) DIV {max_conversations}) AS bundle"
    return materialize_as_table(ranked.selectExpr("conv_id", bundle_sql, "place"))


@dataclass
class _Node:
    children: dict[Turn, int] = field(default_factory=dict)
    passing: int = 0
    ending: list[int | None] = field(default_factory=list)


class _PrefixTree:
    """A prefix tree over turns. Nodes refer to each other by index, so deep trees cannot overflow the stack."""

    def __init__(self, tokens: dict[Turn, _EncodedTurn]):
        self._tokens = tokens
        self._nodes = [_Node()]
        self._size = 0
        self.members = 0

    def size_with(self, turns: list[Turn]) -> int:
        """Return the number of tokens that the tree would have after adding this conversation."""
        node, prefix_len = self._nodes[0], 0
        while prefix_len < len(turns) and turns[prefix_len] in node.children:
            node, prefix_len = (
                self._nodes[node.children[turns[prefix_len]]],
                prefix_len + 1,
            )
        return self._size + sum(
            len(self._tokens[turn].ids) for turn in turns[prefix_len:]
        )

    def add(self, conv_id: int | None, turns: list[Turn]) -> None:
        self._size = self.size_with(turns)
        self.members += 1
        node = self._nodes[0]
        for turn in turns:
            if turn not in node.children:
                node.children[turn] = len(self._nodes)
                self._nodes.append(_Node())
            node = self._nodes[node.children[turn]]
            node.passing += 1
        node.ending.append(conv_id)

    def row(self) -> dict:
        """Serialize the tree depth first. A first child directly follows its parent, so their intervals are merged."""
        token_ids, position_ids, loss_weights = np.zeros((3, self._size), np.int32)
        nodes, conversations, end = [], [], 0
        stack = [
            (turn, node_index, [], 0)
            for turn, node_index in reversed(self._nodes[0].children.items())
        ]
        while stack:
            turn, node_index, ancestors, position = stack.pop()
            node, (ids, loss_slice) = self._nodes[node_index], self._tokens[turn]
            start, end = end, end + len(ids)
            token_ids[start:end] = ids
            position_ids[start:end] = np.arange(position, position + len(ids))
            loss_weights[start:end][loss_slice] = node.passing
            conversations += [(conv_id, len(nodes)) for conv_id in node.ending]
            nodes.append((start, end, ancestors))
            is_adjacent = ancestors and ancestors[-1][1] == start
            child_ancestors = (
                [*ancestors[:-1], (ancestors[-1][0], end)]
                if is_adjacent
                else [*ancestors, (start, end)]
            )
            stack += [
                (*child, child_ancestors, position + len(ids))
                for child in reversed(node.children.items())
            ]
        values = [
            conversations[0][0],
            token_ids,
            position_ids,
            loss_weights,
            nodes,
            conversations,
        ]
        return dict(zip(_TREE_SCHEMA.names, values))


def _build_trees(
    bundles: pa.Table,
    tokenizer: Tokenizer,
    template: ChatTemplate,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    """Pack each bundle's conversations into trees in sort order, where adjacent ones share the longest prefixes."""
    turns = list(zip(bundles["role"].to_pylist(), bundles["text"].to_pylist()))
    tokens = _encode_turns(turns, tokenizer, template)
    rows = zip(bundles["bundle"].to_pylist(), bundles["conv_id"].to_pylist(), turns)
    for _, bundle_rows in groupby(rows, itemgetter(0)):
        tree = _PrefixTree(tokens)
        for conv_id, conversation_rows in groupby(bundle_rows, itemgetter(1)):
            path = [turn for _, _, turn in conversation_rows]
            if tree.members and (
                tree.members >= max_conversations or tree.size_with(path) > max_tokens
            ):
                yield tree.row()
                tree = _PrefixTree(tokens)
            tree.add(conv_id, path)
        yield tree.row()


def _encode_turns(
    turns: Iterable[Turn], tokenizer: Tokenizer, template: ChatTemplate
) -> dict[Turn, _EncodedTurn]:
    """Encode each distinct turn once. Delimiters are encoded separately, so no token crosses a loss mask boundary."""
    segments = {
        turn: (template.header(turn[0]), template.escape(turn[1]), template.closing)
        for turn in set(turns)
    }
    unique_segments = list(
        {segment for turn_segments in segments.values() for segment in turn_segments}
    )
    encoded = tokenizer.encode([segment.encode() for segment in unique_segments])
    ids_by_segment = dict(
        zip(
            unique_segments,
            np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]),
        )
    )

    def concat_segments(
        header: np.ndarray, text: np.ndarray, closing: np.ndarray
    ) -> _EncodedTurn:
        return _EncodedTurn(
            np.concatenate([header, text, closing]),
            slice(len(header), len(header) + len(text)),
        )

    tokens = {
        turn: concat_segments(*map(ids_by_segment.get, parts))
        for turn, parts in segments.items()
    }
    masked_turns = [turn for turn in tokens if turn[0] not in template.learned_roles]
    return tokens | {
        turn: tokens[turn]._replace(learned=slice(0)) for turn in masked_turns
    }


def _decode_tree(
    tree: pa.StructScalar, tokenizer: Tokenizer, template: ChatTemplate
) -> Iterator[dict]:
    token_ids = tree["token_ids"].values.to_numpy()
    weights = tree["loss_weights"].values.to_numpy()
    nodes = tree["nodes"].as_py()
    for conversation in tree["conversations"].as_py():
        last = nodes[conversation["last_node"]]
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*last["ancestors"], last]
            ]
        )
        formatted = tokenizer.decode(pa.array(token_ids[indices])).decode()
        loss_text = tokenizer.decode(
            pa.array(token_ids[indices[weights[indices] > 0]])
        ).decode()
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "n_tokens": len(indices),
            "formatted": formatted,
            "turns": template.turns(formatted),
            "loss_text": template.unescape(loss_text),
        }
