"""Merge conversations into prefix trees so that a model processes shared leading turns only once.

Sorting conversations by their turns gives a depth-first traversal of the tree. Each conversation adds
only the turns after its common prefix with the previous one. Position ids and attention intervals
give every token exactly the context it would have in its original conversation.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmorrow.llm.chat_template import (
    CONTROL_STRINGS,
    encode_turn,
    parse_turns,
    unescape,
)
from gridmorrow.llm.frames import (
    broadcast_model,
    to_valid_utf8,
    lookup_table,
    materialize,
)
from gridmorrow.llm.prefix_sums import with_exclusive_prefix_sums

# Intervals are half-open token ranges within a tree. A token attends to its node's ``ancestors``
# and to earlier tokens in its own node. ``n_conversations`` counts the conversations that contain
# a node; using it as a weight reproduces the loss of the unmerged data.
TREE_SCHEMA = """
    tree_id string, tokens array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, stop: int, n_conversations: long, ancestors: array<struct<start: int, stop: int>>
    >>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long, tree_id string, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string, n_tokens long
"""
_MAX_BATCH_ITEMS = 1 << 20

Turn = tuple[str, str]


def build_chat_trees(
    turns_df: DataFrame,
    encoding: tiktoken.Encoding,
    loss_roles: tuple[str, ...] = ("assistant",),
    max_tree_bytes: int = 1 << 18,
    max_conversations: int = 128,
) -> DataFrame:
    """Build ``TREE_SCHEMA`` prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations with the same first turn form one tree, which is split after about
    ``max_tree_bytes`` of merged turns or after ``max_conversations``. A widely shared system prompt
    is therefore spread across many trees and tasks, and emitted once per tree. Conversations are
    never split, regardless of length. The loss mask covers text from ``loss_roles``, excluding control tokens.

    Null roles and texts are treated as empty. Every row is a turn, including duplicates; rows are
    ordered by ``turn`` (nulls last), then by role and text. Rows with a null ``conv_id`` form one conversation.
    Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input produces no trees.
    """
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    encoding_bc = broadcast_model(turns_df.sparkSession, encoding)

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for tree_id, tree_rows in groupby(sorted_rows, itemgetter("tree_id")):
            builder = _ChatTreeBuilder(encoding_bc.value, loss_roles)
            for conv_id, conv_rows in groupby(tree_rows, itemgetter("id")):
                builder.add(conv_id, [(row["role"], row["text"]) for row in conv_rows])
            yield builder.as_row(tree_id)

    sorted_df = (
        normalized_df.join(
            lookup_table(
                _assign_tree_positions(
                    normalized_df, max_tree_bytes, max_conversations
                ),
                32,
            ),
            "conversation",
        )
        .repartition("tree_id")
        .sortWithinPartitions(
            "tree_id", "bytes_before", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("tree_id", "conversation.id", "role", "text")
    )
    return _flat_map_in_arrow(
        sorted_df, build_partition_trees, TREE_SCHEMA, sized_by="tokens"
    )


def read_conversations(trees_df: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Reconstruct each conversation from its last token's attention context, as ``CONVERSATION_SCHEMA``.

    ``formatted`` is decoded from the attention intervals and then parsed into ``turns``.
    ``loss_text`` is the unescaped text selected by the loss mask. Invalid position ids raise an error.
    """
    encoding_bc = broadcast_model(trees_df.sparkSession, encoding)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for tree in batch.to_struct_array():
                yield from _decode_conversations(tree, encoding_bc.value)

    return _flat_map_in_arrow(
        trees_df, decode_batches, CONVERSATION_SCHEMA, sized_by="formatted"
    )


def _assign_tree_positions(
    turns_df: DataFrame, max_tree_bytes: int, max_conversations: int
) -> DataFrame:
    """Assign each conversation a tree id and a depth-first position based on its turn hashes.

    A node's size is divided among the conversations that share it, so it counts toward tree size only once.
    Hashes are only used to co-locate conversations; merging turns requires equal roles and texts.
    """
    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + len("".join(CONTROL_STRINGS))
    )
    turn_window = Window.partitionBy("conversation").orderBy(
        F.asc_nulls_last("turn"), "hash"
    )
    node_hash = F.bit_xor(F.xxhash64("depth", "hash")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    nodes_df = materialize(
        turns_df.withColumns(
            {"hash": F.xxhash64("role", "text"), "n_bytes": turn_bytes}
        )
        .withColumn("depth", F.row_number().over(turn_window))
        .select("conversation", "depth", "hash", "n_bytes", node_hash.alias("node"))
    )
    shared_df = lookup_table(
        nodes_df.groupBy("node")
        .agg(F.count("*").alias("n_sharing"))
        .where("n_sharing > 1")
    )
    amortized_bytes = F.sum(
        F.ceil(F.col("n_bytes") / F.coalesce("n_sharing", F.lit(1)))
    )
    paths_df = (
        nodes_df.join(shared_df, "node", "left")
        .groupBy("conversation")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "hash")))["hash"].alias(
                "path"
            ),
            F.greatest(
                amortized_bytes, F.lit(-(-max_tree_bytes // max_conversations))
            ).alias("n_bytes"),
        )
    )
    root_hash = F.col("path")[0]
    sort_cols = ["path", "conversation"]
    offsets_df = with_exclusive_prefix_sums(
        materialize(paths_df), root_hash, sort_cols, {"bytes_before": "n_bytes"}
    )
    tree_id = F.format_string(
        "%016x-%d", root_hash, F.floor(F.col("bytes_before") / max_tree_bytes)
    )
    return offsets_df.select("conversation", tree_id.alias("tree_id"), "bytes_before")


class _ChatTreeBuilder:
    """Incrementally build a prefix tree from conversations added in depth-first order."""

    def __init__(self, encoding: tiktoken.Encoding, loss_roles: tuple[str, ...]):
        self.encoding = encoding
        self.loss_roles = loss_roles
        self.tokens = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self.branch: list[tuple[Turn, int]] = []

    def add(self, conv_id: int | None, turns: list[Turn]) -> None:
        for depth, turn in enumerate(turns):
            if depth == len(self.branch) or self.branch[depth][0] != turn:
                del self.branch[depth:]
                self.branch.append((turn, self._emit(*turn)))
            self.nodes[self.branch[depth][1]]["n_conversations"] += 1
        self.conversations.append(
            {"conv_id": conv_id, "last_node": self.branch[len(turns) - 1][1]}
        )

    def as_row(self, tree_id: str) -> dict:
        return {
            "tree_id": tree_id,
            "tokens": np.concatenate(self.tokens),
            "position_ids": np.concatenate(self.position_ids),
            "loss_mask": np.concatenate(self.loss_mask),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _emit(self, role: str, text: str) -> int:
        """Append a child of the current branch's last node and return its index."""
        tokens, is_text = encode_turn(self.encoding, role, text)
        ancestors = (
            _attention_intervals(self.nodes[self.branch[-1][1]]) if self.branch else []
        )
        position = sum(interval["stop"] - interval["start"] for interval in ancestors)
        start = self.nodes[-1]["stop"] if self.nodes else 0
        self.tokens.append(tokens)
        self.position_ids.append(
            np.arange(position, position + len(tokens), dtype=np.int32)
        )
        self.loss_mask.append(is_text & (role in self.loss_roles))
        self.nodes.append(
            {
                "start": start,
                "stop": start + len(tokens),
                "n_conversations": 0,
                "ancestors": ancestors,
            }
        )
        return len(self.nodes) - 1


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals from the root through this node, merging adjacent intervals."""
    ancestors = node["ancestors"]
    start = node["start"]
    if ancestors and ancestors[-1]["stop"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "stop": node["stop"]}]


def _decode_conversations(
    tree: pa.StructScalar, encoding: tiktoken.Encoding
) -> Iterator[dict]:
    tokens, position_ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("tokens", "position_ids", "loss_mask")
    )
    tree_id = tree["tree_id"].as_py()
    nodes = tree["nodes"].as_py()
    for conversation in tree["conversations"].as_py():
        intervals = _attention_intervals(nodes[conversation["last_node"]])
        indices = np.concatenate(
            [np.arange(interval["start"], interval["stop"]) for interval in intervals]
        )
        if not np.array_equal(position_ids[indices], np.arange(len(indices))):
            raise ValueError(
                f"conversation {conversation['conv_id']} has gaps in its position ids"
            )
        formatted = encoding.decode(tokens[indices].tolist())
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree_id,
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": unescape(
                encoding.decode(tokens[indices[loss_mask[indices]]].tolist())
            ),
            "n_tokens": len(indices),
        }


def _flat_map_in_arrow(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    ddl: str,
    sized_by: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields large rows, emitting them in small batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            size += len(row[sized_by])
            if size >= _MAX_BATCH_ITEMS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(generate_batches, ddl)
