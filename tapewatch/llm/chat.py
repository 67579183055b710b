"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Conversations are sorted by their turns, which makes those with a common prefix adjacent, in
depth-first order. Each conversation then adds only its new turns to the current tree. A token's
position id is its offset within its own conversation, and it attends only to its ancestors, so the
model sees the same context as it would for each conversation separately. A widely shared system
prompt does not cause skew: its conversations are range-partitioned across tasks like any others,
and the prompt becomes the root of each of their trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.chat_template import ChatTokenizer, parse_turns, unescape

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    segments array<struct<start: int, end: int, uses: int,
        ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_segment: int>>"""
CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string"""

# Approximate number of tokens per output record batch.
_BATCH_TOKENS = 250_000

Turn = tuple[str, str]


@dataclass(frozen=True)
class TreeLimits:
    """Per-tree size limits. A conversation that exceeds the token limit is still kept whole."""

    tokens: int = 8_192
    conversations: int = 1_024


@dataclass
class _Segment:
    """A tree node holding one turn. ``ancestors`` lists the token ranges of the preceding turns."""

    turn: Turn
    tokens: np.ndarray
    loss: np.ndarray
    number: int
    start: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens)

    def with_ancestors(self) -> list[tuple[int, int]]:
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]

    def positions(self) -> np.ndarray:
        return np.arange(len(self.tokens)) + sum(
            end - start for start, end in self.ancestors
        )


class _Tree:
    """A prefix tree builder. ``path`` holds the segments of the most recently added conversation."""

    def __init__(self) -> None:
        self.segments: list[_Segment] = []
        self.path: list[_Segment] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.size = 0

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [segment.turn == turn for segment, turn in zip(self.path, turns)]
        return [*matches, False].index(False)

    def add(self, conv_id: int | None, prefix_len: int, new_turns: list[tuple]) -> None:
        del self.path[prefix_len:]
        for turn, tokens, loss_mask in new_turns:
            ancestors = self.path[-1].with_ancestors() if self.path else []
            self.path.append(
                _Segment(
                    turn, tokens, loss_mask, len(self.segments), self.size, ancestors
                )
            )
            self.segments.append(self.path[-1])
            self.size += len(tokens)
        for segment in self.path:
            segment.uses += 1
        self.conversations.append((conv_id, self.path[-1].number))

    def as_row(self) -> dict:
        return {
            "token_ids": np.concatenate([seg.tokens for seg in self.segments]),
            "position_ids": np.concatenate(
                [seg.positions() for seg in self.segments], dtype="i4"
            ),
            "loss_mask": np.concatenate([seg.loss for seg in self.segments]),
            "segments": [
                (seg.start, seg.end, seg.uses, seg.ancestors) for seg in self.segments
            ],
            "conversations": self.conversations,
        }


def _build_trees(
    batches: Iterator[pa.RecordBatch],
    tokenizer: ChatTokenizer,
    limits: TreeLimits,
    loss_role: str,
) -> Iterator[_Tree]:
    def encode_turn(turn: Turn) -> tuple[Turn, np.ndarray, np.ndarray]:
        tokens, text_slice = tokenizer.encode_turn(*turn)
        loss_mask = np.zeros(len(tokens), bool)
        loss_mask[text_slice] = turn[0] == loss_role
        return turn, np.array(tokens, np.int32), loss_mask

    tree = _Tree()
    for batch in batches:
        for conv_id, arrow_turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            turns = [(turn["role"], turn["text"]) for turn in arrow_turns.as_py()]
            prefix_len = tree.shared_turns(turns)
            new_turns = [encode_turn(turn) for turn in turns[prefix_len:]]
            new_size = tree.size + sum(len(tokens) for _, tokens, _ in new_turns)
            has_capacity = len(tree.conversations) < limits.conversations
            within_limits = has_capacity and new_size <= max(limits.tokens, tree.size)
            if tree.conversations and not (prefix_len and within_limits):
                yield tree
                prefix_turns = [
                    (seg.turn, seg.tokens, seg.loss) for seg in tree.path[:prefix_len]
                ]
                tree, prefix_len, new_turns = _Tree(), 0, prefix_turns + new_turns
            tree.add(conv_id, prefix_len, new_turns)
    if tree.conversations:
        yield tree


def _to_record_batches(
    rows: Iterator[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, token count)`` pairs into record batches of about ``_BATCH_TOKENS`` tokens."""
    buffer, buffered_tokens = [], 0
    for row, n_tokens in rows:
        buffer.append(row)
        buffered_tokens += n_tokens
        if buffered_tokens >= _BATCH_TOKENS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_tokens = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def format_as_trees(
    conversations: DataFrame,
    vocabulary: dict[bytes, int],
    limits: TreeLimits = TreeLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Build one training sequence per tree from ``conv_id``, ``turn``, ``role``, ``text`` rows.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token; the mask selects the
    text of ``loss_role`` turns. Each entry in ``segments`` describes one turn: its token range
    (``end`` exclusive), the ``ancestors`` ranges its tokens attend to in addition to earlier tokens
    in the same turn, and ``uses``, the number of conversations that share it, which is its loss
    weight. ``conversations`` gives the last segment of each conversation. Tree boundaries can vary
    with partitioning, but the decoded conversations do not.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. Rows with a null id form a
    single conversation. Empty input produces no trees.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")
    )
    turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn").alias("last"), "turn", role, text))
    )
    sorted_conversations = (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
        )
        .orderBy("path", "conv_id")
    )
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(batches, ChatTokenizer(vocabulary), limits, loss_role)
        return _to_record_batches(
            ((tree.as_row(), tree.size) for tree in trees), schema
        )

    return sorted_conversations.select("conv_id", "turns").mapInArrow(
        encode_partition, TREE_SCHEMA
    )


def _decode_conversations(
    tree: pa.StructScalar, tokenizer: ChatTokenizer
) -> Iterator[tuple[dict, int]]:
    tokens, loss_mask = (
        np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
    )
    segments = tree["segments"].as_py()
    for conversation in tree["conversations"].as_py():
        last = segments[conversation["last_segment"]]
        indices = np.concatenate(
            [np.arange(i["start"], i["end"]) for i in [*last["ancestors"], last]]
        )
        formatted = tokenizer.decode(tokens[indices].tolist())
        row = {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": unescape(
                tokenizer.decode(tokens[indices[loss_mask[indices]]].tolist())
            ),
        }
        yield row, len(indices)


def decode_trees(trees: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Reconstruct each conversation from its tree, using the attention context of its last token.

    Returns ``conv_id``, the ``formatted`` text, its ``turns``, and the unescaped ``loss_text``.
    """
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(vocabulary)
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for t in tree_rows for row in _decode_conversations(t, tokenizer)),
            schema,
        )

    projected = trees.select("token_ids", "loss_mask", "segments", "conversations")
    return projected.mapInArrow(decode_partition, CONVERSATION_SCHEMA)
