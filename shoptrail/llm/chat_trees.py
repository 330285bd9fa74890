"""Pack conversations into prefix trees so that a model processes each shared prefix once.

Sorting conversations by their turns makes those with a common prefix adjacent and puts them in depth-first order.
Range partitioning on that order avoids skew even when every conversation has the same system prompt, and each task
builds its trees in a single pass. Each tree is stored as one row:

    input_ids       the tokens of each distinct turn, stored once, in depth-first order
    position_ids    each token's position within the conversations that contain it
    loss_mask       true for assistant text tokens, excluding the turn markers
    nodes           per turn: its ``start`` and ``end``, the number of conversations containing it (``weight``), and
                    the intervals of its ``ancestors``. A token attends to those and, causally, to its own turn.
    conversations   each ``conv_id`` with its final ``node``

The first three are binary columns, read with ``np.frombuffer`` and the dtypes in ``TOKEN_ARRAY_DTYPES``. This lets Spark
transfer each array as a single value, and the positions and the mask compress very well.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.llm.arrays import from_binary_column, concat_ranges
from shoptrail.llm.chat_template import parse_turns, render_turn, unescape
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import split_batches, chunk_by_size
from shoptrail.llm.tokenizing import Encoder, encoder_for, read_tokenizer

TOKEN_ARRAY_DTYPES = {
    "input_ids": np.dtype("<i4"),
    "position_ids": np.dtype("<i4"),
    "loss_mask": np.dtype(bool),
}

_TOKENS_PER_BATCH = 1 << 19

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_TREE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(TOKEN_ARRAY_DTYPES, pa.binary()),
        "nodes": pa.list_(
            pa.struct(
                {
                    **_INTERVAL_FIELDS,
                    "weight": pa.int32(),
                    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
                }
            )
        ),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTreePacker:
    """Pack and unpack conversations with the tokenizer at the path ``tokenizer``, which must be lossless.

    A tree is flushed before it would exceed ``max_tokens`` or ``max_conversations``, and at the end of a partition;
    the next tree repeats any prefix it needs. An oversized conversation gets its own tree and is never truncated.
    """

    tokenizer: str | None = None
    max_tokens: int = 16_384
    max_conversations: int = 4_096

    def pack(self, turns: DataFrame) -> DataFrame:
        """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into trees, with each conversation in exactly one.

        Rows are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows become repeated turns, a
        null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. As with documents,
        each conversation must fit in memory. Extra columns are ignored, and empty input produces no trees.
        """
        turn_expr = "struct(turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
        conversations = (
            turns.selectExpr("bigint(conv_id) AS conv_id", f"{turn_expr} AS turn")
            .groupBy("conv_id")
            .agg(expr("sort_array(collect_list(turn)) AS turns"))
            .withColumn(
                "path", expr("transform(turns, turn -> xxhash64(turn.role, turn.text))")
            )
            .repartitionByRange("path", "conv_id")
            .sortWithinPartitions("path", "conv_id")
            .selectExpr("conv_id", "turns.role AS roles", "turns.text AS texts")
        )
        return map_batches(
            conversations,
            partial(self._pack, read_tokenizer(self.tokenizer)),
            _TREE_SCHEMA,
        )

    def unpack(self, trees: DataFrame) -> DataFrame:
        """Reconstruct each conversation from the tokens that its last token attends to.

        Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and the unescaped ``loss_text``.
        """
        spans_expr = "array_append(nodes[it.node].ancestors, (nodes[it.node].start AS start, nodes[it.node].end AS end))"
        view_expr = f"struct(it.conv_id AS conv_id, {spans_expr} AS spans)"
        views = trees.selectExpr(
            *TOKEN_ARRAY_DTYPES, f"transform(conversations, it -> {view_expr}) AS views"
        )
        return map_batches(
            views,
            partial(_unpack_trees, read_tokenizer(self.tokenizer)),
            _CONVERSATION_SCHEMA,
        )

    def _pack(
        self, tokenizer: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trees = self._grow(_tokenize_conversations(tokenizer, batches))
        for chunk in chunk_by_size(
            trees, lambda tree: tree.size + len(tree.conversations), _TOKENS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [tree.as_row() for tree in chunk], _TREE_SCHEMA
            )

    def _grow(
        self, conversations: Iterable[tuple[int | None, list["_Turn"]]]
    ) -> Iterator["_Tree"]:
        tree = _Tree()
        for conv_id, turns in conversations:
            prefix_length = tree.shared_turns(turns)
            num_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
            is_full = (
                len(tree.conversations) >= self.max_conversations
                or num_new_tokens
                and tree.size + num_new_tokens > self.max_tokens
            )
            if tree.conversations and (is_full or not prefix_length):
                yield tree
                tree = _Tree()
            tree.add(conv_id, turns)
        if tree.conversations:
            yield tree


@dataclass(slots=True)
class _Turn:
    """A tokenized turn, where ``body`` is the slice of ``ids`` holding the text. Equality uses only role and text."""

    role: str
    text: str
    ids: np.ndarray = field(compare=False)
    body: slice = field(compare=False)

    def loss_mask(self) -> bytes:
        body_mask = bytes([self.role == "assistant"]) * (
            self.body.stop - self.body.start
        )
        return (
            bytes(self.body.start) + body_mask + bytes(len(self.ids) - self.body.stop)
        )


class _Tree:
    """A prefix tree of turns. Conversations must be added in depth-first order."""

    def __init__(self) -> None:
        self.size = 0
        self.conversations: list[dict] = []
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._path: list[int] = []

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Count the leading turns shared with the most recently added conversation."""
        return sum(
            takewhile(
                bool,
                (self._turns[node] == turn for node, turn in zip(self._path, turns)),
            )
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._path[self.shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            ancestors = _visible(self._nodes[self._path[-1]]) if self._path else []
            self._path.append(len(self._nodes))
            start, self.size = self.size, self.size + len(turn.ids)
            self._nodes.append(
                {"start": start, "end": self.size, "weight": 0, "ancestors": ancestors}
            )
            self._turns.append(turn)
        for node in self._path:
            self._nodes[node]["weight"] += 1
        self.conversations.append({"conv_id": conv_id, "node": self._path[-1]})

    def as_row(self) -> dict:
        start_positions = [
            sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self._nodes
        ]
        positions = concat_ranges(
            np.array(start_positions), np.array([len(turn.ids) for turn in self._turns])
        )
        return {
            "input_ids": np.concatenate([turn.ids for turn in self._turns])
            .astype(TOKEN_ARRAY_DTYPES["input_ids"])
            .tobytes(),
            "position_ids": positions.astype(
                TOKEN_ARRAY_DTYPES["position_ids"]
            ).tobytes(),
            "loss_mask": b"".join(turn.loss_mask() for turn in self._turns),
            "nodes": self._nodes,
            "conversations": self.conversations,
        }


def _visible(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _tokenize_conversations(
    tokenizer: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, list[_Turn]]]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for chunk in chunk_by_size(
        rows, lambda row: sum(len(text) + 100 for text in row["texts"])
    ):
        raw_turns = [turn for row in chunk for turn in zip(row["roles"], row["texts"])]
        ids, offsets = encoder_for(tokenizer).encode(
            pa.array([part for turn in raw_turns for part in render_turn(*turn)])
        )
        bounds = zip(*(offsets[part::3].tolist() for part in range(4)))
        turns = (
            _Turn(
                role, text, ids[start:end], slice(body_start - start, body_end - start)
            )
            for (role, text), (start, body_start, body_end, end) in zip(
                raw_turns, bounds
            )
        )
        yield from (
            (row["conv_id"], list(islice(turns, len(row["roles"])))) for row in chunk
        )


def _unpack_trees(
    tokenizer: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree_batches = split_batches(batches, "input_ids")
    rows = (
        row
        for trees in tree_batches
        for row in _decode_conversations(trees, encoder_for(tokenizer))
    )
    for chunk in chunk_by_size(rows, lambda row: len(row["formatted"])):
        yield pa.RecordBatch.from_pylist(chunk, _CONVERSATION_SCHEMA)


def _decode_conversations(trees: pa.RecordBatch, encoder: Encoder) -> Iterator[dict]:
    """Decode the batch's concatenated tokens once, then assemble each conversation from slices of the result."""
    (ids, tree_offsets), (positions, _), (mask, _) = (
        from_binary_column(trees[name], dtype)
        for name, dtype in TOKEN_ARRAY_DTYPES.items()
    )
    decode_spans = encoder.decoder(ids)
    # Every turn starts and ends with a marker, so a run of loss tokens never crosses a span boundary.
    loss_boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    previous_spans, content = None, {}
    for tree_offset, views in zip(tree_offsets.tolist(), trees["views"]):
        for view in views.as_py():
            spans = [
                (tree_offset + span["start"], tree_offset + span["end"])
                for span in view["spans"]
            ]
            if spans != previous_spans:
                span_positions = np.concatenate(
                    [positions[start:end] for start, end in spans]
                )
                if not np.array_equal(span_positions, np.arange(len(span_positions))):
                    raise ValueError(
                        f"the positions of conversation {view['conv_id']} aren't consecutive"
                    )
                boundaries = np.concatenate(
                    [
                        loss_boundaries[first:last]
                        for first, last in loss_boundaries.searchsorted(spans)
                    ]
                )
                loss_text = "".join(
                    unescape(decode_spans([run]))
                    for run in boundaries.reshape(-1, 2).tolist()
                )
                previous_spans = spans
                formatted = decode_spans(spans)
                content = {
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_text": loss_text,
                }
            yield {"conv_id": view["conv_id"], **content}
