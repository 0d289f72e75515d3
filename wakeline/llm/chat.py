"""Format chats as prefix trees, so that turns shared between conversations are tokenized and trained on once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Each then adds only
the turns after its common prefix with the previous one. Position ids increase along a path, and every turn lists
the token intervals of its ancestors, so a model sees each conversation in isolation. A conversation with a unique
first turn forms its own tree and skips the sort.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import flat_bytes
from wakeline.llm.frames import long_id, stored, materialize_result, sanitize_utf8
from wakeline.llm.vocabulary import Vocabulary
from wakeline.plans.evaluation import with_column_once
from wakeline.plans.joins import lookup_join

Turn = tuple[str, str]

_INTERVAL_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_TYPE,
        ("parent", pa.int32()),
        ("weight", pa.int32()),
        ("attends", pa.list_(_INTERVAL_TYPE)),
    ]
)
_TREES_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])
        ),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    The three markers are special tokens with the first ids after the vocabulary. Roles and texts are escaped by
    doubling backslashes and inserting one after the first character of any marker or `reserved` string. This
    prevents input from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[Turn]:
        *complete_turns, _ = formatted.split(self.turn_end)
        turns = (
            turn.removeprefix(self.turn_start).split(self.text_start)
            for turn in complete_turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def build_trees(
    df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
) -> DataFrame:
    """Merge the conversations in `df` (`conv_id`, `turn`, `role`, `text`) into prefix trees, one per output row.

    `input_ids`, `position_ids` and `loss_mask` have one entry per token; the mask covers the trained role's texts.
    Each entry in `nodes` describes a turn: its token range [`start`, `end`), its `parent` (-1 for the root), its
    `weight` (the number of conversations containing it), and the intervals it `attends` to causally, ending with
    its own. `conversations` maps each conversation to its last `node`.

    A tree that would exceed `max_tokens` or `max_conversations`, or that spans two partitions, is split, with the
    shared turns repeated in the new tree. A very common first turn is therefore distributed across many tasks. A
    single conversation is never split and, like a document, must fit in one row.

    Null roles and texts are treated as empty. Rows are ordered by turn with nulls last, then by role and text.
    Duplicate rows become duplicate turns. Rows with a null id form one conversation in a separate tree. Other
    columns are ignored.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def generate_tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _Tree()
        for conv_id, turns, tokens in _tokenize_conversations(
            batches, broadcast_vocab.value, template
        ):
            n_shared = tree.shared_turns(turns)
            n_new_tokens = sum(len(ids) for ids, _ in tokens[n_shared:])
            is_full = (
                n_new_tokens and tree.n_tokens + n_new_tokens > max_tokens
            ) or len(tree.conversations) >= max_conversations
            if tree.conversations and (is_full or not n_shared):
                yield tree.as_row()
                tree = _Tree()
            tree.add(conv_id, turns, tokens)
        if tree.conversations:
            yield tree.as_row()

    def to_trees(ordered_df: DataFrame) -> DataFrame:
        return ordered_df.mapInArrow(
            lambda batches: _to_record_batches(
                generate_tree_rows(batches), _TREES_SCHEMA
            ),
            from_arrow_schema(_TREES_SCHEMA),
        )

    conversations_df = _group_conversations(df)
    depth_first_df = (
        conversations_df.where("shares_opening")
        .withColumn("path", F.transform("turns", lambda turn: F.xxhash64(turn)))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    trees_df = to_trees(depth_first_df).union(
        to_trees(conversations_df.where("NOT shares_opening"))
    )
    return trees_df.select(F.monotonically_increasing_id().alias("tree_id"), "*")


def decode_conversations(
    trees_df: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation as a model would see it, using only the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, the parsed `turns`, and the unescaped `loss_text` selected by the mask.
    """
    broadcast_vocab = trees_df.sparkSession.sparkContext.broadcast(vocabulary)

    def generate_conversation_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        token_bytes = pa.concat_arrays(
            [
                broadcast_vocab.value.token_bytes,
                pa.array(template.markers, pa.large_binary()),
            ]
        )

        def decode_ids(ids: np.ndarray) -> str:
            return flat_bytes(token_bytes.take(ids))[0].tobytes().decode()

        for batch in batches:
            for input_ids, loss_mask, nodes, conversations in zip(*batch.columns):
                ids, mask = input_ids.values.to_numpy(), loss_mask.values.to_numpy(
                    zero_copy_only=False
                )
                for conversation in conversations.as_py():
                    intervals = nodes[conversation["node"]]["attends"].as_py()
                    positions = np.concatenate(
                        [
                            np.arange(interval["start"], interval["end"])
                            for interval in intervals
                        ]
                    )
                    formatted = decode_ids(ids[positions])
                    yield {
                        "conv_id": conversation["conv_id"],
                        "formatted": formatted,
                        "turns": template.parse(formatted),
                        "loss_text": template.unescape(
                            decode_ids(ids[positions[mask[positions]]])
                        ),
                    }

    return trees_df.select(
        "input_ids", "loss_mask", "nodes", "conversations"
    ).mapInArrow(
        lambda batches: _to_record_batches(
            generate_conversation_rows(batches), _DECODED_SCHEMA
        ),
        from_arrow_schema(_DECODED_SCHEMA),
    )


def _group_conversations(df: DataFrame) -> DataFrame:
    """Collect the ordered `turns` per `conv_id`, setting `shares_opening` if another has the same first turn."""
    sortable_turn = F.struct(
        F.col("turn").isNull(), "turn", sanitize_utf8("role"), sanitize_utf8()
    )
    turns = df.select(long_id("conv_id"), sortable_turn.alias("turn"))
    shared_first_turns_df = materialize_result(
        df.sparkSession, "shared-openings", lambda: _find_shared_first_turns(turns)
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("turn")), _role_and_text
    ).alias("turns")
    joined_df = (
        turns.groupBy("conv_id")
        .agg(sorted_turns)
        .join(shared_first_turns_df.hint("shuffle_hash"), "conv_id", "left")
    )
    # Filters on this column cannot be pushed down to the scan, so both filtered branches reuse the same shuffle.
    return with_column_once(
        joined_df, "shares_opening", F.col("count").isNotNull()
    ).drop("opening", "count")


def _find_shared_first_turns(turns: DataFrame) -> DataFrame:
    """Return each `conv_id` with a shared first turn, plus that turn's hash (`opening`) and conversation `count`."""
    first_turn_hash = F.xxhash64(_role_and_text(F.min("turn"))).alias("opening")
    first_turns_df = stored(
        turns.dropna(subset="conv_id").groupBy("conv_id").agg(first_turn_hash),
        "openings",
    )
    return lookup_join(
        first_turns_df,
        first_turns_df.groupBy("opening").count().where("count > 1"),
        "opening",
        "inner",
    )


def _role_and_text(turn: Column) -> Column:
    return F.array(turn.role, turn.text)


@dataclass
class _Node:
    start: int
    end: int
    parent: int
    weight: int
    attends: list[tuple[int, int]]


class _Tree:
    """A prefix tree built depth-first: each conversation can only branch off the previous conversation's path."""

    def __init__(self):
        self.n_tokens = 0
        self.conversations: list[tuple[int | None, int]] = []
        self._nodes: list[_Node] = []
        self._path: list[tuple[Turn, int]] = []
        self._per_token: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        mismatches = (
            depth
            for depth, (turn, (path_turn, _)) in enumerate(zip(turns, self._path))
            if turn != path_turn
        )
        return next(mismatches, min(len(turns), len(self._path)))

    def add(
        self,
        conv_id: int | None,
        turns: list[Turn],
        tokens: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        n_shared = self.shared_turns(turns)
        del self._path[n_shared:]
        for turn, (ids, mask) in zip(turns[n_shared:], tokens[n_shared:]):
            self._extend_path(turn, ids, mask)
        for _, node_idx in self._path:
            self._nodes[node_idx].weight += 1
        self.conversations.append((conv_id, self._path[-1][1]))

    def _extend_path(self, turn: Turn, ids: np.ndarray, mask: np.ndarray) -> None:
        parent = self._path[-1][1] if self._path else -1
        intervals = list(self._nodes[parent].attends) if self._path else []
        position = sum(end - start for start, end in intervals)
        start, self.n_tokens = self.n_tokens, self.n_tokens + len(ids)
        is_contiguous = intervals and intervals[-1][1] == start
        intervals.append(
            (intervals.pop()[0] if is_contiguous else start, self.n_tokens)
        )
        self._path.append((turn, len(self._nodes)))
        self._nodes.append(_Node(start, self.n_tokens, parent, 0, intervals))
        self._per_token.append(
            (ids, np.arange(position, position + len(ids), dtype=np.int32), mask)
        )

    def as_row(self) -> dict:
        token_columns = map(np.concatenate, zip(*self._per_token))
        return dict(
            zip(
                _TREES_SCHEMA.names,
                (*token_columns, list(map(vars, self._nodes)), self.conversations),
            )
        )


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, template: ChatTemplate
) -> Iterator[tuple]:
    """Yield each conversation's id, its turns, and the token ids and loss mask of each turn."""
    turn_start, text_start, turn_end = (
        np.arange(3, dtype=np.int32)[:, None] + vocabulary.size
    )

    def format_turn(
        role: str, text: str, ids_by_string: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate(
            [turn_start, ids_by_string[role], text_start, ids_by_string[text], turn_end]
        )
        mask = np.zeros(len(ids), bool)
        mask[len(ids_by_string[role]) + 2 : -1] = role == template.trained_role
        return ids, mask

    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            batch_slice = batch.slice(offset, _ROWS_PER_BATCH)
            conversations = [
                [tuple(turn) for turn in turns]
                for turns in batch_slice["turns"].to_pylist()
            ]
            unique_strings = list(
                {string for turns in conversations for turn in turns for string in turn}
            )
            encoded = vocabulary.encode(
                pa.array(
                    [template.escape(string) for string in unique_strings], pa.string()
                )
            )
            ids, spans = encoded.values.to_numpy(), pairwise(encoded.offsets.to_numpy())
            ids_by_string = {
                string: ids[start:end]
                for string, (start, end) in zip(unique_strings, spans)
            }
            for conv_id, turns in zip(
                batch_slice["conv_id"].to_pylist(), conversations
            ):
                yield conv_id, turns, [
                    format_turn(role, text, ids_by_string) for role, text in turns
                ]


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
