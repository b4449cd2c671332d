"""Conversations as prefix trees of chat turns, ready for training.

Conversations that start with the same turns share them: a shared turn's tokens are
emitted once, depth first. Position ids continue along each conversation, and every turn
lists the intervals of its ancestors, the only tokens besides its own that it may attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.byte_bpe import byte_bpe
from storefront.llm.fragments import slices, tokenizer_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What starts a control string of this or another common chat template, and the backslash itself.
_CONTROL = re.compile(r"\\|<(?=\\|\||/?s>|</?SYS>)|\[(?=\\|/?INST\])")
_ESCAPED = re.compile(r"([\\<\[])\\")

INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
NODE = pa.struct(
    [
        ("start", pa.int64()),
        ("text_start", pa.int64()),
        ("text_end", pa.int64()),
        ("end", pa.int64()),
        ("parent", pa.int32()),
        ("attends", pa.list_(INTERVAL)),
    ]
)
MEMBER = pa.struct([("conv_id", pa.int64()), ("last", pa.int32())])
TREE = pa.schema(
    [
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("turns", pa.list_(NODE)),
        ("conversations", pa.list_(MEMBER)),
    ]
)
TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<start: long, text_start: long, text_end: long, end: long, parent: int, "
    "attends: array<struct<start: long, end: long>>>>, conversations array<struct<conv_id: long, last: int>>"
)


def escape(text: str) -> str:
    """The text with a backslash inside every control string, so that none remains; see `unescape`."""
    return _CONTROL.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"\1", text)


class Tree:
    """Turns of one sequence while it is being filled."""

    def __init__(self) -> None:
        self.ids: list[bytes] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.members: list[dict] = []
        self.size = 0

    def add(self, head: bytes, text: bytes, tail: bytes, parent: int, learn: bool) -> int:
        lengths = [len(part) // 4 for part in (head, text, tail)]
        start, attends = self.size, []
        if parent >= 0:
            above = self.turns[parent]
            attends = [*above["attends"]]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            else:
                attends.append({"start": above["start"], "end": above["end"]})
        first = sum(a["end"] - a["start"] for a in attends)
        self.size += sum(lengths)
        self.ids += [head, text, tail]
        self.positions.append(np.arange(first, first + sum(lengths), dtype=np.int32))
        self.loss.append(np.repeat([False, learn, False], lengths))
        text_start = start + lengths[0]
        self.turns.append(
            {
                "start": start,
                "text_start": text_start,
                "text_end": text_start + lengths[1],
                "end": self.size,
                "parent": parent,
                "attends": attends,
            }
        )
        return len(self.turns) - 1

    def row(self) -> pa.RecordBatch:
        values = [
            np.frombuffer(b"".join(self.ids), "<u4").astype(np.int32),
            np.concatenate(self.positions),
            np.concatenate(self.loss),
            self.turns,
            self.members,
        ]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, TREE)], schema=TREE)


def build_trees(
    conversations: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 32768,
    max_conversations: int = 1000,
    learn_role: str = "assistant",
) -> DataFrame:
    """Training sequences of conversations given as rows of conv_id, turn, role and text.

    A row is one tree: token_ids, position_ids and loss_mask by token; per turn its tokens,
    the tokens of its text, its parent (-1: none) and the ancestor intervals it attends to;
    and per conversation its last turn. The loss covers the texts of `learn_role` alone.

    Turns are ordered by turn, then role and text; repeated rows are repeated turns. Null
    roles and texts are empty; rows without conv_id form one conversation. A tree is closed before it
    exceeds either limit, and turns shared across two trees are in both; a single longer
    conversation is a tree of its own. Sorting by content brings shared turns together, and
    range partitions split even thousands of equal conversations. Other columns are ignored.
    """
    content = tokenizer_file(tokenizer_path)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(content)

        def encode(role: str, text: str) -> list[bytes]:
            return [bpe.encode(part) for part in (TURN + escape(role) + TEXT, escape(text), END)]

        tree = Tree()
        path: list[tuple[tuple[str, str], int]] = []
        for part in slices(batches, 50):
            for conv_id, turns in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                encoded = [encode(*turn) for turn in turns[shared:]]
                size = sum(len(own) for parts in encoded for own in parts) // 4
                if tree.members and (tree.size + size > max_tokens or len(tree.members) >= max_conversations):
                    yield tree.row()
                    tree, path = Tree(), []
                    encoded, shared = [encode(*turn) for turn in turns[:shared]] + encoded, 0
                del path[shared:]
                for turn, parts in zip(turns[shared:], encoded):
                    number = tree.add(*parts, path[-1][1] if path else -1, turn[0] == learn_role)
                    path.append((turn, number))
                tree.members.append({"conv_id": conv_id, "last": path[-1][1]})
        if tree.members:
            yield tree.row()

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(build, TREE_SCHEMA)


def read_conversation(turns: list[dict], ids: np.ndarray, loss: np.ndarray, last: int, decode) -> tuple[list, str, int]:
    """Turns (role, text), text under the loss mask, and formatted length of one conversation of a tree."""
    path = []
    while last >= 0:
        path.append(turns[last])
        last = turns[last]["parent"]
    path.reverse()
    formatted = [decode(ids[t["start"] : t["end"]].tobytes()) for t in path]
    found = [tuple(map(unescape, f.removeprefix(TURN).removesuffix(END).split(TEXT))) for f in formatted]
    learnt = [ids[t["start"] : t["end"]][loss[t["start"] : t["end"]]] for t in path]
    return found, "".join(unescape(decode(own.tobytes())) for own in learnt), sum(map(len, formatted))


def read_back(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """What each conversation says according to its tree, as digests.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars.
    """
    content = tokenizer_file(tokenizer_path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_bpe(content).decode
        for part in slices(batches, 1):
            ids = part.column(0).flatten().to_numpy().astype("<u4")
            loss = part.column(1).flatten().to_numpy(zero_copy_only=False)
            turns, members = part.column(2)[0].as_py(), part.column(3)[0].as_py()
            rows = []
            for member in members:
                found, learnt, size = read_conversation(turns, ids, loss, member["last"], decode)
                said = "".join(f"{role}\n{text}\n" for role, text in found)
                digests = [hashlib.sha256(s.encode()).hexdigest() for s in (said, learnt)]
                rows.append((member["conv_id"], len(found), digests[0], len(learnt), digests[1], size))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    return trees.select("token_ids", "loss_mask", "turns", "conversations").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
