"""The tree of shared beginnings of conversations.

Training on conversations that begin alike repeats the same tokens. Conversations
are sorted as sequences of turns, so that all with a common beginning are
neighbours, and the common length of each two neighbours is known. A beginning is
then an interval of that order. Each candidate (a place in the order and a length)
finds both ends of its interval by binary search over range minima of the common
lengths, which a sparse table holds; no candidate waits for another.

The order is cut into blocks that are worked on apart. An interval may reach over
several blocks. All counts of a block are sums that take the neighbours across its
edges into account, so the parts of such an interval just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.components import checkpointed

#: Bytes that stand for a beginning; the conversation without a turn has zeros.
KEY = 16
ROOT = bytes(KEY)

#: Turns in a block, unless one conversation has more.
BLOCK_TURNS = 200_000

PART = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long"
)


class PrefixTree(NamedTuple):
    """nodes: a row per distinct beginning; ends: the node each whole conversation ends at."""

    nodes: DataFrame
    ends: DataFrame


class RangeMinimum:
    """Least value of any range of a list, by the minima of all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > 1 << len(self.rows) - 1:
            last, step = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each first to each last place."""
        level = np.log2(last - first + 1).astype(int)
        out = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k) + 1])
        return out

    def reach(self, place: np.ndarray, least: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from each place on (or before it) are all at least `least`."""
        size, count = len(self.rows[0]), np.zeros(len(place), np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            first = place + count if forward else place - count - (1 << k)
            inside = (first >= 0) & (first + (1 << k) <= size)
            inside[inside] = self.rows[k][first[inside]] >= least[inside]
            count[inside] += 1 << k
        return count


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning, in turns; -1 if a or b is missing."""
    size = min(len(a), len(b)) // KEY
    x, y = (np.frombuffer(v, np.uint64, 2 * size).reshape(size, 2) for v in (a, b))
    return int((x == y).all(1).sum()) - 1


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as the keys of its beginnings, from none of its turns to
    all, and the bytes of text in each of them."""
    for batch in batches:
        ends = batch["turns"].offsets.to_numpy() - batch["turns"].offsets[0].as_py()
        turns = batch["turns"].flatten()
        digests, sizes = turns.field("digest").to_pylist(), turns.field("size").to_numpy()
        paths, sums = [], []
        for first, last in zip(ends, ends[1:]):
            keys = [ROOT]
            for digest in digests[first:last]:
                keys.append(hashlib.md5(keys[-1] + digest).digest())
            paths.append(b"".join(keys))
            sums.append(np.cumsum([0, *sizes[first:last]], dtype=np.int64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(paths, pa.binary()), pa.array(sums, pa.binary())], ["conv_id", "path", "sums"]
        )


def _intervals(common: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct intervals of conversations with a common beginning: first and
    last place, length, and how many neighbours in it part right after it.

    turns: length of each conversation; common[i]: that of the beginning which i
    shares with i + 1. Candidates are the whole conversations and what two
    neighbours share."""
    table = RangeMinimum(common)
    place = np.concatenate([np.arange(len(turns)), np.arange(len(common))])
    length = np.concatenate([turns, common])
    first = place - table.reach(place, length, forward=False)
    last = place + table.reach(place, length, forward=True)
    _, chosen, which = np.unique(first * len(turns) + last, return_index=True, return_inverse=True)
    parted = np.bincount(which[len(turns) :], minlength=len(chosen))
    return first[chosen], last[chosen], length[chosen], parted


def _nodes(rows: list[tuple[int, int, bytes, bytes]], before: int, after: int) -> pa.RecordBatch:
    """Counts of every beginning within a block of sorted conversations (conv_id,
    copies, path, sums). before, after: turns shared with the conversations outside."""
    conv, copies = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    keys = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(-1, KEY)
    size = np.frombuffer(b"".join(r[3] for r in rows), np.int64)
    turns = np.array([len(r[2]) // KEY - 1 for r in rows])
    start = np.cumsum(turns + 1) - turns - 1
    inner = np.array([_common(a[2], b[2]) for a, b in zip(rows, rows[1:])], np.int64)
    shared = np.concatenate([[before], inner, [after]])
    first, last, length, parted = _intervals(inner, turns)
    outside = np.concatenate([[-1], inner, [-1]])
    shorter = np.maximum(outside[first], outside[last + 1])

    # An interval stands for beginnings of several lengths if its members part only after the longest.
    count = length - shorter
    each = np.repeat(np.arange(len(count)), count)
    depth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count - shorter - 1, count)
    first, last, longest = first[each], last[each], depth == length[each]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[first]

    whole, above = size[start + turns], size[start[first] + np.maximum(depth - 1, 0)]
    n_convs = total(copies)
    new = whole - size[start + np.maximum(shared[:-1], 0)]  # text not in the conversation before
    once = total(new) - new[first] + whole[first] - size[start[first] + np.maximum(np.maximum(shared[first], depth - 1), 0)]
    new_child = (turns[first] > depth) & (shared[first] <= depth)
    key = [keys[start[first] + np.maximum(depth - up, 0)] for up in (0, 1)]
    node, parent = (pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(k), [None, pa.py_buffer(k.tobytes())]) for k in key)
    columns = [
        depth,
        RangeMinimum(conv).least(first, last),
        n_convs,
        np.where(longest, parted[each], 0) + new_child,
        total(turns > shared[1:]),
        total(copies * whole) - n_convs * above - once,
    ]
    names = [field.split()[0] for field in PART.split(", ")]
    return pa.RecordBatch.from_arrays([node.cast(pa.binary()), parent.cast(pa.binary()), *(pa.array(c.astype(np.int64)) for c in columns)], names)


def _edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, the turns its first and last conversation share with the
    one before and after it: two numbers per partition."""
    ends = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = b""
        for batch in batches:
            rows = batch.to_pylist()
            shared = [_common(a, b["first"]) for a, b in zip([last, *(r["last"] for r in rows)], rows)]
            last = rows[-1]["last"] if rows else last
            yield pa.RecordBatch.from_pydict({"part": batch["part"], "shared": pa.array(shared, pa.int64())})

    rows = ends.repartition(1).sortWithinPartitions("part").mapInArrow(compare, "part int, shared long").collect()
    after = [r.shared for r in rows[1:]] + [-1]
    return {r.part: (r.shared, a) for r, a in zip(rows, after)}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The distinct beginnings of the conversations in turns (conv_id, turn, role, text).

    A conversation is its turns in the order of `turn`, null first, and then of a
    hash of their contents. Null roles and texts are empty ones; repeated rows are
    turns of their own; rows without a conv_id are left out. conversations:
    conv_ids that count even without a turn. Other columns are ignored.

    Returns nodes, a row per beginning: node (its key), parent (null for the
    beginning without a turn), depth (its turns), conv_id (the least conversation
    that starts so), n_convs, n_children, n_leaves (beginnings under it that none
    goes on from, itself included) and saved_bytes (text that is read once instead
    of for every conversation, in it and all under it). And ends: conv_id and node,
    a row per conversation. Without conversations both are empty.

    The keys of one conversation, 16 bytes a turn, must fit in a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("turn")))
    rows = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    bare = F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    paths = rows.select("conv_id", bare.alias("turns")).mapInArrow(_paths, "conv_id long, path binary, sums binary")
    paths = checkpointed(paths)
    ends = paths.select("conv_id", F.substring("path", -KEY, KEY).alias("node"))

    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.min("sums").alias("sums"))
    distinct = distinct.select("conv_id", "copies", "path", "sums")
    ordered = checkpointed(distinct.repartitionByRange("path").sortWithinPartitions("path"))
    edges = _edges(ordered)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, (before, after) = [], 0, edges.get(TaskContext.get().partitionId(), (-1, -1))
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if turns >= BLOCK_TURNS:
                    shared = _common(held[-1][2], row[2])
                    yield _nodes(held, before, shared)
                    held, turns, before = [], 0, shared
                held.append(row)
                turns += len(row[2]) // KEY
        if held:
            yield _nodes(held, before, after)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = ordered.mapInArrow(blocks, PART).groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    return PrefixTree(nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))), ends)
