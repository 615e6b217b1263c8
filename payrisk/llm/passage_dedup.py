"""Removal of passages that an earlier document already holds, word by word.

Level-wise doubling: windows of a few words come first. Only where a window is
found in two documents at one length is the window of twice that length looked
at, up to the wanted length, so most text leaves the search after one cheap
round. Lower levels compare 32-bit fingerprints, which may only let too much
through; the last level compares 64-bit hashes of whole windows, so that among
a trillion windows one in tens of millions is mistaken for another.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.blocks import by_shard, ids, shard_bits, text_blocks
from payrisk.llm.wordhash import Words, covered, split_words, utf8, window_hashes, windows_inside

ASKED = "block long, level int, shard long, keys binary, docs binary"
ANSWERED = "block long, level int, shard long, found binary"


def levels(length: int, first: int) -> list[int]:
    """Window lengths: `length` halved down to about `first`, shortest first."""
    out = [length]
    while out[0] > first:
        out.insert(0, (out[0] + 1) // 2)
    return out


class Search:
    """The windows of one block that are still candidates, level by level."""

    def __init__(self, table: pa.Table, lengths: list[int], bits: int):
        self.table = table.select(["block", "doc_id", "text"]).sort_by("doc_id")
        self.texts = utf8(self.table["text"])
        self.words: Words = split_words(self.texts)
        self.hashes = self.words.hashes()
        self.doc = ids(self.table)[self.words.owner]
        self.lengths, self.bits = lengths, bits
        self.alive = windows_inside(self.words.bounds, lengths[0])
        self.level = 0

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys of this level in order, the smallest document of
        each, the candidate windows in key order, and each one's key number."""
        at = np.flatnonzero(self.alive)
        keys = window_hashes(self.hashes, self.lengths[self.level])[at]
        if self.level < len(self.lengths) - 1:
            keys &= ~np.uint64((1 << (64 - self.bits - 32)) - 1)
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return keys[new], self.doc[at[new]], at, np.cumsum(new) - 1

    def ask(self) -> pa.Table:
        keys, docs, _, _ = self.keys()
        last = self.level == len(self.lengths) - 1
        rows = []
        for shard, part in by_shard(keys, self.bits):
            sent = keys[part] if last else (keys[part] >> np.uint64(32 - self.bits)).astype(np.uint32)
            rows.append((shard, sent.tobytes(), docs[part].tobytes() if last else None))
        block = self.table["block"][0].as_py()
        return pa.table(
            {
                "block": pa.array([block] * len(rows), pa.int64()),
                "level": pa.array([self.level] * len(rows), pa.int32()),
                "shard": pa.array([r[0] for r in rows], pa.int64()),
                "keys": pa.array([r[1] for r in rows], pa.binary()),
                "docs": pa.array([r[2] for r in rows], pa.binary()),
            }
        )

    def learn(self, answers: pa.Table) -> np.ndarray:
        """Apply the answers to this level: the windows repeated elsewhere.

        Below the last level a window stays if two documents hold it; at the
        last one it is marked if a document before its own holds it.
        """
        keys, docs, at, number = self.keys()
        found = np.zeros(len(keys), bool)
        shards = {s: part for s, part in by_shard(keys, self.bits)}
        mine = answers.filter(pa.compute.equal(answers["level"], self.level))
        for shard, bits in zip(mine["shard"].to_pylist(), mine["found"].to_pylist()):
            part = shards[shard]
            size = part.stop - part.start
            found[part] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        later = self.doc[at] > docs[number]
        last = self.level == len(self.lengths) - 1
        if not last:
            found[number[later]] = True
        repeated = np.zeros(len(self.alive), bool)
        repeated[at] = found[number] | later if last else found[number]
        return repeated

    def extend(self, answers: pa.Table) -> None:
        """Go on to the windows of the next length whose two ends survive."""
        repeated = self.learn(answers)
        step = self.lengths[self.level + 1] - self.lengths[self.level]
        self.level += 1
        size = max(0, len(self.hashes) - self.lengths[self.level] + 1)
        self.alive = repeated[:size] & repeated[step : step + size]
        self.alive &= windows_inside(self.words.bounds, self.lengths[self.level])


def _answer(last: int):
    def answer(table: pa.Table) -> pa.Table:
        """For each key of each block: do other blocks hold it (an earlier document)?"""
        final = table["level"][0].as_py() == last
        keys = [np.frombuffer(k, np.uint64 if final else np.uint32) for k in table["keys"].to_pylist()]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        new = np.ones(len(every), bool)
        new[1:] = every[order][1:] != every[order][:-1]
        group = np.empty(len(every), np.int64)
        group[order] = np.cumsum(new) - 1
        if final:
            docs = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
            found = np.minimum.reduceat(docs[order], np.flatnonzero(new))[group] < docs
        else:
            found = np.bincount(group)[group] > 1
        parts = np.split(found, np.cumsum([len(k) for k in keys])[:-1])
        return table.select(["block", "level", "shard"]).append_column(
            "found", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())
        )

    return answer


def remove_repeated_passages(docs: DataFrame, length: int = 13, first: int = 7) -> DataFrame:
    """Drop every word of a `length`-word window that a document with a smaller
    doc_id also holds. Windows are judged on the input, not on what is left.

    docs needs doc_id and text; other columns are ignored. Returns a row per row:
    doc_id, text (the words left, joined by one space), n_words, n_removed.

    Words are runs of anything but ASCII white space. Null and empty texts have
    no words and give an empty text. Texts of fewer than `length` words stay
    whole. Rows sharing a doc_id count as one document, so they remove nothing
    from each other; a null doc_id comes after all others. An empty table gives
    an empty result.
    """
    blocks, count = text_blocks(docs)
    lengths, bits = levels(length, first), shard_bits(count)
    last = len(lengths) - 1
    grouped = blocks.groupBy("block")

    def search(table: pa.Table, answers: pa.Table, upto: int) -> Search:
        state = Search(table, lengths, bits)
        for _ in range(upto):
            state.extend(answers)
        return state

    def question(level: int):
        return lambda table, answers: search(table, answers, level).ask()

    asked = grouped.applyInArrow(lambda table: Search(table, lengths, bits).ask(), ASKED)
    answers = asked.groupBy("level", "shard").applyInArrow(_answer(last), ANSWERED)
    for level in range(1, len(lengths)):
        asked = grouped.cogroup(answers.groupBy("block")).applyInArrow(question(level), ASKED)
        answers = answers.unionByName(asked.groupBy("level", "shard").applyInArrow(_answer(last), ANSWERED))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        state = search(table, answers, last)
        gone = covered(state.learn(answers), length, len(state.hashes))
        bounds = state.words.bounds
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        keep = (~gone).view(np.uint8).tobytes()
        texts = [
            b" ".join(compress(t.split(), keep[a:b])) for t, a, b in zip(state.texts, bounds.tolist(), bounds[1:].tolist())
        ]
        return pa.table(
            {
                "doc_id": state.table["doc_id"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": np.diff(bounds),
                "n_removed": removed.astype(np.int64),
            }
        )

    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id long, text string, n_words long, n_removed long"
    )
