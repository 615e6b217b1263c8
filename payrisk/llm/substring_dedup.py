"""Removal of byte strings that occur earlier in the corpus, by phrases.

Prefix-free parsing: a rolling hash sets triggers that depend on the text alone,
so equal passages get equal triggers and fall into equal phrases. Highly
repetitive text is then compared by phrase, one hash for some 35 bytes. Here a
phrase is a run of string starts with the same trigger, and the triggers are the
least hashes of their surroundings, so every string of the wanted length has one.

Three questions go to the corpus, each about what the last one left over: which
triggers occur twice; which phrases around them do; and, where a trigger stands
in different phrases, which single strings do. Equal strings are brought together
by 64-bit hashes in place of a suffix order, which no bounded task could hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.llm.blocks import by_shard, ids, shard_bits, text_blocks
from payrisk.llm.repetition import slices
from payrisk.llm.wordhash import BYTE_VALUES, covered, mix, powers, utf8

TRIGGER = 32
SCAN_BYTES = 1 << 20
ONCE, COPY, MIXED = 0, 1, 2
ASKED = "block long, step int, shard long, keys binary, phrases binary, docs binary"
ANSWERED = "block long, step int, shard long, found binary"


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first of each distinct key in key order, and each one's number."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class Parse:
    """The phrases of one block of texts, in order of document and place."""

    def __init__(self, table: pa.Table, length: int, bits: int):
        self.table = table.select(["block", "doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts, self.length, self.bits = utf8(self.table["text"]), length, bits
        self.edges = np.cumsum([0, *map(len, self.texts)])
        found = [self._phrases(*part) for part in self._scan()]
        self.first, self.count, self.trigger, self.phrase = (np.concatenate(c) for c in zip(*found))
        self.doc = self._doc(self.first)

    def _doc(self, places: np.ndarray) -> np.ndarray:
        return ids(self.table)[np.searchsorted(self.edges, places, "right") - 1]

    def _scan(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Offset, running hash and document edges of each run of texts."""
        for part in slices(self.texts, SCAN_BYTES):
            data = np.frombuffer(b"".join(self.texts[part]), np.uint8)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[data] * powers(max(len(data) + 1, SCAN_BYTES))[0][: len(data)], out=sums[1:])
            yield int(self.edges[part.start]), sums, self.edges[part.start : part.stop + 1] - self.edges[part.start]

    @staticmethod
    def _hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((sums[end] - sums[start]) * powers(len(sums))[1][: len(sums)][start])

    def _phrases(self, offset: int, sums: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
        size = len(sums) - 1
        starts = np.concatenate([np.arange(a, b - self.length + 1) for a, b in zip(edges[:-1], edges[1:])] or [edges[:0]])
        if not len(starts):
            return starts, starts, starts.astype(np.uint64), starts.astype(np.uint64)
        grams = self._hash(sums, slice(0, size - TRIGGER + 1), slice(TRIGGER, size + 1))
        # The least hash of the triggers within each string; the first of equal ones.
        least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width, reach = self.length - TRIGGER + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(at)))
        first = starts[begin]
        place = (at[begin] - first).astype(np.uint64)
        phrase = self._hash(sums, first, first + count + self.length - 1) + place
        return first + offset, count, grams[at[begin]], phrase

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all strings in these phrases."""
        first, count = self.first[which], self.count[which]
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashes = np.empty(len(starts), np.uint64)
        for offset, sums, _ in self._scan():
            a, b = np.searchsorted(starts, [offset, offset + len(sums) - 1])
            own = starts[a:b] - offset
            hashes[a:b] = self._hash(sums, own, own + self.length)
        return starts, hashes

    def _ask(self, step: int, keys: np.ndarray, phrases: np.ndarray | None, docs: np.ndarray | None) -> pa.Table:
        rows = [
            [s, keys[p].tobytes(), None if phrases is None else phrases[p].tobytes(), None if docs is None else docs[p].tobytes()]
            for s, p in by_shard(keys, self.bits)
        ]
        if step == 0:
            for row, (_, p) in zip(rows, by_shard(keys, self.bits)):
                row[1] = (keys[p] >> np.uint64(32 - self.bits)).astype(np.uint32).tobytes()
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        block, steps = [self.table["block"][0].as_py()] * len(rows), [step] * len(rows)
        return pa.table(
            [pa.array(block, pa.int64()), pa.array(steps, pa.int32()), *columns],
            ["block", "step", "shard", "keys", "phrases", "docs"],
        )

    def _answer(self, answers: pa.Table, step: int, keys: np.ndarray) -> np.ndarray:
        out, shards = np.zeros(len(keys), np.uint8), dict(by_shard(keys, self.bits))
        mine = answers.filter(pa.compute.equal(answers["step"], step))
        for shard, found in zip(mine["shard"].to_pylist(), mine["found"].to_pylist()):
            out[shards[shard]] = np.frombuffer(found, np.uint8)
        return out

    def run(self, answers: pa.Table | None, step: int) -> pa.Table | np.ndarray:
        """Question number `step`, given the answers to those before it; after the
        last one, whether a string is a repeat, for each place in the block."""
        coarse = self.trigger & ~np.uint64((1 << (32 - self.bits)) - 1)
        one, number = _distinct(coarse)
        if step == 0:
            return self._ask(0, coarse[one], None, None)
        known = (self._answer(answers, 0, coarse[one]) > 0) | (np.bincount(number, minlength=len(one)) > 1)
        near = np.flatnonzero(known[number])

        one, number = _distinct(self.trigger[near], self.phrase[near])  # the first is the earliest
        keys = self.trigger[near][one]
        if step == 1:
            return self._ask(1, keys, self.phrase[near][one], self.doc[near][one])
        state = self._answer(answers, 1, keys)[number]
        earliest = np.zeros(len(near), bool)
        earliest[one] = True
        state[~earliest] = COPY

        starts, hashes = self.strings(near[state == MIXED])
        one, number = _distinct(hashes)
        if step == 2:
            return self._ask(2, hashes[one], None, self._doc(starts[one]))
        repeat = self._answer(answers, 2, hashes[one])[number] > 0
        later = np.ones(len(starts), bool)
        later[one] = False
        out = np.zeros(int(self.edges[-1]), bool)
        out[starts[repeat | later]] = True
        copies = near[state == COPY]
        first, count = self.first[copies], self.count[copies]
        out[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] = True
        return out


def _reply(table: pa.Table) -> pa.Table:
    """What other blocks know about each key of each block."""
    step = table["step"][0].as_py()
    keys = [np.frombuffer(k, np.uint64 if step else np.uint32) for k in table["keys"].to_pylist()]
    every = np.concatenate(keys)
    _, number = _distinct(every)
    if step == 0:
        found = np.bincount(number)[number] > 1
    else:
        docs = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
        same = number
        if step == 1:
            phrases = np.concatenate([np.frombuffer(p, np.uint64) for p in table["phrases"].to_pylist()])
            _, same = _distinct(every, phrases)
        earliest = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, docs)
        found = np.where(earliest[same] < docs, COPY, ONCE)
        if step == 1:
            kinds = np.bincount(number[np.unique(same, return_index=True)[1]], minlength=number.max() + 1)
            found[(found == ONCE) & (kinds[number] > 1)] = MIXED
    parts = np.split(found.astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])
    return table.select(["block", "step", "shard"]).append_column("found", pa.array([p.tobytes() for p in parts], pa.binary()))


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts
    earlier: in a document with a smaller doc_id, or before in the same one.
    Strings lie within one text and are judged on the input.

    docs needs doc_id and text; length is at least 32. Returns a row per row:
    doc_id, kept (the bytes left, which may cut a character), n_bytes, n_removed,
    n_spans (separate stretches removed).

    Null and empty texts, and those shorter than `length`, keep all their bytes.
    Rows sharing a doc_id count as one document, read in order of their texts;
    a null doc_id comes after all others. An empty table gives an empty result.
    """
    blocks, count = text_blocks(docs)
    grouped, bits = blocks.groupBy("block"), shard_bits(count)

    def question(step: int):
        return lambda table, answers: Parse(table, length, bits).run(answers, step)

    asked = grouped.applyInArrow(lambda table: Parse(table, length, bits).run(None, 0), ASKED)
    answers = asked.groupBy("step", "shard").applyInArrow(_reply, ANSWERED)
    for step in (1, 2):
        asked = grouped.cogroup(answers.groupBy("block")).applyInArrow(question(step), ASKED)
        answers = answers.unionByName(asked.groupBy("step", "shard").applyInArrow(_reply, ANSWERED))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        parse = Parse(table, length, bits)
        gone = covered(parse.run(answers, 3), length, int(parse.edges[-1]))
        kept, removed, spans = [], [], []
        for text, a, b in zip(parse.texts, parse.edges[:-1].tolist(), parse.edges[1:].tolist()):
            own = gone[a:b]
            removed.append(int(own.sum()))
            spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()))
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if removed[-1] else text)
        return pa.table(
            {
                "doc_id": parse.table["doc_id"],
                "kept": pa.array(kept, pa.binary()),
                "n_bytes": np.diff(parse.edges).astype(np.int64),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
            }
        )

    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
