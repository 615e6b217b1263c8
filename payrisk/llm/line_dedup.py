"""Removal of lines that many documents share, such as menus and notices.

Two Bloom filters for each shard of the key space tell lines seen once from
lines seen twice. Only suspected repeats are then shuffled with their text, for
an exact count of their documents and the choice of the one that keeps them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.blocks import by_shard, ids, shard_bits, text_blocks
from payrisk.llm.wordhash import mix, utf8

PROBES = 4


class Bloom:
    """Two Bloom filters over 64-bit keys: seen at least once, at least twice."""

    def __init__(self, expected: int):
        self.bits = max(10, math.ceil(math.log2(8 * expected + 1)))
        self.once = np.zeros(1 << self.bits, bool)
        self.twice = np.zeros(1 << self.bits, bool)

    def _places(self, keys: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - self.bits)
        return [mix(keys + np.uint64(i + 1)) >> shift for i in range(PROBES)]

    def add(self, keys: np.ndarray, often: np.ndarray) -> None:
        """Add distinct keys; often: those that count twice at once."""
        places = self._places(keys)
        again = often | np.logical_and.reduce([self.once[p] for p in places])
        for p in places:
            self.once[p] = True
            self.twice[p[again]] = True

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.twice[p] for p in self._places(keys)])


def _key(line: bytes, least: int) -> bytes | None:
    """The line without outer white space and in lower case, if long enough."""
    key = line.strip().lower()
    return key if len(key) >= least and len(key.decode()) >= least else None


class Lines:
    """The long lines of one block: for each key its documents."""

    def __init__(self, table: pa.Table, least: int):
        self.texts = [t.split(b"\n") for t in utf8(table["text"])]
        self.docs = ids(table).tolist()
        self.keys = [[_key(line, least) for line in lines] for lines in self.texts]
        self.holders: dict[bytes, set[int]] = {}
        for doc, keys in zip(self.docs, self.keys):
            for key in keys:
                if key is not None:
                    self.holders.setdefault(key, set()).add(doc)

    def hashed(self) -> tuple[np.ndarray, list[bytes]]:
        """Key hashes in order, with their keys."""
        keys = list(self.holders)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
        order = np.lexsort([np.arange(len(keys)), hashes])
        return hashes[order], [keys[i] for i in order]


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, carry: bool = False) -> DataFrame:
    """Drop lines that at least `least_docs` documents hold, but for all copies
    in the largest doc_id among these.

    docs needs doc_id and text. Returns a row per row: doc_id, text, n_lines
    (before dropping), n_dropped and, with carry, `rest`: a struct of the other
    columns.

    Lines are compared without white space at their ends and with A to Z in
    lower case; those of fewer than `least_chars` characters then always stay.
    A null or empty text is one empty line and comes back empty. Rows sharing a
    doc_id count as one document; a null doc_id is the largest. An empty table
    gives an empty result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    carried = carry and bool(others)
    blocks, count = text_blocks(docs, F.struct(*others) if carried else None)
    bits, grouped = shard_bits(count), blocks.groupBy("block")

    def ask(table: pa.Table) -> pa.Table:
        lines = Lines(table, least_chars)
        hashes, keys = lines.hashed()
        often = np.fromiter((len(lines.holders[k]) > 1 for k in keys), bool, len(keys))
        rows = [(s, hashes[p].tobytes(), often[p].tobytes()) for s, p in by_shard(hashes, bits)]
        return pa.table(
            [
                pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.binary()),
            ],
            ["block", "shard", "keys", "often"],
        )

    def suspect(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        bloom = Bloom(sum(map(len, keys)))
        for k, often in zip(keys, table["often"].to_pylist()):
            bloom.add(k, np.frombuffer(often, bool))
        found = [np.packbits(bloom.repeated(k)).tobytes() for k in keys]
        return table.select(["block", "shard"]).append_column("found", pa.array(found, pa.binary()))

    def confirm(table: pa.Table, answers: pa.Table) -> pa.Table:
        lines = Lines(table, least_chars)
        hashes, keys = lines.hashed()
        found = np.zeros(len(keys), bool)
        shards = dict(by_shard(hashes, bits))
        for shard, packed in zip(answers["shard"].to_pylist(), answers["found"].to_pylist()):
            part = shards[shard]
            found[part] = np.unpackbits(np.frombuffer(packed, np.uint8), count=part.stop - part.start)
        sent = [keys[i] for i in np.flatnonzero(found)]
        return pa.table(
            [
                pa.array([table["block"][0].as_py()] * len(sent), pa.int64()),
                pa.array(sent, pa.binary()),
                pa.array([len(lines.holders[k]) for k in sent], pa.int64()),
                pa.array([max(lines.holders[k]) for k in sent], pa.int64()),
            ],
            ["block", "line", "docs", "last"],
        )

    def finish(table: pa.Table, shared: pa.Table) -> pa.Table:
        keeper = dict(zip(shared["line"].to_pylist(), shared["keeper"].to_pylist()))
        lines = Lines(table, least_chars)
        texts, dropped = [], []
        for doc, text, keys in zip(lines.docs, lines.texts, lines.keys):
            kept = [line for line, key in zip(text, keys) if key is None or keeper.get(key, doc) == doc]
            texts.append(b"\n".join(kept))
            dropped.append(len(text) - len(kept))
        columns = {
            "doc_id": table["doc_id"],
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_lines": pa.array([len(t) for t in lines.texts], pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()),
        }
        return pa.table(columns | ({"rest": table["rest"]} if carried else {}))

    suspects = (
        grouped.applyInArrow(ask, "block long, shard long, keys binary, often binary")
        .groupBy("shard")
        .applyInArrow(suspect, "block long, shard long, found binary")
    )
    counted = grouped.cogroup(suspects.groupBy("block")).applyInArrow(
        confirm, "block long, line binary, docs long, last long"
    )
    same = Window.partitionBy("line")  # a row for each block at most
    shared = (
        counted.select("block", "line", F.sum("docs").over(same).alias("n"), F.max("last").over(same).alias("keeper"))
        .filter(F.col("n") >= least_docs)
        .drop("n")
    )
    schema = "doc_id long, text string, n_lines long, n_dropped long"
    if carried:
        schema += f", rest {blocks.schema['rest'].dataType.simpleString()}"
    return grouped.cogroup(shared.groupBy("block")).applyInArrow(finish, schema)
