"""Packing of tokenized examples into training sequences without padding.

Vector bin packing: a sequence has room for so many tokens, segments and tokens
that bear loss. The example whose needs point most in the direction of the room
left (the largest dot product) goes in next. When none fits whole, one is cut to
fill the sequence. What cannot be filled is cut into lengths of powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.memory import release_freed
from payrisk.llm.tokens import word_ids
from payrisk.llm.wordhash import utf8

POOL = 1024
TOKEN_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


Piece = tuple[int, int, int]  # example number, first token, tokens


class Packer:
    """Packs examples given as (number, tokens, tokens before the first with loss)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.cap = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.number = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)
        self.need = np.zeros((0, 3))

    def add(self, number: np.ndarray, tokens: np.ndarray, quiet: np.ndarray) -> None:
        some = tokens > 0
        need = np.stack([tokens, np.ones(len(tokens)), np.maximum(tokens - quiet, 0)], 1)
        self.number = np.concatenate([self.number, number[some]])
        self.start = np.concatenate([self.start, np.zeros(int(some.sum()), np.int64)])
        self.need = np.concatenate([self.need, need[some].astype(float)])

    def _cut(self, room: np.ndarray) -> tuple[int, int]:
        """The longest example, and how many of its first tokens fit."""
        i = int(self.need[:, 0].argmax())
        quiet = self.need[i, 0] - self.need[i, 2]
        return i, int(min(self.need[i, 0], room[0], quiet + room[2]))

    def sequences(self, last: bool) -> Iterator[list[Piece]]:
        """Full sequences; with last, also those for all that is left."""
        while len(self.need) and (last or self.need[:, 0].sum() >= 2 * self.cap[0]):
            room, pieces = self.cap.copy(), []
            while len(self.need) and room.min() >= 1:
                fits = (self.need <= room).all(1)
                if fits.any():
                    i = int(np.where(fits, self.need @ (room / self.cap**2), -1).argmax())
                    take = int(self.need[i, 0])
                else:
                    i, take = self._cut(room)
                    if not take:
                        break
                quiet = self.need[i, 0] - self.need[i, 2]
                pieces.append((int(self.number[i]), int(self.start[i]), take))
                room -= [take, 1, max(0.0, take - quiet)]
                if take == self.need[i, 0]:
                    keep = np.arange(len(self.need)) != i
                    self.number, self.start, self.need = self.number[keep], self.start[keep], self.need[keep]
                else:
                    self.start[i] += take
                    self.need[i] -= [take, 0, max(0.0, take - quiet)]
            yield from powers_of_two(pieces, self.limits.tokens)


def powers_of_two(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The pieces as one full sequence, or as sequences of powers of two."""
    left = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while left:
        size = full if left == full else 1 << (left.bit_length() - 1)
        out, room = [], size
        while room:
            number, start, tokens = pieces.pop()
            take = min(room, tokens)
            out.append((number, start, take))
            if take < tokens:
                pieces.append((number, start + take, tokens - take))
            room -= take
        left -= size
        yield out


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, limits: Limits = Limits()) -> DataFrame:
    """Tokenize the texts of docs (doc_id, text) and pack them into sequences.

    vocabulary: a `tokenizers` JSON file that drops white space, read on the
    driver; by default word_bpe_49k.json in the folder TOKENIZER_DIR. Each text
    is followed by end_id; all its tokens bear loss.

    Returns a row per piece: doc_id, start (tokens of the document before it),
    length, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (in the sequence). Every sequence has limits.tokens
    tokens or a power of two of them, so none needs padding.

    Null and empty texts have only the end id. Each row is packed on its own,
    whether or not its doc_id is null or repeated. An empty table gives an empty
    result. Tasks pack what they read, without a shuffle.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed()  # what earlier tasks left, before the word table grows
        lookup, packer = word_ids(words.value), Packer(limits)
        end, sequence = end_id.to_bytes(TOKEN_BYTES, "little"), TaskContext.get().partitionId() << 32
        held: dict[int, tuple[int | None, bytes]] = {}
        count = 0

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for pieces in packer.sequences(last):
                offset = 0
                for number, start, length in pieces:
                    doc, ids = held[number]
                    part = ids[start * TOKEN_BYTES : (start + length) * TOKEN_BYTES]
                    out.append((doc, start, length, part, len(ids) // TOKEN_BYTES, sequence, offset))
                    offset += length
                sequence += 1
            if out:
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
            left = set(packer.number.tolist())
            for number in [n for n in held if n not in left]:
                del held[number]

        for batch in batches:
            for at in range(0, len(batch), POOL):
                part = batch.slice(at, POOL)
                new = [lookup.text(t) + end for t in utf8(part["text"])]
                numbers = np.arange(count, count + len(new))
                held.update(zip(numbers.tolist(), zip(part["doc_id"].to_pylist(), new)))
                count += len(new)
                packer.add(numbers, np.array([len(i) // TOKEN_BYTES for i in new]), np.zeros(len(new)))
                yield from rows(last=False)
            release_freed()
        yield from rows(last=True)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
