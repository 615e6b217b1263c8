"""Hashes of the words and word windows of many texts at once.

Texts are joined into one byte buffer, so each step below is a few numpy
passes over a block of documents instead of a Python loop over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])

SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: spreads differences over all bits."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


def utf8(texts: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


@dataclass
class Words:
    """Words of a list of texts, in order.

    buffer: the texts, each followed by a line feed; start, end: byte range of
    each word in it; bounds: text i has the words bounds[i] to bounds[i + 1].
    """

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            first = self.start[at]
            upto = max(at + 1, int(np.searchsorted(self.end, first + SEGMENT, "right")))
            size = int(self.end[upto - 1] - first)
            up, down = powers(max(size + 1, SEGMENT + 1))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.buffer[first : first + size]] * up[:size], out=sums[1:])
            start, end = self.start[at:upto] - first, self.end[at:upto] - first
            out[at:upto] = (sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)
            at = upto
        return mix(out)


def split_words(texts: list[bytes], separators: bytes = ASCII_SPACE, lower: bool = False) -> Words:
    """Words between the separator bytes; lower: with A to Z in lower case."""
    buffer = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        buffer = table[buffer]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[buffer]
    edge = np.flatnonzero(word[1:] != word[:-1]) + 1
    if len(word) and word[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(buffer, start, end, np.searchsorted(start, ends))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position on, where that many follow."""
    size = max(0, len(hashes) - length + 1)
    total = np.zeros(size, np.uint64)
    for i in range(length if size else 0):
        total *= _WINDOW_BASE
        total += hashes[i : i + size]
    return mix(total)


def windows_inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the window from each position on lies within one text."""
    n = int(bounds[-1])
    last = np.repeat(bounds[1:], np.diff(bounds))
    return (np.arange(n) + length <= last)[: max(0, n - length + 1)]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Positions covered by windows of `length` that begin where `starts` is true."""
    steps = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(starts)
    np.add.at(steps, at, 1)
    np.subtract.at(steps, at + length, 1)
    return np.cumsum(steps[:-1]) > 0
