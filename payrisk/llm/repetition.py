"""Rejection of texts that repeat themselves, by the suffix array of their words.

Suffixes are sorted by prefix doubling, many texts at a time. Neighbours in that
order share the longest common prefixes, whose intervals are the maximal
repeated word sequences. A text fails if these cover too much of it or if one of
them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.wordhash import Words, covered, mix, split_words, utf8, window_hashes, windows_inside

SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 4 << 20


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts of about `size` bytes together."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and the number of each key's group in that order."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new) - 1
    return order, rank


def longest_repeats(words: Words, least: int) -> np.ndarray:
    """For each word, the length of the longest sequence from there on that the
    same text holds at another place too; 0 if that is shorter than `least`."""
    size = len(words.start)
    out = np.zeros(size, np.int64)
    inside = np.flatnonzero(windows_inside(words.bounds, least))
    if not len(inside):
        return out
    owner = words.owner
    keys = mix(window_hashes(words.hashes(), least)[inside] + owner[inside].astype(np.uint64))
    _, rank = _ranks(keys)
    at = inside[np.bincount(rank)[rank] > 1]
    # Sort the suffixes that start with a repeated window; all others are unique.
    rank = _ranks(keys[np.bincount(rank)[rank] > 1])[1]
    levels, length, order = [], least, np.argsort(rank, kind="stable")
    place = np.full(size + 1, -1, np.int64)
    place[at] = np.arange(len(at))
    while len(at):
        levels.append((length, rank))
        after = place[np.minimum(at + length, size)]
        follow = np.where(after >= 0, rank[after], -1 - np.arange(len(at)))
        follow[after >= 0] += 0
        order = np.lexsort([follow, rank])
        new = np.ones(len(at), bool)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (follow[order][1:] != follow[order][:-1])
        if new.all():
            break
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(new) - 1
        length *= 2
    if not len(at):
        return out
    # Longest common prefix of neighbours: take each doubled length that still agrees.
    one, two = at[order[:-1]], at[order[1:]]
    common = np.zeros(len(one), np.int64)
    hashes = words.hashes()
    for length, rank in reversed(levels):
        a, b = place[np.minimum(one + common, size)], place[np.minimum(two + common, size)]
        common += length * ((a >= 0) & (b >= 0) & (rank[a] == rank[b]))
    for _ in range(least - 1):  # the last words, fewer than a window
        a, b = one + common, two + common
        fits = (a < words.bounds[owner[one] + 1]) & (b < words.bounds[owner[two] + 1]) & (common > 0)
        same = fits.copy()
        same[fits] = hashes[a[fits]] == hashes[b[fits]]
        if not same.any():
            break
        common += same
    np.maximum.at(out, one, common)
    np.maximum.at(out, two, common)
    return out


def _spans(lengths: np.ndarray) -> np.ndarray:
    """Positions covered by a span of the given length from each position on."""
    reach = np.maximum.accumulate(np.arange(len(lengths)) + lengths)
    return reach > np.arange(len(lengths))


def _per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges])


def measure(texts: list[bytes], least: int, least_repeat: int) -> dict[str, np.ndarray]:
    """Counts for each text: see repetition_rules."""
    words = split_words(texts)
    size = len(words.start)
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x80] = kind[0xC0:] = 1  # first byte of a character in a word
    kind[:0x09] = kind[0x0E:0x20] = 1
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    found = longest_repeats(words, 1)  # from single words on, so that suffixes stand in the order of their words
    repeats = np.where(found >= least_repeat, found, 0)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.owner, repeats)
    return {
        "n_words": np.diff(words.bounds).astype(np.int64),
        "word_chars": _per_text(kind[words.buffer], edges),
        "n_symbols": _per_text(symbol[words.buffer], edges),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _per_text(covered(found >= least, least, size), words.bounds),
        "n_covered": _per_text(_spans(repeats), words.bounds),
        "longest_repeat": longest,
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")


def repetition_rules(
    docs: DataFrame,
    least: int = 5,
    least_words: int = 10,
    most_repeated: float = 0.2,
    least_repeat: int = 3,
    most_covered: float = 0.3,
    longest: int = 100,
) -> DataFrame:
    """Judge each text of docs (doc_id, text) by how much it repeats itself.

    Returns a row per row with doc_id and the counts
      n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>),
      n_dup_lines (lines with a word that equal an earlier line),
      n_repeat_words (words in `least`-word windows found more than once),
      n_covered (words in maximal repeated sequences of `least_repeat` words or
      more), longest_repeat (words of the longest of these, or 0);
    base_failed: fewer than `least_words` words, or a greater share than
    `most_repeated` in repeated windows; kept: base passed, at most the share
    `most_covered` covered, and no repeat longer than `longest` words. Short
    repeats catch templates with a changing word, which hold no repeated window.

    Null and empty texts have no words and fail. Rows are judged on their own,
    so repeated rows get equal results. An empty table gives an empty result.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for part in slices(texts):
                counts = measure(texts[part], least, least_repeat)
                rows = part.stop - part.start
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(part.start, rows)} | counts)

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
    repeated = F.col("n_repeat_words") > most_repeated * F.col("n_words")
    failed = (F.col("n_words") < least_words) | repeated
    fine = (F.col("n_covered") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return counted.withColumns({"base_failed": failed, "kept": ~failed & fine})
