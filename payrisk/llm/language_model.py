"""Likelihood of each text under a hidden Markov model of the corpus.

Word counts are gathered over all training texts and sent back to the documents
that use the words. The model's symbols are the frequent words, whose number the
frequency bound limits, and classes of rare words by their last letters.
Baum-Welch counts of all training texts, summed across partitions, train it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.blocks import by_shard, shard_bits, text_blocks
from payrisk.llm.components import checkpointed
from payrisk.llm.markov import HiddenMarkov, maximise
from payrisk.llm.repetition import slices
from payrisk.llm.wordhash import mix, split_words, utf8

STATES = 8
#: Words with at least this share of all words are symbols of their own: 50,000 at most.
FREQUENT = 2e-5
CLASSES = 1024
END = np.uint64(0x656E64)

SUMMARY = "tokens long, types long, frequent array<struct<word:long,kind:int,seen:long>>, kinds array<struct<kind:int,seen:long,types:long,single:long>>"


def read_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each word, each text followed by the end, and bounds."""
    words = split_words(texts, lower=True)
    tail = np.zeros(len(words.start), np.uint64)
    for i in (1, 2, 3):
        last = np.maximum(words.end - i, words.start)
        tail = (tail << np.uint64(8)) | words.buffer[last]
    where = words.bounds[1:]
    hashes = np.insert(words.hashes(), where, END)
    kinds = np.insert((mix(tail) % np.uint64(CLASSES)).astype(np.int32), where, 0)
    return hashes, kinds, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class Vocabulary:
    """Symbols of the model: frequent words in order of hash, then the classes,
    then unknown words."""

    tokens: int
    types: int
    words: np.ndarray
    seen: np.ndarray
    kind_seen: np.ndarray
    kind_types: np.ndarray
    kind_single: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        counts = np.concatenate([self.seen, self.kind_seen, [0]]) + 0.5
        return counts / counts.sum()

    @property
    def single(self) -> np.ndarray:
        """Share of each symbol's occurrences by words that occur once."""
        return np.concatenate([self.seen == 1, self.kind_single / np.maximum(self.kind_seen, 1), [0]])

    def symbols(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words) + kinds)


def _ask(bits: int):
    def ask(table: pa.Table) -> pa.Table:
        """Each distinct word of a block with its count in training texts."""
        hashes, kinds, bounds = read_words(utf8(table["text"]))
        learn = np.repeat(table["rest"].combine_chunks().field("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
        keys, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        count, kind = np.bincount(number, learn, len(keys)).astype(np.uint32), kinds[first].astype(np.uint16)
        rows = [(s, keys[p].tobytes(), count[p].tobytes(), kind[p].tobytes()) for s, p in by_shard(keys, bits)]
        columns = [pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(4)]
        return pa.table([pa.array([table["block"][0].as_py()] * len(rows), pa.int64()), *columns], ["block", "shard", "keys", "count", "kind"])

    return ask


def _count(table: pa.Table) -> pa.Table:
    """Total count of each word of a shard, for each block; and a summary row."""
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    words, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    seen = np.bincount(number, np.concatenate([np.frombuffer(c, np.uint32) for c in table["count"].to_pylist()])).astype(np.int64)
    kind = np.concatenate([np.frombuffer(k, np.uint16) for k in table["kind"].to_pylist()])[first]
    back = [seen[n].tobytes() for n in np.split(number, np.cumsum([len(k) for k in keys])[:-1])]
    often = np.flatnonzero((seen >= FREQUENT * seen.sum()) & (seen > 0))
    summary = {
        "tokens": int(seen.sum()),
        "types": int((seen > 0).sum()),
        "frequent": [
            {"word": w, "kind": k, "seen": n}
            for w, k, n in zip(words[often].view(np.int64).tolist(), kind[often].tolist(), seen[often].tolist())
        ],
        "kinds": [
            {"kind": i, "seen": int(a), "types": int(b), "single": int(c)}
            for i, (a, b, c) in enumerate(
                zip(*(np.bincount(kind, w, CLASSES) for w in (seen, seen > 0, seen == 1)))
            )
            if b
        ],
    }
    schema = pa.schema(
        [
            ("block", pa.int64()),
            ("shard", pa.int64()),
            ("seen", pa.binary()),
            ("tokens", pa.int64()),
            ("types", pa.int64()),
            ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("kind", pa.int32()), ("seen", pa.int64())]))),
            (
                "kinds",
                pa.list_(pa.struct([("kind", pa.int32()), ("seen", pa.int64()), ("types", pa.int64()), ("single", pa.int64())])),
            ),
        ]
    )
    rows = [{"block": b, "shard": s, "seen": c} for b, s, c in zip(table["block"].to_pylist(), table["shard"].to_pylist(), back)]
    return pa.Table.from_pylist([*rows, {"shard": rows[0]["shard"], **summary}], schema)


def _vocabulary(counted: DataFrame) -> Vocabulary:
    """The frequent words and class totals: at most 1 / FREQUENT and CLASSES rows."""
    summary = counted.filter("block IS NULL")
    total = summary.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = total["tokens"] or 0, total["types"] or 0
    often = summary.select(F.inline("frequent")).filter(F.col("seen") >= FREQUENT * tokens).toPandas()
    kinds = summary.select(F.inline("kinds")).groupBy("kind").agg(F.sum("seen"), F.sum("types"), F.sum("single")).toPandas()
    per_kind = np.zeros((3, CLASSES))
    per_kind[:, kinds["kind"].to_numpy(int)] = kinds.iloc[:, 1:].to_numpy(float).T
    words, seen, kind = often["word"].to_numpy(np.int64).view(np.uint64), often["seen"].to_numpy(float), often["kind"].to_numpy(int)
    for row, weight in enumerate((seen, np.ones(len(seen)), seen == 1)):
        per_kind[row] -= np.bincount(kind, weight, CLASSES)
    if END not in words:
        words, seen = np.append(words, END), np.append(seen, 0.0)
    order = np.argsort(words)
    return Vocabulary(tokens, types, words[order], seen[order], *per_kind)


def _first_model(vocabulary: Vocabulary) -> HiddenMarkov:
    """Lasting states that say each word about as often as the corpus does."""
    rng = np.random.default_rng(11)
    emit = vocabulary.prior[:, None] * rng.gamma(2.0, 0.5, (len(vocabulary.prior), STATES))
    return HiddenMarkov(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), emit / emit.sum(0))


def _learned(df: DataFrame, task, size: int) -> np.ndarray:
    """Sum of the count rows that the tasks return: (size, STATES)."""
    names = [f"s{k}" for k in range(STATES)]
    rows = df.select("text").mapInArrow(task, "place int, " + ", ".join(f"{n} double" for n in names))
    total = rows.groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    out = np.zeros((size, STATES))
    out[total["place"].to_numpy(int)] = total[names].to_numpy(float)
    return out


def _as_rows(counts: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(counts.any(1))
    return pa.RecordBatch.from_pydict(
        {"place": some.astype(np.int32)} | {f"s{k}": np.ascontiguousarray(counts[some, k]) for k in range(STATES)}
    )


def train(docs: DataFrame, vocabulary: Vocabulary, parts: int = 16, rounds: int = 2) -> HiddenMarkov:
    """Train on all texts of docs by Baum-Welch counts summed across partitions.

    The states take shape while the texts are read once, in `parts` parts: after each
    the model is made anew from its counts and those before, which fade. Each of
    the further rounds reads all texts with one model."""
    context, prior = docs.sparkSession.sparkContext, vocabulary.prior
    held, size = context.broadcast(vocabulary), len(prior)

    def counts(texts: DataFrame, model: HiddenMarkov) -> np.ndarray:
        now = context.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + STATES + size, STATES))
            for batch in batches:
                texts = utf8(batch["text"])
                for part in slices(texts):
                    hashes, kinds, bounds = read_words(texts[part])
                    starts, moves, emits = now.value.expected_counts(held.value.symbols(hashes, kinds), bounds)
                    total += np.concatenate([starts[None], moves, emits])
            yield _as_rows(total)

        return _learned(texts, count, 1 + STATES + size)

    def model_of(total: np.ndarray) -> HiddenMarkov:
        return maximise(total[0], total[1 : 1 + STATES], total[1 + STATES :], prior, vocabulary.single)

    model, total = _first_model(vocabulary), np.zeros((1 + STATES + size, STATES))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))
    for i in range(parts):
        weight = (i + 1) ** -0.7
        total = (1 - weight) * total + weight * parts * counts(docs.where(part == i), model)
        model = model_of(total)
    for _ in range(rounds):
        model = model_of(counts(docs, model))
    return model


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each text of docs (doc_id, text) by a model of those where `learn`
    holds (null counts as true).

    Words are compared with A to Z in lower case; each text ends with one more
    token, the end. Returns a row per row: doc_id, learned (its learn), n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10 likelihood
    by smoothed word frequency) and score (by the hidden Markov model). Both
    treat all unknown words as one.

    Null and empty texts have only the end. Repeated rows count each time and
    score alike. Without training texts every token is unknown. An empty table
    gives an empty result.
    """
    flagged = docs.withColumn("learn", F.coalesce(learn, F.lit(True)))
    blocks, count = text_blocks(flagged, F.struct("learn"))
    bits, grouped = shard_bits(count), blocks.groupBy("block")
    asked = grouped.applyInArrow(_ask(bits), "block long, shard long, keys binary, count binary, kind binary")
    counted = checkpointed(
        asked.groupBy("shard").applyInArrow(_count, f"block long, shard long, seen binary, {SUMMARY}")
    )
    vocabulary = _vocabulary(counted)
    model = train(flagged.filter("learn").select("doc_id", "text"), vocabulary)
    held = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, model = held.value
        hashes, kinds, bounds = read_words(utf8(table["text"]))
        keys, number = np.unique(hashes, return_inverse=True)
        seen, shards = np.zeros(len(keys), np.int64), dict(by_shard(keys, bits))
        for shard, counts in zip(answers["shard"].to_pylist(), answers["seen"].to_pylist()):
            seen[shards[shard]] = np.frombuffer(counts, np.int64)
        seen = seen[number]
        symbols = known.symbols(hashes, kinds)
        rare = (symbols >= len(known.words)) & (seen > 0)
        own = np.zeros(len(seen))  # a rare word's share of its class
        own[rare] = np.log10((seen[rare] + 0.5) / (known.kind_seen + 0.5 * known.kind_types)[kinds[rare]])
        symbols[seen == 0] = len(model.emit) - 1
        base = np.log10((seen + 0.5) / (known.tokens + 0.5 * (known.types + 1)))
        tokens = np.diff(bounds)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "learned": table["rest"].combine_chunks().field("learn"),
                "n_tokens": tokens,
                "n_known": np.add.reduceat(seen > 0, bounds[:-1], dtype=np.int64),
                "train_tokens": np.full(len(tokens), known.tokens, np.int64),
                "base_score": np.add.reduceat(base, bounds[:-1]),
                "score": model.log10_likelihood(symbols, bounds) + np.add.reduceat(own, bounds[:-1]),
            }
        )

    return grouped.cogroup(counted.filter("block IS NOT NULL").select("block", "shard", "seen").groupBy("block")).applyInArrow(
        score,
        "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
