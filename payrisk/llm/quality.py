"""A document quality classifier learned from labelled texts.

Words and their character sequences are hashed to learned vectors. The mean of a
text's vectors goes through a softmax over the two labels. Because that mean is
linear, a trained model scores with one number per vector: its share of the
difference between the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.repetition import slices
from payrisk.llm.wordhash import ASCII_SPACE, split_words, utf8, windows_inside

BUCKET_BITS = 17
GRAMS = (3, 4)

LABELLED = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("quality", pa.int32())])

#: Added to the number of buckets when averaging, so that a few words say little.
CALM = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of every word, of every pair of neighbouring words, and of every
    run of 3 or 4 bytes in or at the edge of a word. For each kind: the buckets,
    and where each text's begin and end. A pair counts by the difference of its
    words' hashes, so that all words said twice in a row share a bucket."""
    words, shift = split_words(texts), np.uint64(64 - BUCKET_BITS)
    hashes, edges = words.hashes(), np.cumsum([0, *(len(t) + 1 for t in texts)])
    pair = np.flatnonzero(windows_inside(words.bounds, 2))
    kinds = [
        ((hashes >> shift).view(np.int64), words.bounds),
        (((hashes[pair + 1] - hashes[pair]) * _SPREAD >> shift).view(np.int64), np.searchsorted(pair, words.bounds)),
    ]
    space = np.zeros(256, bool)
    space[list(ASCII_SPACE)] = True
    gap = space[words.buffer]
    value = np.where(gap, np.uint8(32), words.buffer).astype(np.uint32)
    for size in GRAMS:
        n = max(0, len(value) - size + 1)
        gram, inner = np.zeros(n, np.uint32), np.ones(n, bool)
        for i in range(size):
            gram = (gram << np.uint32(8)) | value[i : i + n]
            if 0 < i < size - 1:
                inner &= ~gap[i : i + n]
        at = np.flatnonzero(inner)
        kinds.append((((gram[at] + np.uint64(size)) * _SPREAD >> shift).view(np.int64), np.searchsorted(at, edges)))
    return kinds


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of the good label: `bias` plus the mean of `weight` over the buckets."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for part in slices(texts, 1 << 20):
            total, count = 0.0, CALM
            for buckets, bounds in features(texts[part]):
                sums = np.concatenate([[0.0], np.cumsum(self.weight[buckets], dtype=np.float64)])
                total, count = total + np.diff(sums[bounds]), count + np.diff(bounds)
            odds = self.bias + total / count
            out[part] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return out


def train(texts: list[bytes], good: np.ndarray, size: int = 8, epochs: int = 8, rate: float = 20.0) -> QualityModel:
    """Learn the vectors and the softmax by stochastic gradient descent, one text
    at a time, with a rate that falls to zero. Both labels weigh the same. With
    fewer than two labels seen, every text scores the share of good ones."""
    share = float(np.mean(good)) if len(good) else 0.5
    if share in (0.0, 1.0) or not len(good):
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 40.0 * (2 * share - 1))
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    examples = []
    for part in slices(texts, 1 << 20):
        kinds = features(texts[part])
        for i in range(part.stop - part.start):
            every = np.concatenate([buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in kinds])
            which, count = np.unique(every, return_counts=True)
            examples.append((which.astype(np.int32), (count / (len(every) + CALM)).astype(np.float32)))
    weigh = np.where(good, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            which, count = examples[i]
            mean = count @ vectors[which]
            odds = mean @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[int(good[i])] -= 1
            now = np.float32((1 - step / steps) * weigh[i])
            pull = output @ error
            output -= 0.5 * now * np.outer(mean, error)
            bias -= 0.05 * now * error
            vectors[which] -= (rate * now * count)[:, None] * pull
            step += 1
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fold(doc_id: Column) -> Column:
    """One of five folds by doc_id; fold 0 is held out from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Train on labelled rows (labels: doc_id, quality 0 or 1) outside fold 0.

    One task trains on at most `most` rows, chosen by a hash of doc_id, each with
    its whole text: the bound on that task's memory. Rows without a label, an id
    or a text are left out. Without any, every text scores one half.
    """
    known = labels.filter("quality IN (0, 1)").filter(fold(F.col("doc_id")) != 0)
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, LABELLED)
        model = train(utf8(held["text"]), held["quality"].to_numpy().astype(bool))
        yield pa.RecordBatch.from_pydict({"weight": [model.weight.tobytes()], "bias": [model.bias]})

    ordered = rows.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
    ordered = ordered.repartition(1).sortWithinPartitions("doc_id", "quality", "text")
    learned = ordered.mapInArrow(learn, "weight binary, bias double").first()
    if learned is None:
        return train([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(learned["weight"], np.float32), learned["bias"])


def quality_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """docs with a column for the probability of the good label, from the whole
    text alone. Null and empty texts score alike: by the model's bias."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(held.value.scores(utf8(text)))

    return docs.withColumn(column, score("text"))
