"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Moderators confirm toxic texts, but nobody confirms that the rest is clean. The
unlabelled texts therefore count as a mixture: with a share `prior` of toxic
texts in it, the risk of calling clean text toxic is the risk over all texts less
the toxic share of it. No classifier has a negative risk, so where that difference
falls below zero, the model has begun to learn the texts by heart and steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.quality import fold
from payrisk.llm.repetition import slices
from payrisk.llm.wordhash import split_words, utf8

BUCKET_BITS = 18

#: ASCII characters other than letters and digits.
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

#: How many standard deviations a word's count in toxic texts must lie off its share in all
#: texts to enter the model. Most words are in a few texts only, and would be learned by heart.
TELLING = 4.0


def word_sets(texts: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words, and where each text's begin and
    end. known: the buckets to look at; others are left out."""
    words = split_words(texts, NOT_WORD, lower=True)
    bucket = (words.hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    owner = words.owner.astype(np.int64)
    if known is not None:
        seen = known[bucket]
        bucket, owner = bucket[seen], owner[seen]
    both = np.unique((owner << BUCKET_BITS) | bucket)
    bounds = np.searchsorted(both >> BUCKET_BITS, np.arange(len(texts) + 1))
    return both & ((1 << BUCKET_BITS) - 1), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a toxic text: `bias` plus the weights of its distinct words."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        out, known = np.empty(len(texts)), self.weight != 0
        for part in slices(texts, 1 << 20):
            buckets, bounds = word_sets(texts[part], known)
            out[part] = _chance(self.bias + _sums(self.weight[buckets], bounds))
        return out


def _telling(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets that toxic texts have clearly more or less often than all texts."""
    counts = []
    for kind in (toxic, ~toxic):
        held = np.concatenate([texts[i] for i in np.flatnonzero(kind)])
        counts.append(np.bincount(held, minlength=1 << BUCKET_BITS))
    ratio = toxic.sum() / (~toxic).sum()
    expected = counts[1] * ratio
    return np.abs(counts[0] - expected) > TELLING * np.sqrt(expected * (1 + ratio) + 1)


def train(
    texts: list[np.ndarray], toxic: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.02
) -> ToxicityModel:
    """Learn from texts given as distinct word buckets: toxic ones are confirmed,
    the others a mixture with a share `prior` of toxic ones.

    Minimises prior * loss(toxic as toxic) + max(0, loss(mixture as clean) -
    prior * loss(toxic as clean)) with the logistic loss, by gradient steps over
    all texts. Without texts of both kinds, every text scores the prior."""
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weight, bias = np.zeros(1 << BUCKET_BITS), float(np.log(prior / (1 - prior)))
    if toxic.all() or not toxic.any():
        return ToxicityModel(weight.astype(np.float32), bias)
    telling = np.flatnonzero(_telling(texts, toxic))
    place = np.full(len(weight), -1)
    place[telling] = np.arange(len(telling))
    kinds = []
    for kind in (toxic, ~toxic):
        held = [place[texts[i]] for i in np.flatnonzero(kind)]
        held = [h[h >= 0] for h in held]
        kinds.append((np.concatenate(held), np.cumsum([0, *map(len, held)])))
    value = np.append(np.zeros(len(telling)), bias)
    mean, square = np.zeros(len(value)), np.zeros(len(value))
    for step in range(1, rounds + 1):
        odds = [value[-1] + _sums(value[words], ends) for words, ends in kinds]
        chance = [_chance(o) / len(o) for o in odds]
        as_toxic, as_clean = prior * (chance[0] - 1 / len(odds[0])), [-prior * chance[0], chance[1]]
        if np.logaddexp(0, odds[1]).mean() < prior * np.logaddexp(0, odds[0]).mean():
            pull = [-as_clean[0], -as_clean[1]]
        else:
            pull = [as_toxic + as_clean[0], as_clean[1]]
        slope = 1e-4 * np.append(value[:-1], 0)
        for (words, ends), p in zip(kinds, pull):
            slope[:-1] += np.bincount(words, np.repeat(p, np.diff(ends)), len(telling))
            slope[-1] += p.sum()
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        value -= rate * (1 - (step - 1) / rounds) * move
    weight[telling] = value[:-1]
    return ToxicityModel(weight.astype(np.float32), float(value[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, most: int = 8000, most_words: int = 40_000_000
) -> ToxicityModel:
    """Train on docs (doc_id, text) whose labels (doc_id, toxic) say toxic = 1, and
    on a sample of all docs without their labels; fold 0 is held out.

    prior: the share of toxic texts among all; by default that of the labels. The
    sample has at most `most` texts of either kind, chosen by a hash of doc_id,
    each with its whole text. One task trains on their distinct words, on at most
    `most_words` of them together. Rows without an id or a text are left out. A
    text labelled both ways counts as toxic.
    """
    known = labels.filter("toxic IN (0, 1)").filter(fold(F.col("doc_id")) != 0)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    confirmed = known.filter("toxic = 1").select("doc_id", F.lit(True).alias("toxic")).orderBy(order).limit(most)
    every = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").filter(fold(F.col("doc_id")) != 0)
    mixture = every.select("doc_id", F.lit(False).alias("toxic")).orderBy(order).limit(most)
    chosen = F.broadcast(confirmed.unionByName(mixture))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], utf8(batch["text"])
            for part in slices(texts, 1 << 20):
                buckets, bounds = word_sets(texts[part])
                rows += [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(rows, pa.binary())], ["doc_id", "toxic", "words"]
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, room = [], [], most_words
        for batch in batches:
            for row, sure in zip(batch["words"].to_pylist(), batch["toxic"].to_pylist()):
                room -= len(row) // 4
                if room >= 0:
                    texts.append(np.frombuffer(row, np.int32))
                    toxic.append(sure)
        model = train(texts, np.array(toxic, bool), prior)
        yield pa.RecordBatch.from_pydict({"weight": [model.weight.tobytes()], "bias": [model.bias]})

    rows = every.select("doc_id", "text").join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text")
    seen = rows.mapInArrow(words, "doc_id long, toxic boolean, words binary")
    ordered = seen.repartition(1).sortWithinPartitions(order, "toxic", "words")
    learned = ordered.mapInArrow(learn, "weight binary, bias double").first()
    if learned is None:
        return train([], np.zeros(0, bool), prior)
    return ToxicityModel(np.frombuffer(learned["weight"], np.float32), learned["bias"])


def toxicity_score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """docs with a column for the probability of a toxic text, from the whole text
    alone; a column of that name is replaced. Null and empty texts score alike: by
    the model's bias."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(held.value.scores(utf8(text)))

    return docs.withColumn(column, score("text"))
