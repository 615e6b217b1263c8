"""Near-duplicate documents: groups linked by the overlap of their word shingles.

Circulant MinHash needs two permutations only. The first scatters the shingles;
the second, circularly shifted by one more place each time, gives all coordinates
of the signature. Signatures that agree in a band make candidates, whose links
are confirmed on the full shingle sets.

No pairs are listed. Documents with equal sets are represented by one of them.
Candidates are gathered into clusters, and a cluster is linked up inside tasks of
bounded size: a document is only compared with those not yet in its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.components import checkpointed, connected_components
from payrisk.llm.memory import release_freed
from payrisk.llm.repetition import slices
from payrisk.llm.wordhash import mix, split_words, utf8, window_hashes

#: Coordinates in a band, and how often a pair just similar enough may share no band.
ROWS, MISSED = 6, 1e-6
RUN = 1 << 15

#: Shingles that one task compares at a time, and documents of a cluster that all its tasks hold.
PART_SHINGLES = 1 << 20
PILOTS = 16


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles. A text with fewer words
    has one shingle: all its words. One without words has none."""
    split = split_words(texts, lower=True)
    hashes = split.hashes()
    windows = window_hashes(hashes, words)
    out = []
    for a, b in zip(split.bounds.tolist(), split.bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(windows[a : b - words + 1]))
        else:
            out.append(window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return out


def set_name(shingles: np.ndarray) -> str | None:
    """A 128-bit digest of a set; null for the empty one."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def _permute(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        if factor != 1:
            np.multiply(x, np.uint32(factor), out=x)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Circulant MinHash signatures, one row per non-empty set."""
    out = np.empty((len(sets), size), np.uint32)
    starts = np.cumsum([0, *map(len, sets)])
    first = 0
    while first < len(sets):
        upto = max(first + 1, int(np.searchsorted(starts, starts[first] + RUN, "right")) - 1)
        scattered = mix(np.concatenate(sets[first:upto])).astype(np.uint32)
        x, spare, at = np.empty_like(scattered), np.empty_like(scattered), starts[first:upto] - starts[first]
        for shift in range(size):
            np.add(scattered, np.uint32(shift), out=x)
            out[first:upto, shift] = np.minimum.reduceat(_permute(x, spare), at)
        first = upto
    return out


def bands_for(percent: int) -> int:
    """Bands needed to find a pair at this similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1


def _describe(words: int, count: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for part in slices(texts):
                sets = shingle_sets(texts[part], words)
                one = {set_name(s): s for s in sets if len(s)}  # a signature for each distinct set
                bands = {}
                if one:
                    rows = signatures(list(one.values()), count * ROWS).reshape(len(one), count, ROWS)
                    total = np.arange(count, dtype=np.uint64) * np.ones((len(one), 1), np.uint64)
                    for r in range(ROWS):
                        total = mix(total + rows[:, :, r])
                    bands = dict(zip(one, total.view(np.int64).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.start, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_name(s) for s in sets], pa.string()),
                        pa.array([bands.get(set_name(s)) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "same", "bands"],
                )
            release_freed()

    return describe


class Overlaps:
    """Shingle sets of some documents, compared one with many at a time."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.size = np.array([len(s) for s in sets], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        values, self.number = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), bool)
        self.all = np.arange(len(sets))
        self.take(self.all)

    def take(self, others: np.ndarray) -> None:
        """Compare with these from now on."""
        self.others = others
        if len(others) == len(self.all):
            self.held = self.number
        else:
            self.held = np.concatenate([self.number[self.start[i] : self.start[i + 1]] for i in others] or [self.all[:0]])
        self.at = np.cumsum(self.size[others]) - self.size[others]

    def linked(self, one: int) -> np.ndarray:
        """Which of the others are similar enough to this document."""
        mine = self.number[self.start[one] : self.start[one + 1]]
        self.mark[mine] = True
        common = np.add.reduceat(self.mark[self.held], self.at, dtype=np.int64)
        self.mark[mine] = False
        return 100 * common >= self.percent * (self.size[one] + self.size[self.others] - common)


def link_up(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the documents into their components: breadth first, each
    compared only with those not reached yet."""
    overlaps, links, left = Overlaps(sets, percent), [], np.arange(len(docs))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        overlaps.take(left)
        while queue and len(left):
            one = queue.pop()
            near = overlaps.linked(one)
            if near.any():
                links += [(int(docs[one]), int(docs[i])) for i in left[near]]
                queue += left[near].tolist()
                left = left[~near]
                overlaps.take(left)
    return links


def cross_links(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links from the stray documents of the table to those of other components,
    one for each component that a stray is similar to."""
    docs, label = table["node"].to_numpy(), table["label"].to_numpy()
    overlaps, links = Overlaps(_sets(table), percent), []
    for one in np.flatnonzero(table["stray"].to_numpy(zero_copy_only=False)):
        near = np.flatnonzero(overlaps.linked(one) & (label != label[one]))
        links += [(int(docs[one]), int(docs[near[i]])) for i in np.unique(label[near], return_index=True)[1]]
    return links


def _sets(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]


def _as_links(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _clustered(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Cluster members with the part each belongs to: (node, same, n, cluster, parts, part)."""
    members = clusters.join(classes.select(F.col("first").alias("node"), "same", "n"), "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts"))
    placed = members.join(parts, "component").withColumnRenamed("component", "cluster")
    return placed.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))


def _links_across(large: DataFrame, joined: DataFrame, sets_of, percent: int) -> DataFrame:
    """Links between the parts of large clusters: what is still apart from its
    cluster's main component is compared with all of the cluster."""
    label = F.coalesce("component", "node").alias("label")
    labelled = large.join(joined, "node", "left").select("node", "same", "n", "cluster", "part", label)
    size = labelled.groupBy("cluster", "label").agg(F.count("*").alias("size"))
    main = size.groupBy("cluster").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    apart = labelled.join(main, "cluster").withColumn("stray", F.col("label") != F.col("main"))
    strays = apart.filter("stray").groupBy("cluster").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("groups"))
    apart = checkpointed(apart.join(strays, "cluster"))
    own = apart.filter("stray").withColumn("group", F.pmod(F.xxhash64("node"), "groups"))
    parts = apart.select("cluster", F.col("part").alias("other")).distinct()
    meeting = ["node", "same", "label", "cluster", "group", "part", "stray"]
    asked = own.join(parts, "cluster").withColumn("part", F.col("other")).select(meeting)
    met = apart.withColumns({"group": F.explode(F.sequence(F.lit(0), F.col("groups") - 1)), "stray": F.lit(False)})
    return checkpointed(
        sets_of(apart)
        .join(asked.unionByName(met.select(meeting)), ["node", "same"])
        .groupBy("cluster", "group", "part")
        .applyInArrow(lambda t: _as_links(cross_links(t, percent)), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard
    similarity of at least `percent` per cent, directly or through others.

    docs needs doc_id and text. Returns a row per doc_id: doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether that is
    the document itself).

    Words are compared with A to Z in lower case. Null and empty texts have no
    shingles and stay alone. Rows repeated under one doc_id give one row: the
    one with the most shingles speaks for the document. Rows without a doc_id
    are left out. An empty table gives an empty result.
    """
    some = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    described = some.mapInArrow(
        _describe(words, bands_for(percent)), "doc_id long, n_shingles long, same string, bands array<long>"
    )
    described = checkpointed(
        described.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "same", "bands")).alias("d")).select("doc_id", "d.*")
    )
    classes = described.filter("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )

    # Candidates: distinct sets that share a band, gathered into clusters.
    banded = classes.select("first", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("hub"), F.count("*").alias("m")).filter("m > 1")
    near = banded.join(hubs, "band").select(F.col("first").alias("a"), F.col("hub").alias("b"))
    members = checkpointed(_clustered(classes, connected_components(near)))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for part in slices(texts):
                sets = shingle_sets(texts[part], words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].slice(part.start, len(sets)),
                        pa.array([set_name(s) for s in sets], pa.string()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    ["node", "same", "shingles"],
                )
            release_freed()

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = some.withColumnRenamed("doc_id", "node").join(nodes.select("node").distinct(), "node")
        return wanted.mapInArrow(read_sets, "node long, same string, shingles binary")

    # Within each part of a cluster. Parts of one cluster share some pilots, which
    # join the bulk of a large group across its parts.
    large, place = members.filter("parts > 1"), ["node", "same", "cluster", "part"]
    split = not large.isEmpty()
    placed = members.select(place)
    if split:
        order = Window.partitionBy("cluster").orderBy(F.xxhash64("node", "cluster"))
        pilots = large.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= PILOTS)
        everywhere = pilots.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        placed = placed.unionByName(everywhere.select(place)).distinct()
    links = checkpointed(
        sets_of(members)
        .join(placed, ["node", "same"])
        .select("cluster", "part", "node", "shingles")
        .groupBy("cluster", "part")
        .applyInArrow(lambda t: _as_links(link_up(t["node"].to_numpy(), _sets(t), percent)), "a long, b long")
    )
    joined = connected_components(links)
    if split:
        links = links.unionByName(_links_across(large, joined, sets_of, percent))
        joined = connected_components(links)

    found = classes.select("same", "first").join(joined.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return (
        described.join(found, "same", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
