"""Spelling variants: words of a corpus that differ by one letter.

All frequent words form a trie, kept as a table of edges: node, label, next node.
A frontier of states (word, position, node) walks it. At a node where other words
branch off, a state spends its one edit on the first letter of their edge; from
there on the letters must agree. A state that reaches another word's end has found
a neighbour. Each round moves all states over one edge, by a join with the edges.

Chains without a branch are one edge, so that a word of any length is a few edges
long. Edits in the second half of a word are found in the trie of the words, edits
in the first half in that of the words spelled backwards: near the root a state
would branch into half the vocabulary. Both tries are in the same table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.components import checkpointed
from payrisk.llm.wordhash import mix, powers, utf8

#: Latin letters with and without accents.
LETTERS = "A-Za-zÀ-ÿ"

#: Marks the end of a word in the trie; not a letter.
END = "$"

#: Different words counted in a task before it passes them on.
HELD_WORDS = 500_000

#: Letters of the words whose nodes are worked out at once.
HELD_LETTERS = 1 << 20


def count_words(docs: DataFrame, letters: int) -> DataFrame:
    """Rows (word, n): runs of at least `letters` Latin letters, with A to Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                held.update(run.findall(text.lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node in the second half of each text, with the letter that follows it."""
    for batch in batches:
        ends = np.cumsum(np.array([len(t) for t in batch["text"].to_pylist()], np.int64))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + HELD_LETTERS)))
            yield _nodes_of(batch.slice(first, last - first))
            first = last


def _nodes_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    size = np.array([len(t) for t in texts])
    start = np.cumsum(size) - size
    up, down = powers(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    depth = size // 2 - 1
    count = size - depth
    row = np.repeat(np.arange(len(texts)), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - depth, count)
    at = start[row] + depth
    backwards = batch["backwards"].to_numpy(zero_copy_only=False).astype(np.uint64)
    node = mix((sums[at] - sums[start[row]]) * down[start[row]] + depth.astype(np.uint64) * np.uint64(2) + backwards[row])
    return pa.RecordBatch.from_arrays(
        [batch["key"].take(pa.array(row)), pa.array(depth, pa.int32()), pa.array(node.view(np.int64)), pa.array(letters[at].astype(np.int32))],
        ["key", "depth", "node", "next"],
    )


def _after(text: Column, at: Column, count: Column | int) -> Column:
    """`count` letters of text after its first `at`."""
    return F.substring(text, at + 1, F.lit(count) if isinstance(count, int) else count)


def _trie(words: DataFrame) -> DataFrame:
    """Rows (word, n, text, path): both spellings of each word, with the nodes in
    the second half of it where words branch, as (depth, node)."""
    spelled = words.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    text = F.concat(F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")), F.lit(END))
    spelled = spelled.withColumn("text", text)
    spelled = spelled.withColumn("key", F.unhex(F.md5(F.concat(F.col("backwards").cast("string"), "text").cast("binary"))))
    nodes = spelled.select("key", "text", "backwards").mapInArrow(_nodes, "key binary, depth int, node long, next int")
    branches = nodes.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most"))
    branches = branches.filter("least < most").select("node")
    path = nodes.join(branches, "node").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("path"))
    return spelled.join(path, "key").select("word", "n", "backwards", "text", "path")


def _edges(trie: DataFrame) -> DataFrame:
    """Rows (node, label, child, near, near_n, follow): near is the word that ends
    with the edge, follow the letters that may come after it."""
    steps = trie.select("word", "n", "text", "path", F.posexplode("path").alias("i", "here"))
    steps = steps.withColumn("there", F.get("path", F.col("i") + 1))
    size = F.coalesce(F.col("there.depth"), F.length("text")) - F.col("here.depth")
    label = _after(F.col("text"), F.col("here.depth"), size)
    leaf = F.when(F.col("there").isNull(), F.struct(F.col("word").alias("near"), F.col("n").alias("near_n")))
    steps = steps.select(F.col("here.node").alias("node"), label.alias("label"), F.col("there.node").alias("child"), leaf.alias("leaf"))
    edges = steps.groupBy("node", F.left("label", F.lit(1)).alias("first")).agg(F.min(F.struct("label", "child", "leaf")).alias("edge"))
    follow = edges.groupBy(F.col("node").alias("next")).agg(F.array_join(F.collect_set("first"), "").alias("follow"))
    edges = edges.select("node", "first", "edge.label", "edge.child", "edge.leaf.*")
    # Edges that end a word lead nowhere; their own node spreads them over the tasks.
    return edges.withColumn("next", F.coalesce("child", "node")).join(follow, "next", "left").drop("next")


def _moved(states: DataFrame, at: Column) -> DataFrame:
    """The states after an edge, at position `at`, less those that can't go on."""
    states = states.withColumn("at", at)
    ended = F.col("near").isNotNull() & (F.col("at") == F.length("text"))
    alive = F.col("child").isNotNull() & F.contains("follow", _after(F.col("text"), F.col("at"), 1))
    states = states.filter((F.col("at") < F.length("text")) & alive | ended)
    return states.select("word", "backwards", "text", "at", F.col("child").alias("node"), "near", "near_n")


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Rows (word, near, near_n) for all pairs of `words` (word, n; no word twice)
    that differ by exactly one inserted, deleted or replaced letter; each pair in
    both directions."""
    trie = checkpointed(_trie(words))
    edges = checkpointed(_edges(trie))
    half = F.floor((F.length("word") + F.col("backwards").cast("int")) / 2).cast("int")
    start = trie.select("word", "backwards", "text", F.explode(F.filter("path", lambda p: p["depth"] >= half)).alias("here"))
    start = start.select("word", "backwards", "text", F.col("here.depth").alias("at"), F.col("here.node").alias("node"))
    text, at, label, size = F.col("text"), F.col("at"), F.col("label"), F.length("label")
    tail = F.substring(label, F.lit(2), size)
    edits = F.array(
        F.when(tail == _after(text, at + 1, size - 1), at + size),  # replaced
        F.when(tail == _after(text, at, size - 1), at + size - 1),  # inserted
        F.when(label == _after(text, at + 1, size), at + size + 1),  # deleted
    )
    other = start.join(edges, "node").filter(F.col("first") != _after(text, at, 1))
    states = checkpointed(_moved(other.withColumn("to", F.explode(F.array_compact(edits))), F.col("to")))
    found = [states]
    while not states.filter("near IS NULL").isEmpty():
        going = states.filter("near IS NULL").drop("near", "near_n").withColumn("first", _after(text, at, 1))
        going = going.join(edges, ["node", "first"]).filter(label == _after(text, at, size))
        states = checkpointed(_moved(going, at + size))
        found.append(states)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    half = F.floor(F.length("word") / 2).cast("int")  # the other trie finds pairs that are equal up to here
    again = F.col("backwards") & (F.left("word", half) == F.left("near", half))
    return pairs.filter(F.col("near").isNotNull() & ~again).select("word", "near", "near_n")


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of docs (text) with the more usual word one letter away.

    Words are runs of at least `letters` Latin letters that occur `least` times or
    more, A to Z in lower case. A word's form is the most frequent word one edit
    away, the first in code-point order among equals, if it occurs at least `ratio`
    times as often. Returns a row per word: word, n, n_near (words one edit away),
    form, form_n (null without a form), root (the last word when following forms).

    Null and empty texts have no words, repeated rows count each time, and other
    columns are ignored. Nodes of the trie are 64-bit hashes: every pair returned is
    right, and with 100 million words the chance that any is missing is about 1 %.
    """
    if ratio < 2 or letters < 2:
        raise ValueError("ratio and letters must be at least 2")
    words = checkpointed(count_words(docs, letters).filter(F.col("n") >= least))
    nearest = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = one_edit_apart(words).groupBy("word").agg(F.count("*").alias("n_near"), nearest)
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    forms = checkpointed(forms)
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    hops = math.floor(math.log(most, ratio)) + 1  # each form is `ratio` times as frequent as the last
    while hops > 1:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        hops = math.ceil(hops / 2)
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
