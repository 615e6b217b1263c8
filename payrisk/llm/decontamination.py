"""Benchmark text found in documents: a prefix-filtered join of word shingles.

Every benchmark item is read as windows of its words. A document holds a window
only if it holds all its shingles, so looking for one is enough: the shingle that
is rarest in the corpus. Where it occurs, its place fixes where the window must
begin, the document's length bounds that, and the words are compared exactly.
All of this is one scan of the documents per step, within Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.components import checkpointed

#: Everything in ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 5

#: Rows of benchmark windows or shingles sent to all executors at once; further ones go in further rounds.
BLOCK_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Words of a text, with A to Z in lower case; none for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _shingle(words: str, at: str, size: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), F.col(at) + i) for i in range(size)])


def _positions(docs: DataFrame, size: int) -> DataFrame:
    """Each shingle of `size` words in the documents, with the document's words."""
    each = docs.select("doc_id", "version", "words", F.posexplode("words").alias("at", "word"))
    return each.filter(F.col("at") <= F.size("words") - size).withColumn("shingle", _shingle("words", "at", size))


def _in_blocks(small: DataFrame, key: str) -> list[DataFrame]:
    """The rows of a table in blocks of at most about BLOCK_ROWS, to broadcast."""
    blocks = -(-small.count() // BLOCK_ROWS)
    return [small.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == b) for b in range(blocks)]


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows (array of words) with the items that hold them."""
    items = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    each = items.select("item_id", "w", F.explode(starts).alias("start"))
    cut = each.select("item_id", F.slice("w", F.col("start"), window).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document is text of benchmark items.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored.
    A window is `window` consecutive words of an item, or all words of a shorter
    one. Returns a row per row of docs: doc_id, version (a hash of the text),
    n_words, n_hit (words inside any occurrence of a window), items (ids of the
    items with a window in the document, as sorted strings) and contaminated
    (n_hit is not 0 and at least `percent` per cent of n_words).

    Null and empty texts have no words and are clean; such items match nothing.
    Items without an id still count for n_hit. Repeated items count once. Rows
    of docs sharing a doc_id, null included, are told apart by their text. An
    empty table on either side gives clean documents or no rows.
    """
    split = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words")
    )
    windows = checkpointed(_item_windows(benchmark, window))
    width = F.least(F.size("window"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(width).distinct().collect())  # at most SHINGLE numbers

    found = []
    for size in sizes:
        parts = (
            windows.filter(width == size)
            .select("window", "items", F.posexplode("window").alias("offset", "word"))
            .filter(F.col("offset") <= F.size("window") - size)
            .withColumn("shingle", _shingle("window", "offset", size))
        )
        known = [
            _positions(split, size).join(F.broadcast(block), "shingle").groupBy("shingle").agg(F.count("*").alias("seen"))
            for block in _in_blocks(parts.select("shingle").distinct(), "shingle")
        ]
        counts = reduce(DataFrame.unionByName, known)
        # The rarest shingle of each window; a window with one never seen occurs nowhere.
        rank = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "offset")
        rarest = parts.join(counts, "shingle", "left").groupBy("window").agg(
            F.min(rank).alias("r"), F.first("items").alias("items")
        )
        prefix = checkpointed(rarest.filter("r.seen > 0").select("r.shingle", "r.offset", "window", "items"))
        start = F.col("at") - F.col("offset")
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        for block in _in_blocks(prefix, "window"):
            met = _positions(split, size).join(F.broadcast(block), "shingle")
            fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
            span = F.struct(start.alias("start"), (start + F.size("window")).alias("end"))
            found.append(met.filter(fits & same).select("doc_id", "version", span.alias("span"), "items"))

    counted = split.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    if not found:
        empty = F.array().cast("array<string>")
        return counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": empty, "contaminated": F.lit(False)})
    hits = reduce(DataFrame.unionByName, found).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"].cast("long"),
    )
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version"), covered.alias("hit"), "items")
    same_row = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return counted.join(hits, same_row, "left").select(
        "doc_id",
        "version",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )
