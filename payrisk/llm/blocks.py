"""Documents in blocks of bounded size that ask questions of the whole corpus.

Deduplication must know whether a line, window or word of one document occurs
elsewhere. Shuffling a row for each occurrence costs many times the text.
Instead, documents are grouped into blocks; each block sends every distinct key
once, packed into one binary row per shard of the key space; each shard answers
with a bit or value per key. A key found in a third of all documents costs one
entry per block, so no task holds more than its share. The shuffle of the text
into blocks is shared by all steps of a plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20

#: Stands for a null document id in comparisons: after every other id.
LAST_ID = np.iinfo(np.int64).max


def text_blocks(docs: DataFrame, rest: Column | None = None, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows (block, doc_id, text[, rest]) and the number of blocks.

    Rows with the same doc_id, null included, share a block. A document larger
    than a block is not cut.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    columns = [F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block"), F.col("doc_id").cast("long"), F.col("text")]
    return docs.select(*columns, *([] if rest is None else [rest.alias("rest")])), count


def shard_bits(blocks: int) -> int:
    """Leading key bits that number the shards: about as many shards as blocks."""
    return max(1, math.ceil(math.log2(blocks + 1)))


def by_shard(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The non-empty shards of sorted 64-bit keys, with their ranges."""
    shards = keys >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.diff(shards)) + 1
    edges = [0, *cuts.tolist(), len(keys)] if len(keys) else [0]
    for a, b in zip(edges, edges[1:]):
        yield int(shards[a]), slice(a, b)


def ids(table) -> np.ndarray:
    """The doc_id column as integers; null as the last id."""
    return table["doc_id"].fill_null(int(LAST_ID)).to_numpy()
