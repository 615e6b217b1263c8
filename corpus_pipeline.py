"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir), where docs has the columns of the
`documents` table, and returns the documents it keeps, in the same columns; the
last one returns packed sequences. `run` writes each stage's result to the shared
folder and reads it back, so that a lost executor never repeats earlier stages.
Null, empty and repeated rows are treated as each operator's docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import contamination
from payrisk.llm.jobs import GOOD, documents
from payrisk.llm.line_dedup import drop_shared_lines
from payrisk.llm.near_dedup import near_duplicates
from payrisk.llm.packing import pack_documents
from payrisk.llm.quality import fit_quality, quality_score
from payrisk.sources.snapshots import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject. It learns from
    the labelled documents among docs."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = "quality score of this stage"
    return quality_score(docs, model, score).filter(F.col(f"`{score}`") >= GOOD).select(*_columns(docs))


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, but for one copy; n_chars
    follows the text. Documents left without text stay, with an empty one."""
    kept = drop_shared_lines(docs, carry=True)
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text")}
    return kept.select(
        *[own.get(c, F.col("rest").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80 %
    alike. Rows without a doc_id stay."""
    gone = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*_columns(docs))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark text makes up 5 % or more."""
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).filter("contaminated")
    bad = found.select(F.col("doc_id").alias("bad id"), F.col("version").alias("bad version")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("`bad id`")) & (F.xxhash64(docs["text"]) == F.col("`bad version`"))
    return docs.join(bad, same, "left_anti").select(*_columns(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the packed sequences."""
    docs, folder = documents(spark, tables_dir), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
