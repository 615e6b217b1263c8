"""Jobs over the document tables: each takes (spark, tables_dir), applies one
operator of this package to the whole `documents` table, and returns its result
with counts and digests in place of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import contamination
from payrisk.llm.language_model import score_texts
from payrisk.llm.license_scan import find_licences
from payrisk.llm.line_dedup import drop_shared_lines
from payrisk.llm.near_dedup import near_duplicates
from payrisk.llm.packing import pack_documents
from payrisk.llm.passage_dedup import remove_repeated_passages
from payrisk.llm.quality import fit_quality, fold, quality_score
from payrisk.llm.repetition import repetition_rules
from payrisk.llm.substring_dedup import remove_repeated_strings
from payrisk.llm.toxicity import fit_toxicity, toxicity_score

#: A document is kept from this probability of the good label on.
GOOD = 0.3

#: A document counts as toxic from this probability on.
TOXIC = 0.5


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that are text of `benchmark` items, by 13-word windows."""
    found = contamination(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each text is good, learned from `labels` outside the held-out fold."""
    docs = documents(spark, tables_dir)
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality_score(docs.select("doc_id", "text"), model)
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def shared_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed because at least three documents hold them."""
    kept = drop_shared_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each text, with how closely each notice keeps to the usual wording."""
    found = find_licences(documents(spark, tables_dir))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of each text, and whether it passes the rules."""
    return repetition_rules(documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each text under a model learned outside the held-out fold."""
    scored = score_texts(documents(spark, tables_dir), fold(F.col("doc_id")) != 1)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % overlap of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed because an earlier document holds the same 13-word window."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of tokenized documents in sequences of up to 4096 tokens."""
    pieces = pack_documents(documents(spark, tables_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed because the same 100-byte string starts earlier in the corpus."""
    kept = remove_repeated_strings(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each text is toxic, learned from the toxic ones in `labels`
    outside the held-out fold and from unlabelled texts."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = toxicity_score(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), "score")
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
