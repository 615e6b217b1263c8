"""One payment history from several sources, without re-sent copies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = [
    "transaction_id", "user_id", "event_time", "amount", "currency", "country", "device", "merchant",
    "is_fraud_simulated",
]


def payment_ledger(*sources: DataFrame) -> DataFrame:
    """One row per payment in the valid payments of all sources.

    Rows that agree in all nine values are copies of one payment, NULL equal to
    NULL and transaction_id without regard to the case of A to Z; `copies`
    counts them. `conflict` marks payments whose transaction_id another one has
    too. A row without a transaction_id is always a payment of its own.
    """
    key = F.translate("transaction_id", ascii_uppercase, ascii_lowercase).alias("transaction_id")
    rows = None
    for source in sources:
        part = source.select(key, F.col("user_id").cast("bigint"), *VALUES[2:])
        rows = part if rows is None else rows.unionByName(part)
    named = rows.where("transaction_id IS NOT NULL").groupBy(*VALUES).agg(F.count(F.lit(1)).alias("copies"))
    # A join, not a window by transaction_id: one id may stand for very many payments.
    reused = named.groupBy("transaction_id").agg((F.count(F.lit(1)) > 1).alias("conflict")).where("conflict")
    marked = named.join(reused, "transaction_id", "left")
    single = rows.where("transaction_id IS NULL").select(
        *VALUES, F.lit(1).cast("bigint").alias("copies"), F.lit(False).alias("conflict")
    )
    return marked.select(*VALUES, "copies", F.coalesce("conflict", F.lit(False)).alias("conflict")).unionByName(single)
