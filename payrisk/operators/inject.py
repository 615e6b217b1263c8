"""Reproducible anomaly injection into valid payments.

Every random draw is a uniform number taken from the MD5 of the seed, a salt
and the transaction id, so the same transaction always gets the same label,
kind and change, in any partitioning and on any rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.events import COUNTRIES

# Anomaly kinds, indexed by floor(3 * u('kind')).
KINDS = ["burst", "large_amount", "geo_jump"]


def uniform(seed: int, salt: str, key: F.Column) -> F.Column:
    """First 8 hex digits of md5('<seed>:<salt>:<key>') over 2^32, in [0, 1)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def inject_anomalies(valid: DataFrame, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Labels a `rate` share of rows as simulated fraud of three kinds:
    burst (label only), large_amount (amount times U(5, 10), rounded to 2
    places) and geo_jump (another of the five countries)."""
    tid = F.col("transaction_id")
    labelled = tid.isNotNull() & (uniform(seed, "flag", tid) < F.lit(rate))
    kind_idx = F.floor(F.lit(3.0) * uniform(seed, "kind", tid)).cast("int")
    kind = F.when(labelled, F.element_at(F.array(*[F.lit(k) for k in KINDS]), kind_idx + 1))
    factor = F.lit(5.0) + F.lit(5.0) * uniform(seed, "factor", tid)
    others = F.array_remove(F.array(*[F.lit(c) for c in COUNTRIES]), F.coalesce(F.col("country"), F.lit("")))
    pick = (F.floor(uniform(seed, "country", tid) * F.size(others)) + F.lit(1)).cast("int")
    out = valid.withColumn("anomaly_kind", kind)
    return out.select(
        "transaction_id",
        "user_id",
        "event_time",
        F.when(F.col("anomaly_kind") == "large_amount", F.round(F.col("amount") * factor, 2))
        .otherwise(F.col("amount"))
        .alias("amount"),
        F.when(F.col("anomaly_kind") == "geo_jump", F.element_at(others, pick))
        .otherwise(F.col("country"))
        .alias("country"),
        F.coalesce(labelled, F.lit(False)).alias("is_fraud_simulated"),
        "anomaly_kind",
    )
