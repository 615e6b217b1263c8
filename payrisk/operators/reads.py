"""Reads of the stored score and profile tables, as their indexes serve them:
plain column predicates that Spark pushes into the parquet scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _utc(ts: datetime | str) -> F.Column:
    text = ts.isoformat() if isinstance(ts, datetime) else ts
    if not text.endswith("Z") and "+" not in text[10:]:
        text = text + "Z"
    return F.lit(text).cast("timestamp")


def scores_in_range(scores: DataFrame, start, end) -> DataFrame:
    """Rows with start <= window_end < end, as stored."""
    return scores.where((F.col("window_end") >= _utc(start)) & (F.col("window_end") < _utc(end)))


def scores_by_level(scores: DataFrame, levels: list[str]) -> DataFrame:
    """Rows whose risk_level equals one of `levels` exactly."""
    return scores.where(F.col("risk_level").isin(*levels))


def top_risk_windows(scores: DataFrame, k: int) -> DataFrame:
    """The k rows with the highest fraud_probability, ranked 1..k; ties by
    user_id (NULL last) then window_start. Spark keeps a k-row heap per
    partition and merges them, so no task sees more than k rows per input
    partition."""
    order = [
        F.col("fraud_probability").desc(),
        F.col("user_id").asc_nulls_last(),
        F.col("window_start").asc_nulls_last(),
    ]
    top = scores.where(F.col("fraud_probability").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_profiles(profiles: DataFrame, since) -> DataFrame:
    """Profiles with last_updated >= since."""
    return profiles.where(F.col("last_updated") >= _utc(since))


def user_score_history(scores: DataFrame, user_id: int) -> DataFrame:
    """One user's stored window scores."""
    return scores.where(F.col("user_id") == F.lit(user_id))
