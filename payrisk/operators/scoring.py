"""Scoring windows against a baseline: the profile join and the projection of
the three signals, the combined probability and the level.

The baseline side of the join is one row per user with two columns. Adaptive
execution broadcasts it when its measured size is under the broadcast
threshold, and otherwise plans a sort-merge join whose skewed partitions (a
user with very many windows) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import signals as S
from payrisk.operators.profiles import PROFILE_COLUMNS
from payrisk.params import ScoringParams

SCORE_COLUMNS = [
    "user_id",
    "window_start",
    "window_end",
    "tx_count",
    "sum_amount",
    "avg_amount",
    "amount_deviation_ratio",
    "velocity_prob",
    "amount_prob",
    "deviation_prob",
    "fraud_probability",
    "risk_level",
]


def attach_profiles(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every window with its user's stored profile, NULLs for users without one."""
    return windows.join(profiles.select(*PROFILE_COLUMNS), "user_id", "left")


def stored_baseline(profiles: DataFrame) -> DataFrame:
    """(user_id, mu) from a profile table: the stored mean amount."""
    return profiles.select("user_id", F.col("avg_transaction_amount").alias("mu"))


def signal_columns(p: ScoringParams, mu: str = "mu") -> list[F.Column]:
    """The six score columns computed from tx_count, sum_amount, avg_amount, mu."""
    n, total, mean, base = F.col("tx_count"), F.col("sum_amount"), F.col("avg_amount"), F.col(mu)
    ratio = S.deviation_ratio(mean, base)
    v = S.velocity_prob(n, p)
    a = S.amount_prob(total, base, p)
    d = S.deviation_prob(ratio, p)
    prob = S.fraud_probability(v, a, d, p)
    return [
        ratio.alias("amount_deviation_ratio"),
        v.alias("velocity_prob"),
        a.alias("amount_prob"),
        d.alias("deviation_prob"),
        prob.alias("fraud_probability"),
    ]


def score_with_mu(windows: DataFrame, p: ScoringParams, keep: list[str] | None = None) -> DataFrame:
    """Scores windows that already carry their user's baseline in column mu
    (NULL for a cold start: amount signal 0, ratio 1)."""
    scored = windows.select(
        "user_id", "window_start", "window_end", "tx_count", "sum_amount", "avg_amount",
        *signal_columns(p), *(keep or []),
    )
    return scored.select(
        *SCORE_COLUMNS[:-1], S.risk_level(F.col("fraud_probability"), p).alias("risk_level"), *(keep or [])
    )


def score(windows: DataFrame, baseline: DataFrame, p: ScoringParams, keep: list[str] | None = None) -> DataFrame:
    """Scores every window; baseline holds (user_id, mu), users missing from
    it score as cold starts (amount signal 0, ratio 1)."""
    return score_with_mu(windows.join(baseline, "user_id", "left"), p, keep)


def score_windows(windows: DataFrame, profiles: DataFrame, p: ScoringParams) -> DataFrame:
    """Scores windows against the stored profile means (the streaming and
    backfill path)."""
    return score(windows, stored_baseline(profiles), p)
