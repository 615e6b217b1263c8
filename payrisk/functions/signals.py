"""The risk signals and their combination, as Column expressions.

n is a window's transaction count, S its summed amount, m its mean amount and
mu the user's baseline mean amount. A NULL comparison falls to the 'else'
branch, as in SQL CASE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.params import ScoringParams


def velocity_prob(n: Column, p: ScoringParams) -> Column:
    """1 - exp(-lambda^(n+1) / (n+1)) when n > lambda, else 0.

    For lambda = 5 this is a step: 0 up to 5 transactions and 1 (to double
    precision) from 6 on; the power overflowing to infinity also gives 1.
    """
    lam = F.lit(float(p.velocity_threshold))
    n1 = n.cast("double") + F.lit(1.0)
    return F.when(n > lam, F.lit(1.0) - F.exp(-F.pow(lam, n1) / n1)).otherwise(F.lit(0.0))


def amount_prob(total: Column, mu: Column, p: ScoringParams) -> Column:
    """Logistic in the window's summed amount, gated on a positive baseline."""
    k = F.lit(float(p.amount_slope))
    t = F.lit(float(p.amount_threshold))
    return F.when(
        mu > F.lit(0.0), F.lit(1.0) / (F.lit(1.0) + F.exp(-k * (total - t)))
    ).otherwise(F.lit(0.0))


def deviation_ratio(mean: Column, mu: Column) -> Column:
    """Window mean over the user's baseline mean, 1 without a positive baseline."""
    return F.when(mu > F.lit(0.0), mean / mu).otherwise(F.lit(1.0))


def deviation_prob(ratio: Column, p: ScoringParams) -> Column:
    """(r - R) / (r + 1) when r > R, else 0; unusually low spend never counts."""
    r_cut = F.lit(float(p.deviation_threshold))
    return F.when(ratio > r_cut, (ratio - r_cut) / (ratio + F.lit(1.0))).otherwise(F.lit(0.0))


def fraud_probability(v: Column, a: Column, d: Column, p: ScoringParams) -> Column:
    """Weighted noisy-OR of the signals, rounded half-up to four places."""
    one = F.lit(1.0)
    combined = one - (
        (one - F.lit(p.velocity_weight) * v)
        * (one - F.lit(p.amount_weight) * a)
        * (one - F.lit(p.deviation_weight) * d)
    )
    return F.round(combined, 4)


def risk_level(prob: Column, p: ScoringParams) -> Column:
    """HIGH / MEDIUM / LOW from the rounded probability; NULL gives LOW."""
    return (
        F.when(prob >= F.lit(p.high_cutoff), F.lit("HIGH"))
        .when(prob >= F.lit(p.medium_cutoff), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
