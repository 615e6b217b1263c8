"""Reviews of past scores: against the profile of the time, after late messages,
and under other thresholds."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import signals as S
from payrisk.functions.money import exact_sum, from_units, sum_units
from payrisk.operators.scoring import SCORE_COLUMNS, score_with_mu
from payrisk.operators.windows import finish_windows, window_units
from payrisk.params import ScoringParams


def probability(count: Column, total: Column, mu: Column, p: ScoringParams) -> Column:
    """The fraud probability of a window from its count, sum and baseline."""
    ratio = S.deviation_ratio(total / count, mu)
    return S.fraud_probability(
        S.velocity_prob(count, p), S.amount_prob(total, mu, p), S.deviation_prob(ratio, p), p
    )


def point_in_time_scores(units: DataFrame, profiles: DataFrame, p: ScoringParams) -> DataFrame:
    """Scores each window of window_units against its user's mean just before it:
    the stored totals plus all earlier windows. Without any payment before, the
    window is a cold start. A user has one row per window here, so the time span
    bounds the rows that share a task."""
    before = Window.partitionBy("user_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = units.withColumns({"_units": sum_units(F.col("sum_units"), before), "_count": F.sum("tx_count").over(before)})
    stored = profiles.select("user_id", "total_amount", "total_transactions")
    total = F.coalesce("total_amount", F.lit(0.0)) + F.coalesce(from_units(F.col("_units")), F.lit(0.0))
    count = F.coalesce("total_transactions", F.lit(0)) + F.coalesce("_count", F.lit(0))
    known = earlier.join(stored, "user_id", "left").withColumn("mu", F.when(count != 0, total / count))
    return score_with_mu(finish_windows(known), p)


def late_corrections(messages: DataFrame, baseline: DataFrame, p: ScoringParams) -> DataFrame:
    """Restated scores of the windows that late messages belong to.

    messages: valid messages with their `late` flag; baseline: (user_id, mu).
    Returns the score columns from all messages of such a window, late_messages,
    and the probability and level from its other messages alone, as scored live
    (NULL where all were late).
    """
    extra = [
        F.count_if("late").alias("late_messages"),
        exact_sum(F.when(~F.col("late"), F.col("amount"))).alias("live_units"),
    ]
    windows = window_units(messages, "1 minute", extra_aggs=extra).where("late_messages > 0")
    known = finish_windows(windows).join(baseline, "user_id", "left")
    scored = score_with_mu(known, p, keep=["late_messages", "live_units", "mu"])
    count = F.col("tx_count") - F.col("late_messages")
    live = F.when(count > 0, probability(count, from_units(F.col("live_units")), F.col("mu"), p))
    return scored.withColumn("live_fraud_probability", live).select(
        *SCORE_COLUMNS,
        "late_messages",
        "live_fraud_probability",
        F.when(F.col("live_fraud_probability").isNotNull(), S.risk_level(F.col("live_fraud_probability"), p)).alias(
            "live_risk_level"
        ),
    )


def threshold_report(
    windows: DataFrame,
    p: ScoringParams,
    velocity: tuple[int, ...],
    amount: tuple[int, ...],
    deviation: tuple[float, ...],
) -> DataFrame:
    """Alerts raised and fraud caught for every combination of thresholds.

    windows: tx_count, sum_amount, mu and n_fraud, the fraud payments in each.
    All combinations are scored in one pass over the windows, and each has a row
    even if the input is empty.
    """
    grid = list(product(velocity, amount, deviation))
    alerts = []
    for i, (v, a, d) in enumerate(grid):
        tried = replace(p, velocity_threshold=float(v), amount_threshold=float(a), deviation_threshold=float(d))
        level = S.risk_level(probability(F.col("tx_count"), F.col("sum_amount"), F.col("mu"), tried), tried)
        alerts.append((level != "LOW").alias(f"alert_{i}"))
    fraud = F.col("n_fraud")
    counts = [F.coalesce(F.sum(fraud), F.lit(0)).alias("fraud")]
    for i in range(len(grid)):
        alert = F.col(f"alert_{i}")
        caught = F.coalesce(F.sum(F.when(alert, fraud)), F.lit(0)).alias("caught")
        counts.append(
            F.struct(F.count_if(alert).alias("n"), F.count_if(alert & (fraud > 0)).alias("true"), caught).alias(f"c_{i}")
        )
    rows = [
        F.struct(
            F.lit(v).cast("int").alias("velocity_threshold"),
            F.lit(a).cast("int").alias("amount_threshold"),
            F.lit(d).cast("double").alias("deviation_threshold"),
            F.col(f"c_{i}.n").alias("alerts"),
            F.col(f"c_{i}.true").alias("true_alerts"),
            F.col(f"c_{i}.caught").alias("fraud_caught"),
            (F.col("fraud") - F.col(f"c_{i}.caught")).alias("fraud_missed"),
        )
        for i, (v, a, d) in enumerate(grid)
    ]
    return windows.select("n_fraud", *alerts).agg(*counts).select(F.inline(F.array(*rows)))
