"""Scoring boundaries: thresholds met exactly, cold starts, rounding into
MEDIUM, the ceiling of the default weights and the sensitive set."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators.scoring import score
from payrisk.params import DEFAULT, SENSITIVE, ScoringParams

LAMBDA_ONE = ScoringParams(velocity_threshold=1.0)

# (case, params, n, S, mu, r, v, a, d, p, level); windows are made up for the test.
CASES = [
    ("ordinary", DEFAULT, 2, 100.0, 50.0, 1, 0, 0.000123, 0, 0, "LOW"),
    ("count equals lambda", DEFAULT, 5, 250.0, 50.0, 1, 0, 0.000553, 0, 0.0002, "LOW"),
    ("count just over lambda", DEFAULT, 6, 300.0, 50.0, 1, 1, 0.000911, 0, 0.4002, "MEDIUM"),
    ("no profile, on the cut-off", DEFAULT, 6, 300.0, None, 1, 1, 0, 0, 0.4, "MEDIUM"),
    ("no profile, huge payment", DEFAULT, 1, 5000.0, None, 1, 0, 0, 0, 0, "LOW"),
    ("zero baseline", DEFAULT, 1, 5000.0, 0.0, 1, 0, 0, 0, 0, "LOW"),
    ("sum equals T", DEFAULT, 1, 1000.0, 1000.0, 1, 0, 0.5, 0, 0.2, "LOW"),
    ("ratio equals R", DEFAULT, 1, 150.0, 50.0, 3, 0, 0.000203, 0, 0.0001, "LOW"),
    ("ratio over R", DEFAULT, 1, 400.0, 50.0, 8, 0, 0.002473, 0.555556, 0.112, "LOW"),
    ("amount and deviation", DEFAULT, 1, 1500.0, 50.0, 30, 0, 0.993307, 0.870968, 0.5023, "MEDIUM"),
    ("just under the cut-off", DEFAULT, 1, 1800.0, 1000.0, 1.8, 0, 0.999665, 0, 0.3999, "LOW"),
    ("rounds up from 0.39995", DEFAULT, 1, 1900.0, 1000.0, 1.9, 0, 0.999877, 0, 0.4, "MEDIUM"),
    ("ceiling", DEFAULT, 10, 10000000.0, 1.0, 1000000, 1, 1, 0.999996, 0.712, "MEDIUM"),
    ("lambda one", LAMBDA_ONE, 2, 100.0, 50.0, 1, 0.283469, 0.000123, 0, 0.1134, "LOW"),
    ("sensitive", SENSITIVE, 6, 1200.0, 50.0, 4, 1, 0.999877, 0.4, 0.8656, "HIGH"),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_scoring_case(spark, case):
    _, params, n, total, mu, r, v, a, d, p, level = case
    windows = spark.createDataFrame(
        [(1, n, total)], "user_id bigint, tx_count bigint, sum_amount double"
    ).select(
        "user_id",
        F.lit("2025-03-01 10:00:00").cast("timestamp").alias("window_start"),
        F.lit("2025-03-01 10:01:00").cast("timestamp").alias("window_end"),
        "tx_count",
        "sum_amount",
        (F.col("sum_amount") / F.col("tx_count")).alias("avg_amount"),
    )
    baseline = spark.createDataFrame([] if mu is None else [(1, mu)], "user_id bigint, mu double")
    row = score(windows, baseline, params).first()
    assert row.amount_deviation_ratio == pytest.approx(r, rel=1e-9)
    assert row.velocity_prob == pytest.approx(v, abs=1e-6)
    assert row.amount_prob == pytest.approx(a, abs=1e-6)
    assert row.deviation_prob == pytest.approx(d, abs=1e-6)
    assert row.fraud_probability == pytest.approx(p, abs=1e-12)
    assert row.risk_level == level


def test_velocity_power_overflow_is_one(spark):
    windows = spark.createDataFrame([(1, 100000, 10.0)], "user_id bigint, tx_count bigint, sum_amount double")
    windows = windows.select(
        "user_id", F.current_timestamp().alias("window_start"), F.current_timestamp().alias("window_end"),
        "tx_count", "sum_amount", (F.col("sum_amount") / F.col("tx_count")).alias("avg_amount"),
    )
    row = score(windows, spark.createDataFrame([], "user_id bigint, mu double"), DEFAULT).first()
    assert row.velocity_prob == 1.0


def test_parameters_are_validated():
    with pytest.raises(ValueError):
        ScoringParams(velocity_weight=1.5)
    with pytest.raises(ValueError):
        ScoringParams(medium_cutoff=0.9, high_cutoff=0.8)
