"""Table contracts, score repair and the reads of stored tables."""

import datetime as dt


from payrisk.operators import reads
from payrisk.plans import batch
from payrisk.sources import tables

SCORE_SCHEMA = ", ".join(f"{c} {t}" for c, t in tables.SCORE_FIELDS)
T = dt.datetime(2025, 2, 1, 10, 0)
T1 = dt.datetime(2025, 2, 1, 10, 1)


def row(user=1, start=T, total=10.0, ratio=1.0, prob=0.0, level="LOW"):
    return (user, start, T1, 1, total, 10.0, ratio, 0.0, 0.0, 0.0, prob, level)


def test_top_risk_windows_ranks(spark, data_dir):
    out = batch.top_risk_windows(spark, f"{data_dir}/odd").orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    probs = [r.fraud_probability for r in out]
    assert probs == sorted(probs, reverse=True)
    best = tables.window_scores(spark, f"{data_dir}/odd").agg({"fraud_probability": "max"}).first()[0]
    assert probs[0] == best


def test_level_filter_is_exact(spark):
    rows = [row(1, level="MEDIUM"), row(2, level="Medium"), row(3, level="HIGH "), row(4, level=None),
            row(5, level="HIGH")]
    out = reads.scores_by_level(spark.createDataFrame(rows, SCORE_SCHEMA), ["MEDIUM", "HIGH"])
    assert sorted(r.user_id for r in out.collect()) == [1, 5]


def test_time_range_is_half_open(spark):
    rows = [(1, T, dt.datetime(2025, 2, 10), *row()[3:]), (2, T, dt.datetime(2025, 2, 11), *row()[3:])]
    out = reads.scores_in_range(spark.createDataFrame(rows, SCORE_SCHEMA), "2025-02-10T00:00:00", "2025-02-11T00:00:00")
    assert [r.user_id for r in out.collect()] == [1]


def test_read_plans_push_filters_to_the_scan(spark, data_dir):
    df = batch.scores_in_range(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(window_end), GreaterThanOrEqual(window_end" in plan


def test_batch_scoring_runs_no_python(spark, data_dir):
    plan = batch.backfill_scores_frame(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_window_scan_reads_only_used_columns(spark, data_dir):
    plan = batch.velocity_windows(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,timestamp:string,amount:double>" in plan
