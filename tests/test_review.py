"""Payment ledger, point-in-time scores, late corrections and threshold report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.operators import ingest, lateness
from payrisk.operators.ledger import VALUES, payment_ledger
from payrisk.operators.locations import country_changes
from payrisk.operators.review import point_in_time_scores, threshold_report
from payrisk.operators.windows import window_units
from payrisk.params import DEFAULT
from payrisk.plans import batch
from payrisk.sources import tables

AT = dt.datetime(2025, 3, 1, 10, 0)
PAYMENT = (
    "transaction_id string, user_id bigint, event_time timestamp, amount double, currency string, country string, "
    "device string, merchant string, is_fraud_simulated boolean"
)


def paid(tid, amount, user=1, minute=0, country="DE"):
    return (tid, user, AT + dt.timedelta(minutes=minute), amount, "EUR", country, None, "shop", None)


def test_ledger_counts_copies_and_conflicts(spark):
    # Payments made up for the test.
    export = spark.createDataFrame([paid("A1", 5.0), paid("b", 7.0), paid(None, 1.0), paid(None, 1.0)], PAYMENT)
    topic = spark.createDataFrame([paid("a1", 5.0), paid("a1", 6.0), paid("É", 1.0), paid("é", 1.0)], PAYMENT)
    got = payment_ledger(export, topic)
    assert got.columns == [*VALUES, "copies", "conflict"]
    rows = sorted((r.transaction_id or "", r.amount, r.copies, r.conflict) for r in got.collect())
    assert rows == [
        ("", 1.0, 1, False), ("", 1.0, 1, False), ("a1", 5.0, 2, True), ("a1", 6.0, 1, True),
        ("b", 7.0, 1, False), ("É", 1.0, 1, False), ("é", 1.0, 1, False),
    ]


def test_point_in_time_baseline_is_what_came_before(spark):
    tx = spark.createDataFrame(
        [paid("a", 100.0), paid("b", 50.0, minute=1), paid("c", 900.0, minute=5), paid("d", 10.0, user=2)], PAYMENT
    )
    profiles = spark.createDataFrame([(2, 40.0, 2)], "user_id bigint, total_amount double, total_transactions bigint")
    got = point_in_time_scores(window_units(tx), profiles, DEFAULT).orderBy("user_id", "window_start").collect()
    assert [r.amount_deviation_ratio for r in got] == pytest.approx([1.0, 0.5, 12.0, 0.5])
    assert got[0].amount_prob == 0


def test_threshold_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = batch.threshold_calibration(spark, folder).collect()
    assert len({r[:3] for r in rows}) == 18
    assert len({r.fraud_caught + r.fraud_missed for r in rows}) == 1
    default = next(r for r in rows if r[:3] == (5, 1000, 3.0))
    assert default.alerts == batch.backfill_scores_frame(spark, folder).where("risk_level != 'LOW'").count()
    none = spark.createDataFrame([], "tx_count bigint, sum_amount double, mu double, n_fraud bigint")
    assert [tuple(r) for r in threshold_report(none, DEFAULT, (5,), (1000,), (3.0,)).collect()] == [
        (5, 1000, 3.0, 0, 0, 0, 0)
    ]


def test_late_corrections_cover_every_late_message(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = batch.late_score_corrections(spark, folder)
    late = batch.message_lateness(spark, folder).where("late").count()
    assert late and got.agg(F.sum("late_messages")).first()[0] == late
    assert got.where("(live_risk_level IS NULL) != (late_messages = tx_count)").count() == 0
    scores = batch.replay_topic_scores(spark, folder)
    assert got.select(scores.columns).exceptAll(scores).count() == 0


def test_messages_of_one_broker_time_spread_over_ranges(spark, data_dir):
    valid = ingest.valid_messages(tables.payment_messages(spark, f"{data_dir}/sf0.001"))
    valid = valid.withColumn("broker_time", F.lit(AT))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        judged = lateness.message_lateness(valid)
        got = {(r.partition, r.offset): r.lag_seconds for r in judged.collect()}
    finally:
        spark.conf.set(coalesce, before)
    newest = None
    for r in sorted(valid.select("partition", "offset", "event_time").collect()):
        lag = got[(r.partition, r.offset)]
        assert lag is None if newest is None else lag == pytest.approx((newest - r.event_time).total_seconds(), abs=1e-6)
        newest = max(newest or r.event_time, r.event_time)


def test_country_changes_follow_each_account(spark):
    # Made-up payments: repeats, cases, spaces, equal times, days without payments.
    rows = [
        (1, "2025-01-01 10:00:00", "DE"), (1, "2025-01-01 10:00:00", " de "), (1, "2025-01-01 10:00:00.5", "FR"),
        (1, "2025-01-03 09:00:00", "fr"), (1, "2025-01-09 09:00:00", "US"), (1, "2025-01-09 08:00:00", None),
        (1, "2025-01-09 08:30:00", "  "), (2, "2025-01-01 23:59:59", "GB"), (2, "2025-01-02 00:00:00", "IE"),
        (2, "2025-01-02 00:00:00", "GB"), (3, "1969-12-31 12:00:00", "GB"),
    ]
    payments = spark.createDataFrame(rows, "user_id int, event_time string, country string").withColumn(
        "event_time", F.col("event_time").cast("timestamp")
    )
    got = country_changes(payments).selectExpr("user_id", "country", "previous_country", "gap_seconds").collect()
    day = 86400.0
    assert sorted(map(tuple, got)) == [
        (1, "FR", "DE", 0.5), (1, "US", "FR", 6 * day), (2, "IE", "GB", 0.0),
    ]
    assert country_changes(payments.limit(0)).count() == 0


def test_country_changes_take_more_tasks_for_more_payments(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    usual = batch.country_changes(spark, folder)
    monkeypatch.setattr(batch, "HISTORY_ROWS_PER_TASK", 100)
    rows = tables.row_count(spark, folder, "payments", "payment_messages")
    spread = batch.country_changes(spark, folder)
    assert spread.rdd.getNumPartitions() >= rows // 100 > usual.rdd.getNumPartitions()
    assert spread.count() == usual.count() > 0 and spread.exceptAll(usual).count() == 0
