"""Rows of the topic, stream and database jobs against the same rows computed
from the tables in one pass."""

import json

import pytest
from pyspark.sql import functions as F

from payrisk.operators import ingest
from payrisk.operators.inject import inject_anomalies
from payrisk.operators.lateness import message_lateness
from payrisk.operators.profiles import build_profiles, merge_profiles
from payrisk.operators.scoring import SCORE_COLUMNS, score, score_windows, stored_baseline
from payrisk.operators.windows import velocity_windows
from payrisk.params import DEFAULT
from payrisk.plans import batch, streams
from payrisk.sources import tables


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def same(found, expected):
    columns = [F.round(c, 6).alias(c) if t == "double" else F.col(c).cast("bigint") if c == "user_id" else F.col(c)
               for c, t in found.dtypes]
    found, expected = found.select(*columns), expected.select(*columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0


@pytest.fixture(scope="module")
def messages(spark, small):
    return ingest.valid_messages(tables.payment_messages(spark, small)).persist()


@pytest.fixture(scope="module")
def closed_scores(spark, small, messages):
    """Scores of the windows a live stream has closed by the end of the topic."""
    judged = message_lateness(messages, keep=("amount",))
    newest = messages.agg(F.max("event_time").alias("newest"))
    windows = velocity_windows(judged.where("NOT late")).join(F.broadcast(newest))
    closed = windows.where("window_end <= newest - INTERVAL 2 MINUTES").drop("newest")
    return score_windows(closed, tables.user_profiles(spark, small), DEFAULT).select(*SCORE_COLUMNS).persist()


def test_topic_scores(spark, small, messages):
    windows, stored = velocity_windows(messages), tables.user_profiles(spark, small)
    same(batch.replay_topic_scores(spark, small), score(windows, stored_baseline(stored), DEFAULT))
    refreshed = merge_profiles(stored, build_profiles(ingest.valid_payments(tables.payments(spark, small))))
    same(batch.topic_scores_refreshed_baseline(spark, small), score(windows, stored_baseline(refreshed), DEFAULT))


def test_published_payments_are_the_valid_ones(spark, small):
    valid = ingest.valid_payments(tables.payments(spark, small))
    sent = [json.loads(bytes(r.value)) for r in batch.publish_payments(spark, small).collect()]
    expected = [(r.transaction_id, r.user_id, r.amount) for r in valid.collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted([(p["transaction_id"], p["user_id"], p["amount"]) for p in sent], key=key) == sorted(expected, key=key)


def test_injected_windows_hold_every_payment(spark, small):
    injected = inject_anomalies(ingest.valid_payments(tables.payments(spark, small)))
    kinds = [c for c in batch.injected_scores(spark, small).columns if c.startswith("n_")]
    totals = batch.injected_scores(spark, small).agg(F.sum("tx_count"), *[F.sum(k) for k in kinds]).first()
    counts = {r.anomaly_kind: r["count"] for r in injected.groupBy("anomaly_kind").count().collect()}
    assert totals[0] == sum(counts.values())
    assert list(totals[1:]) == [counts.get(k.removeprefix("n_"), 0) for k in kinds]


def test_stream_alerts_are_the_risky_scores(spark, small, closed_scores):
    same(streams.stream_risk_alerts(spark, small), closed_scores.where("risk_level IN ('MEDIUM', 'HIGH')"))


def test_application_reports_late_messages(spark, small, messages):
    report = {r["query"]: r for r in streams.risk_stream_app(spark, small).collect()}
    assert set(report) == {"ingest", "scoring", "profiles"}
    assert report["ingest"].late_messages == message_lateness(messages).where("late").count()
    assert report["profiles"].input_rows == messages.count()
