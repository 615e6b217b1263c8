"""The stream timeline: files added one at a time, each processed before the
next. One-minute windows, a two-minute watermark. Rows are made up for the
test."""

import datetime as dt
import json
import os

import pytest

from payrisk.sources import snapshots
from payrisk.sources.topic import FileTopic

PROFILE_SCHEMA = ("user_id bigint, total_transactions bigint, total_amount double, avg_transaction_amount double, "
                  "max_transaction_amount double, distinct_locations bigint, last_updated timestamp")


def t(hms: str) -> str:
    return f"2024-01-01T{hms}+00:00"


FILES = [
    [(1, t("10:00:05"), 10.0), (1, t("10:00:59.999999"), 20.0), (1, t("10:01:00"), 30.0), (2, t("10:00:30"), 5.0)],
    [(2, t("10:02:59"), 7.0)],
    [(1, t("10:00:10"), 40.0), (2, t("10:03:00"), 9.0)],
    [(1, t("10:00:20"), 1000.0)],
    [(9, t("10:10:00"), 1.0)],
]
W = lambda hm: dt.datetime(2024, 1, 1, int(hm[:2]), int(hm[3:]))
EMITTED_AFTER = [
    set(), set(),
    {(1, W("10:00"), 3, 70.0), (2, W("10:00"), 1, 5.0)},
    {(1, W("10:00"), 3, 70.0), (2, W("10:00"), 1, 5.0)},
    {(1, W("10:00"), 3, 70.0), (2, W("10:00"), 1, 5.0), (1, W("10:01"), 1, 30.0), (2, W("10:02"), 1, 7.0),
     (2, W("10:03"), 1, 9.0)},
]


def records(spark, rows, first_offset):
    out = []
    for i, (user, ts, amount) in enumerate(rows):
        value = json.dumps({"transaction_id": f"tx{first_offset + i}", "user_id": user, "timestamp": ts,
                            "amount": amount, "currency": "GBP", "country": "GB", "device": "mobile",
                            "merchant": "shop", "is_fraud_simulated": False}).encode()
        out.append((None, value, "card-payments", 0, first_offset + i, dt.datetime(2024, 1, 1, 11), 0))
    return spark.createDataFrame(
        out, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def emitted(app):
    return {(r.user_id, r.window_start, r.tx_count, r.sum_amount) for r in app.scores().collect()}


@pytest.fixture()
def root(spark):
    return snapshots.new_run_dir(spark, "test-stream")


def test_ingest_lands_every_message_once(spark, data_dir):
    from payrisk.operators import ingest
    from payrisk.plans import streams
    from payrisk.sources import tables

    tables_dir = f"{data_dir}/sf0.001"
    out = streams.ingest_payment_messages(spark, tables_dir)
    expected = ingest.ingest_messages(tables.payment_messages(spark, tables_dir))
    assert out.count() == expected.count()
    assert out.exceptAll(expected.select(*out.columns)).count() == 0
    assert out.select("partition", "offset").distinct().count() == out.count()


def test_stream_profiles_equal_one_batch_profiles(spark, data_dir):
    from pyspark.sql import functions as F

    from payrisk.operators import ingest
    from payrisk.operators.profiles import finish_profiles, merge_profiles, profile_parts
    from payrisk.plans import streams
    from payrisk.sources import tables

    tables_dir = f"{data_dir}/sf0.001"
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    batch_new = finish_profiles(profile_parts(valid, countries="set"))
    running = streams.stream_running_profiles(spark, tables_dir)
    assert running.count() == batch_new.count()
    assert running.exceptAll(batch_new.withColumn("user_id", F.col("user_id").cast("int"))).count() == 0

    upserted = streams.stream_profile_upsert(spark, tables_dir)
    expected = merge_profiles(tables.user_profiles(spark, tables_dir),
                              batch_new.withColumn("user_id", F.col("user_id").cast("bigint")))
    assert upserted.count() == expected.count()
    assert upserted.exceptAll(expected.select(*upserted.columns)).count() == 0


def test_export_replay_windows_are_batch_windows_minus_late_rows(spark, data_dir):
    from pyspark.sql import functions as F

    from payrisk.plans import batch, streams

    tables_dir = f"{data_dir}/sf0.01"
    streamed = streams.stream_payment_export_windows(spark, tables_dir).alias("s")
    full = batch.velocity_windows(spark, tables_dir).alias("b")
    joined = streamed.join(full, ["user_id", "window_start"], "left")
    assert joined.where(F.col("b.tx_count").isNull()).count() == 0
    assert joined.where(F.col("s.tx_count") > F.col("b.tx_count")).count() == 0
    same = joined.where(F.col("s.tx_count") == F.col("b.tx_count"))
    assert same.where(F.abs(F.col("s.sum_amount") - F.col("b.sum_amount")) > 1e-9).count() == 0
    assert streamed.count() >= 0.99 * full.count()


def test_restart_mid_batch_gives_uninterrupted_results(spark, data_dir):
    from payrisk.plans import streams

    tables_dir = f"{data_dir}/sf0.001"
    whole = streams.stream_risk_scoring(spark, tables_dir)
    resumed = streams.stream_restart_resume(spark, tables_dir)
    assert resumed.count() == whole.count()
    assert resumed.exceptAll(whole).count() == 0
    profiles = streams.stream_profile_upsert(spark, tables_dir)
    restarted = streams.stream_profile_restart(spark, tables_dir)
    assert restarted.exceptAll(profiles).count() == 0 and restarted.count() == profiles.count()


def test_batch_that_fails_before_it_appears_keeps_late_messages(spark, root, monkeypatch):
    from payrisk.operators.ingest import ingest_messages
    from payrisk.streaming.landing import Landing

    landing = Landing(f"{root}/landed")
    landing(ingest_messages(records(spark, FILES[2], 0)), 0)
    late = ingest_messages(records(spark, FILES[3], 2))

    def lost(*args):
        raise IOError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "publish_dir", lost)
        with pytest.raises(IOError):
            landing(late, 1)
    assert landing.late_rows(spark).count() == 0
    for _ in range(2):  # replayed, and replayed again
        landing(late, 1)
        assert [r.offset for r in landing.late_rows(spark).collect()] == [2]


def test_a_load_touches_only_the_buckets_of_its_users(spark, root):
    from payrisk.streaming.profile_table import ProfileTable

    def paid(*rows):
        return spark.createDataFrame([(u, a, W("10:00"), "GB") for u, a in rows],
                                     "user_id int, amount double, event_time timestamp, country string")

    table = ProfileTable(f"{root}/profiles", buckets=32)
    stored = [(u, 1, 10.0, 10.0, 10.0, 1, W("09:00")) for u in range(1, 200)]
    table.create(spark.createDataFrame(stored, PROFILE_SCHEMA))
    table.create(spark.createDataFrame([], PROFILE_SCHEMA))  # a restart keeps the table
    before = table.table._entry(spark, 0)["places"]
    table.add(paid((1, 5.0), (1, 7.0), (500, 2.0)), "a")
    table.add(paid((1, 5.0), (1, 7.0), (500, 2.0)), "a")  # replayed
    table.add(paid(), "nothing")
    after = table.table._entry(spark, 1)["places"]
    assert table.table.latest_version(spark) == 1
    assert len(before) == 32 and sum(before[b] != after[b] for b in before) <= 2
    found = {r.user_id: r for r in table.read(spark).collect()}
    assert len(found) == 200 and found[1].total_amount == 22.0 and found[500].total_amount == 2.0
    assert ProfileTable(f"{root}/profiles").read(spark, 0).count() == 199
    some = table.read_for(paid((1, 0.0), (2, 0.0), (999, 0.0)))
    assert sorted(r.user_id for r in some.collect()) == [1, 2] and len(some.inputFiles()) <= 3
    history = table.history(spark).orderBy("version").collect()
    assert [(r.load, r.row_count, r.total_transactions) for r in history] == [(None, 199, 199), ("a", 200, 202)]
    assert history[0].committed_at < history[1].committed_at


def test_a_crash_between_data_and_log_loses_and_repeats_nothing(spark, root, monkeypatch):
    from payrisk.streaming.profile_table import ProfileTable

    paid = spark.createDataFrame([(1, 5.0, W("10:00"), "GB")], "user_id int, amount double, event_time timestamp, country string")
    table = ProfileTable(f"{root}/profiles", buckets=4)
    table.create(spark.createDataFrame([], PROFILE_SCHEMA))

    def lost(*args):
        raise IOError("lost")

    for step in ("publish_dir", "_mark"):
        with monkeypatch.context() as patch:
            patch.setattr(snapshots if step == "publish_dir" else table.table, step, lost)
            with pytest.raises(IOError):
                table.add(paid, "a")
        assert table.read(spark).count() == (0 if step == "publish_dir" else 1)
    table.add(paid, "a")
    assert [r.total_transactions for r in table.read(spark).collect()] == [1]


def test_export_watermark_moves_by_steps_not_by_batches(spark, root, monkeypatch):
    from payrisk.plans import streams
    from payrisk.sources.tables import PAYMENT_FIELDS, ddl

    # Made-up payments: the third comes after a whole step with later events, the fourth within a step.
    times = ["10:00:05", "10:10:00", "10:01:00", "10:20:00", "10:30:00", "10:12:00"]
    rows = [(f"tx{i}", 1, t(at), 5.0, "GBP", "GB", "mobile", "shop", False) for i, at in enumerate(times)]
    spark.createDataFrame(rows, ddl(PAYMENT_FIELDS)).coalesce(1).write.parquet(f"{root}/payments.parquet")
    monkeypatch.setattr(streams, "EXPORT_STEP_ROWS", 2)
    published, publish = [], FileTopic.publish
    monkeypatch.setattr(FileTopic, "publish", lambda *args: published.append(args) or publish(*args))
    for batch_rows, batches in ((100, 1), (2, 3)):
        monkeypatch.setattr(streams, "EXPORT_BATCH_ROWS", batch_rows)
        got = streams.stream_payment_export_windows(spark, root)
        assert sorted(r.window_start for r in got.collect()) == [W("10:00"), W("10:10"), W("10:20")]
        assert len(published) == batches
        published.clear()


def test_a_batch_of_the_topic_is_spread_over_several_files(spark, root):
    topic = FileTopic(f"{root}/topic")
    stored = records(spark, FILES[0] * 20, 0).selectExpr("*", "offset % 2 AS part").coalesce(1)
    staged = topic.stage(stored, "part")
    assert topic.read(spark).count() == 0
    topic.publish(spark, staged, 1)
    assert topic.read(spark).count() == 40 and len(topic.read(spark).inputFiles()) > 1
