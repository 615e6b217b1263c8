"""Lateness against a brute-force scan in delivery order, injection against
the same MD5 draws in DuckDB, approximate distinct counts within their
error bound, and the windowed stream against a batch recomputation."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from payrisk.operators import ingest, inject, lateness, locations
from payrisk.operators.windows import velocity_windows
from payrisk.plans import streams
from payrisk.sources import tables


def test_lateness_matches_brute_force(spark, data_dir):
    messages = tables.payment_messages(spark, f"{data_dir}/sf0.01")
    valid = ingest.valid_messages(messages)
    got = {(r.partition, r.offset): r for r in lateness.message_lateness(valid).collect()}
    rows = sorted(valid.select("broker_time", "partition", "offset", "event_time").collect())
    running = None
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.partition, r.offset)]
        if running is None:
            assert g.lag_seconds is None and g.late is False
        else:
            assert g.lag_seconds == pytest.approx((running - r.event_time).total_seconds(), abs=1e-6)
            end = r.event_time.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
            assert g.late == (end <= running - dt.timedelta(minutes=2))
        assert g.delay_seconds == pytest.approx((r.broker_time - r.event_time).total_seconds(), abs=1e-6)
        running = r.event_time if running is None else max(running, r.event_time)


def test_injection_draws_match_md5(spark, data_dir):
    valid = ingest.valid_payments(tables.payments(spark, f"{data_dir}/sf0.01"))
    out = inject.inject_anomalies(valid)
    got = {r.transaction_id: r.anomaly_kind for r in out.collect()}
    con = duckdb.connect()
    expect = dict(con.execute("""
        SELECT t, CASE WHEN u_flag < 0.05 THEN ['burst','large_amount','geo_jump'][1 + CAST(floor(3 * u_kind) AS INT)] END
        FROM (SELECT t,
                     CAST(('0x' || substr(md5('42:flag:' || t), 1, 8)) AS UBIGINT) / 4294967296e0 AS u_flag,
                     CAST(('0x' || substr(md5('42:kind:' || t), 1, 8)) AS UBIGINT) / 4294967296e0 AS u_kind
              FROM (SELECT unnest(?) AS t))""", [[t for t in got if t is not None]]).fetchall())
    for t, kind in expect.items():
        assert got[t] == kind
    changed = out.join(valid.select("transaction_id", F.col("amount").alias("a0"), F.col("country").alias("c0")),
                       "transaction_id")
    large = changed.where("anomaly_kind = 'large_amount' AND a0 > 0").select((F.col("amount") / F.col("a0")).alias("f"))
    lo, hi = large.agg(F.min("f"), F.max("f")).first()
    assert lo >= 5 - 1e-2 and hi <= 10 + 1e-2
    assert changed.where("anomaly_kind = 'geo_jump' AND country = c0").count() == 0


def test_approximate_locations_within_bound(spark, data_dir):
    valid = ingest.valid_payments(tables.payments(spark, f"{data_dir}/odd"))
    exact = {r.user_id: r.distinct_locations for r in locations.distinct_locations_exact(valid).collect()}
    approx = {r.user_id: r.distinct_locations for r in locations.distinct_locations_approx(valid).collect()}
    assert set(exact) == set(approx)
    for u, e in exact.items():
        a = approx[u]
        assert (a == 0) if e == 0 else (abs(a - e) <= max(1 if e <= 10 else 0, 0.15 * e))
    # Sketches of two parts merge into a sketch of the union.
    parts = locations.location_sketches(valid.where(F.hash("transaction_id") % 2 == 0)).unionByName(
        locations.location_sketches(valid.where(F.hash("transaction_id") % 2 != 0)))
    merged = {r.user_id: r.distinct_locations for r in
              locations.estimate_locations(locations.merge_location_sketches(parts)).collect()}
    for u, e in exact.items():
        assert abs(merged[u] - e) <= max(1 if e <= 10 else 0, 0.15 * e)


def test_stream_windows_leave_out_exactly_the_late_messages(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    app = streams.replay_topic(spark, tables_dir, "test-consistency", ("windows",))
    streamed = app.windows()
    late = app.late_rows()
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    kept = valid.join(late.select("partition", "offset"), ["partition", "offset"], "left_anti")
    final_wm = valid.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=2)
    expected = velocity_windows(kept.select("user_id", "event_time", "amount")).where(
        F.col("window_end") <= F.lit(final_wm))
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected.select(*streamed.columns)).count() == 0
    # The steps of the replay do not matter: late is what is late in one pass over the topic.
    ideal = lateness.message_lateness(valid).where("late").select("partition", "offset")
    found = late.select("partition", "offset")
    assert ideal.count() > 0
    assert found.exceptAll(ideal).count() == 0 and ideal.exceptAll(found).count() == 0


def test_lateness_summary_adds_up(spark, data_dir):
    valid = ingest.valid_messages(tables.payment_messages(spark, f"{data_dir}/sf0.01"))
    per_message = lateness.message_lateness(valid)
    summary = lateness.lateness_summary(per_message)
    totals = summary.agg(F.sum("messages"), F.sum("late_messages")).first()
    assert totals[0] == valid.count()
    assert totals[1] == per_message.where("late").count()
    bad = summary.where("delay_p50_seconds > delay_p99_seconds OR delay_p99_seconds > delay_max_seconds")
    assert bad.count() == 0
