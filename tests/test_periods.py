"""Delays over periods and locations over loads, against sums over all messages."""

import bisect
import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from payrisk.operators.ingest import valid_messages, valid_payments
from payrisk.plans import batch, streams
from payrisk.sources import tables


def delivered(spark, tables_dir):
    """(date of delivery, seconds of delay needed, position) of each valid message in delivery order."""
    valid = valid_messages(tables.payment_messages(spark, tables_dir))
    rows = valid.select("broker_time", "partition", "offset", F.unix_micros("event_time").alias("at")).collect()
    newest, out = None, []
    for r in sorted(rows):
        end = (r.at // 60_000_000 + 1) * 60_000_000
        out.append((r.broker_time.date(), max(0, newest - end) / 1e6 if newest else 0.0, (r.partition, r.offset)))
        newest = max(r.at, newest or r.at)
    return out


def test_periods_need_the_delay_of_their_messages(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    needs = defaultdict(list)
    for day, need, _ in delivered(spark, tables_dir):
        needs[day].append(need)
    found = batch.watermark_delay_periods(spark, tables_dir).collect()
    assert {(r.first_date, r.last_date) for r in found} == {(a, b) for a in needs for b in needs if a <= b}
    for r in found:
        held = sorted(n for day, some in needs.items() if r.first_date <= day <= r.last_date for n in some)
        assert r.messages == len(held)
        for delay, share in ((r.delay_99, 0.99), (r.delay_995, 0.995)):
            slack = 0.001 + 1e-9 + 1 / len(held)
            assert bisect.bisect_right(held, delay + 1e-6) / len(held) >= share - slack
            assert bisect.bisect_left(held, delay - 1e-6) / len(held) <= share + slack


def test_late_rows_say_how_late_they_are(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    found = streams.stream_late_rows_ideal(spark, tables_dir).collect()
    expected = {at: need - 120 for _, need, at in delivered(spark, tables_dir) if need >= 120}
    assert {(r.partition, r.offset) for r in found} == set(expected) and all(r.dropped for r in found)
    assert all(abs(r.overdue_seconds - expected[r.partition, r.offset]) < 1e-5 for r in found)
    assert all(dt.timedelta(0) <= r.event_time - r.window_start < dt.timedelta(minutes=1) for r in found)


def test_countries_of_two_loads_count_once(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    seen = [defaultdict(set), defaultdict(set)]
    loads = (valid_payments(tables.payments(spark, tables_dir)), valid_messages(tables.payment_messages(spark, tables_dir)))
    for held, paid in zip(seen, loads):
        for user, country in paid.select("user_id", "country").distinct().collect():
            held[user] |= {country} - {None}
    found = batch.profile_location_union(spark, tables_dir).collect()
    expected = {(u, len(seen[0][u]), len(seen[1][u]), len(seen[0][u] | seen[1][u])) for u in {*seen[0], *seen[1]}}
    assert {tuple(r) for r in found} == expected
