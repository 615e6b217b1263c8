"""Property: profiling any split of the payments and merging the parts gives
the counts, totals and maxima of profiling the whole input (non-negative
amounts with two places). The payments are generated for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.operators.profiles import build_profiles, merge_profiles

SCHEMA = "transaction_id string, user_id bigint, event_time timestamp, amount double, country string, part int"
T0 = dt.datetime(2025, 3, 1)

rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.integers(min_value=0, max_value=10**7).map(lambda cents: cents / 100.0),
        st.sampled_from(["GB", "FR", "gb", " GB", None]),
        st.integers(min_value=0, max_value=86_400 * 3),
        st.integers(min_value=0, max_value=2),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_merging_parts_equals_whole(spark, data):
    records = [(f"t{i}", u, T0 + dt.timedelta(seconds=s), a, c, part) for i, (u, a, c, s, part) in enumerate(data)]
    df = spark.createDataFrame(records, SCHEMA)
    whole = {r.user_id: r for r in build_profiles(df).collect()}
    merged_df = None
    for part in range(3):
        side = build_profiles(df.where(f"part = {part}"))
        merged_df = side if merged_df is None else merge_profiles(merged_df, side)
    merged = {r.user_id: r for r in merged_df.collect()}
    assert set(merged) == set(whole)
    for user, w in whole.items():
        m = merged[user]
        assert m.total_transactions == w.total_transactions
        assert abs(m.total_amount - w.total_amount) < 1e-6
        assert m.max_transaction_amount == w.max_transaction_amount
        assert m.distinct_locations <= w.distinct_locations


def _expected_event_time(text):
    """The event-time rule in plain Python: the strict pattern, a real date
    and time, and an offset Java time zones accept (at most 18 hours)."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    zone = m.group(8)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh * 60 + mm > 18 * 60:
            return None
        offset = sign * dt.timedelta(hours=hh, minutes=mm)
    return local - offset


def _text(parts):
    y, mo, d, sep, h, mi, s, frac, zone = parts
    return f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"


texts = st.tuples(
    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "_"]),
    st.integers(0, 25), st.integers(0, 60), st.integers(0, 61),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+01:00", "-08:00", "+05:30", "+18:00", "+19:00", "+0100", "z", "+01:75"]),
).map(_text)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=100, max_size=300))
def test_event_time_parser_matches_the_rule(spark, values):
    from pyspark.sql import functions as F

    from payrisk.functions.parsing import event_time

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r[0]: r[1] for r in df.select("t", F.unix_micros(event_time(F.col("t")))).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for v in values:
        want = _expected_event_time(v)
        want_us = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert got[v] == want_us, v


_STRING_FIELDS = ["transaction_id", "timestamp", "currency", "country", "device", "merchant"]
_MISSING = object()
_values = st.one_of(
    st.text(max_size=6), st.integers(-(2**40), 2**40), st.floats(allow_nan=True, allow_infinity=True),
    st.booleans(), st.none(), st.just({"a": 1}), st.just([1, "x"]), st.just(_MISSING),
)


def _expected_field(name, value):
    """The typing rule for one payload field, in plain Python."""
    if value is _MISSING or value is None:
        return None
    if name in _STRING_FIELDS:
        return value if isinstance(value, str) else None
    if name == "user_id":
        ok = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
        return value if ok else None
    if name == "amount":
        ok = isinstance(value, (int, float)) and not isinstance(value, bool)
        return float(value) if ok else None
    return value if isinstance(value, bool) else None


@settings(max_examples=4, deadline=None)
@given(st.lists(st.fixed_dictionaries({n: _values for n in [*_STRING_FIELDS, "user_id", "amount", "is_fraud_simulated"]}),
                min_size=50, max_size=150))
def test_message_fields_follow_the_typing_rule(spark, payloads):
    import json
    import math

    from payrisk.operators import ingest

    rows = []
    for i, p in enumerate(payloads):
        body = {k: v for k, v in p.items() if v is not _MISSING}
        rows.append((None, json.dumps(body).encode(), "t", 0, i, dt.datetime(2025, 1, 1), 0))
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = {r.offset: r for r in ingest.parse_messages(messages).collect()}
    for i, p in enumerate(payloads):
        for name, value in p.items():
            want, have = _expected_field(name, value), getattr(got[i], name)
            if isinstance(want, float) and math.isnan(want):
                assert have is not None and math.isnan(have), (name, value)
            else:
                assert have == want, (name, value, have)
