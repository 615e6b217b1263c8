"""Payload parsing, validation and the encode-then-parse round trip.

All payloads below are made up for the test; several are deliberately
malformed."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from payrisk.operators import ingest

SAMPLE = {
    "transaction_id": "t1", "user_id": 7, "timestamp": "2024-01-01T10:00:05.123456+00:00",
    "amount": 42.5, "currency": "GBP", "country": "GB", "device": "mobile", "merchant": "shop",
    "is_fraud_simulated": False,
}


def changed(**kw):
    d = dict(SAMPLE)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


UTC = dt.timezone.utc
CASES = [
    ("none", json.dumps(SAMPLE), dict(event_time=dt.datetime(2024, 1, 1, 10, 0, 5, 123456)), None),
    ("offset", changed(timestamp="2024-01-01T11:00:05+01:00"), dict(event_time=dt.datetime(2024, 1, 1, 10, 0, 5)), None),
    ("integer amount", changed(amount=2), dict(amount=2.0), None),
    ("unknown key", changed(card_bin="4000"), dict(user_id=7), None),
    ("junk time", changed(timestamp="junk"), dict(event_time=None), "event_time"),
    ("user missing", changed(user_id=KeyError), dict(user_id=None, transaction_id="t1"), "user_id"),
    ("user text", changed(user_id="x"), dict(user_id=None), "user_id"),
    ("user quoted number", changed(user_id="1000017"), dict(user_id=None), "user_id"),
    ("user too large", changed(user_id=3000000000), dict(user_id=None), "user_id"),
    ("quoted amount", changed(amount="2.5"), dict(amount=None), "amount"),
    ("quoted NaN", changed(amount="NaN"), dict(amount=None), "amount"),
    ("bare NaN", json.dumps(SAMPLE).replace("42.5", "NaN"), dict(user_id=7), "amount"),
    ("label as text", changed(is_fraud_simulated="false"), dict(is_fraud_simulated=None), None),
    ("number as merchant", changed(merchant=5), dict(merchant=None), None),
    ("repeated key", changed(more={"amount": "2.5", "country": 5})[:-1] + ', "currency": "GBP"}', dict(amount=42.5, country="GB", currency="GBP"), None),
    ("repeated key, number as merchant", changed(merchant=5, more={"merchant": "x"})[:-1] + ', "user_id": 7}', dict(user_id=7, merchant=None), None),
    ("broken", "{bad", dict(user_id=None, transaction_id=None), "payload"),
    ("empty", "", dict(user_id=None), "payload"),
    ("array", "[" + json.dumps(SAMPLE) + "]", dict(user_id=None), "payload"),
    ("pretty", json.dumps(SAMPLE, indent=2), dict(user_id=7, amount=42.5), None),
    ("non-ascii", changed(merchant="Café ☕"), dict(merchant="Café ☕"), None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(None, c[1].encode("utf-8"), "card-payments", 0, i, dt.datetime(2024, 1, 1, 10, 1), 0)
            for i, c in enumerate(CASES)]
    rows.append((None, None, "card-payments", 0, len(CASES), dt.datetime(2024, 1, 1, 10, 1), 0))
    rows.append((None, b"\xff\xfe{", "card-payments", 0, len(CASES) + 1, dt.datetime(2024, 1, 1, 10, 1), 0))
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    out = {r.offset: r for r in ingest.parse_messages(messages).collect()}
    rejects = {r.offset: r for r in ingest.message_rejects(messages).collect()}
    decoded = {r.offset: r for r in ingest.decode_payloads(messages).collect()}
    return out, rejects, decoded


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_payload_case(parsed, i):
    out, rejects, _ = parsed
    _, _, expect, reason = CASES[i]
    row = out[i]
    for k, v in expect.items():
        assert getattr(row, k) == v, (k, getattr(row, k), v)
    if reason is None:
        assert i not in rejects
    else:
        assert rejects[i].reason == reason


def test_null_and_invalid_utf8(parsed):
    out, rejects, decoded = parsed
    n = len(CASES)
    assert decoded[n].payload is None and rejects[n].reason == "payload" and rejects[n].payload is None
    assert decoded[n + 1].payload == "��{"
    assert out[n + 1].user_id is None


def test_event_time_rules(spark):
    texts = {
        "2025-03-01T10:00:05.5+01:00": dt.datetime(2025, 3, 1, 9, 0, 5, 500000),
        "2025-03-01 10:00:05": dt.datetime(2025, 3, 1, 10, 0, 5),
        "2025-03-01T10:00:05Z": dt.datetime(2025, 3, 1, 10, 0, 5),
        "03/05/2025 10:14": None, "not-a-date": None, "2025-13-45T99:00:00+00:00": None,
        "1741000000": None, "2025-03-0": None, "": None, "2025-02-30T10:00:00Z": None,
        "2025-03-01T10:00:05+0100": None, "2025-03-01T10:00:05.1234567Z": None, "yesterday": None,
    }
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "timestamp string")
    from payrisk.functions.parsing import event_time
    got = {r[0]: r[1] for r in df.select("timestamp", event_time(F.col("timestamp"))).collect()}
    for text, want in texts.items():
        assert got[text] == want, text
    assert got[None] is None


def test_payment_rejects_and_valid_rows_partition_the_input(spark, data_dir):
    from payrisk.sources import tables
    payments = tables.payments(spark, f"{data_dir}/odd")
    total = payments.count()
    valid = ingest.valid_payments(payments).count()
    rejected = ingest.payment_rejects(payments).count()
    assert valid + rejected == total


def test_roundtrip_is_clean_and_keeps_nulls(spark, data_dir):
    from payrisk.sources import tables
    payments = tables.payments(spark, f"{data_dir}/odd")
    assert ingest.roundtrip_differences(payments).count() == 0
    encoded = ingest.encode_payments(payments).limit(50).collect()
    for r in encoded:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == set(ingest.FIELDS)
        assert obj["timestamp"].endswith("+00:00") and len(obj["timestamp"]) == 32


def test_encoding_ignores_session_time_zone_and_daylight_saving(spark):
    # Instants in New York's spring-forward gap and autumn overlap; made up for the test.
    texts = ["2025-03-09T07:30:00.000001+00:00", "2025-11-02T05:30:00+00:00", "2025-11-02T06:30:00.5Z"]
    rows = [(f"t{i}", 1, t, 1.0, "GBP", "GB", "mobile", "shop", False) for i, t in enumerate(texts)]
    payments = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("transaction_id", "string"), ("user_id", "bigint"), ("timestamp", "string"), ("amount", "double"),
        ("currency", "string"), ("country", "string"), ("device", "string"), ("merchant", "string"),
        ("is_fraud_simulated", "boolean")]))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ingest.roundtrip_differences(payments).count() == 0
        stamps = sorted(json.loads(bytes(r.value))["timestamp"] for r in ingest.encode_payments(payments).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert stamps == ["2025-03-09T07:30:00.000001+00:00", "2025-11-02T05:30:00.000000+00:00",
                      "2025-11-02T06:30:00.500000+00:00"]
