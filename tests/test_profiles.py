"""Profile merges (stored + new) and the law that merging the profiles of
any split of the input equals profiling the whole input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.operators.ingest import valid_payments
from payrisk.operators.profiles import build_profiles, merge_profiles
from payrisk.sources import tables

SCHEMA = ("user_id bigint, total_transactions bigint, total_amount double, avg_transaction_amount double, "
          "max_transaction_amount double, distinct_locations bigint, last_updated timestamp")
T0, T1 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)

# user: (stored, new, merged) as (count, total, mean, max, locations); made up for the test.
CASES = {
    1: ((2, 100, 50, 60, 1), (1, 200, 200, 200, 2), (3, 300, 100, 200, 2)),
    2: ((4, 80, 20, 30, 1), None, (4, 80, 20, 30, 1)),
    3: (None, (1, 15, 15, 15, 1), (1, 15, 15, 15, 1)),
    4: ((0, 0, 0, 0, 0), None, (0, 0, 0, 0, 0)),
    5: (None, (1, -5, -5, -5, 1), (1, -5, -5, 0, 1)),
}


def test_merge_cases(spark):
    stored = [(u, *map(float, s[:1]), *map(float, s[1:4]), s[4], T0) for u, (s, _, _) in CASES.items() if s]
    new = [(u, *map(float, n[:1]), *map(float, n[1:4]), n[4], T1) for u, (_, n, _) in CASES.items() if n]
    to_df = lambda rows: spark.createDataFrame([(r[0], int(r[1]), *r[2:]) for r in rows], SCHEMA)
    merged = {r.user_id: r for r in merge_profiles(to_df(stored), to_df(new)).collect()}
    assert set(merged) == set(CASES)
    for u, (s, n, want) in CASES.items():
        r = merged[u]
        got = (r.total_transactions, r.total_amount, r.avg_transaction_amount, r.max_transaction_amount,
               r.distinct_locations)
        assert got == pytest.approx(want), u
        assert r.last_updated == (T1 if n else T0)


def test_split_merge_law(spark, data_dir):
    valid = valid_payments(tables.payments(spark, f"{data_dir}/sf0.01")).where(F.col("amount") >= 0)
    whole = {r.user_id: r for r in build_profiles(valid).collect()}
    part_a = build_profiles(valid.where(F.hash("transaction_id") % 3 == 0))
    part_b = build_profiles(valid.where(F.hash("transaction_id") % 3 != 0))
    merged = {r.user_id: r for r in merge_profiles(part_a, part_b).collect()}
    assert set(whole) == set(merged)
    for u, w in whole.items():
        m = merged[u]
        assert m.total_transactions == w.total_transactions
        assert m.total_amount == pytest.approx(w.total_amount, rel=1e-12)
        assert m.max_transaction_amount == w.max_transaction_amount
