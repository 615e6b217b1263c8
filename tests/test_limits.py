"""Inputs at the edges: odd payloads and event times, amounts of any size,
tables in folders, and streams longer than a query's progress history."""

import shutil

import pytest
from pyspark.sql import functions as F

from payrisk.functions.parsing import event_time
from payrisk.operators.ingest import parse_messages
from payrisk.operators.windows import velocity_windows
from payrisk.plans import batch, streams


def parsed(spark, payload: str) -> dict:
    row = spark.createDataFrame([(0, 1, payload.encode())], "partition int, offset bigint, value binary")
    return parse_messages(row.withColumn("timestamp", F.current_timestamp())).first().asDict()


@pytest.mark.parametrize(
    "payload, field, value",
    [
        ('{"amount": 5}\n', "amount", 5.0),
        ('\t{"amount": 5}\t', "amount", 5.0),
        ('{"amount": 5} {"amount": 6}', "amount", None),
        ('{"amount": 5} and more }', "amount", None),
        ('{"amount": 5}] {}', "amount", None),
        ('{"amount": 5}} {}', "amount", None),
        ('{"amount": 5, "extra": {"amount": "9"}}', "amount", 5.0),
        ('{"amount": "5"}', "amount", None),
        ('{"country": 7, "extra": {"country": "GB"}}', "country", None),
        ('{"c\\u006funtry": "GB"}', "country", "GB"),
        ('{"country": "GB", "extra": [NaN, 1]}', "country", "GB"),
        ('[{"amount": 5}]', "amount", None),
    ],
)
def test_payload_is_read_as_one_object(spark, payload, field, value):
    assert parsed(spark, payload)[field] == value


def test_event_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2025-03-01T10:00:00Z\n",), ("2025-03-01T10:00:00\n",), ("2025-03-01T10:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(event_time(F.col("t"))).collect()] == [True, True, False]


def test_sums_are_exact_for_small_fractions_and_large_amounts(spark):
    amounts = [(1, 0.125), (1, 0.125), (1, 0.004), (2, 1e17), (2, 1.0), (3, 1e300)]
    tx = spark.createDataFrame(amounts, "user_id long, amount double").withColumn("event_time", F.lit("2025-03-01").cast("timestamp"))
    sums = {r.user_id: r.sum_amount for r in velocity_windows(tx).collect()}
    assert sums == {1: 0.254, 2: 1e17 + 1, 3: 1e300}


def test_topic_in_a_folder_is_ingested_whole(spark, data_dir, tmp_path):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/payment_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "payment_messages.parquet"))
    assert streams.ingest_payment_messages(spark, str(tmp_path)).count() == messages.count()


def test_metrics_count_more_batches_than_the_history_holds(spark, data_dir):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "4")
    try:
        rows = streams.risk_stream_app(spark, f"{data_dir}/sf0.001").collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    expected = spark.read.parquet(f"{data_dir}/sf0.001/payment_messages.parquet").count()
    assert {r["query"]: r["input_rows"] for r in rows}["ingest"] == expected


def test_windows_need_no_profiles(spark, data_dir, tmp_path):
    for name in ("payments", "payment_messages"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tmp_path)
    assert batch.velocity_signal(spark, str(tmp_path)).count() > 0
    assert streams.stream_velocity_windows(spark, str(tmp_path)).count() > 0


def test_empty_export_gives_no_scores(spark, data_dir, tmp_path):
    for name in ("payments", "user_profiles"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.limit(0 if name == "payments" else 10).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert batch.backfill_risk_scores(spark, str(tmp_path)).count() == 0


def test_sums_are_exact_whatever_the_size_of_the_amounts(spark):
    from fractions import Fraction

    from pyspark.sql import functions as F

    from payrisk.functions.money import exact_sum, from_units

    groups = [[1e-9] * 1000, [1e28], [5e26] * 3000, [1e28, 1.0, -1e28], [12.345678901234] * 777, [1e308, -1e308, 5.0]]
    paid = spark.createDataFrame([(g, a) for g, some in enumerate(groups) for a in some], "g int, amount double")
    found = dict(paid.groupBy("g").agg(from_units(exact_sum(F.col("amount")))).collect())
    assert found == {g: float(sum(Fraction(repr(a)) for a in some)) for g, some in enumerate(groups)}
