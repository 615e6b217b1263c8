"""JDBC tables on an embedded in-memory database: idempotent appends,
transactional replacement, range-partitioned reads and missing tables."""

import pytest
from pyspark.sql import functions as F
from payrisk.sources import tables
from payrisk.sources.jdbc import PROFILE_TABLE_DDL, SCORE_TABLE_DDL, SCORES, embedded_derby, read_scores


def test_range_read_returns_every_row_once(spark, data_dir):
    db = embedded_derby()
    db.create_table(spark, "P", PROFILE_TABLE_DDL)
    profiles = tables.user_profiles(spark, f"{data_dir}/sf0.01")
    db.replace_contents(spark, profiles, "P")
    for n in (1, 3, 16):
        got = db.read_partitioned(spark, "P", "user_id", n)
        assert got.count() == profiles.count()
        assert got.select("user_id").distinct().count() == profiles.count()


def test_failed_replace_keeps_previous_contents(spark, data_dir):
    db = embedded_derby()
    db.create_table(spark, "P", PROFILE_TABLE_DDL)
    profiles = tables.user_profiles(spark, f"{data_dir}/sf0.01")
    db.replace_contents(spark, profiles, "P")
    broken = profiles.withColumn("last_updated", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception):
        db.replace_contents(spark, broken, "P")
    assert db.read(spark, "P").count() == profiles.count()


def test_only_the_rows_of_given_keys_leave_the_database(spark, data_dir):
    db = embedded_derby()
    db.create_table(spark, "P", PROFILE_TABLE_DDL)
    profiles = tables.user_profiles(spark, f"{data_dir}/sf0.01")
    db.replace_contents(spark, profiles, "P")
    some = profiles.select("user_id").limit(20).cache()
    with db.rows_of(some.union(some).union(spark.createDataFrame([(-5,)], "user_id long")), "P") as found:
        assert sorted(r.user_id for r in found.collect()) == sorted(r.user_id for r in some.collect())


def window_scores(spark, users, windows):
    """A score row for each of the users and one-minute windows."""
    start = F.timestamp_seconds(F.lit(1_735_689_600) + 60 * F.col("w"))
    numbers = "1L tx_count, 1D sum_amount, 1D avg_amount, 1D amount_deviation_ratio, 0D velocity_prob, 0D amount_prob, 0D deviation_prob, 0D fraud_probability".split(", ")
    pairs = spark.createDataFrame([(u,) for u in users], "user_id long").join(spark.range(windows).withColumnRenamed("id", "w"))
    rows = pairs.withColumn("window_start", start).withColumn("window_end", start + F.expr("INTERVAL 1 MINUTE"))
    return rows.selectExpr("user_id", "window_start", "window_end", *numbers, "'LOW' risk_level")


def test_busy_account_is_read_in_several_ranges(spark):
    db = embedded_derby()
    db.create_table(spark, SCORES, SCORE_TABLE_DDL.format(user_type="BIGINT"))
    scores = window_scores(spark, [10**12], 600).union(window_scores(spark, range(-50, 150), 2))
    db.insert_new_keys(spark, scores, SCORES, ["user_id", "window_start"])
    got = read_scores(spark, db, partitions=8)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 125 and got.exceptAll(scores).count() == 0
    db.execute(spark, f"DELETE FROM {SCORES}")
    assert read_scores(spark, db).count() == 0
