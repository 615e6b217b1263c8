"""Jobs that load the topic into the published profile table a day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.checks import utc_date
from payrisk.operators.ingest import valid_messages
from payrisk.operators.profiles import PROFILE_COLUMNS
from payrisk.sources import snapshots, tables
from payrisk.streaming.profile_table import ProfileTable

#: The day that `undo_profile_load` takes back out.
BAD_DATE = dt.date(2025, 4, 3)


def daily_loads(spark: SparkSession, tables_dir: str, job: str) -> ProfileTable:
    """A profile table that starts with the stored profiles and takes in the valid
    messages of each UTC date of broker time as one version.

    Messages are parsed and written once, by date; each load then reads its own day."""
    root = snapshots.new_run_dir(spark, job)
    valid = valid_messages(tables.payment_messages(spark, tables_dir))
    paid = valid.select("user_id", "event_time", "amount", "country", utc_date(F.col("broker_time")).alias("day"))
    paid.repartition("day", F.pmod(F.xxhash64("user_id", "event_time"), F.lit(16))).write.partitionBy("day").parquet(f"{root}/messages")
    table = ProfileTable(f"{root}/profiles", buckets=spark.sparkContext.defaultParallelism, keep_loads=True)
    table.create(tables.user_profiles(spark, tables_dir))
    if snapshots.any_match(spark, f"{root}/messages/day=*"):
        landed = spark.read.schema("user_id int, event_time timestamp, amount double, country string, day date").parquet(f"{root}/messages")
        for (day,) in landed.select("day").distinct().orderBy("day").collect():
            table.add(landed.where(F.col("day") == F.lit(day)), str(day))
    return table


def profile_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed versions of the profile table, with their sizes and times."""
    history = daily_loads(spark, tables_dir, "profile_history_versions").history(spark)
    day = F.col("load").cast("date").alias("load_date")
    return history.select("version", day, "row_count", "total_transactions", "committed_at")


def undo_profile_load(spark: SparkSession, tables_dir: str, bad_date: dt.date = BAD_DATE) -> DataFrame:
    """The profile table after the messages of one bad day were taken back out."""
    table = daily_loads(spark, tables_dir, "undo_profile_load")
    table.remove(spark, str(bad_date))
    return table.read(spark).select(*PROFILE_COLUMNS)
