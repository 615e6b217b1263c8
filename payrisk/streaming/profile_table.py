"""The profile table that streams and daily loads keep current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.profiles import (
    LOADED_SCHEMA,
    PROFILE_COLUMNS,
    add_load,
    loaded_profiles,
    opening_profiles,
    profile_parts,
    recomputed,
)
from payrisk.sources import snapshots
from payrisk.sources.keyed import KeyedTable


class ProfileTable:
    """Profiles in hash buckets of user_id: a load reads and writes only the buckets
    of its users, and so does scoring. Version 0 is the profiles from before.

    With keep_loads, what each load brought to each user is stored beside the table,
    so that a load can be taken out again."""

    def __init__(self, root: str, buckets: int = 64, keep_loads: bool = False):
        self.root = root.rstrip("/")
        self.table = KeyedTable(root, LOADED_SCHEMA, "user_id", "total_transactions", buckets)
        self.keep_loads = keep_loads

    def create(self, stored: DataFrame) -> None:
        """Start from stored profiles, unless the table exists."""
        self.table.create(opening_profiles(stored))

    def add(self, payments: DataFrame, load: str) -> None:
        """Add valid payments (user_id, event_time, amount, country) as a new version,
        unless a load of that name was added before."""
        spark = payments.sparkSession
        if self.table.has_load(spark, load):
            return
        parts = profile_parts(payments, countries="set").persist()
        try:
            if self.keep_loads:
                snapshots.write_version(spark, parts, self._parts(load), version=0)
            users = _users(parts)
            some = self.table.buckets_of(users)
            self.table.replace(users, add_load(self.table.read_for(users, some=some), parts), load, some)
        finally:
            parts.unpersist()

    def _parts(self, load: str) -> str:
        return f"{self.root}/parts/{load}"

    def remove(self, spark: SparkSession, load: str) -> None:
        """Take a load back out, as a new version: its users are rebuilt from their
        first profile and their other loads. One removed before, or never added,
        changes nothing."""
        if not self.keep_loads:
            raise ValueError("the table does not keep its loads")
        undo = f"without-{load}"
        if not self.table.has_load(spark, load) or self.table.has_load(spark, undo):
            return
        names = {r.load for r in self.table.history(spark).where("load IS NOT NULL").select("load").collect()}
        others = sorted(n for n in names if n != load and f"without-{n}" not in names and not n.startswith("without-"))
        users = _users(snapshots.read_latest(spark, self._parts(load))).persist()
        try:
            held = self.table.read_for(users).withColumn("loaded", F.lit(None).cast(LOADED_SCHEMA.split("loaded ")[1]))
            parts = [snapshots.read_latest(spark, self._parts(n)).join(users, "user_id", "left_semi") for n in others]
            rebuilt = held.where("opening IS NOT NULL")
            rebuilt = add_load(rebuilt, reduce(DataFrame.unionByName, parts)) if parts else rebuilt
            self.table.replace(users, rebuilt, undo)
        finally:
            users.unpersist()

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """All profiles, those without new payments included, by the rules of a merge."""
        return recomputed(self.table.read(spark, version))

    def read_for(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """The profiles of the users in rows, as stored."""
        return self.table.read_for(_users(rows), version).select(*PROFILE_COLUMNS)

    def of_loads(self, spark: SparkSession) -> DataFrame:
        """Profiles of the payments added, without those from before."""
        return loaded_profiles(self.table.read(spark))

    def history(self, spark: SparkSession) -> DataFrame:
        return self.table.history(spark).withColumnRenamed("total", "total_transactions")


def _users(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("user_id").cast("bigint"))
