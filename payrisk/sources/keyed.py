"""A versioned table with one row per key, in hash buckets.

A write replaces the rows of its keys and rewrites only the buckets they fall in;
the other buckets stay where earlier versions put them. Each version is one small
file in a commit log. It names the folder of every bucket, so that readers and
writers look at the newest entry alone, whatever the number of versions, and every
version stays readable. An entry appears by renaming a finished file: data without
an entry, left by a crash, is never read.

One writer at a time. A load (a micro-batch, a day's messages) has a name fit for a
file, and a load written before is not written again.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources import snapshots


class KeyedTable:
    """buckets is the number of buckets of a new table: enough that one fits in a
    task. measure is a column whose sum the log keeps for every version."""

    def __init__(self, root: str, schema: str, key: str, measure: str, buckets: int = 64):
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.measure = measure
        self.buckets = buckets
        self._seen = -1

    # ---- the commit log

    def _file(self, version: int) -> str:
        return f"{self.root}/log/{version:012d}.json"

    def _entry(self, spark: SparkSession, version: int) -> dict:
        text = snapshots.read_text(spark, self._file(version))
        if text is None:
            raise FileNotFoundError(f"no version {version} under {self.root}")
        return json.loads(text)

    def latest_version(self, spark: SparkSession) -> int | None:
        """The newest version. Versions have no gaps, so steps that double and then
        halve find it without listing the log."""
        step = 1
        while snapshots.exists(spark, self._file(self._seen + step)):
            self._seen += step
            step *= 2
        while step > 1:
            step //= 2
            if snapshots.exists(spark, self._file(self._seen + step)):
                self._seen += step
        return self._seen if self._seen >= 0 else None

    def _newest(self, spark: SparkSession) -> dict | None:
        version = self.latest_version(spark)
        return None if version is None else self._entry(spark, version)

    def history(self, spark: SparkSession) -> DataFrame:
        """A row per version: version, load, row_count, total (of the measure), committed_at."""
        schema = "version long, load string, row_count long, total long, committed_ms long"
        if self.latest_version(spark) is None:
            entries = spark.createDataFrame([], schema)
        else:
            entries = spark.read.schema(schema).json(f"{self.root}/log/*.json")
        return entries.withColumn("committed_at", F.timestamp_millis("committed_ms")).drop("committed_ms")

    def has_load(self, spark: SparkSession, load: str) -> bool:
        """Whether a version holds the load. Its mark follows the log entry, so after
        a crash between the two the newest entry tells."""
        if snapshots.exists(spark, f"{self.root}/loads/{load}"):
            return True
        newest = self._newest(spark)
        if newest is None or newest["load"] != load:
            return False
        self._mark(spark, load)
        return True

    def _mark(self, spark: SparkSession, load: str) -> None:
        snapshots.write_text(spark, f"{self.root}/loads/{load}", "written")

    # ---- reads

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("long")), F.lit(count)).cast("int")

    def _read(self, spark: SparkSession, entry: dict, only: set[int] | None = None) -> DataFrame:
        held = {int(b): place for b, place in entry["places"].items() if only is None or int(b) in only}
        if not held:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/{place['folder']}/bucket={b}" for b, place in held.items()]
        return spark.read.schema(self.schema).parquet(*paths)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """All rows of a version, by default the newest."""
        entry = self._newest(spark) if version is None else self._entry(spark, version)
        return spark.createDataFrame([], self.schema) if entry is None else self._read(spark, entry)

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """The buckets that the keys in a frame fall in."""
        newest = self._newest(keys.sparkSession)
        count = newest["buckets"] if newest else self.buckets
        return {r[0] for r in keys.select(self._bucket(count)).distinct().collect()}

    def read_for(self, keys: DataFrame, version: int | None = None, some: set[int] | None = None) -> DataFrame:
        """The rows of the keys in a frame, from the buckets these fall in alone.
        some: these buckets, where the caller knows them."""
        spark = keys.sparkSession
        entry = self._newest(spark) if version is None else self._entry(spark, version)
        if entry is None:
            return spark.createDataFrame([], self.schema)
        some = self.buckets_of(keys) if some is None else some
        return self._read(spark, entry, some).join(keys.select(self.key), self.key, "left_semi")

    # ---- writes

    def create(self, rows: DataFrame) -> None:
        """Write version 0, unless the table exists."""
        if self.latest_version(rows.sparkSession) is None:
            self._commit(rows, None, None)

    def replace(self, keys: DataFrame, rows: DataFrame, load: str, some: set[int] | None = None) -> None:
        """A new version with rows in place of all that had one of the keys; a key
        without a row is gone. rows must have no other keys. Without keys, or with a
        load written before, nothing is written. some: as in read_for."""
        spark = keys.sparkSession
        if self.has_load(spark, load):
            return
        before = self._newest(spark)
        some = self.buckets_of(keys) if some is None else some
        if some:
            others = self._read(spark, before, some).join(keys, self.key, "left_anti") if before else None
            self._commit(rows if others is None else others.unionByName(rows), load, before, some)

    def _commit(self, rows: DataFrame, load: str | None, before: dict | None, some: set[int] = frozenset()) -> None:
        spark = rows.sparkSession
        version, count = (before["version"] + 1, before["buckets"]) if before else (0, self.buckets)
        folder = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        named = rows.withColumn("bucket", self._bucket(count)).repartition("bucket").sortWithinPartitions("bucket", self.key)
        named.write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
        places = {b: place for b, place in before["places"].items() if int(b) not in some} if before else {}
        if snapshots.any_match(spark, f"{self.root}/data/{folder}/bucket=*"):
            written = spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.root}/data/{folder}")
            for b, n, total in written.groupBy("bucket").agg(F.count("*"), F.sum(self.measure)).collect():
                places[str(b)] = {"folder": folder, "rows": n, "total": int(total or 0)}
        entry = {
            "version": version,
            "load": load,
            "row_count": sum(p["rows"] for p in places.values()),
            "total": sum(p["total"] for p in places.values()),
            "committed_ms": max(time.time_ns() // 1_000_000, before["committed_ms"] + 1 if before else 0),
            "buckets": count,
            "places": places,
        }
        draft = f"{self.root}/log/_draft-{uuid.uuid4().hex[:8]}"
        snapshots.write_text(spark, draft, json.dumps(entry))
        snapshots.publish_dir(spark, draft, self._file(version))
        if load is not None:
            self._mark(spark, load)
