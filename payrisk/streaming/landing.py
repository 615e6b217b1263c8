"""The landing table: every message of the topic, parsed and judged once.

Each micro-batch of the topic becomes one folder with three parts: messages in
time for their window (`on_time`), messages after their window had closed
(`late`), and messages that cannot be scored (`rejected`). The window and
profile queries stream from these parts, so a payload is parsed once and all of
them agree on which messages are late.

A message is late when its window ends at or before the watermark: the newest
event time of all valid messages delivered before it, less the delay. This is
decided message by message in delivery order, and so does not depend on how the
topic is cut into micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.parsing import interval_seconds
from payrisk.operators.lateness import message_lateness
from payrisk.params import STREAM, StreamParams
from payrisk.sources import snapshots

LANDED_SCHEMA = (
    "partition int, offset bigint, transaction_id string, user_id int, timestamp string, amount double, "
    "currency string, country string, device string, merchant string, is_fraud_simulated boolean, "
    "event_time timestamp, valid boolean"
)
LANDED_COLUMNS = [field.split()[0] for field in LANDED_SCHEMA.split(", ")]
ON_TIME, LATE, REJECTED = "on_time", "late", "rejected"
NEWEST = "_newest_event"
EXPORT_SCHEMA = "step bigint, user_id bigint, event_time timestamp, amount double, valid boolean"


class Landing:
    """foreachBatch function that lands messages, and readers of what it landed.

    A batch's folder, with the newest event time seen so far, appears by one
    rename. After a crash the batch is either there, and skipped when replayed,
    or not there at all."""

    schema = LANDED_SCHEMA

    def __init__(self, root: str, params: StreamParams = STREAM):
        self.root = root.rstrip("/")
        self.params = params

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}"

    def _newest_before(self, spark: SparkSession, batch_id: int) -> int | None:
        if batch_id == 0:
            return None
        text = snapshots.read_text(spark, f"{self._folder(batch_id - 1)}/{NEWEST}")
        if text is None:
            raise FileNotFoundError(f"batch {batch_id - 1} is missing under {self.root}")
        return None if text == "none" else int(text)

    def _judged(self, valid: DataFrame, before: int | None, ranges: str) -> DataFrame:
        """Valid messages with their `late` flag. before: newest event time (microseconds)
        of earlier batches; ranges: a working folder."""
        keep = [c for c in LANDED_COLUMNS if c not in ("partition", "offset", "user_id", "event_time")]
        return message_lateness(
            valid,
            interval_seconds(self.params.watermark_delay),
            interval_seconds(self.params.window),
            keep=tuple(keep),
            newest_before=before,
            ranges_dir=ranges,
        )

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        """messages: rows of operators.ingest.ingest_messages."""
        columns = [field.split()[0] for field in self.schema.split(", ")]
        spark = messages.sparkSession
        if snapshots.exists(spark, self._folder(batch_id)):
            return
        before = self._newest_before(spark, batch_id)
        token = uuid.uuid4().hex[:12]
        staging, ranges = f"{self.root}/_staging-{token}", f"{self.root}/_ranges-{token}"
        rows = messages.persist()
        try:
            newest = rows.where("valid").agg(F.max(F.unix_micros("event_time"))).first()[0]
            judged = self._judged(rows.where("valid"), before, ranges)
            part = F.when(F.col("late"), LATE).otherwise(ON_TIME).alias("part")
            judged.select(*columns, part).write.partitionBy("part").parquet(staging)
            rows.where("NOT valid").select(*columns).write.parquet(f"{staging}/part={REJECTED}")
        finally:
            rows.unpersist()
        seen = [t for t in (before, newest) if t is not None]
        snapshots.write_text(spark, f"{staging}/{NEWEST}", str(max(seen)) if seen else "none")
        snapshots.publish_dir(spark, staging, self._folder(batch_id))
        snapshots.remove_dir(spark, ranges)

    def _pattern(self, parts: tuple[str, ...]) -> str:
        return f"{self.root}/batch-*/part={{{','.join(parts)}}}"

    def stream(self, spark: SparkSession, *parts: str) -> DataFrame:
        """The given parts as a stream; batches landed later follow."""
        snapshots.ensure_dir(spark, self.root)
        return spark.readStream.schema(self.schema).parquet(self._pattern(parts))

    def read(self, spark: SparkSession, *parts: str) -> DataFrame:
        """The given parts as landed so far."""
        pattern = self._pattern(parts)
        if not snapshots.any_match(spark, pattern):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(pattern)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """The messages left out of their windows, with the start of the window."""
        start = F.window("event_time", self.params.window).start.alias("window_start")
        return self.read(spark, LATE).select("partition", "offset", "user_id", "event_time", start)


class ExportLanding(Landing):
    """Lands rows of the payment export, which carry the number of their `step`.

    The watermark moves between steps: a row is late when its window ends at or
    before the newest event time of all earlier steps, less the delay. So the
    same rows are late however many steps a micro-batch holds."""

    schema = EXPORT_SCHEMA

    def _judged(self, valid: DataFrame, before: int | None, ranges: str) -> DataFrame:
        earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)  # one row for each step
        steps = valid.groupBy("step").agg(F.max("event_time").alias("newest"))
        steps = steps.select("step", F.max("newest").over(earlier).alias("newest"))
        newest = F.greatest("newest", F.timestamp_micros(F.lit(before).cast("bigint")))
        watermark = newest - F.expr(f"INTERVAL {interval_seconds(self.params.watermark_delay)} SECONDS")
        late = F.window("event_time", self.params.window).end <= watermark
        return valid.join(steps, "step").withColumn("late", F.coalesce(late, F.lit(False)))
