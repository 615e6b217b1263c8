"""The payment topic: Kafka in production, a folder of parquet files offline.

Both deliver rows in Kafka's record schema (key, value, topic, partition,
offset, timestamp, timestampType), so the parsing and streaming code above is
the same for either. The Kafka connector jar must be on the classpath for the
Kafka functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.snapshots import ensure_dir, exists, publish_dir
from payrisk.sources.tables import MESSAGE_FIELDS, ddl

MESSAGE_SCHEMA = ddl(MESSAGE_FIELDS)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of records."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The whole retained topic, earliest to latest offsets, as one batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def kafka_write(df: DataFrame, servers: str, topic: str) -> None:
    """Publish rows with columns key and value (both binary) to a topic."""
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


class FileTopic:
    """A topic stand-in: each produce call commits one new set of parquet files.

    Readers stream the folder with Spark's file source, which tracks the files
    already processed in its checkpoint, so a restarted query resumes after the
    last committed micro-batch. A produce call that fails leaves only files in
    a temporary subfolder that the file source ignores.
    """

    def __init__(self, root: str, name: str = "card-payments", fields=MESSAGE_FIELDS):
        self.root = root.rstrip("/")
        self.name = name
        self.fields = list(fields)
        self.schema = ddl(self.fields)

    def produce(self, records: DataFrame) -> str:
        """Append records (the topic's columns) as one committed batch.

        The files are written under a hidden staging name, which the file
        source skips, and published by one directory rename, so a reader sees
        either none or all of a batch.
        """
        token = uuid.uuid4().hex[:12]
        staging = f"{self.root}/_staging-{token}"
        records.select(*[c for c, _ in self.fields]).write.mode("errorifexists").parquet(staging)
        return publish_dir(records.sparkSession, staging, f"{self.root}/batch-{token}")

    def stage(self, records: DataFrame, batch_column: str) -> str:
        """Writes records once, a folder for each value of batch_column, where no reader
        sees them yet; `publish` then delivers them batch by batch.

        The rows are dealt out first, so that a batch is spread over all cores
        however the input was stored."""
        spark = records.sparkSession
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        dealt = records.select(*[c for c, _ in self.fields], batch_column).repartition(spark.sparkContext.defaultParallelism)
        dealt.write.partitionBy(batch_column).parquet(staging)
        return f"{staging}/{batch_column}"

    def publish(self, spark: SparkSession, staged: str, batch: int) -> str:
        """Delivers one batch of what `stage` wrote, by one rename."""
        return publish_dir(spark, f"{staged}={batch}", f"{self.root}/batch-{uuid.uuid4().hex[:12]}")

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        ensure_dir(spark, self.root)
        reader = spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.root):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.root)


def as_records(payloads: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Shape encoded payloads as unkeyed topic records.

    Partition, offset and broker time are assigned by the broker on a real
    topic; the stand-in takes the Spark partition, a per-partition position and
    the write time.
    """
    return payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
