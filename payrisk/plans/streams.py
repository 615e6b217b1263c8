"""Streaming jobs over the retained topic and the payment export.

Offline, the stored topic is replayed into a file topic in broker-time order,
one segment per step (see streaming.replay), and the application's queries
process each segment as one micro-batch. Results do not depend on the steps. With a broker, the same application
reads payrisk.sources.topic.kafka_stream instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.parsing import interval_seconds
from payrisk.operators.ingest import parse_payments, valid_messages
from payrisk.operators.lateness import message_lateness, needed_delay
from payrisk.operators.windows import WINDOW_COLUMNS
from payrisk.params import STREAM
from payrisk.sources import snapshots, tables
from payrisk.sources.tables import PAYMENT_FIELDS
from payrisk.sources.topic import MESSAGE_SCHEMA, FileTopic
from payrisk.streaming.app import RiskStreamApp, query_settings
from payrisk.streaming.landing import LATE, ON_TIME, ExportLanding
from payrisk.streaming.replay import run_steps, segments_by_position, segments_by_time
from payrisk.streaming.sinks import WindowSink
from payrisk.streaming.windows import stream_windows

# Replay step of the stored topic: a day of broker time per micro-batch.
REPLAY_SPAN_SECONDS = 24 * 3600
# Restart jobs stop the application this long after publishing a segment.
INTERRUPT_AFTER_SECONDS = 0.5
# Replay of the payment export, in file order: the watermark moves after so many rows,
EXPORT_STEP_ROWS = 10_000
# and a micro-batch holds about so many, which bounds the windows kept open at once.
EXPORT_BATCH_ROWS = 4_000_000


def _stored_profiles(tables_dir: str):
    return lambda spark: tables.user_profiles(spark, tables_dir)


def replay_topic(spark: SparkSession, tables_dir: str, job: str, queries: tuple[str, ...],
                 stop_after: int | None = None, **options) -> RiskStreamApp:
    """Runs the application over the stored topic, step by step.

    With stop_after=k the application is stopped after k steps and started
    again from its checkpoints for the remaining steps, as after a crash.
    options go to the application.
    """
    root = snapshots.new_run_dir(spark, job)
    topic = FileTopic(f"{root}/topic")
    messages = tables.payment_messages(spark, tables_dir)
    tagged, steps = segments_by_time(messages, "timestamp", REPLAY_SPAN_SECONDS)
    app = RiskStreamApp(spark, root, lambda: topic.stream(spark), _stored_profiles(tables_dir),
                        queries=queries, state_partitions=spark.sparkContext.defaultParallelism, **options)
    staged = topic.stage(tagged, "_segment")
    first, rest = (steps, []) if stop_after is None else (steps[:stop_after], steps[stop_after:])
    app.start()
    try:
        run_steps(spark, topic, staged, first, app.queries, after=app.note_progress)
        if stop_after is not None and rest:
            # Publish the next segment and stop while the queries work on it,
            # as a crash during a micro-batch (and possibly its write) would.
            run_steps(spark, topic, staged, rest[:1], [])
            time.sleep(INTERRUPT_AFTER_SECONDS)
            app.stop()
            app.start()
            app.process_all_available()
            run_steps(spark, topic, staged, rest[1:], app.queries, after=app.note_progress)
    finally:
        app.stop()
    # The run's report: input rows per query and late messages, kept beside its tables.
    snapshots.write_version(spark, app.metrics().coalesce(1), app.table("metrics"))
    return app


def stream_velocity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the topic, each emitted once when the watermark passes it."""
    return replay_topic(spark, tables_dir, "stream_velocity_windows", ("windows",)).windows()


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid messages left out of the windows, as they came too late."""
    return replay_topic(spark, tables_dir, "stream_late_rows", ("windows",)).late_rows()


def stream_late_rows_ideal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are late by the topic's delivery order, by how much, and whether
    the stream left them out of their window."""
    valid = valid_messages(tables.payment_messages(spark, tables_dir))
    late = message_lateness(valid).where("late")
    overdue = (needed_delay() - interval_seconds(STREAM.watermark_delay)).alias("overdue_seconds")
    start = F.window("event_time", STREAM.window).start.alias("window_start")
    left_out = stream_late_rows(spark, tables_dir).select("partition", "offset", F.lit(True).alias("dropped"))
    rows = late.select("partition", "offset", "user_id", "event_time", start, overdue)
    return rows.join(left_out, ["partition", "offset"], "left").withColumn("dropped", F.coalesce("dropped", F.lit(False)))


def stream_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of closed windows of the topic, quarantining invalid messages."""
    return replay_topic(spark, tables_dir, "stream_risk_scoring", ("scoring",)).scores()


def stream_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEDIUM and HIGH windows, each raised once when its window closes."""
    return replay_topic(spark, tables_dir, "stream_risk_alerts", ("scoring",), alerts=True).alerts()


def stream_running_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime profiles of the topic alone, as a running aggregate."""
    return replay_topic(spark, tables_dir, "stream_running_profiles", ("profiles",)).running_profiles()


def stream_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profiles kept current from the topic; each batch writes the users it touched."""
    return replay_topic(spark, tables_dir, "stream_profile_upsert", ("profiles",)).profiles()


def risk_stream_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application side by side; returns each query's input rows
    and the late messages."""
    return replay_topic(spark, tables_dir, "risk_stream_app", ("scoring", "profiles")).metrics()


def _crash_point(spark: SparkSession, tables_dir: str) -> int:
    messages = tables.payment_messages(spark, tables_dir)
    _, steps = segments_by_time(messages, "timestamp", REPLAY_SPAN_SECONDS)
    return max(1, len(steps) // 2)


def stream_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring stopped halfway and resumed from its checkpoint."""
    stop = _crash_point(spark, tables_dir)
    return replay_topic(spark, tables_dir, "stream_restart_resume", ("scoring",), stop_after=stop).scores()


def stream_profile_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile upkeep stopped halfway and resumed from its checkpoint."""
    stop = _crash_point(spark, tables_dir)
    return replay_topic(spark, tables_dir, "stream_profile_restart", ("profiles",), stop_after=stop).profiles()


def ingest_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed as typed rows (valid) and quarantined (invalid).

    Landing does not depend on batch boundaries, so the stored topic file is
    streamed as it is (no replay in steps), up to what is available now; the
    checkpoint makes a restarted run resume without losing or repeating a
    message."""
    root = snapshots.new_run_dir(spark, "ingest_payment_messages")
    # A stream takes a plain path for a folder; as a pattern it may also be one file.
    path = tables.table_path(tables_dir, "payment_message[s]")
    source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(path)
    app = RiskStreamApp(spark, root, lambda: source, _stored_profiles(tables_dir), queries=(),
                        trigger={"availableNow": True})
    app.start()
    try:
        for q in app.queries:
            q.awaitTermination()
    finally:
        app.stop()
    return app.ingested()


def stream_payment_export_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment export replayed as a file stream in file order, aggregated
    into watermarked one-minute windows."""
    root = snapshots.new_run_dir(spark, "stream_payment_export_windows")
    topic = FileTopic(f"{root}/topic", name="payments", fields=[*PAYMENT_FIELDS, ("step", "bigint")])
    payments = spark.read.parquet(tables.table_path(tables_dir, "payments"))
    typed = payments.select(*[F.col(c).cast(t).alias(c) for c, t in PAYMENT_FIELDS], "_metadata")
    tagged, segments = segments_by_position(typed, EXPORT_STEP_ROWS, EXPORT_BATCH_ROWS)
    staged = topic.stage(tagged, "_segment")
    landing, table = ExportLanding(f"{root}/landed"), f"{root}/tables/windows"
    queries = []
    with query_settings(spark, spark.sparkContext.defaultParallelism):
        landed = parse_payments(topic.stream(spark), keep=["step"]).writeStream.foreachBatch(landing)
        queries.append(landed.option("checkpointLocation", f"{root}/checkpoints/landed").start())
        windows = stream_windows(landing.stream(spark, ON_TIME), STREAM).writeStream.outputMode("append")
        windows = windows.foreachBatch(WindowSink(table)).option("checkpointLocation", f"{root}/checkpoints/windows")
        queries.append(windows.start())
    try:
        run_steps(spark, topic, staged, segments, queries)
    finally:
        for query in queries:
            query.stop()
    late = landing.read(spark, LATE).count()
    report = spark.createDataFrame([("windows", late)], "query string, dropped_by_watermark bigint")
    snapshots.write_version(spark, report.coalesce(1), f"{root}/tables/metrics")
    schema = "user_id bigint, window_start timestamp, window_end timestamp, tx_count bigint, sum_amount double, avg_amount double"
    return snapshots.read_all_versions(spark, table, schema).select(*WINDOW_COLUMNS)
