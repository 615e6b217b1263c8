"""How late each valid message reaches the topic.

The "largest event time among earlier messages" is a running maximum over the
whole topic in broker order. One unpartitioned window would put the topic in a
single task, so the messages are first cut into ranges of that order, and the
maximum is built in two levels: within each range, and over the ranges. Many
messages with the same broker time spread over ranges by their offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.sources.snapshots import new_run_dir

DELIVERY_ORDER = ("broker_time", "partition", "offset")
MICROS = 1_000_000


def _seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(MICROS))


def message_lateness(
    valid: DataFrame,
    watermark_delay_seconds: int = 120,
    window_seconds: int = 60,
    keep: tuple[str, ...] = (),
    newest_before: int | None = None,
    ranges_dir: str | None = None,
) -> DataFrame:
    """valid: valid_messages(...) rows (partition, offset, broker_time,
    user_id, event_time, ...). One row per message with delay_seconds,
    lag_seconds, late and the columns to keep. newest_before is the newest event
    time (microseconds) of messages delivered before these. The ranges are written
    to ranges_dir, by default a new one in the shared folder, so that every later
    step sees the same ones."""
    spark = valid.sparkSession
    rows = valid.select("partition", "offset", "broker_time", "user_id", "event_time", *keep)
    ranged = rows.repartitionByRange(*DELIVERY_ORDER).withColumn("_range", F.spark_partition_id())
    path = ranges_dir or f"{new_run_dir(spark, 'message_lateness')}/ranges"
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path)

    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(*DELIVERY_ORDER).rowsBetween(*earlier)
    over_ranges = Window.orderBy("_range").rowsBetween(*earlier)  # one row for each range
    ranges = rows.groupBy("_range").agg(F.max("event_time").alias("_max"))
    ranges = ranges.select("_range", F.max("_max").over(over_ranges).alias("_max_before"))
    joined = rows.withColumn("_max_within", F.max("event_time").over(within)).join(ranges, "_range")
    prior = F.greatest("_max_within", "_max_before", F.timestamp_micros(F.lit(newest_before).cast("bigint")))
    win_end_us = (
        F.floor(F.unix_micros("event_time") / F.lit(window_seconds * MICROS)) + F.lit(1)
    ) * F.lit(window_seconds * MICROS)
    late = win_end_us <= F.unix_micros(prior) - F.lit(watermark_delay_seconds * MICROS)
    return joined.select(
        "partition",
        "offset",
        "user_id",
        "event_time",
        _seconds_between(F.col("broker_time"), F.col("event_time")).alias("delay_seconds"),
        _seconds_between(prior, F.col("event_time")).alias("lag_seconds"),
        F.coalesce(late, F.lit(False)).alias("late"),
        *keep,
    )


def lateness_summary(per_message: DataFrame) -> DataFrame:
    """Per UTC day of event time and topic partition: messages, how many
    were late for the window watermark, and the median and 99th percentile
    of the delivery delay. Approximate percentiles merge map-side, so a busy
    day is never gathered into one task."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(86400)).cast("int"))
    return per_message.groupBy(day.alias("day"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("late").alias("late_messages"),
        F.percentile_approx("delay_seconds", 0.5, 10000).alias("delay_p50_seconds"),
        F.percentile_approx("delay_seconds", 0.99, 10000).alias("delay_p99_seconds"),
        F.max("delay_seconds").alias("delay_max_seconds"),
    )


#: Size of the delay sketches: ranks are right within about 0.05 points of a percentage.
SKETCH_SIZE = 12_000


def needed_delay(window_seconds: int = 60) -> F.Column:
    """Seconds the watermark must wait for a message of message_lateness to be in
    time for its window: the newest earlier event less the window's end, 0 at least."""
    span = window_seconds * MICROS
    into_window = F.pmod(F.unix_micros("event_time"), F.lit(span)).cast("double") / MICROS
    return F.coalesce(F.greatest(F.col("lag_seconds") + into_window - window_seconds, F.lit(0.0)), F.lit(0.0))


def daily_delays(per_message: DataFrame) -> DataFrame:
    """One summary per UTC date of broker time: messages, and a quantile sketch of
    the delays they need. Sketches merge, so that the messages are not needed again."""
    broker = F.unix_micros("event_time") + F.round(F.col("delay_seconds") * MICROS).cast("bigint")
    day = F.date_from_unix_date(F.floor(broker / (86400 * MICROS)).cast("int"))
    delays = per_message.select(day.alias("day"), needed_delay().alias("delay"))
    return delays.groupBy("day").agg(
        F.count("*").alias("messages"), F.kll_sketch_agg_double("delay", F.lit(SKETCH_SIZE)).alias("delays")
    )


def delays_over_periods(daily: DataFrame) -> DataFrame:
    """For every period from one summarised date to another, the messages in it and
    the delays that 99 % and 99.5 % of them need at most. Periods with the same
    first date grow by one summary at a time."""
    dates = F.array(*[F.lit(r.day) for r in daily.select("day").collect()])  # one small value per summary
    firsts = F.filter(dates, lambda d: d <= F.col("day"))
    grown = daily.select(F.explode(firsts).alias("first_date"), F.col("day").alias("last_date"), "messages", "delays")
    period = Window.partitionBy("first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = grown.select(
        "first_date",
        "last_date",
        F.sum("messages").over(period).alias("messages"),
        F.kll_merge_agg_double("delays", F.lit(SKETCH_SIZE)).over(period).alias("delays"),
    )
    at = [F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name) for name, share in (("delay_99", 0.99), ("delay_995", 0.995))]
    return merged.select("first_date", "last_date", "messages", *at)
