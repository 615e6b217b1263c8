"""Velocity windows: count and exact sum of each user's payments per
tumbling event-time window.

The aggregation is grouped by (user, window), so Spark combines rows map-side
before the shuffle and a busy user's rows spread over as many reducers as they
have windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.money import exact_sum, from_units, sum_units, to_units
from payrisk.functions.parsing import interval_seconds, tumbling_start

WINDOW_COLUMNS = ["user_id", "window_start", "window_end", "tx_count", "sum_amount", "avg_amount"]


def window_units(
    tx: DataFrame,
    window: str = "1 minute",
    time_col: str = "event_time",
    extra_aggs: list | None = None,
) -> DataFrame:
    """Per (user_id, window): tx_count and the exact sum
    (sum_units). Windows are epoch-aligned, so minute and day windows start on
    UTC minutes and midnights. Input rows must have finite amounts."""
    aggs = [F.count(F.lit(1)).alias("tx_count"), exact_sum(F.col("amount")).alias("sum_units")]
    return (
        tx.groupBy("user_id", F.window(F.col(time_col), window).alias("w"))
        .agg(*aggs, *(extra_aggs or []))
        .withColumn("window_start", F.col("w.start"))
        .withColumn("window_end", F.col("w.end"))
        .drop("w")
    )


def finish_windows(units: DataFrame) -> DataFrame:
    """Adds sum_amount and avg_amount from the exact sum."""
    total = from_units(F.col("sum_units"))
    return units.withColumn("sum_amount", total).withColumn(
        "avg_amount", F.col("sum_amount") / F.col("tx_count")
    )


def velocity_windows(tx: DataFrame, window: str = "1 minute") -> DataFrame:
    """The six window columns for valid transactions."""
    return finish_windows(window_units(tx, window)).select(*WINDOW_COLUMNS)


def windows_with_baseline(
    tx: DataFrame,
    window: str = "1 minute",
    time_col: str = "event_time",
    amount_units=None,
    extra_aggs: list | None = None,
) -> DataFrame:
    """Per-window unit sums plus each user's baseline mean mu over all rows.

    One aggregation by (user_id, window), then a window function over
    user_id on its result: mu needs no second scan and no join. The
    aggregation shuffle is keyed by (user, window), so a busy user's rows
    spread over many reducers; the window function then sees one row per
    window of a user, at most the time span over the window length (43,200
    one-minute windows a month), whatever the user's share of the rows.

    Rows without an event time fall in no window but count in mu.
    amount_units is the exact amount (default: every row's amount);
    rows with a NULL unit are left out of sums and of n_units.
    """
    units = amount_units if amount_units is not None else to_units(F.col("amount"))
    seconds = interval_seconds(window)
    grouped = (
        tx.select(
            "user_id",
            tumbling_start(F.col(time_col), seconds).alias("window_start"),
            units.alias("_u"),
            *[c for c in tx.columns if c != "user_id"],
        )
        .groupBy("user_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            sum_units(F.col("_u")).alias("sum_units"),
            F.count("_u").alias("n_units"),
            *(extra_aggs or []),
        )
    )
    per_user = Window.partitionBy("user_id")
    mu = from_units(sum_units(F.col("sum_units"), per_user)) / F.sum("n_units").over(per_user)
    return (
        grouped.withColumn("mu", mu)
        .where(F.col("window_start").isNotNull())
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
    )
