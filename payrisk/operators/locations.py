"""Distinct countries per user, exact or as a mergeable sketch, and moves between them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_locations_exact(tx: DataFrame) -> DataFrame:
    """Exact count of distinct non-NULL countries per user (as given)."""
    return tx.groupBy("user_id").agg(F.count_distinct("country").cast("bigint").alias("distinct_locations"))


def location_sketches(tx: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per user an HLL sketch of countries; sketches of parts merge with
    hll_union_agg into a sketch of the union."""
    return tx.groupBy("user_id").agg(F.hll_sketch_agg("country", lg_k).alias("country_sketch"))


def merge_location_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("user_id").agg(F.hll_union_agg("country_sketch").alias("country_sketch"))


def estimate_locations(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "user_id", F.hll_sketch_estimate("country_sketch").cast("bigint").alias("distinct_locations")
    )


def distinct_locations_approx(tx: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct countries per user from an HLL sketch."""
    return estimate_locations(location_sketches(tx, lg_k))


def locations_over_loads(sketches: DataFrame, loads: list[str]) -> DataFrame:
    """Per user the distinct countries of each load (<load>_locations, 0 where it
    has none) and of all together, from their sketches (user_id, load, country_sketch)."""

    def distinct(sketch) -> F.Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("bigint")

    each = [distinct(F.when(F.col("load") == n, F.col("country_sketch"))).alias(f"{n}_locations") for n in loads]
    return sketches.groupBy("user_id").agg(*each, distinct("country_sketch").alias("distinct_locations"))


def country_changes(payments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Moves of accounts between countries, from payment to payment.

    payments: user_id, event_time and country of valid payments. Countries are
    compared in capitals and without outer spaces; payments without one are left
    out, and equal rows count once. Payments of one moment are in order of country.

    Each day of a user is traced by itself, so no task holds a busy user's whole
    history. The first payment of a day is compared with the last one of the
    user's previous day with payments. `tasks` says over how many tasks the users'
    days are spread, by default the session's shuffle partitions.
    """
    country = F.translate(F.trim("country"), ascii_lowercase, ascii_uppercase).alias("country")
    named = payments.select(F.col("user_id").cast("bigint"), "event_time", country).where("country <> ''")
    day = F.floor(F.unix_micros("event_time") / 86_400_000_000)
    parts = [tasks] if tasks else []
    # Equal rows are neighbours in this order and have one country, so they make no move.
    dated = named.withColumn("day", day).repartition(*parts, "user_id", "day")
    stay = F.struct("event_time", "country")
    within = Window.partitionBy("user_id", "day").orderBy("event_time", "country")
    same_day = dated.select("user_id", stay.alias("now"), F.lag(stay).over(within).alias("before"))
    days = dated.groupBy("user_id", "day").agg(F.min(stay).alias("now"), F.max(stay).alias("last"))
    days = days.repartition(*parts, "user_id")
    next_day = days.select("user_id", "now", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("before"))
    return same_day.unionByName(next_day).where("now.country <> before.country").select(
        "user_id",
        "now.event_time",
        "now.country",
        F.col("before.event_time").alias("previous_time"),
        F.col("before.country").alias("previous_country"),
        ((F.unix_micros("now.event_time") - F.unix_micros("before.event_time")) / 1_000_000).alias("gap_seconds"),
    )
