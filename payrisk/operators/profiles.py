"""Lifetime spending profiles: building them from payments and merging a new
side into a stored side.

Profiles are keyed by user, one row each, so the merge's full outer join is
balanced even when one user holds a large share of the payments: that user's
rows were already combined map-side by the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.money import UNITS, exact_sum, from_units, sum_units

PROFILE_COLUMNS = [
    "user_id",
    "total_transactions",
    "total_amount",
    "avg_transaction_amount",
    "max_transaction_amount",
    "distinct_locations",
    "last_updated",
]


def profile_parts(tx: DataFrame, countries: str = "count") -> DataFrame:
    """Per user: count, exact unit sum, maximum, countries and latest time.

    countries='count' gives distinct_locations as an exact count;
    countries='set' keeps the set itself (country_set) so that parts merge
    exactly, as the streaming state does.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        exact_sum(F.col("amount")).alias("total_units"),
        F.max("amount").alias("max_transaction_amount"),
        F.max("event_time").alias("last_updated"),
    ]
    if countries == "set":
        aggs.append(F.collect_set("country").alias("country_set"))
    else:
        aggs.append(F.count_distinct("country").alias("distinct_locations"))
    return tx.groupBy("user_id").agg(*aggs)


def finish_profiles(parts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven profile columns from profile_parts, and the columns in keep."""
    out = parts.withColumn("total_amount", from_units(F.col("total_units")))
    if "country_set" in parts.columns:
        out = out.withColumn("distinct_locations", F.size("country_set").cast("bigint"))
    return out.withColumn(
        "avg_transaction_amount", F.col("total_amount") / F.col("total_transactions")
    ).select(*PROFILE_COLUMNS, *(keep or []))


def build_profiles(tx: DataFrame) -> DataFrame:
    """Every user's profile from valid transactions; last_updated is the
    user's latest event time."""
    return finish_profiles(profile_parts(tx))


def merge_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a new side into a stored side, one row per user on either side.

    Counts and totals add (a missing side counts 0); the mean is recomputed
    from the merged total and count (0 for a zero count); the maximum and the
    location count take the larger side, a missing side counting 0; the
    update time is the new side's when the user has new payments.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in PROFILE_COLUMNS])
    return s.join(n, F.col("s_user_id") == F.col("n_user_id"), "full_outer").select(*_merged_columns())


def _merged_columns() -> list[Column]:
    """The profile columns of a user whose stored side is s_* and new side n_*."""

    def z(c: str, dtype: str = "double"):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype))

    count = z("s_total_transactions", "bigint") + z("n_total_transactions", "bigint")
    total = z("s_total_amount") + z("n_total_amount")
    return [
        F.coalesce("s_user_id", "n_user_id").alias("user_id"),
        count.alias("total_transactions"),
        total.alias("total_amount"),
        F.when(count == 0, F.lit(0.0)).otherwise(total / count).alias("avg_transaction_amount"),
        F.greatest(z("s_max_transaction_amount"), z("n_max_transaction_amount")).alias(
            "max_transaction_amount"
        ),
        F.greatest(z("s_distinct_locations", "bigint"), z("n_distinct_locations", "bigint")).alias(
            "distinct_locations"
        ),
        F.when(F.col("n_user_id").isNotNull(), F.col("n_last_updated"))
        .otherwise(F.col("s_last_updated"))
        .alias("last_updated"),
    ]


def recomputed(stored: DataFrame) -> DataFrame:
    """Stored profiles as a merge without new payments leaves them: with means that
    follow from total and count."""
    nothing = [F.lit(None).cast(stored.schema[c].dataType).alias(f"n_{c}") for c in PROFILE_COLUMNS]
    return stored.select(*[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS], *nothing).select(*_merged_columns())


# Profiles that take in one load after another keep what an exact merge needs: the
# profile from before the first load, and the exact parts of all loads together.

_PARTS = ["total_transactions", "total_units", "max_transaction_amount", "last_updated", "country_set"]
_PROFILE_TYPES = (
    "total_transactions: bigint, total_amount: double, avg_transaction_amount: double, "
    "max_transaction_amount: double, distinct_locations: bigint, last_updated: timestamp"
)
LOADED_SCHEMA = (
    f"user_id bigint, {_PROFILE_TYPES.replace(':', '')}, opening struct<{_PROFILE_TYPES}>, "
    f"loaded struct<total_transactions: bigint, total_units: {UNITS}, max_transaction_amount: double, "
    "last_updated: timestamp, country_set: array<string>>"
)


def opening_profiles(stored: DataFrame) -> DataFrame:
    """Stored profiles as the rows (LOADED_SCHEMA) that loads are added to."""
    loaded = LOADED_SCHEMA.split("loaded ")[1]
    return stored.select(
        *PROFILE_COLUMNS, F.struct(*PROFILE_COLUMNS[1:]).alias("opening"), F.lit(None).cast(loaded).alias("loaded")
    )


def add_load(held: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of held (LOADED_SCHEMA) with a load's profile_parts (with country sets)
    added. However payments are cut into loads, the result is that of merge_profiles
    with all of them at once."""
    earlier = held.where("loaded IS NOT NULL").select("user_id", "loaded.*")
    parts = parts.select(F.col("user_id").cast("bigint"), *_PARTS)
    new = earlier.unionByName(parts).groupBy("user_id").agg(
        F.sum("total_transactions").alias("total_transactions"),
        sum_units(F.col("total_units")).alias("total_units"),
        F.max("max_transaction_amount").alias("max_transaction_amount"),
        F.max("last_updated").alias("last_updated"),
        F.array_distinct(F.flatten(F.collect_list("country_set"))).alias("country_set"),
    )
    finished = finish_profiles(new.withColumn("loaded", F.struct(*_PARTS)), keep=["loaded"])
    n = finished.select("loaded", *[F.col(c).alias(f"n_{c}") for c in PROFILE_COLUMNS])
    s = held.select("opening", F.col("user_id").alias("s_user_id"), *[F.col(f"opening.{c}").alias(f"s_{c}") for c in PROFILE_COLUMNS[1:]])
    return s.join(n, F.col("s_user_id") == F.col("n_user_id"), "full_outer").select(*_merged_columns(), "opening", "loaded")


def loaded_profiles(held: DataFrame) -> DataFrame:
    """Profiles of the loads alone, from rows of LOADED_SCHEMA."""
    return finish_profiles(held.where("loaded IS NOT NULL").select("user_id", "loaded.*"))
