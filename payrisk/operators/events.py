"""Adapter from the shared generic event table to the payment schema.

events has no country, so each user gets a home country and a share of rows
is sent abroad, deterministically from the row's own fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.money import from_units, to_units
from payrisk.functions.parsing import is_finite, utc_from_wall_clock
from payrisk.operators.scoring import score_with_mu
from payrisk.operators.windows import windows_with_baseline
from payrisk.params import ScoringParams

# The five countries of the payment traffic and the three device kinds, in
# the order the adapter indexes them.
COUNTRIES = ["GB", "FR", "DE", "ES", "US"]
DEVICES = ["mobile", "desktop", "tablet"]


def events_as_transactions(events: DataFrame) -> DataFrame:
    """One payment row per event: id as text, home country by user with a
    shift abroad when the props field k is below 2, device by user."""
    k = F.get_json_object(F.col("props"), "$.k").try_cast("int")
    shift = F.when(k < 2, F.lit(1) + F.pmod(F.col("event_id"), F.lit(4))).otherwise(F.lit(0))
    known = F.col("user_id").isNotNull()
    country = F.when(
        known,
        F.element_at(
            F.array(*[F.lit(c) for c in COUNTRIES]),
            (F.lit(1) + F.pmod(F.col("user_id") + shift, F.lit(5))).cast("int"),
        ),
    )
    device = F.when(
        known,
        F.element_at(
            F.array(*[F.lit(d) for d in DEVICES]), (F.lit(1) + F.pmod(F.col("user_id"), F.lit(3))).cast("int")
        ),
    )
    return events.select(
        F.col("event_id").cast("string").alias("transaction_id"),
        F.col("user_id").cast("int").alias("user_id"),
        utc_from_wall_clock(F.col("ts")).alias("event_time"),
        F.col("value").alias("amount"),
        F.lit("GBP").alias("currency"),
        country.alias("country"),
        device.alias("device"),
        F.col("event_type").alias("merchant"),
        F.lit(False).alias("is_fraud_simulated"),
    )


def score_all_rows(tx: DataFrame, p: ScoringParams) -> DataFrame:
    """Scores every row with an event time: tx_count counts all of them, sums
    and means use the non-NULL amounts, and mu is the mean amount of all the
    user's rows (those without an event time included)."""
    units = F.when(is_finite(F.col("amount")), to_units(F.col("amount")))
    w = windows_with_baseline(tx.select("user_id", "event_time", "amount"), p.window, amount_units=units)
    windows = w.select(
        "user_id",
        "window_start",
        "window_end",
        "tx_count",
        from_units(F.col("sum_units")).alias("sum_amount"),
        (from_units(F.col("sum_units")) / F.when(F.col("n_units") > 0, F.col("n_units"))).alias("avg_amount"),
        # A NULL user has no baseline.
        F.when(F.col("user_id").isNotNull(), F.col("mu")).alias("mu"),
    )
    return score_with_mu(windows, p)
