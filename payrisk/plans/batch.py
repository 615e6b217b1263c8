"""Batch jobs over the payment export, the retained topic and the stored
score and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.signals import velocity_prob
from payrisk.operators import checks, ingest, inject, lateness, ledger, locations, reads, review
from payrisk.operators import events as ev
from payrisk.operators.profiles import build_profiles, merge_profiles, PROFILE_COLUMNS
from payrisk.operators.scoring import (
    SCORE_COLUMNS,
    attach_profiles,
    score,
    score_with_mu,
    stored_baseline,
)
from payrisk.operators.windows import WINDOW_COLUMNS, finish_windows, window_units, windows_with_baseline
from payrisk.params import DAILY, DEFAULT, SENSITIVE, STREAM, ScoringParams
from payrisk.sources import snapshots, tables
from payrisk.sources.topic import FileTopic, as_records


# Payments that one task sorts when histories are traced: more payments mean more tasks, not larger ones.
HISTORY_ROWS_PER_TASK = 500_000


def table_dir(spark: SparkSession, name: str) -> str:
    """Folder of a published table under the warehouse."""
    return f"{snapshots.warehouse(spark)}/tables/{name}"


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Writes df as the next version of table `name` and reads it back."""
    path = snapshots.write_version(spark, df, table_dir(spark, name), partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ ingest


def parse_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row typed: event_time from its text and a valid flag."""
    return ingest.parse_payments(tables.payments(spark, tables_dir))


def payment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows scoring must not use, written to the quarantine table."""
    rejects = ingest.payment_rejects(tables.payments(spark, tables_dir))
    return publish(spark, rejects, "payments_quarantine")


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_payloads(tables.payment_messages(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_messages(tables.payment_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages failing validation, written to the topic's quarantine table."""
    rejects = ingest.message_rejects(tables.payment_messages(spark, tables_dir))
    return publish(spark, rejects, "messages_quarantine")


def encode_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.encode_payments(tables.payments(spark, tables_dir))


def payload_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.roundtrip_differences(tables.payments(spark, tables_dir))


def publish_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes valid payments to the payment topic (a file stand-in here)
    and returns the written records."""
    encoded = ingest.encode_payments(tables.payments(spark, tables_dir))
    topic = FileTopic(f"{snapshots.warehouse(spark)}/topics/{STREAM.topic}")
    path = topic.produce(as_records(encoded, STREAM.topic))
    return spark.read.parquet(path).select("topic", "key", "value")


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    return lateness.message_lateness(valid)


def events_as_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.events_as_transactions(tables.events(spark, tables_dir))


# ------------------------------------------------------------------ windows


def _valid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.valid_payments(tables.payments(spark, tables_dir))


def velocity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = window_units(_valid_payments(spark, tables_dir), "1 minute")
    return finish_windows(units).select(*WINDOW_COLUMNS)


def velocity_windows_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = window_units(_valid_payments(spark, tables_dir), "1 day")
    return finish_windows(units).select(*WINDOW_COLUMNS)


def windows_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = velocity_windows(spark, tables_dir)
    return attach_profiles(windows, tables.user_profiles(spark, tables_dir))


def distinct_locations_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.distinct_locations_exact(_valid_payments(spark, tables_dir))


def distinct_locations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.distinct_locations_approx(_valid_payments(spark, tables_dir))


# ------------------------------------------------------------------ signals


def _stored_scores(spark: SparkSession, tables_dir: str, p: ScoringParams) -> DataFrame:
    windows = velocity_windows(spark, tables_dir) if p.window == "1 minute" else velocity_windows_daily(
        spark, tables_dir
    )
    return score(windows, stored_baseline(tables.user_profiles(spark, tables_dir)), p)


def velocity_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    prob = velocity_prob(F.col("tx_count"), DEFAULT).alias("velocity_prob")
    return velocity_windows(spark, tables_dir).select("user_id", "window_start", "tx_count", prob)


def amount_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_scores(spark, tables_dir, DEFAULT).select("user_id", "window_start", "sum_amount", "amount_prob")


def deviation_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_scores(spark, tables_dir, DEFAULT).select(
        "user_id", "window_start", "avg_amount", "amount_deviation_ratio", "deviation_prob"
    )


def _self_baseline_scores(spark: SparkSession, tables_dir: str, p: ScoringParams) -> DataFrame:
    """Scores with each user's baseline taken as their mean over the input."""
    units = windows_with_baseline(_valid_payments(spark, tables_dir), p.window)
    return score_with_mu(finish_windows(units), p)


def risk_scores_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _self_baseline_scores(spark, tables_dir, DEFAULT)


def risk_scores_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _self_baseline_scores(spark, tables_dir, DAILY)


def risk_scores_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _self_baseline_scores(spark, tables_dir, SENSITIVE)


def events_risk_scores_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minimum slice: the shared events table adapted to payments and
    scored per user-day with the sensitive parameters."""
    tx = ev.events_as_transactions(tables.events(spark, tables_dir))
    return ev.score_all_rows(tx, SENSITIVE)


# ------------------------------------------------------------------ backfills


SCORING_INPUT = ("user_id", "event_time", "amount", "country")


def _quarantine(spark: SparkSession, reviewed: DataFrame, table: str, rejects: list[str],
                used: tuple[str, ...] = SCORING_INPUT) -> DataFrame:
    """Publishes the rejected rows as `table` and returns the used columns of the
    valid ones. Both come from one written copy, so each row is parsed once; of
    valid rows the copy holds only the used columns."""
    rejected = F.col("reason").isNotNull()
    slim = [F.col(c) if c in used else F.when(rejected, F.col(c)).alias(c) for c in reviewed.columns]
    copy, path = reviewed.select(*slim), f"{snapshots.new_run_dir(spark, table)}/reviewed"
    copy.write.parquet(path)
    rows = spark.read.schema(copy.schema).parquet(path)
    publish(spark, rows.where(rejected).select(*rejects), table)
    return rows.where(~rejected).select(*used)


def _quarantined_payments(spark: SparkSession, tables_dir: str, used: tuple[str, ...] = SCORING_INPUT) -> DataFrame:
    reviewed = ingest.reviewed_payments(tables.payments(spark, tables_dir))
    return _quarantine(spark, reviewed, "payments_quarantine", ingest.PAYMENT_REJECT_COLUMNS, used)


def _quarantined_messages(spark: SparkSession, tables_dir: str, used: tuple[str, ...] = SCORING_INPUT) -> DataFrame:
    reviewed = ingest.reviewed_messages(tables.payment_messages(spark, tables_dir))
    return _quarantine(spark, reviewed, "messages_quarantine", ingest.MESSAGE_REJECT_COLUMNS, used)


def _minute_scores(valid: DataFrame, profiles: DataFrame) -> DataFrame:
    windows = finish_windows(window_units(valid, "1 minute")).select(*WINDOW_COLUMNS)
    return score(windows, stored_baseline(profiles), DEFAULT)


def backfill_scores_frame(spark: SparkSession, tables_dir: str, p: ScoringParams = DEFAULT) -> DataFrame:
    return _stored_scores(spark, tables_dir, p)


def backfill_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every minute window of the export against the stored profiles,
    quarantines invalid rows and publishes the scores partitioned by the UTC
    date of window_end; a rerun publishes a new version that replaces it."""
    scored = _minute_scores(_quarantined_payments(spark, tables_dir), tables.user_profiles(spark, tables_dir))
    scored = scored.withColumn("date", checks.utc_date(F.col("window_end")))
    out = publish(spark, scored, "window_scores_backfill", partition_by=["date"])
    return out.select(*SCORE_COLUMNS)


def backfill_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every user's profile from the export and publishes it as the
    profile table, after quarantining invalid rows."""
    profiles = build_profiles(_quarantined_payments(spark, tables_dir))
    return publish(spark, profiles, "user_profiles_backfill").select(*PROFILE_COLUMNS)


def refreshed_profiles_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = build_profiles(_valid_payments(spark, tables_dir))
    return merge_profiles(tables.user_profiles(spark, tables_dir), new)


def refresh_profiles_from_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the export into the stored profiles and publishes the result as
    a new snapshot; the stored input is never overwritten."""
    return publish(spark, refreshed_profiles_frame(spark, tables_dir), "user_profiles_refreshed").select(
        *PROFILE_COLUMNS
    )


def _topic_scores(spark: SparkSession, tables_dir: str, profiles: DataFrame) -> DataFrame:
    return _minute_scores(_quarantined_messages(spark, tables_dir), profiles)


def replay_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole retained topic as one batch, scored against stored profiles."""
    return _topic_scores(spark, tables_dir, tables.user_profiles(spark, tables_dir))


def topic_scores_refreshed_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes the profiles with the export (published as their own
    snapshot), then scores the whole topic against the refreshed baselines."""
    refreshed = publish(spark, refreshed_profiles_frame(spark, tables_dir), "user_profiles_refreshed")
    return _topic_scores(spark, tables_dir, refreshed)


# ------------------------------------------------------------------ reviews


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean payment history from the export and the topic, without re-sent
    copies, published as a table after quarantining invalid rows."""
    used = tuple(ledger.VALUES)
    payments, messages = _quarantined_payments(spark, tables_dir, used), _quarantined_messages(spark, tables_dir, used)
    return publish(spark, ledger.payment_ledger(payments, messages), "payment_ledger")


def point_in_time_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's windows scored against each user's profile just before them,
    as a live detector would have: never against themselves or later payments."""
    units = window_units(_valid_payments(spark, tables_dir), DEFAULT.window)
    return review.point_in_time_scores(units, tables.user_profiles(spark, tables_dir), DEFAULT)


def late_score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restated scores of the topic's windows that lost late messages, beside the
    live ones; published as a table of their own."""
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    judged = lateness.message_lateness(valid, keep=("amount",))
    baseline = stored_baseline(tables.user_profiles(spark, tables_dir))
    return publish(spark, review.late_corrections(judged, baseline, DEFAULT), "window_scores_corrected")


def threshold_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised and labelled fraud caught under 18 combinations of thresholds."""
    fraud = F.count_if("is_fraud_simulated").alias("n_fraud")
    units = window_units(_valid_payments(spark, tables_dir), DEFAULT.window, extra_aggs=[fraud])
    baseline = stored_baseline(tables.user_profiles(spark, tables_dir))
    windows = finish_windows(units).join(baseline, "user_id", "left")
    return review.threshold_report(
        windows, DEFAULT, velocity=(2, 3, 5), amount=(250, 500, 1000), deviation=(2.0, 3.0)
    )


# ------------------------------------------------------------------ stored tables


def dedupe_window_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs replayed batches in the stored scores and publishes the
    repaired table beside the one it reads."""
    repaired = checks.dedupe_scores(tables.window_scores(spark, tables_dir))
    return publish(spark, repaired, "window_scores_repaired").select(*SCORE_COLUMNS)


def scores_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.scores_in_range(tables.window_scores(spark, tables_dir), "2025-02-10T00:00:00", "2025-02-11T00:00:00")


def scores_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.scores_by_level(tables.window_scores(spark, tables_dir), ["MEDIUM", "HIGH"])


def top_risk_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_risk_windows(tables.window_scores(spark, tables_dir), 100)


def recent_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.recent_profiles(tables.user_profiles(spark, tables_dir), "2025-02-21T00:00:00")


def user_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.user_score_history(tables.window_scores(spark, tables_dir), 4242)


def score_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = tables.window_scores(spark, tables_dir)
    required = [c for c in SCORE_COLUMNS if c != "amount_deviation_ratio"]
    return checks.contract_violations(scores, required, ["user_id", "window_start"], {"risk_level": 10})


def profile_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = tables.user_profiles(spark, tables_dir)
    return checks.contract_violations(profiles, PROFILE_COLUMNS, ["user_id"])


def risk_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.risk_level_summary(tables.window_scores(spark, tables_dir))


def rescore_stored_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rescore_stored(tables.window_scores(spark, tables_dir), DEFAULT)


def label_score_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per simulated label and the risk level of their backfilled
    window. Label counts ride along in the window aggregation, so no join of
    payments back to windows is needed."""
    label = F.col("is_fraud_simulated")
    extra = [
        F.count_if(label).alias("n_true"),
        F.count_if(~label).alias("n_false"),
        F.count_if(label.isNull()).alias("n_null"),
    ]
    units = window_units(_valid_payments(spark, tables_dir), "1 minute", extra_aggs=extra)
    baseline = stored_baseline(tables.user_profiles(spark, tables_dir))
    scored = score(finish_windows(units), baseline, DEFAULT, keep=["n_true", "n_false", "n_null"])
    per_label = scored.select(
        "risk_level",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("label"), F.col("n_true").alias("n")),
                F.struct(F.lit(False).alias("label"), F.col("n_false").alias("n")),
                F.struct(F.lit(None).cast("boolean").alias("label"), F.col("n_null").alias("n")),
            )
        ),
    )
    return (
        per_label.groupBy("label", "risk_level")
        .agg(F.sum("n").alias("payments"))
        .where(F.col("payments") > 0)
        .select("label", "risk_level", "payments")
    )


# ------------------------------------------------------------------ injection


def inject_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inject.inject_anomalies(_valid_payments(spark, tables_dir))


def injected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows scored after injection, with how many rows of each injected
    kind each window holds, to show which kinds the detector reacts to."""
    injected = inject.inject_anomalies(_valid_payments(spark, tables_dir))
    extra = [F.count_if(F.col("anomaly_kind") == k).alias(f"n_{k}") for k in inject.KINDS]
    units = window_units(injected, "1 minute", extra_aggs=extra)
    baseline = stored_baseline(tables.user_profiles(spark, tables_dir))
    return score(finish_windows(units), baseline, DEFAULT, keep=[f"n_{k}" for k in inject.KINDS])


def message_lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lateness report of the topic per partition, to size the
    watermark delay: message counts, late share and delay percentiles."""
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    return lateness.lateness_summary(lateness.message_lateness(valid))


def watermark_delay_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark delay that nearly all messages need, for any period of days,
    from one stored summary per day."""
    valid = ingest.valid_messages(tables.payment_messages(spark, tables_dir))
    daily = publish(spark, lateness.daily_delays(lateness.message_lateness(valid)), "message_delays_daily")
    return lateness.delays_over_periods(daily)


def profile_location_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries per user in the export, in the topic and in both together.
    Each load stores a sketch per user; the union needs no payment again."""
    sources = {
        "export": _valid_payments(spark, tables_dir),
        "topic": ingest.valid_messages(tables.payment_messages(spark, tables_dir)),
    }
    loads = []
    for name, paid in sources.items():
        sketches = locations.location_sketches(paid.select(F.col("user_id").cast("bigint"), "country"))
        loads.append(publish(spark, sketches.withColumn("load", F.lit(name)), f"location_sketches_{name}"))
    return locations.locations_over_loads(loads[0].unionByName(loads[1]), list(sources))


def country_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of accounts between countries over the export and the topic together."""
    columns = ["user_id", "event_time", "country"]
    payments = ingest.valid_payments(tables.payments(spark, tables_dir)).select(*columns)
    messages = ingest.valid_messages(tables.payment_messages(spark, tables_dir)).select(*columns)
    rows = tables.row_count(spark, tables_dir, "payments", "payment_messages")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // HISTORY_ROWS_PER_TASK))
    return locations.country_changes(payments.unionByName(messages), tasks)
