"""Typing, validation and encoding of payments and topic messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.parsing import (
    event_time,
    is_json_object,
    is_valid,
    json_string_field,
    strict_json,
    reject_reason,
    utc_iso_text,
    utf8_text,
)

FIELDS = [
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "currency",
    "country",
    "device",
    "merchant",
    "is_fraud_simulated",
]
PAYMENT_REJECT_COLUMNS = [*FIELDS, "reason"]
MESSAGE_REJECT_COLUMNS = ["partition", "offset", "payload", "reason"]
STRING_FIELDS = ["transaction_id", "timestamp", "currency", "country", "device", "merchant"]

# The fixed nine-field payload schema of the topic.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("is_fraud_simulated", T.BooleanType()),
    ]
)


# ---------------------------------------------------------------- payments


def _with_event_time(payments: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The nine columns plus event_time, parsed once per row: it comes out of
    a generator, so the validity filters above stop there instead of being
    pushed into the scan with the parse inlined into them."""
    ts = event_time(F.col("timestamp"))
    return payments.select(*FIELDS, *keep, _once(ts.alias("event_time")))


def parse_payments(payments: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every export row, as given, plus the columns to keep, event_time and valid."""
    typed = _with_event_time(payments, keep)
    return typed.withColumn("valid", is_valid(F.col("user_id"), F.col("event_time"), F.col("amount")))


def valid_payments(payments: DataFrame) -> DataFrame:
    """Rows scoring may use (see parsing.is_valid), repeats kept."""
    return _with_event_time(payments).where(is_valid(F.col("user_id"), F.col("event_time"), F.col("amount")))


def reviewed_payments(payments: DataFrame) -> DataFrame:
    """Every row with event_time and the first reason scoring must not use it,
    NULL for valid rows."""
    reason = reject_reason(F.col("user_id"), F.col("event_time"), F.col("amount"))
    return _with_event_time(payments).withColumn("reason", reason)


def payment_rejects(payments: DataFrame) -> DataFrame:
    """Rows scoring must not use, with the first reason each fails."""
    return reviewed_payments(payments).where(F.col("reason").isNotNull()).select(*PAYMENT_REJECT_COLUMNS)


# ---------------------------------------------------------------- messages


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Message bytes as text with source position and broker time; key dropped."""
    return messages.select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("payload"))


def _once(value: F.Column) -> F.Column:
    """A named value computed once per row, as the output of a generator."""
    return F.inline(F.array(F.struct(value)))


def _parse_stage(df: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    """Parses each payload once.

    The strict text, its parsed form, and the typed struct with the field-type
    checks each come out of a generator (inline of a one-row array), so each is
    computed once per message, however often the next one uses it. Filters on
    the parsed fields (validity, reject reasons) stop at the generator; pushed
    into a projection instead, they would inline and re-run the parse for every
    field they read.
    """
    text, strict, variant = F.col(payload), F.col("_strict"), F.col("_variant")
    checks = [json_string_field(strict, variant, name).alias(f"_s_{name}") for name in [*STRING_FIELDS, "amount"]]
    parsed = F.struct(is_json_object(strict).alias("_obj"), F.from_json(text, PAYLOAD_SCHEMA).alias("_j"), *checks)
    columns = list(dict.fromkeys([*keep, payload]))
    df = df.select(*columns, _once(strict_json(text).alias("_strict")))
    df = df.select(*columns, "_strict", _once(F.try_parse_json(strict).alias("_variant")))
    return df.select(*keep, F.inline(F.array(parsed)))


def _field_columns() -> list[F.Column]:
    """The nine payload fields from _parse_stage; NULL when the payload is not
    one JSON object or a field is missing, null or of another JSON type."""
    cols = []
    for name in FIELDS:
        value = F.col(f"_j.{name}")
        if name in STRING_FIELDS:
            value = F.when(F.col(f"_s_{name}"), value)
        elif name == "amount":
            # A quoted "NaN" or "Infinity" is a string, not a number.
            value = F.when(~F.col("_s_amount"), value)
        cols.append(F.when(F.col("_obj"), value).alias(name))
    return cols


def _parsed(messages: DataFrame, keep: list[str]) -> DataFrame:
    decoded = messages.select(*keep, utf8_text(F.col("value")).alias("payload"))
    return _parse_stage(decoded, "payload", keep + ["payload"]).select(*keep, "payload", "_obj", *_field_columns())


def _add_event_time(df: DataFrame) -> DataFrame:
    """Appends event_time parsed once per row from the payload's timestamp
    text (a generator again, so validity filters do not re-parse it)."""
    ts = event_time(F.col("timestamp"))
    return df.select("*", _once(ts.alias("event_time")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message, redeliveries kept: position, the nine fields, event_time."""
    return _add_event_time(_parsed(messages, ["partition", "offset"]).select("partition", "offset", *FIELDS))


def ingest_messages(messages: DataFrame) -> DataFrame:
    """Every message with its source position, broker time and a valid flag."""
    keep = ["partition", "offset", "broker_time"]
    parsed = _parsed(messages.withColumnRenamed("timestamp", "broker_time"), keep)
    return _add_event_time(parsed.select(*keep, *FIELDS)).withColumn(
        "valid", is_valid(F.col("user_id"), F.col("event_time"), F.col("amount"))
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with their source position and broker time."""
    return ingest_messages(messages).where("valid").drop("valid")


def reviewed_messages(messages: DataFrame) -> DataFrame:
    """Every message parsed, with its payload text and the first reason it fails
    validation, NULL for valid messages."""
    parsed = _add_event_time(_parsed(messages, ["partition", "offset"]))
    reason = F.when(~F.col("_obj"), F.lit("payload")).otherwise(
        reject_reason(F.col("user_id"), F.col("event_time"), F.col("amount"))
    )
    return parsed.select("partition", "offset", "payload", *FIELDS, "event_time", reason.alias("reason"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages failing validation, with the payload text and first reason."""
    return reviewed_messages(messages).where(F.col("reason").isNotNull()).select(*MESSAGE_REJECT_COLUMNS)


# ---------------------------------------------------------------- encoding


def payload_struct(valid: DataFrame) -> F.Column:
    """The nine fields as a struct, event time written in UTC to the microsecond."""
    return F.struct(
        F.col("transaction_id"),
        F.col("user_id"),
        utc_iso_text(F.col("event_time")).alias("timestamp"),
        F.col("amount"),
        F.col("currency"),
        F.col("country"),
        F.col("device"),
        F.col("merchant"),
        F.col("is_fraud_simulated"),
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Valid payments as UTF-8 JSON payloads with every key present."""
    valid = valid_payments(payments)
    value = F.to_json(payload_struct(valid), {"ignoreNullFields": "false"})
    return valid.select("transaction_id", F.encode(value, "UTF-8").alias("value"))


def roundtrip_differences(payments: DataFrame) -> DataFrame:
    """Valid payments whose encode-then-parse result differs, with the first
    differing field. Empty for a correct encoding."""
    valid = valid_payments(payments)
    value = F.to_json(payload_struct(valid), {"ignoreNullFields": "false"})
    originals = [F.col(c).alias(f"o_{c}") for c in [*FIELDS, "event_time"]]
    encoded = valid.select(*originals, value.alias("_value"))
    keep = [f"o_{c}" for c in [*FIELDS, "event_time"]]
    parsed = _parse_stage(encoded, "_value", keep).select(*keep, *_field_columns())
    both = parsed.withColumn("p_event_time", event_time(F.col("timestamp")))
    checks = [
        ("transaction_id", F.col("o_transaction_id"), F.col("transaction_id")),
        ("user_id", F.col("o_user_id"), F.col("user_id").cast("bigint")),
        ("event_time", F.col("o_event_time"), F.col("p_event_time")),
        ("amount", F.col("o_amount"), F.col("amount")),
        ("currency", F.col("o_currency"), F.col("currency")),
        ("country", F.col("o_country"), F.col("country")),
        ("device", F.col("o_device"), F.col("device")),
        ("merchant", F.col("o_merchant"), F.col("merchant")),
        ("is_fraud_simulated", F.col("o_is_fraud_simulated"), F.col("is_fraud_simulated")),
    ]
    first = None
    for name, original, parsed_value in reversed(checks):
        differs = ~original.eqNullSafe(parsed_value)
        first = F.when(differs, F.lit(name)) if first is None else F.when(differs, F.lit(name)).otherwise(first)
    return both.select(F.col("o_transaction_id").alias("transaction_id"), first.alias("field")).where(
        F.col("field").isNotNull()
    )
