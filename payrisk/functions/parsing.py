"""Parsing of event times, payload text and validity of payment rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-mm-dd, 'T' or a space, hh:mm:ss, an optional
# fraction of up to six digits, and an optional 'Z' or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def event_time(text: Column) -> Column:
    """ISO-8601 text to an absolute TIMESTAMP; anything else gives NULL.

    Text without an offset is read as UTC, whatever the session time zone.
    Impossible dates or times (month 13, hour 99, 30 February) give NULL.
    """
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def is_finite(x: Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def is_valid(user_id: Column, ts: Column, amount: Column) -> Column:
    """A payment is usable for scoring when it names a user, has an event time
    and a finite amount (negative and zero amounts included)."""
    return user_id.isNotNull() & ts.isNotNull() & is_finite(amount)


def reject_reason(user_id: Column, ts: Column, amount: Column) -> Column:
    """The first failed check of is_valid, or NULL for a valid row."""
    return (
        F.when(user_id.isNull(), F.lit("user_id"))
        .when(ts.isNull(), F.lit("event_time"))
        .when(~is_finite(amount), F.lit("amount"))
    )


def utf8_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Bare NaN / Infinity tokens are accepted as numbers by the payload parser but
# not by strict JSON checks, so they are neutralised before the object test.
_NON_NUMERIC_TOKEN = r"(?<pre>[:\[,]\s*)[-+]?(NaN|Infinity)(?=\s*[,\]}])"


def strict_json(text: Column) -> Column:
    """The text with bare NaN and Infinity written as 0."""
    return F.regexp_replace(text, _NON_NUMERIC_TOKEN, "${pre}0")


def is_json_object(strict: Column) -> Column:
    """True when the text is exactly one JSON object, white space aside.

    Readers stop at the end of the first value and do not see what follows it.
    So the text is read as the only member of an array and of an object: what
    closes one of them early is malformed in the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), strict, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"x":'), strict, F.lit("}"))) == F.array(F.lit("x"))
    return F.coalesce(strict.rlike(r"^\s*\{") & alone & member, F.lit(False))


def json_string_field(strict: Column, variant: Column, name: str) -> Column:
    """True when the object's own field `name`, not a nested one, is a JSON
    string. variant is the strict text parsed, NULL for objects that repeat a
    key. These are read as the first of two array members: the reader then lists
    the field of both, and keeps the quotes of strings."""
    pair = F.concat(F.lit("["), strict, F.lit(f',{{"{name}":0}}]'))
    kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))
    return F.when(variant.isNotNull(), F.coalesce(kind == "STRING", F.lit(False))).otherwise(
        F.coalesce(F.get_json_object(pair, f"$[*].{name}").startswith('["'), F.lit(False))
    )


def interval_seconds(text: str) -> int:
    """'1 minute', '2 minutes', '1 day', ... as a number of seconds."""
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of `seconds` holding ts (UTC
    minutes and midnights for minute and day windows); NULL for NULL ts."""
    width = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_iso_text(ts: Column) -> Column:
    """An instant as yyyy-mm-ddThh:mm:ss.ffffff+00:00 in UTC, computed from
    its epoch microseconds, so no session time zone (and no daylight-saving
    gap or overlap) is involved."""
    us = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    days = F.floor(us / day)
    tod = us - days * day

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(tod / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(3_600_000_000)) / F.lit(60_000_000))),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(60_000_000)) / F.lit(1_000_000))),
        F.lit("."),
        F.lpad(F.pmod(tod, F.lit(1_000_000)).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )


def utc_from_wall_clock(ts_ntz: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant; its
    fields are taken as they are, so no session time zone is involved."""
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )
