"""The input tables, read as parquet with their schemas enforced.

Each reader selects and casts the documented columns so that the plans below
them see fixed types; Catalyst prunes the columns a plan does not use and
pushes its filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYMENT_FIELDS = [
    ("transaction_id", "string"),
    ("user_id", "bigint"),
    ("timestamp", "string"),
    ("amount", "double"),
    ("currency", "string"),
    ("country", "string"),
    ("device", "string"),
    ("merchant", "string"),
    ("is_fraud_simulated", "boolean"),
]

MESSAGE_FIELDS = [
    ("key", "binary"),
    ("value", "binary"),
    ("topic", "string"),
    ("partition", "int"),
    ("offset", "bigint"),
    ("timestamp", "timestamp"),
    ("timestampType", "int"),
]

PROFILE_FIELDS = [
    ("user_id", "bigint"),
    ("total_transactions", "bigint"),
    ("total_amount", "double"),
    ("avg_transaction_amount", "double"),
    ("max_transaction_amount", "double"),
    ("distinct_locations", "bigint"),
    ("last_updated", "timestamp"),
]

SCORE_FIELDS = [
    ("user_id", "bigint"),
    ("window_start", "timestamp"),
    ("window_end", "timestamp"),
    ("tx_count", "bigint"),
    ("sum_amount", "double"),
    ("avg_amount", "double"),
    ("amount_deviation_ratio", "double"),
    ("velocity_prob", "double"),
    ("amount_prob", "double"),
    ("deviation_prob", "double"),
    ("fraud_probability", "double"),
    ("risk_level", "string"),
]

EVENT_FIELDS = [
    ("event_id", "bigint"),
    ("ts", "timestamp_ntz"),
    ("user_id", "bigint"),
    ("event_type", "string"),
    ("value", "double"),
    ("props", "string"),
]


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, fields) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, name)), fields)


def row_count(spark: SparkSession, tables_dir: str, *names: str) -> int:
    """Rows of the tables together, as the parquet files state them."""
    return sum(spark.read.parquet(table_path(tables_dir, name)).count() for name in names)


def spread(df: DataFrame) -> DataFrame:
    """Deals a scan out to `payrisk.scan.partitions` tasks where that is set.

    A small table in one row group is parsed in a single task otherwise. Off by
    default: it shuffles the whole table, which a large one does not need.
    """
    parts = df.sparkSession.conf.get("payrisk.scan.partitions", None)
    return df.repartition(int(parts)) if parts else df


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat payment export, in file (arrival) order."""
    return spread(read_table(spark, tables_dir, "payments", PAYMENT_FIELDS))


def payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained payment topic, one row per delivered message."""
    return spread(read_table(spark, tables_dir, "payment_messages", MESSAGE_FIELDS))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lifetime profile per user."""
    return read_table(spark, tables_dir, "user_profiles", PROFILE_FIELDS)


def window_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored windows appended by earlier runs."""
    return read_table(spark, tables_dir, "window_scores", SCORE_FIELDS)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared generic event table."""
    return read_table(spark, tables_dir, "events", EVENT_FIELDS)
