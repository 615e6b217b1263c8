"""JDBC tables for scores and profiles.

Reads are split into parallel ranges of about as many rows each. Writes never touch the target
directly from the executors: the batch is first written in parallel to a
staging table the call creates, and one transaction then merges it into the
target (MERGE on the key) or replaces the target's contents. A replayed
batch therefore inserts nothing already present, and a failure leaves the
previous contents readable. Control statements (DDL, MERGE, DELETE) run over
one connection on the driver; no rows pass through it.

Column names are quoted, as Spark's JDBC writer creates them; table names are
plain upper-case identifiers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.tables import PROFILE_FIELDS, SCORE_FIELDS, ddl

PROFILES = "USER_STATISTICS"
SCORES = "FRAUD_VELOCITY_WINDOWS"

SCORE_TABLE_DDL = """(
  "user_id" {user_type} NOT NULL,
  "window_start" TIMESTAMP NOT NULL,
  "window_end" TIMESTAMP NOT NULL,
  "tx_count" BIGINT NOT NULL,
  "sum_amount" DOUBLE PRECISION NOT NULL,
  "avg_amount" DOUBLE PRECISION NOT NULL,
  "amount_deviation_ratio" DOUBLE PRECISION,
  "velocity_prob" DOUBLE PRECISION NOT NULL,
  "amount_prob" DOUBLE PRECISION NOT NULL,
  "deviation_prob" DOUBLE PRECISION NOT NULL,
  "fraud_probability" DOUBLE PRECISION NOT NULL,
  "risk_level" VARCHAR(10) NOT NULL,
  PRIMARY KEY ("user_id", "window_start"))"""

PROFILE_TABLE_DDL = """(
  "user_id" BIGINT NOT NULL,
  "total_transactions" BIGINT NOT NULL,
  "total_amount" DOUBLE PRECISION NOT NULL,
  "avg_transaction_amount" DOUBLE PRECISION NOT NULL,
  "max_transaction_amount" DOUBLE PRECISION NOT NULL,
  "distinct_locations" BIGINT NOT NULL,
  "last_updated" TIMESTAMP NOT NULL,
  PRIMARY KEY ("user_id"))"""


#: Slices whose rows the database counts in one query when a read is cut into ranges.
SLICES = 64


class MissingTable(Exception):
    pass


def _value(text: str | None) -> int | datetime | None:
    """A whole number or a timestamp as the database writes it."""
    if text is None:
        return None
    return int(text) if text.lstrip("-").isdigit() else datetime.fromisoformat(text)


def _literal(value: int | datetime) -> str:
    return str(value) if isinstance(value, int) else f"{{ts '{value}'}}"


@dataclass
class JdbcDatabase:
    url: str
    driver: str
    user: str | None = None
    password: str | None = None
    extra: dict = field(default_factory=dict)

    def properties(self) -> dict:
        props = {"driver": self.driver, **self.extra}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        return props

    # ---- control statements

    def _connect(self, spark: SparkSession):
        jvm = spark._jvm
        jvm.java.lang.Class.forName(self.driver)
        props = jvm.java.util.Properties()
        for k, v in self.properties().items():
            props.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Runs the statements in one transaction."""
        conn = self._connect(spark)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def table_exists(self, spark: SparkSession, table: str) -> bool:
        conn = self._connect(spark)
        try:
            # Databases store an unquoted name in upper, lower or the given case.
            found = conn.getMetaData()
            return any(found.getTables(None, None, name, None).next() for name in {table, table.upper(), table.lower()})
        finally:
            conn.close()

    def create_table(self, spark: SparkSession, table: str, ddl: str) -> None:
        if not self.table_exists(spark, table):
            self.execute(spark, f"CREATE TABLE {table} {ddl}")

    def _row(self, spark: SparkSession, query: str) -> list[str | None]:
        """The only row of a query, as text."""
        conn = self._connect(spark)
        try:
            found = conn.createStatement().executeQuery(query)
            found.next()
            return [found.getString(i + 1) for i in range(found.getMetaData().getColumnCount())]
        finally:
            conn.close()

    # ---- reads

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties())

    def read_partitioned(
        self, spark: SparkSession, table: str, column: str = "user_id", num_partitions: int = 8, then: str | None = None
    ) -> DataFrame:
        """Reads a table in parallel ranges of `column`, none of which holds more than
        its share of the rows, 1 / num_partitions. A busier key is cut into ranges
        of `then`, if given. Both are whole numbers or timestamps.

        Rows that arrive in the meantime fall into one of the ranges too. A missing
        table raises MissingTable; every other failure propagates.
        """
        if not self.table_exists(spark, table):
            raise MissingTable(table)
        rows = int(self._row(spark, f"SELECT COUNT(*) FROM {table}")[0])
        if not rows or num_partitions <= 1:
            return self.read(spark, table)
        columns = [column, then] if then else [column]
        ranges = self._ranges(spark, table, "1 = 1", columns, -(-rows // num_partitions))
        return spark.read.jdbc(self.url, table, predicates=ranges, properties=self.properties())

    def _ranges(self, spark: SparkSession, table: str, within: str, columns: list[str], most: int) -> list[str]:
        """Conditions that cut the rows of `within` into ranges of at most `most` rows,
        as far as the columns tell them apart. Each row meets exactly one.

        The database counts the rows of equal slices; thin neighbours are joined
        and thick slices are cut again."""
        name = f'"{columns[0]}"'
        low, high = map(_value, self._row(spark, f"SELECT MIN({name}), MAX({name}) FROM {table} WHERE {within}"))
        if low == high:
            return self._ranges(spark, table, within, columns[1:], most) if columns[1:] else [within]
        edges = sorted({high, *(low + (high - low) * i // SLICES for i in range(1, SLICES))} - {low})
        above = ", ".join(f"COUNT(CASE WHEN {name} >= {_literal(edge)} THEN 1 END)" for edge in edges)
        left = [int(n) for n in self._row(spark, f"SELECT COUNT(*), {above} FROM {table} WHERE {within}")] + [0]
        found, start, held = [], None, 0
        for edge, rows in zip([None, *edges], (a - b for a, b in zip(left, left[1:]))):
            if held and held + rows > most:
                found.append((start, edge, held))
                start, held = edge, 0
            held += rows
        found.append((start, None, held))
        out = []
        for start, end, rows in found:
            part = within
            if start is not None:
                part += f" AND {name} >= {_literal(start)}"
            if end is not None:
                part += f" AND {name} < {_literal(end)}" if start is not None else f" AND ({name} < {_literal(end)} OR {name} IS NULL)"
            out += self._ranges(spark, table, part, columns, most) if rows > most else [part]
        return out

    @contextmanager
    def rows_of(self, keys: DataFrame, table: str, parts: int = 8) -> Iterator[DataFrame]:
        """The table's rows with the keys in a one-column frame, in `parts` parallel
        reads. The database joins them with the keys, which are staged there for the
        time of the context; no other row leaves it."""
        spark, (key,) = keys.sparkSession, keys.columns
        stage = self._stage(keys.distinct(), self._string_columns(keys))
        found = f'(SELECT t.* FROM {table} t JOIN {stage} s ON t."{key}" = s."{key}") held'
        try:
            shares = [f'MOD(ABS("{key}"), {parts}) = {i}' for i in range(parts)]
            yield spark.read.jdbc(self.url, found, predicates=shares, properties=self.properties())
        finally:
            self.execute(spark, f"DROP TABLE {stage}")

    # ---- writes through a staging table

    def _stage(self, df: DataFrame, string_columns: list[str]) -> str:
        stage = f"STAGE_{uuid.uuid4().hex[:16].upper()}"
        types = ", ".join(f"{c} VARCHAR(4000)" for c in string_columns)
        props = self.properties()
        if types:
            props["createTableColumnTypes"] = types
        df.write.jdbc(self.url, stage, mode="errorifexists", properties=props)
        return stage

    def _string_columns(self, df: DataFrame) -> list[str]:
        return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]

    def insert_new_keys(self, spark: SparkSession, df: DataFrame, table: str, key: list[str]) -> None:
        """Appends the rows whose key is not yet in the table (idempotent)."""
        cols = df.columns
        stage = self._stage(df, self._string_columns(df))
        on = " AND ".join(f't."{k}" = s."{k}"' for k in key)
        names = ", ".join(f'"{c}"' for c in cols)
        values = ", ".join(f's."{c}"' for c in cols)
        try:
            self.execute(
                spark,
                f"MERGE INTO {table} t USING {stage} s ON {on} "
                f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})",
            )
        finally:
            self.execute(spark, f"DROP TABLE {stage}")

    def upsert(self, spark: SparkSession, df: DataFrame, table: str, key: list[str]) -> None:
        """Replaces the rows of the keys in df and inserts new keys; rows of
        other keys are left as they are."""
        cols = df.columns
        stage = self._stage(df, self._string_columns(df))
        on = " AND ".join(f't."{k}" = s."{k}"' for k in key)
        sets = ", ".join(f'"{c}" = s."{c}"' for c in cols if c not in key)
        names = ", ".join(f'"{c}"' for c in cols)
        values = ", ".join(f's."{c}"' for c in cols)
        try:
            self.execute(
                spark,
                f"MERGE INTO {table} t USING {stage} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})",
            )
        finally:
            self.execute(spark, f"DROP TABLE {stage}")

    def delete_keys(self, keys: DataFrame, table: str) -> None:
        """Deletes the rows with the given keys, in one transaction."""
        spark, stage = keys.sparkSession, self._stage(keys, self._string_columns(keys))
        on = " AND ".join(f't."{k}" = s."{k}"' for k in keys.columns)
        try:
            self.execute(spark, f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {on})")
        finally:
            self.execute(spark, f"DROP TABLE {stage}")

    def replace_contents(self, spark: SparkSession, df: DataFrame, table: str) -> None:
        """Replaces all rows of the table in one transaction, keeping the
        table, its key and constraints. df is fully materialised in the
        staging table before the target is touched, so df may be computed
        from the target itself."""
        cols = df.columns
        stage = self._stage(df, self._string_columns(df))
        names = ", ".join(f'"{c}"' for c in cols)
        try:
            self.execute(spark, f"DELETE FROM {table}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {stage}")
        finally:
            self.execute(spark, f"DROP TABLE {stage}")


def embedded_derby(name: str | None = None) -> JdbcDatabase:
    """An in-memory Derby database inside the Spark JVM: no server, no port.
    Reachable only from this process, so it serves single-machine runs and
    tests; clusters pass the JDBC URL of their database instead."""
    name = name or f"payrisk_{uuid.uuid4().hex[:12]}"
    return JdbcDatabase(url=f"jdbc:derby:memory:{name};create=true", driver="org.apache.derby.jdbc.EmbeddedDriver")


def typed_profiles(df: DataFrame) -> DataFrame:
    """Profile columns cast to their documented types (JDBC reads may widen them)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in PROFILE_FIELDS])


def read_profiles(spark: SparkSession, db: JdbcDatabase, partitions: int = 8) -> DataFrame:
    """The profile table read in parallel user_id ranges; a missing table
    means no profiles yet."""
    try:
        return typed_profiles(db.read_partitioned(spark, PROFILES, "user_id", partitions))
    except MissingTable:
        return spark.createDataFrame([], ddl(PROFILE_FIELDS))


@contextmanager
def profiles_of(rows: DataFrame, db: JdbcDatabase) -> Iterator[DataFrame]:
    """The profiles stored now for the users in rows; a missing table means none."""
    if not db.table_exists(rows.sparkSession, PROFILES):
        yield rows.sparkSession.createDataFrame([], ddl(PROFILE_FIELDS))
        return
    with db.rows_of(rows.select(F.col("user_id").cast("bigint")), PROFILES) as found:
        yield typed_profiles(found)


def read_scores(spark: SparkSession, db: JdbcDatabase, user_type: str = "bigint", partitions: int = 8) -> DataFrame:
    """The score table read in parallel ranges of users, and of time for busy users."""
    df = db.read_partitioned(spark, SCORES, "user_id", partitions, then="window_start")
    return df.select(*[F.col(c).cast(t if c != "user_id" else user_type).alias(c) for c, t in SCORE_FIELDS])
