"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["payments", "payment_messages", "user_profiles", "window_scores", "events"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) and False else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((0, "") if v is None or (isinstance(v, float) and math.isnan(v)) else (1, str(v)) for v in row)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (v is pd.NaT or (not isinstance(v, (list, bytes, bytearray)) and pd.isna(v)
                                                 and not isinstance(v, float))) else _norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rounding: dict[str, int] | None = None) -> None:
    got = spark_df.toPandas()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() not in ("double", "float"):
            got[field.name] = got[field.name].astype(object).where(got[field.name].notna(), None)
    cols = list(expected.columns)
    assert list(got.columns) == cols, f"columns differ: {list(got.columns)} vs {cols}"
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    float_cols = [c for c in cols if expected[c].dtype.kind == "f" or got[c].dtype.kind == "f"]
    order = [c for c in cols if c not in float_cols] + float_cols
    g = sorted(_rows(got, order), key=_key)
    e = sorted(_rows(expected, order), key=_key)
    for i, (rg, re) in enumerate(zip(g, e)):
        for c, a, b in zip(order, rg, re):
            if rounding and c in rounding and a is not None and b is not None:
                a, b = round(float(a), rounding[c]), round(float(b), rounding[c])
            assert _close(a, b), f"row {i} column {c}: spark={a!r} reference={b!r}\n{rg}\n{re}"
