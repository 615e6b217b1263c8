"""Every batch job with reference SQL gives the same rows as DuckDB running
that SQL over the same tables, on the small scale and on the odd tables
(NULLs, repeated rows, repeated keys)."""

import os

import pytest

from payrisk.plans import batch
from payrisk.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duckdb_result

# Signals computed with exp() may differ in the last bits between engines.
EXP_COLUMNS = {"velocity_prob": 9, "amount_prob": 9, "fraud_probability": 9}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(tables_dir, "payments.parquet")):
        pytest.skip(f"no tables at {tables_dir}")
    result = getattr(batch, name)(spark, tables_dir)
    expected = duckdb_result(tables_dir, REFERENCE_SQL[name])
    assert_same(result, expected, rounding=EXP_COLUMNS)
