"""Every job with a fixed answer agrees with its DuckDB reference statement, on the smallest scale
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from scorewise.plans import jobs
from scorewise.plans.reference_sql import APPROXIMATE, REFERENCE_SQL

from .compare import assert_same_rows

TABLES = ("card_accounts", "account_sheet", "account_scores", "model_coefficients")


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


CASES = sorted(REFERENCE_SQL) + sorted(APPROXIMATE)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference(spark, small_dir, odd_dir, name, scale):
    base = small_dir if scale == "small" else odd_dir
    df = getattr(jobs, name)(spark, base)
    sql = REFERENCE_SQL.get(name) or REFERENCE_SQL[name.replace("approx_", "")]
    cols, expected = duck(base, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, df.columns, tolerances=APPROXIMATE.get(name))
