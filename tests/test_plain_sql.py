"""Each job with a plain-SQL statement returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest

from roomledger import jobs, plain_sql
from tests.conftest import normalize_rows

TABLES = ("listing_rows", "partner_rows", "feed_files", "column_rules")

# Jobs whose rows must also come back in the statement's order.
ORDERED = {"preview_rows"}


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(plain_sql.BY_QUERY))
def test_job_matches_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    got = df.collect()
    cols, expected = duck(mid_dir, plain_sql.BY_QUERY[name])
    assert df.columns == list(cols)
    if name in ORDERED:
        keys = [tuple(r[:2]) for r in got]
        assert keys == [tuple(r[:2]) for r in expected]
    assert normalize_rows(got) == normalize_rows(expected)
