"""Quality reports without a plain-SQL statement, against brute force over the raw rows."""

from __future__ import annotations

from collections import defaultdict

import duckdb

from roomledger import jobs, plain_sql
from roomledger.operators import quality


def test_conflicting_scrape_rows_brute_force(spark, mid_dir):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM '{mid_dir}/listing_rows.parquet'")
    columns = rel.columns
    ids = dict(con.sql(
        f"SELECT DISTINCT id, {plain_sql._int('id')} FROM '{mid_dir}/listing_rows.parquet'"
    ).fetchall())
    groups = defaultdict(set)
    for row in rel.fetchall():
        groups[(ids[row[columns.index("id")]], row[columns.index("scrape_id")])].add(row)
    spec_order = [r.raw_name for r in jobs.column_spec(spark, mid_dir)]
    expected = {}
    for key, rows in groups.items():
        if len(rows) > 1:
            differing = [c for c in spec_order if len({r[columns.index(c)] for r in rows}) > 1]
            expected[key] = (len(rows), differing)
    got = {(r["id_formatted"], r["scrape_id"]): (r["distinct_rows"], r["differing_columns"])
           for r in jobs.conflicting_scrape_rows(spark, mid_dir).collect()}
    assert got == expected
    assert expected


def wide_inputs(plan):
    """Columns that reach a join, per side, anywhere in a plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [child.output().mkString(" ") for child in children] if plan.nodeName() == "Join" else []
    return own + [found for child in children for found in wide_inputs(child)]


def test_duplicates_and_conflicts_do_not_shuffle_text(spark, small_dir):
    raw, spec = jobs.raw_rows(spark, small_dir), jobs.column_spec(spark, small_dir)
    for report in (quality.duplicate_rows_report(raw), quality.conflicting_scrape_rows(raw, spec)):
        assert not any("description#" in columns for columns in wide_inputs(report._jdf.queryExecution().optimizedPlan()))


def test_null_blank_and_shifted_values_are_different_rows(spark):
    rows = [("1", "s", None, "a"), ("1", "s", "a", None), ("1", "s", "", "a"), ("1", "s", "a", ""), ("1", "s", None, "a"), (None, "s", "1:a", "-"), (None, "s", "1:a", "-")]
    got = quality.duplicate_rows_report(spark.createDataFrame(rows, "id string, scrape_id string, name string, city string")).collect()
    assert sorted(got, key=str) == sorted([("1", "s", 2), (None, "s", 2)], key=str)
