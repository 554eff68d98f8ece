"""Loads and published tables: full refresh, failure safety, audit, partition overwrite."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomledger import jobs
from roomledger.plans import listings_load
from roomledger.sources import tables


def test_load_replaces_tables_and_audits(spark, small_dir):
    raw = jobs.raw_rows(spark, small_dir)
    spec = jobs.column_spec(spark, small_dir)
    first = listings_load.load_listings(raw, spec, "loadtest", "listings", "mapping", "audit")
    n = raw.count()
    assert first.listings.count() == n
    assert first.listings.columns == spec.output_names
    mapping_rows = first.mapping.count()
    second = listings_load.load_listings(raw, spec, "loadtest", "listings", "mapping", "audit")
    assert second.listings.count() == n
    assert second.mapping.count() == mapping_rows
    audit = listings_load.load_audit(raw, second.listings, second.mapping).first()
    assert (audit.raw_columns, audit.typed_columns, audit.columns_match) == (96, 96, True)
    assert (audit.raw_rows, audit.typed_rows) == (n, n)
    assert audit.mapping_rows == second.mapping.count()
    assert spark.table("loadtest.audit").count() == 2


def test_bad_number_leaves_published_tables(spark, small_dir):
    raw = jobs.raw_rows(spark, small_dir)
    spec = jobs.column_spec(spark, small_dir)
    listings_load.load_listings(raw, spec, "failtest", "listings", "mapping", "audit")
    before = spark.table("failtest.listings").count()
    # A made-up unreadable price in one row.
    bad = raw.withColumn("price", F.when(F.col("id") == raw.first()["id"], F.lit("N/A")).otherwise(F.col("price")))
    with pytest.raises(PySparkException):
        listings_load.load_listings(bad, spec, "failtest", "listings", "mapping", "audit")
    assert spark.table("failtest.listings").count() == before
    assert spark.table("failtest.listings").columns == spec.output_names
    left = [t.name for t in spark.catalog.listTables("failtest") if "staging" in t.name]
    assert left == []


def test_missing_feed_column_fails_before_writing(spark, small_dir):
    raw = jobs.raw_rows(spark, small_dir).drop("square_feet")
    with pytest.raises(ValueError, match="square_feet"):
        listings_load.load_listings(raw, jobs.column_spec(spark, small_dir), "missingtest")


def test_full_refresh_replaces_other_schema(spark, small_dir):
    # A made-up older table of the same name with another schema.
    tables.publish_table(spark.createDataFrame([(1, "x")], "a int, b string"), "rentals", "listings_published")
    out = jobs.table_full_refresh(spark, small_dir)
    assert out.count() == jobs.raw_rows(spark, small_dir).count()
    assert "a" not in spark.table("rentals.listings_published").columns


def test_snapshot_archive_replaces_only_its_scrape(spark, small_dir):
    rows = jobs.typed_rows(spark, small_dir)
    tables.overwrite_partitions(rows, "archivetest", "history", "scrape_id")
    first = rows.agg(F.min("scrape_id")).first()[0]
    again = rows.where(F.col("scrape_id") == first)
    tables.overwrite_partitions(again, "archivetest", "history", "scrape_id")
    got = spark.table("archivetest.history")
    assert got.count() == rows.count()
    assert got.where(F.col("scrape_id") == first).count() == again.count()


def test_state_upsert_updates_inserts_and_reruns_unchanged(spark, mid_dir):
    from roomledger.plans import listing_state
    from roomledger.workspace import new_run_dir

    typed = jobs.typed_rows(spark, mid_dir)
    older = typed.where(F.col("scrape_id") < "20180101")
    state = listing_state.merge_listing_state(older, "statetest", "state", new_run_dir(spark, "t1"))
    first = {r["id_formatted"]: r["scrape_id"] for r in state.collect()}
    state = listing_state.merge_listing_state(typed, "statetest", "state", new_run_dir(spark, "t2"))
    rows = state.select(*jobs.LISTING_COLUMNS).collect()
    again = listing_state.merge_listing_state(typed, "statetest", "state", new_run_dir(spark, "t3"))
    assert sorted(map(tuple, again.select(*jobs.LISTING_COLUMNS).collect()), key=str) == sorted(map(tuple, rows), key=str)
    latest = {r["id_formatted"]: r["scrape_id"] for r in rows}
    assert set(first) <= set(latest) and len(latest) > len(first)
    assert all(latest[i] >= s for i, s in first.items())
    # Late (older) rows merged afterwards never displace newer scrapes.
    late = listing_state.merge_listing_state(older, "statetest", "state", new_run_dir(spark, "t4"))
    assert {r["id_formatted"]: r["scrape_id"] for r in late.collect()} == latest


def test_failed_publish_keeps_the_old_table(spark):
    tables.publish_table(spark.createDataFrame([(1,)], "v int"), "publishtest", "t")
    # A made-up bad row that fails the job while it writes.
    bad = spark.createDataFrame([("x",)], "v string").select(
        F.expr("raise_error('made-up failure')").cast("int").alias("v")
    )
    with pytest.raises(PySparkException):
        tables.publish_table(bad, "publishtest", "t")
    assert [r.v for r in spark.table("publishtest.t").collect()] == [1]
    assert [t.name for t in spark.catalog.listTables("publishtest")] == ["t"]


def test_spec_changes_drive_the_typed_columns(spark, small_dir):
    from roomledger.operators import typed as typed_ops
    from roomledger.spec import spec_from_rows

    rows = [r.asDict() for r in spark.read.parquet(f"{small_dir}/column_rules.parquet").collect()]
    for r in rows:
        if r["raw_name"] == "price":
            r.update(rule="text", output_name="price_text", output_type="string")
        if r["raw_name"] == "bedrooms":
            r.update(output_name="rooms")
    spec = spec_from_rows(rows)
    raw = jobs.raw_rows(spark, small_dir)
    widened = typed_ops.derive_typed_columns(raw, spec)
    assert "price_formatted" not in widened.columns and "price_text" not in widened.columns
    assert "rooms" in widened.columns and len(widened.columns) == 96 + 52
    out = typed_ops.project_ordered(widened, spec)
    assert out.columns == spec.output_names and dict(out.dtypes)["price_text"] == "string"


def test_a_plain_folder_of_exports_gives_the_rows_of_the_received_ones(spark, small_dir, tmp_path):
    received = jobs.feed_csv_load(spark, small_dir)
    loaded_ids = {r.file_id for r in received.select("file_id").distinct().collect()}
    seen = set()
    for row in tables.read_feed_table(spark, small_dir, "feed_files").orderBy("exported_at", "file_id").collect():
        if row.file_name not in seen:
            seen.add(row.file_name)
            Path(tmp_path, f"{row.file_id}.csv").write_bytes(row.content.encode("utf-8"))
    for _ in range(2):  # a second load replaces the tables
        loaded = jobs.csv_folder_load(spark, small_dir, str(tmp_path), "foldertest", "listings", "mapping")
    expected = received.drop("file_id")
    assert loaded.count() == expected.count() > 0
    assert loaded.exceptAll(expected).count() == 0
    assert spark.table("foldertest.listings_audit").count() == len(seen)
    assert spark.table("foldertest.listings_quarantine").count() == len(seen) - len(loaded_ids)
    one = min(loaded_ids)
    single = jobs.csv_folder_load(spark, small_dir, str(tmp_path / f"{one}.csv"), "foldertest", "one", "one_mapping")
    assert single.count() == received.where(f"file_id = {one}").count()


def test_nothing_staged_survives_a_failed_load(spark):
    rows = spark.range(3)
    with pytest.raises(PySparkException), tables.publishing(spark, "stagedtest") as stage:
        stage(stage(rows, "first").select(F.raise_error(F.lit("broken")).cast("int").alias("x")), "second")
    with pytest.raises(KeyError), tables.publishing(spark, "stagedtest") as stage:
        stage(rows, "first")
        raise KeyError("a later step fails")
    assert spark.sql("SHOW TABLES IN stagedtest").count() == 0
    with tables.publishing(spark, "stagedtest") as stage:
        stage(stage(rows, "first").where("id > 0"), "second")
    assert (spark.table("stagedtest.first").count(), spark.table("stagedtest.second").count()) == (3, 2)
    assert spark.sql("SHOW TABLES IN stagedtest").count() == 2


def test_a_restored_table_keeps_its_buckets(spark, tmp_path):
    rows, place = spark.range(100).selectExpr("id", "id AS v"), f"{tmp_path}/state"
    tables.upsert_bucketed_table(rows, "buckettest", "state", "id", 16, f"{tmp_path}/a", place)
    spark.sql("DROP TABLE buckettest.state")  # as in an application whose catalog has forgotten the table
    tables.restore_bucketed_table(spark, "buckettest", "state", place, "id BIGINT, v BIGINT")
    tables.upsert_bucketed_table(rows.selectExpr("id", "-v AS v"), "buckettest", "state", "id", 64, f"{tmp_path}/b", place)
    assert spark.table("buckettest.state").count() == 100
