"""Streams give the batch answer however the input is split into micro-batches, and resume after a stop."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roomledger import jobs, plain_sql
from roomledger.streaming import feed_arrivals, listing_streams
from roomledger.workspace import new_run_dir
from tests.conftest import normalize_rows
from tests.test_plain_sql import duck


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files whose order is not the rows' natural order."""
    df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts))).repartition(parts, "_part").drop(
        "_part"
    ).write.parquet(folder)
    return folder


def test_state_upsert_is_batching_invariant(spark, mid_dir):
    raw = jobs.raw_rows(spark, mid_dir)
    src = _split(raw, os.path.join(tempfile.mkdtemp(), "rows"), 4, "id")
    run = new_run_dir(spark, "test-upsert")
    stream = listing_streams.read_rows_stream(spark, src, raw.schema, max_files_per_trigger=1)
    spec = jobs.column_spec(spark, mid_dir)
    listing_streams.listings_stream_upsert(stream, spec, "streamtest", "state", f"{run}/cp", f"{run}/s")
    # A restart over the same input and checkpoint changes nothing.
    stream = listing_streams.read_rows_stream(spark, src, raw.schema, max_files_per_trigger=1)
    listing_streams.listings_stream_upsert(stream, spec, "streamtest", "state", f"{run}/cp", f"{run}/s")
    got = spark.table("streamtest.state").select(*jobs.LISTING_COLUMNS).collect()
    _, expected = duck(mid_dir, plain_sql.LATEST_LISTING_STATE)
    assert normalize_rows(got) == normalize_rows(expected)


def test_market_counts_resume_without_double_counting(spark, mid_dir):
    raw = jobs.raw_rows(spark, mid_dir)
    base = tempfile.mkdtemp()
    src = os.path.join(base, "rows")
    parts = raw.randomSplit([0.5, 0.5], seed=5)
    parts[0].write.parquet(os.path.join(src, "a"))
    run = new_run_dir(spark, "test-counts")
    spec = jobs.column_spec(spark, mid_dir)
    glob = os.path.join(src, "*")
    stream = listing_streams.read_rows_stream(spark, glob, raw.schema)
    listing_streams.market_counts_stream(stream, spec, "streamtest", "counts", f"{run}/cp", f"{run}/s")
    # More rows arrive after a stop; the restart continues from the checkpoint.
    parts[1].write.parquet(os.path.join(src, "b"))
    stream = listing_streams.read_rows_stream(spark, glob, raw.schema)
    listing_streams.market_counts_stream(stream, spec, "streamtest", "counts", f"{run}/cp", f"{run}/s")
    got = spark.table("streamtest.counts").collect()
    _, expected = duck(mid_dir, plain_sql.MARKET_COUNTS)
    assert normalize_rows(got) == normalize_rows(expected)


def test_late_rows_withdraw_and_change_alerts(spark, small_dir):
    # Made-up sightings: listing 1 stays, 2 leaves and comes back, 3 is seen in another market meanwhile.
    raw, spec = jobs.raw_rows(spark, small_dir), jobs.column_spec(spark, small_dir)
    src, run = os.path.join(tempfile.mkdtemp(), "rows"), new_run_dir(spark, "test-alerts")

    def arrive(name, *sightings):
        rows = spark.createDataFrame(sightings, "id string, scrape_id string, market string")
        rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in raw.columns]).write.parquet(f"{src}/{name}")
        stream = listing_streams.read_rows_stream(spark, f"{src}/*", raw.schema, 1)
        listing_streams.delisting_alerts_stream(stream, spec, "streamtest", "alerts", f"{run}/cp", f"{run}/s")
        return {tuple(r)[1:] for r in spark.table("streamtest.alerts").collect()}

    assert arrive("a", ("1", "s1", "X"), ("2", "s1", "X "), ("3", "s1", "X")) == set()
    assert arrive("b", ("1", "s3", "X"), ("1", "s3", "X")) == {(2, "s1", "s3", None), (3, "s1", "s3", None)}
    assert arrive("c", ("3", "s3", None), ("2", "s4", "Y")) == {(2, "s1", "s3", "s4")}
    assert arrive("d", ("1", "s2", "X")) == {(2, "s1", "s2", "s4"), (3, "s1", "s2", "s3")}


def test_arrivals_equal_the_batch_load(spark, mid_dir):
    feed = spark.read.parquet(f"{mid_dir}/feed_files.parquet")
    src = os.path.join(tempfile.mkdtemp(), "arrivals")
    # One file per received export, so every export is its own micro-batch.
    feed.repartition(feed.count(), "file_id").write.parquet(src)
    run = new_run_dir(spark, "test-arrivals")
    stream = feed_arrivals.read_arrivals_stream(spark, src, feed.schema, max_files_per_trigger=1)
    feed_arrivals.feed_arrival_load(
        stream, jobs.column_spec(spark, mid_dir), "streamtest", f"{run}/cp", f"{run}/s",
        listings_table="arrived", mapping_table="arrived_map", registry_table="arrived_files",
    )
    got = spark.table("streamtest.arrived").select("file_id", *jobs.LISTING_COLUMNS).collect()
    expected = jobs.feed_csv_load(spark, mid_dir).collect()
    assert normalize_rows(got) == normalize_rows(expected)
    statuses = {r["file_id"]: r["status"] for r in spark.table("streamtest.arrived_files").collect()}
    assert len(statuses) == feed.count()


def test_streams_go_on_with_existing_tables_after_losing_their_checkpoint(spark, small_dir):
    """A new checkpoint and a catalog without the tables, as in a new application, change no result."""
    raw, spec = jobs.raw_rows(spark, small_dir), jobs.column_spec(spark, small_dir)
    feed = spark.read.parquet(f"{small_dir}/feed_files.parquet")
    base = tempfile.mkdtemp()
    src = _split(raw, os.path.join(base, "rows"), 2, "id")
    # The resent copy of a file arrives before the original.
    feed.orderBy(F.desc("exported_at")).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(os.path.join(base, "files"))
    run, results = new_run_dir(spark, "test-restart"), []
    for checkpoint in ("first", "second"):
        listing_streams.listings_stream_upsert(
            listing_streams.read_rows_stream(spark, src, raw.schema, 1), spec, "restarted", "state", f"{run}/{checkpoint}/a", f"{run}/s"
        )
        listing_streams.market_counts_stream(
            listing_streams.read_rows_stream(spark, src, raw.schema), spec, "restarted", "counts", f"{run}/{checkpoint}/b", f"{run}/s"
        )
        feed_arrivals.feed_arrival_load(
            feed_arrivals.read_arrivals_stream(spark, os.path.join(base, "files"), feed.schema, 1), spec, "restarted",
            f"{run}/{checkpoint}/c", f"{run}/s", listings_table="arrived",
        )
        got = [spark.table("restarted.state").select(*jobs.LISTING_COLUMNS), spark.table("restarted.counts"), spark.table("restarted.arrived").select("file_id", *jobs.LISTING_COLUMNS)]
        results.append([normalize_rows(df.collect()) for df in got])
        spark.sql("DROP TABLE restarted.state")  # its files stay
    assert results[0] == results[1]
    expected = [duck(small_dir, sql)[1] for sql in (plain_sql.LATEST_LISTING_STATE, plain_sql.MARKET_COUNTS)]
    expected.append(jobs.feed_csv_load(spark, small_dir).collect())
    assert results[0] == [normalize_rows(rows) for rows in expected]
