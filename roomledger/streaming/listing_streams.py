"""Streaming jobs over feed rows: current-state upserts, running market counts and delisting alerts.

None keeps state in executor memory. The upsert merges each batch into the state
table by the current-state rule, so late rows and repeated batches change nothing that is
newer. The counts are kept as narrow partial counts per source file, which a view adds up;
reading a file again gives the same partial counts, and the view counts them once. Alerts come
from the narrow sightings of listings in the same way, so a late row withdraws what it refutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.convert import trimmed_market
from roomledger.operators.typed import type_listings
from roomledger.plans.listing_state import STATE_BUCKETS, merge_listing_state
from roomledger.sources.tables import qualified
from roomledger.spec import ColumnSpec
from roomledger.streaming.state_tables import open_table, run_id, write_batch
from roomledger.workspace import ensure_database

SIGHTINGS_SCHEMA = "market string, scrape_id string, id_formatted int"
COUNTS_SCHEMA = "market string, scrape_id string, id_formatted int, source_file string, n long"


def read_rows_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows as a stream of Parquet files arriving under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(query, available_now: bool):
    """Start a stream writer; with ``available_now`` run it to the end of its input."""
    handle = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        handle.awaitTermination()
    return handle


def listings_stream_upsert(
    rows: DataFrame,
    spec: ColumnSpec,
    database: str,
    table: str,
    checkpoint: str,
    scratch: str,
    available_now: bool = True,
    buckets: int = STATE_BUCKETS,
):
    """Keep ``database.table`` equal to the latest typed row per listing of everything streamed so far.

    The table's files lie beside ``scratch``, so a later application goes on with them.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_listing_state(type_listings(batch, spec), database, table, f"{scratch}/batch", buckets, f"{scratch}/{table}")

    handle = start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), available_now)
    spark = rows.sparkSession
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.catalog.refreshTable(f"{database}.{table}")  # batches ran in a session of their own
    else:
        merge_listing_state(
            type_listings(spark.createDataFrame([], rows.schema), spec), database, table, f"{scratch}/batch", buckets, f"{scratch}/{table}"
        )
    return handle


def market_counts_stream(
    rows: DataFrame,
    spec: ColumnSpec,
    database: str,
    table: str,
    checkpoint: str,
    scratch: str,
    available_now: bool = True,
):
    """Running rows and distinct listings per market and scrape, published as the view ``database.table``.

    The view is there before the first batch and shows each batch once it is written.
    ``rows`` must be read from files.
    """
    spark, folder = rows.sparkSession, f"{scratch}/{table}"
    ensure_database(spark, database)
    run = run_id(spark, checkpoint)
    open_table(spark, folder, COUNTS_SCHEMA)
    spark.sql(
        f"""CREATE OR REPLACE VIEW {qualified(database, table)} AS
        SELECT market, scrape_id, sum(n) AS rows, count(DISTINCT id_formatted) AS listings
        FROM (SELECT market, scrape_id, id_formatted, source_file, max(n) AS n FROM parquet.`{folder}` GROUP BY ALL)
        GROUP BY market, scrape_id"""
    )
    keys = ["market", "scrape_id", "id_formatted", "source_file"]
    sourced = rows.select("*", F.col("_metadata.file_path").alias("source_file"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            trimmed_market(F.col("market")).alias("market"), "scrape_id", spec.typed_expr(spec.by_output("id_formatted")), "source_file"
        )
        write_batch(keyed.groupBy(*keys).agg(F.count("*").alias("n")), folder, run, batch_id)

    return start(sourced.writeStream.option("checkpointLocation", f"{checkpoint}/rows").foreachBatch(apply), available_now)


def delisting_alerts_stream(
    rows: DataFrame,
    spec: ColumnSpec,
    database: str,
    table: str,
    checkpoint: str,
    scratch: str,
    available_now: bool = True,
):
    """Alerts for listings absent from their market's next scrape, published as the view ``database.table``.

    One row per market, listing and last scrape before an absence: the scrape that missed the listing, and the
    first later one that saw it again, NULL if none. Rows without a market only show their listing present. A market's
    latest scrape raises no alert; when its next one arrives, the alerts are there with that batch. A listing's
    sightings in one array are bounded by the scrape calendar.
    """
    spark, folder = rows.sparkSession, f"{scratch}/{table}"
    ensure_database(spark, database)
    run = run_id(spark, checkpoint)
    open_table(spark, folder, SIGHTINGS_SCHEMA)
    spark.sql(
        f"""CREATE OR REPLACE VIEW {qualified(database, table)} AS
        WITH seen AS (SELECT DISTINCT market, scrape_id, id_formatted FROM parquet.`{folder}`),
        scrapes AS (
          SELECT market, scrape_id, lead(scrape_id) OVER (PARTITION BY market ORDER BY scrape_id) AS missed
          FROM (SELECT DISTINCT market, scrape_id FROM seen WHERE market <> '')),
        lives AS (SELECT id_formatted, collect_set(scrape_id) AS sightings FROM seen GROUP BY id_formatted),
        following AS (
          SELECT market, id_formatted, scrape_id AS last_seen, missed, array_min(filter(sightings, s -> s >= missed)) AS returned
          FROM seen JOIN scrapes USING (market, scrape_id) JOIN lives USING (id_formatted) WHERE missed IS NOT NULL)
        SELECT * FROM following WHERE returned IS NULL OR returned > missed"""
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(trimmed_market(F.col("market")).alias("market"), "scrape_id", spec.typed_expr(spec.by_output("id_formatted")))
        write_batch(seen.distinct(), folder, run, batch_id)

    return start(rows.writeStream.option("checkpointLocation", f"{checkpoint}/rows").foreachBatch(apply), available_now)
