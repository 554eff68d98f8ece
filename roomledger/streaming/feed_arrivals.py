"""Loading received CSV exports as they arrive, exactly once per file name.

Arrivals are rows of the received-files table (file id, name, market, time,
content) read as a stream. Each micro-batch:

1. keeps the first arrival of each file name (earliest ``exported_at``, then
   lowest ``file_id``), unless another batch registered one at least as early;
2. lands those files, scans and validates them like the batch load;
3. writes the accepted files' typed rows and amenity tokens, and then one registry
   row per arrival (loaded, rejected with its reason, or skipped as a resend).

The listings and mapping tables are views that show, for each file name, the rows of its
earliest registered copy. So it does not matter in which order copies arrive, where a run
stopped, or whether a later run starts with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.lists import amenity_mapping
from roomledger.plans import feed_load
from roomledger.sources import csv_exports
from roomledger.sources.tables import qualified
from roomledger.spec import ColumnSpec
from roomledger.streaming.listing_streams import start
from roomledger.streaming.state_tables import open_table, run_id, write_batch
from roomledger.workspace import ensure_database

REGISTRY_SCHEMA = "file_id long, file_name string, exported_at timestamp, status string, reason string"


def read_arrivals_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _publish(spark: SparkSession, name: str, folder: str, registry: str) -> None:
    """A view of the rows that belong to the earliest registered copy of each file name."""
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT rows.* EXCEPT (batch) FROM parquet.`{folder}` rows LEFT SEMI JOIN (
          SELECT inline(array(min_by(struct(file_id, batch), struct(exported_at, file_id, batch))))
          FROM parquet.`{registry}` WHERE status <> 'skipped' GROUP BY file_name
        ) counted ON rows.file_id = counted.file_id AND rows.batch = counted.batch""")


def feed_arrival_load(
    arrivals: DataFrame,
    spec: ColumnSpec,
    database: str,
    checkpoint: str,
    scratch: str,
    listings_table: str = "arrived_listings",
    mapping_table: str = "arrived_amenity_mapping",
    registry_table: str = "arrived_files",
    available_now: bool = True,
):
    """Start (and with ``available_now`` run to the end) the arrival load; returns the query handle."""
    spark = arrivals.sparkSession
    ensure_database(spark, database)
    run = run_id(spark, checkpoint)
    listings, mapping, registry = (f"{scratch}/{t}" for t in (listings_table, mapping_table, registry_table))
    rows_schema = f"file_id long, {spec.ddl()}"
    mapped = amenity_mapping(spark.createDataFrame([], rows_schema), keep=("file_id",)).schema
    open_table(spark, registry, REGISTRY_SCHEMA)
    open_table(spark, listings, rows_schema)
    open_table(spark, mapping, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mapped))
    _publish(spark, qualified(database, listings_table), listings, registry)
    _publish(spark, qualified(database, mapping_table), mapping, registry)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, registry_table)} AS SELECT * FROM parquet.`{registry}`")

    def apply(batch: DataFrame, batch_id: int) -> None:
        files = write_batch(
            batch.select("file_id", "file_name", "market", "exported_at", "content"), f"{scratch}/arrivals", run, batch_id
        )
        known = spark.read.schema(f"{REGISTRY_SCHEMA}, batch string").parquet(registry)
        known = known.where(F.col("batch") != f"{run}-{batch_id}").where("status <> 'skipped'")
        known = known.groupBy("file_name").agg(F.min(F.struct("exported_at", "file_id")).alias("known"))
        # The first arrival of each name, chosen on the small key columns only.
        firsts = files.groupBy("file_name").agg(F.min(F.struct("exported_at", "file_id")).alias("first"))
        firsts = firsts.join(known, "file_name", "left").where("known is null or first < known").select("first.file_id")
        counted = write_batch(files.join(firsts, on="file_id", how="left_semi"), f"{scratch}/counted", run, batch_id)
        skipped = files.join(counted.select("file_id"), on="file_id", how="left_anti").select(
            "file_id", "file_name", "exported_at", F.lit("skipped").alias("status"), F.lit("resent copy").alias("reason")
        )
        if not counted.take(1):
            write_batch(skipped, registry, run, batch_id)
            return

        landing = csv_exports.land_feed_files(counted, f"{scratch}/landing/batch={run}-{batch_id}", mode="overwrite")
        scanned = feed_load.scan_landed(spark, landing, spec.raw_names)
        validation = write_batch(feed_load.validate_exports(counted, scanned, spec), f"{scratch}/validation", run, batch_id)
        rows = feed_load.typed_export_rows(scanned, validation, spec)
        rows = write_batch(rows.select("file_id", *spec.output_names), listings, run, batch_id)
        write_batch(amenity_mapping(rows, keep=("file_id",)), mapping, run, batch_id)
        status = F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("rejected"))
        registered = validation.join(counted.select("file_id", "exported_at"), "file_id").select(
            "file_id", "file_name", "exported_at", status.alias("status"), feed_load.rejection_reason().alias("reason")
        )
        write_batch(registered.unionByName(skipped), registry, run, batch_id)

    return start(arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), available_now)
